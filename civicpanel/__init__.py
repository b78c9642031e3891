"""Spark jobs that analyse the relationship between a city's service requests and arrests by day and borough.

``plans`` and ``streaming`` contain the runnable jobs. They are built from ``sources`` (readers and
writers), ``functions`` (column expressions), ``operators`` (DataFrame transformations) and
``models`` (regressions).
"""
