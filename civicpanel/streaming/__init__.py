"""Structured Streaming jobs that keep the stored tables up to date as data arrives.

``sinks`` turns streams into ready-to-start writers, for any source and trigger. ``jobs`` runs them
over the data available in the input folder and then stops. When rerun with the same ``output_dir``,
a job resumes from its checkpoint.
"""
