"""Regressions of daily arrests on request volume, borough and calendar features."""
