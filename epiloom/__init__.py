"""Spark pipelines for modeling, cleaning and reporting on epidemic case and mobility data."""

__version__ = "0.1.0"
