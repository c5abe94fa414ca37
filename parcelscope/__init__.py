"""Parcel delivery analytics on Spark: ERP export cleaning, diagnostics and savings estimates."""

__version__ = "0.1.0"
