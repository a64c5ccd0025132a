"""A recruiting lakehouse on PySpark: ingest, star schema, hiring metrics and data quality."""

__version__ = "0.1.0"
