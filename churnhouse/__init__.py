"""A subscriber churn warehouse on Spark: from dealer workbooks and raw extracts to a star schema and its reports."""

__version__ = "0.1.0"
