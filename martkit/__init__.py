"""Turn raw business tables into clean, validated, dashboard-ready data with Spark."""

__version__ = "0.1.0"
