"""Health insurance claims: clean tables, reports and a dashboard view from manually entered data."""
