"""Commerce star schema, daily product data mart, and downstream dashboards and reports."""
