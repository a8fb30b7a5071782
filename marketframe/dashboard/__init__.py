"""Data for the dashboard's filters, KPIs, charts and table."""
