"""Staging views, Silver tables and Gold marts, with their data quality checks."""
