"""Catalogue cleaning, data quality checks, incremental exports, rankings, search and graphs."""
