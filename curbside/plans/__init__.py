"""Ticket jobs: parsing, reports, county cleaning, models and data quality."""
