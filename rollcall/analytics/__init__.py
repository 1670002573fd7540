"""Analytical queries for the yearly report, members, clubs, the agenda and data quality."""
