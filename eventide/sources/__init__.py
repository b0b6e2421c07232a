"""Readers for stored tables, text files, CSV files, message topics and JDBC."""
