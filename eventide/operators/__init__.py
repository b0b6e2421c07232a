"""Relational and windowed operators, each a DataFrame -> DataFrame function."""
