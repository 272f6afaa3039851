"""Readers and parsers for the raw inputs: tables, export files, a database and stored API responses."""
