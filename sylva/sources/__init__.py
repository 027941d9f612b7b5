"""Readers for the project tables and the raw survey CSV lines."""
