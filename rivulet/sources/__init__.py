"""Readers for the service's raw tables and for files."""
