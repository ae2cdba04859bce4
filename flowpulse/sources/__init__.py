"""Readers for the scheduler exports, payload parsers and catalog listings."""
