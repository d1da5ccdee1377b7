"""Readers for the readings tables, raw CSV-line ingest and the day calendar."""
