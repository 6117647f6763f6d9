"""Readers for input tables and CSV deliveries, and table storage."""
