"""Profiles and audits that report data quality issues and the effects of cleaning."""
