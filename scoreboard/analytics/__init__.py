"""Trends, standings and other analyses of the cleaned results and monthly totals."""
