"""Lazy transformations from raw results through bronze, silver and gold to leaderboards."""
