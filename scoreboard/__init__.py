"""Monthly totals, growth and leaderboards from raw race results, on Apache Spark."""

__version__ = "0.1.0"
