"""Batch jobs that validate their output, write it to a warehouse and return metrics."""
