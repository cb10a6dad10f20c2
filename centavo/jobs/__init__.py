"""Batch jobs that read inputs and commit tables or reports to a directory."""
