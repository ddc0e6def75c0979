"""Idempotent batch jobs that write files or tables."""

# Subdirectories of a job's output directory.
EDGES = "edges"
ADJACENCY = "adjacency"
QUARANTINE = "quarantine"
