"""Batch jobs that read input directories and write tables: collect, combine, train, predict."""
