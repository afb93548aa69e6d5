"""Batch jobs that write tables: imports, star schema loads, merges and publishing."""
