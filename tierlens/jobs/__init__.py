"""Batch jobs that write tables. Loads, rebuilds and updates can be retried after a failure without cleanup."""
