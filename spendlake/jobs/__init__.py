"""Batch jobs that write to data stores. Each job is safe to retry after a failure."""
