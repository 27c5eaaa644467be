"""Structured Streaming jobs that keep the data stores and dashboard metrics up to date."""
