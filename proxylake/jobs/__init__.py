"""Batch jobs that load and maintain the raw archive."""
