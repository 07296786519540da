"""Batch jobs that connect sources, league rules and storage."""
