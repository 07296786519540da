"""Readers for the raw inputs: Parquet tables, the manually maintained CSV and the game service's JSON."""
