"""Storage layer: working folders, CSV files, publish targets, snapshots and versioned tables with upsert support."""
