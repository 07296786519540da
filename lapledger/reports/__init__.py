"""Reports on teams, players, maps and data quality."""
