"""End-to-end plans: whole runs, backfills, incremental merges and the standard queries."""
