"""End-to-end jobs: the table connector run and topic backfills."""
