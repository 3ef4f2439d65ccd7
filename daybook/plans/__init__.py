"""End-to-end jobs: the table store, the daily load, backfills and report jobs."""
