"""Multi-table plans: the monthly medallion run, backfills and upserts."""
