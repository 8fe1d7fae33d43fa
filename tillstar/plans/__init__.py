"""Multi-step jobs: full build, backfill, incremental upsert, delta-maintained marts and exports."""
