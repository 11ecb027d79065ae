"""Reusable DataFrame operators: contracts, deduplication, cleaning, the star schema,
keyed upserts and profiling."""
