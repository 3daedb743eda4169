"""Warehouse jobs: full and incremental mart loads, upserts into keyed tables, and the daily run."""
