"""Generic operators: latest row per key, skew-safe joins, ranking, upserts, checks."""
