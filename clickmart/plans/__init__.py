"""End-to-end runs: batch, lean incremental and rich pipelines over stored tables."""
