"""End-to-end runs replace their tables, so running again gives the same tables."""

from __future__ import annotations

import os

from clickmart.plans.batch import BATCH_TABLES, run_batch
from clickmart.plans.rich import run_rich_full
from clickmart.plans.storage import table_at
from clickmart.sources.bronze import scan_by_format
from clickmart.session import table_path
from clickmart.sources.tables import shop_events, shop_products, shop_users


def _snapshot(spark, root, names):
    out = {}
    for name in names:
        df = spark.read.parquet(table_at(root, name))
        df = df.drop(*[c for c in ("processing_timestamp", "generated_at", "ingestion_timestamp") if c in df.columns])
        out[name] = sorted(tuple(str(v) for v in r) for r in df.collect())
    return out


def test_batch_rerun_replaces(spark, sf0001, tmp_root):
    root = os.path.join(tmp_root, "batch")
    args = (shop_events(spark, sf0001), shop_products(spark, sf0001), shop_users(spark, sf0001), root)
    first = sorted(map(tuple, run_batch(spark, *args).collect()))
    before = _snapshot(spark, root, BATCH_TABLES[3:])
    second = sorted(map(tuple, run_batch(spark, *args).collect()))
    assert first == second
    assert _snapshot(spark, root, BATCH_TABLES[3:]) == before


def test_rich_full_rerun_gives_same_rows(spark, sf0001, tmp_root):
    root = os.path.join(tmp_root, "rich")
    bronze = scan_by_format(spark, "parquet", table_path(sf0001, "shop_events"))
    names = ["silver_events", "silver_sessions", "gold_users", "gold_funnel"]
    first = sorted(map(tuple, run_rich_full(spark, bronze, root, "2024-12-31").collect()))
    before = _snapshot(spark, root, names)
    second = sorted(map(tuple, run_rich_full(spark, bronze, root, "2024-12-31").collect()))
    assert first == second and _snapshot(spark, root, names) == before
