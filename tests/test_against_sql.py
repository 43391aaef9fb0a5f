"""Every query with DuckDB SQL equals that SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from clickmart.operators import (audience, cleaning, decode, dedup, enrich, incremental, ingest, journeys, marts, reports,
                                 segments, sessions, traffic)
from clickmart.plans import batch, lean, orders, page_views, rich
from clickmart.sources import file_jobs
from clickmart.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows

OPEN = ("processing_timestamp", "generated_at", "ingestion_timestamp", "processing_time", "batch_id")
ORDERED = {"top_products", "top_products_interest", "top_countries", "segment_distribution", "device_summary",
           "ordered_preview", "latest_sessions"}


def _cases():
    cases = []
    for module in (cleaning, dedup, enrich, sessions, marts, segments, reports, decode, incremental, journeys, traffic):
        for attr in dir(module):
            if attr.endswith("_from_tables"):
                name = attr[: -len("_from_tables")]
                sql = getattr(module, name.upper() + "_SQL", None)
                if sql is not None:
                    cases.append((name, getattr(module, attr), sql))
    cases += [
        ("ingest_events", ingest.ingest_events_from_tables, ingest.INGEST_EVENTS_SQL),
        ("ingest_orders", ingest.ingest_orders_from_tables, ingest.INGEST_ORDERS_SQL),
        ("ingest_products", ingest.ingest_products_from_tables, ingest.INGEST_PRODUCTS_SQL),
        ("ingest_users", ingest.ingest_users_from_tables, ingest.INGEST_USERS_SQL),
        ("csv_roundtrip", file_jobs.csv_roundtrip_from_tables, file_jobs.CSV_ROUNDTRIP_SQL),
        ("sink_json", file_jobs.sink_json_from_tables, file_jobs.SINK_JSON_SQL),
        ("sink_mirrored", file_jobs.sink_mirrored_from_tables, file_jobs.SINK_MIRRORED_SQL),
    ]
    cases.append(("page_performance", page_views.page_performance_from_tables, page_views.PAGE_PERFORMANCE_SQL))
    for name in ("stream_events_to_bronze", "stream_orders_to_bronze", "stream_sized_batches", "land_raw_json",
                 "source_kafka", "stream_type_window", "stream_activity_window", "stream_activity_window_approx",
                 "stream_kpi_window", "stream_fanout", "stream_unique_events", "stream_revenue_window",
                 "stream_abandoned_carts", "stream_live_sessions"):
        cases.append((name, getattr(stream_jobs, name + "_from_tables"), getattr(stream_jobs, name.upper() + "_SQL")))
    cases += [
        ("user_retention", audience.user_retention_from_tables, audience.USER_RETENTION_SQL),
        ("order_etl_run", orders.order_etl_run_from_tables, orders.ORDER_ETL_RUN_SQL),
        ("batch_etl_run", batch.batch_etl_run_from_tables, batch.BATCH_ETL_RUN_SQL),
        ("lean_incremental_run", lean.lean_incremental_run_from_tables, lean.LEAN_INCREMENTAL_RUN_SQL),
        ("rich_full_run", rich.rich_full_run_from_tables, rich.RICH_FULL_RUN_SQL),
        ("rich_mode_run", rich.rich_mode_run_from_tables, rich.RICH_MODE_RUN_SQL),
    ]
    return cases


CASES = _cases()


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_equals_duckdb_sql(spark, sf0001, name, job, sql):
    assert_same_rows(job(spark, sf0001), sql, sf0001, ignore=OPEN, ordered=name in ORDERED)


ODD_CASES = [c for c in CASES if c[0].startswith(("clean_", "dedup_", "enrich_", "sessions_", "hourly_", "product_",
                                                   "user_activity_", "rfm_", "decode_", "page_", "touched", "geo", "device",
                                                   "conversion", "session_", "order_", "traffic_", "concurrent_", "user_retention", "stream_"))]


@pytest.mark.parametrize("name,job,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_query_on_odd_tables(spark, data_root, name, job, sql):
    odd = os.path.join(os.path.dirname(os.path.normpath(data_root)), "odd")
    if not os.path.isdir(os.path.join(data_root, "odd")) and not os.path.isdir(odd):
        pytest.skip("no odd tables next to the test data")
    root = os.path.join(data_root, "odd") if os.path.isdir(os.path.join(data_root, "odd")) else odd
    assert_same_rows(job(spark, root), sql, root, ignore=OPEN, ordered=name in ORDERED)
