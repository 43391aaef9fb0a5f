"""An event whose later copy crosses midnight (made up here) leaves no trace on its first day."""

from __future__ import annotations

from clickmart.operators.enrich import silver_lean
from clickmart.plans.storage import refresh_silver_dates

SCHEMA = ("event_id string, session_id string, user_id string, username string, event_timestamp string, event_type string, "
          "action string, product_id string, product_name string, category string, price double, page_url string, "
          "device string, browser string, ip_address string, country string, membership_level string, "
          "session_duration_sec int, ingestion_timestamp timestamp, source_file string")


def test_emptied_day_is_removed(spark, tmp_root):
    def event(event_id, time, landed):
        return (f"('{event_id}', 's', 'u', 'n', '{time}', 'user_event', 'click', NULL, NULL, NULL, NULL, '/', 'mobile', 'b', "
                f"'1', 'x', 'vip', 1, TIMESTAMP '{landed}', 'f')")

    def rows(*events):
        names = ", ".join(x.split()[0] for x in SCHEMA.split(", "))
        return spark.sql(f"SELECT * FROM VALUES {', '.join(events)} AS t({names})").to(spark.createDataFrame([], SCHEMA).schema)

    first = event("e1", "2024-03-01T23:59:58", "2024-03-02 00:00:00")
    later = event("e1", "2024-03-02T00:00:03", "2024-03-02 00:10:00")
    path = f"{tmp_root}/silver"
    refresh_silver_dates(rows(first), rows(first), silver_lean, path, first_run=True)
    refresh_silver_dates(rows(first, later), rows(later), silver_lean, path, first_run=False)
    stored = spark.read.parquet(path).select("event_id", "event_date").collect()
    assert [(r["event_id"], str(r["event_date"])) for r in stored] == [("e1", "2024-03-02")]
