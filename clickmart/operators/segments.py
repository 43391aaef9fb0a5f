"""Recency, frequency and monetary (RFM) customer segments.

* ``rfm_ntile``: per user over batch sessions, quartile scores by
  ``ntile(4)``.  The project orientation gives the most recent, most
  frequent and highest-spending users score 1 while calling scores 3-4
  "Champions"; ``orientation="conventional"`` flips the orders so those
  users score 4.  ``monetary`` is the number of purchases, not revenue.
* ``rfm_percent_rank``: over the rich user profile, scores from percentile
  bands of ``percent_rank``.

Scores are computed by ``operators.ranking`` in parallel, never in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators.enrich import silver_batch, silver_rich
from clickmart.operators.marts import USER_ACTIVITY_RICH_SQL, user_activity_rich
from clickmart.operators.ranking import with_ntiles, with_percent_ranks
from clickmart.operators.sessions import SESSIONS_BATCH_SQL, sessions_batch
from clickmart.session import shared_root
from clickmart.sources.tables import shop_events, shop_users

# Fixed date the batch RFM counts recency to.
BATCH_RECENCY_DATE = "2024-12-31"

# Segment labels, first match wins, for the batch (ntile) and rich (percentile) scores.
NTILE_SEGMENTS = ["Champions", "Loyal Customers", "New Customers", "Potential Loyalists",
                  "Needs Attention", "At Risk", "Lost"]
PERCENT_RANK_SEGMENTS = ["Champions", "Loyal", "New", "Potential", "Needs Attention", "At Risk", "Lost"]


def segment(r: Column, f: Column, m: Column, labels: list[str]) -> Column:
    top_r = r >= 3
    return (F.when(top_r & (f >= 3) & (m >= 3), labels[0])
            .when(top_r & (f >= 2), labels[1])
            .when(top_r, labels[2])
            .when((r == 2) & (f >= 2), labels[3])
            .when(r == 2, labels[4])
            .when((r == 1) & (f >= 2), labels[5])
            .otherwise(labels[6]))


def rfm_ntile(sessions: DataFrame, users: DataFrame, recency_date: str = BATCH_RECENCY_DATE,
              orientation: str = "project") -> DataFrame:
    if orientation not in ("project", "conventional"):
        raise ValueError(f"unknown orientation {orientation!r}")
    per_user = sessions.groupBy("user_id").agg(
        F.max("session_end").alias("last_activity"),
        F.count_distinct("session_id").alias("frequency"),
        F.sum("purchases_count").alias("monetary"),
        F.sum("total_events").alias("total_events"),
        F.avg("session_duration_min").alias("avg_session_duration"),
        F.sum("engagement_score").alias("total_engagement"),
    )
    per_user = per_user.withColumn(
        "recency_days", F.datediff(F.lit(recency_date).cast("date"), F.to_date("last_activity")))
    # The per-user table feeds the ranking pass and the join back; a reliable
    # checkpoint computes it once (it is far smaller than the events) and cuts
    # the lineage back to the raw events.
    shared_root(per_user.sparkSession)
    per_user = per_user.filter(F.col("recency_days") >= 0).checkpoint(eager=True)
    project = orientation == "project"
    specs = [("r_score", "recency_days", project), ("f_score", "frequency", not project),
             ("m_score", "monetary", not project)]
    scored = with_ntiles(per_user, "user_id", specs, 4)
    scored = scored.withColumn(
        "segment", segment(F.col("r_score"), F.col("f_score"), F.col("m_score"), NTILE_SEGMENTS))
    attrs = users.select("user_id", "country", "membership_level")
    out = scored.join(attrs, "user_id", "left")
    return out.select("user_id", "last_activity", "frequency", "monetary", "total_events", "avg_session_duration",
                      "total_engagement", "recency_days", "r_score", "f_score", "m_score", "segment", "country",
                      "membership_level")


def _band(p: Column) -> Column:
    return F.when(p >= 0.75, 4).when(p >= 0.5, 3).when(p >= 0.25, 2).otherwise(1)


def rfm_percent_rank(activity: DataFrame, as_of: str | dt.date) -> DataFrame:
    base = activity.withColumn("recency_days", F.datediff(F.lit(str(as_of)).cast("date"), F.to_date("last_activity")))
    shared_root(base.sparkSession)
    base = base.checkpoint(eager=True)
    cols = base.columns
    scored = with_percent_ranks(base, [("recency_pct", "recency_days"), ("frequency_pct", "total_sessions"),
                                       ("monetary_pct", "total_price_exposure")])
    scored = scored.withColumns({
        "recency_score": _band(F.col("recency_pct")),
        "frequency_score": _band(F.col("frequency_pct")),
        "monetary_score": _band(F.col("monetary_pct")),
    })
    scored = scored.withColumn("rfm_segment", segment(F.col("recency_score"), F.col("frequency_score"),
                                                      F.col("monetary_score"), PERCENT_RANK_SEGMENTS))
    return scored.select(*cols, "recency_pct", "frequency_pct", "monetary_pct", "recency_score",
                         "frequency_score", "monetary_score", "rfm_segment")


# Clock used by the stored-table job of the percentile RFM.
RICH_AS_OF = "2024-12-31"


def rfm_ntile_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return rfm_ntile(sessions_batch(silver_batch(shop_events(spark, root))), shop_users(spark, root))


def rfm_ntile_conventional_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return rfm_ntile(sessions_batch(silver_batch(shop_events(spark, root))), shop_users(spark, root),
                     orientation="conventional")


def rfm_percent_rank_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return rfm_percent_rank(user_activity_rich(silver_rich(shop_events(spark, root))), RICH_AS_OF)


# DuckDB SQL stating the same result.
def _segment_sql(r: str, f: str, m: str, labels: list[str]) -> str:
    return (f"(CASE WHEN {r} >= 3 AND {f} >= 3 AND {m} >= 3 THEN '{labels[0]}' "
            f"WHEN {r} >= 3 AND {f} >= 2 THEN '{labels[1]}' WHEN {r} >= 3 THEN '{labels[2]}' "
            f"WHEN {r} = 2 AND {f} >= 2 THEN '{labels[3]}' WHEN {r} = 2 THEN '{labels[4]}' "
            f"WHEN {r} = 1 AND {f} >= 2 THEN '{labels[5]}' ELSE '{labels[6]}' END)")


def _rfm_ntile_sql(r_order: str, f_order: str, m_order: str) -> str:
    return f"""
SELECT s.user_id, last_activity, frequency, monetary, total_events, avg_session_duration, total_engagement,
       recency_days, r_score, f_score, m_score, {_segment_sql('r_score', 'f_score', 'm_score', NTILE_SEGMENTS)} AS segment,
       u.country, u.membership_level
FROM (SELECT *, CAST(ntile(4) OVER (ORDER BY recency_days {r_order}, user_id) AS INTEGER) AS r_score,
             CAST(ntile(4) OVER (ORDER BY frequency {f_order}, user_id) AS INTEGER) AS f_score,
             CAST(ntile(4) OVER (ORDER BY monetary {m_order}, user_id) AS INTEGER) AS m_score
      FROM (SELECT *, CAST(date_diff('day', CAST(last_activity AS DATE), DATE '{BATCH_RECENCY_DATE}') AS INTEGER)
                   AS recency_days
            FROM (SELECT user_id, max(session_end) AS last_activity, count(DISTINCT session_id) AS frequency,
                         CAST(sum(purchases_count) AS BIGINT) AS monetary, CAST(sum(total_events) AS BIGINT) AS total_events,
                         avg(session_duration_min) AS avg_session_duration,
                         CAST(sum(engagement_score) AS BIGINT) AS total_engagement
                  FROM ({SESSIONS_BATCH_SQL}) b GROUP BY user_id) a) p
      WHERE recency_days >= 0) s
LEFT JOIN shop_users u USING (user_id)
"""


RFM_NTILE_SQL = _rfm_ntile_sql("ASC", "DESC", "DESC")
RFM_NTILE_CONVENTIONAL_SQL = _rfm_ntile_sql("DESC", "ASC", "ASC")

RFM_PERCENT_RANK_SQL = f"""
SELECT *, {_segment_sql('recency_score', 'frequency_score', 'monetary_score', PERCENT_RANK_SEGMENTS)} AS rfm_segment
FROM (SELECT *, CASE WHEN recency_pct >= 0.75 THEN 4 WHEN recency_pct >= 0.5 THEN 3 WHEN recency_pct >= 0.25 THEN 2 ELSE 1 END AS recency_score,
             CASE WHEN frequency_pct >= 0.75 THEN 4 WHEN frequency_pct >= 0.5 THEN 3 WHEN frequency_pct >= 0.25 THEN 2 ELSE 1 END AS frequency_score,
             CASE WHEN monetary_pct >= 0.75 THEN 4 WHEN monetary_pct >= 0.5 THEN 3 WHEN monetary_pct >= 0.25 THEN 2 ELSE 1 END AS monetary_score
      FROM (SELECT *, percent_rank() OVER (ORDER BY recency_days) AS recency_pct,
                   percent_rank() OVER (ORDER BY total_sessions) AS frequency_pct,
                   percent_rank() OVER (ORDER BY total_price_exposure) AS monetary_pct
            FROM (SELECT *, CAST(date_diff('day', CAST(last_activity AS DATE), DATE '{RICH_AS_OF}') AS INTEGER) AS recency_days
                  FROM ({USER_ACTIVITY_RICH_SQL}) a) b) c) d
"""
