"""A hot key holding a third of all rows gives the same results as plain Python computes."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from clickmart.operators.enrich import silver_lean
from clickmart.operators.marts import user_activity_lean
from clickmart.operators.sessions import sessions_lean
from clickmart.schemas import BRONZE_EVENT


def _rows(n: int = 3000):
    """Made-up events: one crawler session holds a third of the rows; some events arrive twice."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        user = "USER_0000007" if hot else f"USER_{rng.randint(1, 200):07d}"
        session = "SES_crawler" if hot else f"SES_{user[-3:]}_{rng.randint(0, 3)}"
        ts = dt.datetime(2024, 3, 1) + dt.timedelta(seconds=rng.randint(0, 5 * 86400))
        ingested = ts + dt.timedelta(seconds=5)
        rows.append((f"ev{i}", session, user, "n", ts.isoformat(), "user_event", "page_view", None, None, None, None,
                     "/", "desktop", "chrome", "1.1.1.1", "Norvalia", "free", 0 if hot else 30, ingested, "f"))
        if i % 50 == 0:
            later = ts + dt.timedelta(seconds=3)
            rows.append((f"ev{i}", session, user, "n", later.isoformat(), "user_event", "page_view", None, None, None,
                         None, "/", "desktop", "chrome", "1.1.1.1", "Norvalia", "free", 0, ingested, "f"))
    return rows


def test_hot_session_and_user(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, BRONZE_EVENT).repartition(6)
    silver = silver_lean(df)
    latest = {}
    for r in rows:
        if r[0] not in latest or r[4] > latest[r[0]][4]:
            latest[r[0]] = r
    assert silver.count() == len(latest)

    sessions = defaultdict(list)
    users = defaultdict(lambda: {"sessions": set(), "events": 0})
    for r in latest.values():
        sessions[(r[2], r[1])].append(r[4])
        users[r[2]]["sessions"].add(r[1])
        users[r[2]]["events"] += 1
    got = {(r["user_id"], r["session_id"]): r["total_events"] for r in sessions_lean(silver).collect()}
    assert got == {k: len(v) for k, v in sessions.items()}
    assert got[("USER_0000007", "SES_crawler")] == 1000

    activity = {r["user_id"]: (r["sessions"], r["events"]) for r in user_activity_lean(silver).collect()}
    assert activity == {u: (len(v["sessions"]), v["events"]) for u, v in users.items()}
