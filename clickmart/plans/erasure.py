"""The erasure job: take users out of every stored table when they ask for it.

Each bronze table is written anew without them and exchanged for the old version, which is then emptied.  Silver and
marts are built again from what is left.  The user table comes last, because it tells the names of the users: a run
that stopped anywhere can simply be repeated, and erasing the same users again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators.ingest import DAY_KEYS, MONTH_KEYS, read_bronze_events, read_bronze_orders
from clickmart.plans.lean import LEAN_TABLES, run_lean
from clickmart.plans.storage import read_stored, table_at
from clickmart.sources.files import finish_swap, replace_table, swap_tables

#: People, by id and by name, that are sent to every executor at most.
MOST_PEOPLE = 1_000_000
ORDER_IDENTITY = ["user_id", "username", "session_id"]


def _person() -> Column:
    """Whom a row belongs to: its user id, or its user name where it has no id."""
    return F.coalesce(F.concat(F.lit("id "), "user_id"), F.concat(F.lit("name "), "username"))


def listed_people(requests: DataFrame, users: DataFrame) -> DataFrame:
    """The ids in ``requests`` and the names that ``users`` gives for them, in the form of ``_person``."""
    ids = requests.select("user_id")
    names = users.join(ids, "user_id", "left_semi").select(F.lit(None).cast("string").alias("user_id"), "username")
    return ids.withColumn("username", F.lit(None).cast("string")).unionByName(names).select(
        _person().alias("_person")).filter("_person IS NOT NULL").distinct()


def without_people(rows: DataFrame, people: DataFrame) -> DataFrame:
    return rows.withColumn("_person", _person()).join(people, "_person", "left_anti").select(*rows.columns)


def without_names(orders: DataFrame, people: DataFrame) -> DataFrame:
    """All ``orders``; those of ``people`` no longer tell whose they were."""
    marked = orders.withColumn("_person", _person()).join(people.withColumn("_listed", F.lit(True)), "_person", "left")
    return marked.select(*[F.when(F.col("_listed").isNull(), F.col(c)).alias(c) if c in ORDER_IDENTITY else F.col(c)
                           for c in orders.columns])


def _rewrite(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], in_order: bool) -> None:
    """Store ``rows``, which may be read from the table at ``path``, in its place and leave no old file."""
    other = path + "_other"
    replace_table(rows, other, keys, in_order)
    swap_tables(spark, path, other)
    replace_table(spark.createDataFrame([], rows.schema), other)


def _count(table: DataFrame | None) -> int:
    return 0 if table is None else table.count()


def erase_users(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Erase the ``user_id`` in ``requests`` from the tables under ``root``; returns row counts before and after.

    Events and user profiles of these users go.  Orders stay for the books, without user, name and session.  Rows
    without a user id belong to the user whose name they carry.  ``requests`` must not be read from these tables.
    """
    events, orders, users = (table_at(root, f"bronze_{name}") for name in ("events", "orders", "users"))
    for path in (events, orders, users):
        finish_swap(spark, path, path + "_other")
    readers = {"bronze_events": lambda: read_bronze_events(spark, events), "bronze_orders": lambda: read_bronze_orders(spark, orders),
               "bronze_users": lambda: spark.read.parquet(users)}
    before = {name: read().count() for name, read in readers.items()} | {
        name: _count(read_stored(spark, root, name)) for name in LEAN_TABLES}
    listed = listed_people(requests, readers["bronze_users"]()).persist()
    # With few people to erase, each file is filtered where it is read, and the other rows keep their place.
    few = listed.count() <= MOST_PEOPLE
    people = F.broadcast(listed) if few else listed
    named = readers["bronze_orders"]().withColumn("_person", _person()).join(people, "_person", "left_semi").count()
    _rewrite(spark, without_people(readers["bronze_events"](), people), events, DAY_KEYS, few)
    _rewrite(spark, without_names(readers["bronze_orders"](), people), orders, MONTH_KEYS, few)
    if readers["bronze_events"]().isEmpty():
        for name in LEAN_TABLES:
            stored = read_stored(spark, root, name)
            if stored is not None:
                replace_table(spark.createDataFrame([], stored.schema), table_at(root, name))
    else:
        run_lean(spark, events, root, rebuild=True)
    _rewrite(spark, without_people(readers["bronze_users"](), people), users, [], few)
    listed.unpersist()
    after = {name: read().count() for name, read in readers.items()} | {
        name: _count(read_stored(spark, root, name)) for name in LEAN_TABLES}
    erased = {name: before[name] - after[name] for name in ("bronze_events", "bronze_users")} | {"bronze_orders": named}
    return spark.createDataFrame([(name, before[name], after[name], erased.get(name)) for name in before],
                                 "table_name string, rows_before bigint, rows_after bigint, rows_erased bigint")
