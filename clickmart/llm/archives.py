"""WARC archives of web pages, and a fixity audit of their replicas with Merkle trees.

Each replica gets a tree: records are hashed, the hashes of neighbouring records
are hashed by ranges of offsets, these by wider ranges, and so on up to one root.
Equal roots mean equal replicas.  Otherwise only branches whose hashes differ are
followed down, so little more than the damaged records is compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.llm.common import frozen, small_batches, stored

END = "\r\n\r\n"
VERSION = "WARC/1.0\r\n"
LENGTH = re.compile(rb"^content-length:[ \t]*(\d+)[ \t]*\r?$", re.I | re.M)
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
#: Bits by which offset ranges widen from level to level; the widest range holds a whole archive.
RANGE_BITS = (20, 42)
#: Archives are hashed together in so many shelves below the root.
SHELVES = 4096


def page_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html",
                 per_archive: int = 1000, date: str = UNKNOWN_DATE) -> DataFrame:
    """One WARC resource record per page: ``page_id``, ``archive``, ``offset`` in it, and the ``record`` bytes.

    Pages are filed by id, ``per_archive`` ids to an archive, so archives have a bounded size.  A null URL or
    page gives an empty field or body, and pages without an id go to the archive ``pages-none``.  ``date`` is the
    time of capture that every record states.
    """
    body = F.coalesce(F.col(html), F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce(F.col(url), F.lit("")), "[\r\n]", " "),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit(END))
    archive = F.concat(F.lit("pages-"), F.coalesce(F.floor(F.col(page_id) / per_archive).cast("string"), F.lit("none")))
    records = pages.select(F.col(page_id).alias("page_id"), archive.alias("archive"),
                           F.concat(head.cast("binary"), body, F.lit(END).cast("binary")).alias("record"))
    # An archive has a bounded number of pages, so its running total fits one task.
    before = Window.partitionBy("archive").orderBy("page_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).cast("long"))


def write_archive(records: DataFrame, path: str) -> None:
    """Write records as one WARC file per archive, in a folder ``archive=<name>`` under ``path``, in order of offset."""
    whole = F.col("record").cast("string")
    (records.repartition("archive").sortWithinPartitions("archive", "offset")
     .select("archive", F.substring(whole, F.lit(1), F.length(whole) - len(END)).alias("value"))
     .write.option("lineSep", END).partitionBy("archive").text(path))


def split_records(content: bytes) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Offset, header lines, body and all bytes of each record of a WARC file, as its Content-Length tells.

    Where a length is missing or does not lead to the end of a record, the record ends before the next version line.
    """
    end, version, at = END.encode(), VERSION.encode(), 0
    while at < len(content):
        body = content.find(end, at) + len(end)
        length = LENGTH.search(content, at, body) if body >= len(end) else None
        after = body + int(length[1]) + len(end) if length else -1
        if not length or content[after - len(end):after] != end:
            following = content.find(end + version, at)
            after = following + len(end) if following >= 0 else len(content)
            body = min(body, after) if body >= len(end) else after
        head = content[at:body].removeprefix(version).removesuffix(end)
        yield at, head, content[body:after].removesuffix(end), content[at:after]
        at = after


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives written to ``path``: ``archive``, ``offset``, ``head`` (without the version line), ``body`` and ``record``.

    A file is read by one task; an archive has a bounded number of pages.  Two stored replicas can be audited as read.
    """
    small_batches(spark)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["archive"].to_pylist(), batch["content"]):
                rows = [(archive, at, head.decode(errors="replace"), body, record) for at, head, body, record in split_records(content.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)

    names, kinds = ["archive", "offset", "head", "body", "record"], [pa.string(), pa.int64(), pa.string(), pa.binary(), pa.binary()]
    files = spark.read.format("binaryFile").load(path).select(F.col("archive").cast("string").alias("archive"), "content")
    return files.mapInArrow(read, "archive string, offset long, head string, body binary, record binary")


def _hashed(children: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One node per ``keys``: the hash of its children's hashes in order, each child named by ``order``."""
    listed = F.array_sort(F.collect_list(F.struct(*order, "digest")))
    text = F.transform(listed, lambda x: F.concat_ws(":", *[x[c].cast("string") for c in order], x["digest"]))
    return children.groupBy(*keys).agg(F.sha2(F.array_join(text, ","), 256).alias("digest"))


def merkle_levels(records: DataFrame, name: str) -> list[DataFrame]:
    """The levels of a replica's tree from single records to the root, each with its keys and ``digest``."""
    leaves = stored(records.select(
        F.coalesce("archive", F.lit("")).alias("archive"), F.coalesce(F.col("offset").cast("long"), F.lit(-1)).alias("start"),
        F.sha2(F.coalesce("record", F.lit("").cast("binary")), 256).alias("digest")), name)
    levels = [_hashed(leaves, ["archive", "start"], [])]
    for bits in RANGE_BITS:
        ranges = levels[-1].withColumn("range", _range("start", bits))
        levels.append(frozen(_hashed(ranges, ["archive", "range"], ["start"]).withColumnRenamed("range", "start")))
    shelf = F.pmod(F.xxhash64("archive"), F.lit(SHELVES)).alias("shelf")
    shelves = frozen(_hashed(levels[-1].select("*", shelf), ["shelf"], ["archive", "start"]))
    return [*levels, shelves, _hashed(shelves.withColumn("root", F.lit(0)), ["root"], ["shelf"])]


def _range(start: str, bits: int) -> Column:
    return F.shiftright(F.col(start), bits)


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Nodes whose hashes differ or that only one tree has, with both hashes."""
    both = left.withColumnRenamed("digest", "expected").join(right.withColumnRenamed("digest", "found"), keys, "full")
    return both.filter(~F.col("expected").eqNullSafe(F.col("found")))


def audit_replica(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records of ``replica`` that are not what ``original`` has at the same ``archive`` and ``offset``.

    Returns ``archive``, ``offset``, ``expected`` and ``found`` (SHA-256 of the record, null where there is none)
    and ``damage``: ``altered``, ``missing`` or ``extra``.  Equal replicas, and two empty ones, give no rows.
    Records at one place are hashed together; a null archive, offset or record counts as ``''``, -1 or no bytes.
    """
    trees = list(zip(merkle_levels(original, "fixity"), merkle_levels(replica, "fixity")))
    *levels, shelves, roots = trees
    if _differing(*roots, ["root"]).isEmpty():
        return original.sparkSession.createDataFrame(
            [], "archive string, offset long, expected string, found string, damage string")
    suspect = _differing(*shelves, ["shelf"]).select("shelf")
    shelf = F.pmod(F.xxhash64("archive"), F.lit(SHELVES))
    for depth, level in reversed(list(enumerate(levels))):
        if depth == len(levels) - 1:
            sides = [x.withColumn("shelf", shelf).join(suspect, "shelf", "left_semi").drop("shelf") for x in level]
        else:
            above = suspect.select("archive", F.col("start").alias("above"))
            sides = [x.withColumn("above", _range("start", RANGE_BITS[depth]))
                     .join(above, ["archive", "above"], "left_semi").drop("above") for x in level]
        suspect = _differing(*sides, ["archive", "start"])
    damage = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "extra").otherwise("altered")
    return suspect.select("archive", F.col("start").alias("offset"), "expected", "found", damage.alias("damage"))
