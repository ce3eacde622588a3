"""Split a table into shards of equal bytes by a histogram sort.

Rows are ordered by a hashed key.  Each round counts the exact bytes below
candidate boundaries in all partitions at once and narrows the intervals that
hold the wanted boundaries; when those are close enough, the rows move once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goalpath.storage import cut_lineage, read_table

KEY_BITS = 60
FIRST_BITS, NEXT_BITS = 12, 8
SALT_BITS = 20
ROWS_PER_CELL = 1_000_000


def sort_key(*ids: str) -> Column:
    """A hash of the ids with room for repeated ones: rows of one id get neighbouring keys."""
    spread = F.shiftrightunsigned(F.xxhash64(*ids), 64 - KEY_BITS + SALT_BITS)
    return F.shiftleft(spread, SALT_BITS) + F.monotonically_increasing_id() % (1 << SALT_BITS)


def find_splitters(keyed: DataFrame, size_col: str, n: int, tolerance: float = 0.001) -> list[int]:
    """``n - 1`` keys that part the rows into ``n`` runs of equal bytes.

    A boundary is final when the interval around it holds at most ``tolerance``
    of a run's bytes, a single row or a single key.  The driver sees one bounded
    list of sums in each round.
    """
    found = [1 << KEY_BITS] * (n - 1)
    # By number of the boundary: the interval that holds it and the bytes below that interval.
    searches = dict.fromkeys(range(n - 1), (0, 0))
    bits, step, total = KEY_BITS, FIRST_BITS, None
    while searches:
        bits -= step
        inside = _bytes_by_interval(keyed, size_col, bits, step, {interval for interval, _ in searches.values()})
        total = total or sum(size for run in inside.values() for _, size, _ in run)
        following = {}
        for i, (outer, below) in searches.items():
            wanted = total * (i + 1) / n
            for interval, size, rows in inside.get(outer, []):
                if below + size >= wanted:
                    if bits == 0 or rows == 1 or size <= tolerance * total / n:
                        found[i] = (interval + (wanted - below > size / 2)) << bits
                    else:
                        following[i] = (interval, below)
                    break
                below += size
        searches, step = following, NEXT_BITS
    return found


def _bytes_by_interval(keyed: DataFrame, size_col: str, bits: int, step: int, outer: set[int]) -> dict[int, list[tuple[int, int, int]]]:
    """For each outer interval, its non-empty parts of ``2 ** bits`` keys in order: number, bytes, rows."""
    counts = (
        keyed.where(F.shiftright("sort_key", bits + step).isin(sorted(outer)))
        .groupBy(F.shiftright("sort_key", bits).alias("interval")).agg(F.sum(size_col), F.count("*"))
    )
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for interval, size, rows in sorted(counts.collect()):
        runs.setdefault(interval >> step, []).append((interval, size, rows))
    return runs


def run_number(key: Column, splitters: list[int], first: int = 0) -> Column:
    """The number of splitters at or below the key, by binary search."""
    if not splitters:
        return F.lit(first)
    middle = len(splitters) // 2
    return F.when(key < splitters[middle], run_number(key, splitters[:middle], first)).otherwise(
        run_number(key, splitters[middle + 1 :], first + middle + 1)
    )


def shard_by_bytes(rows: DataFrame, id_col: str, size_col: str, shards: int, tolerance: float = 0.001) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    Shards hold nearly the same sum of ``size_col``; no shard is off by more
    than the tolerance and a row at either end.  The rows are written once, so
    every pass sees the same keys; then they move once.  Large shards are
    numbered in several parts at a time.  A null size counts as 0, a null id as
    any other, and an empty table gives an empty result.  Columns of ``rows``
    named ``shard``, ``slot``, ``sort_key`` or ``cell`` are replaced.
    """
    rows = rows.drop("shard", "slot", "sort_key", "cell").withColumn(size_col, F.coalesce(F.col(size_col).cast("long"), F.lit(0)))
    keyed = cut_lineage(rows.withColumn("sort_key", sort_key(id_col)), "shards")
    parts = max(1, min(64, keyed.count() // (shards * ROWS_PER_CELL) + 1))
    splitters = find_splitters(keyed, size_col, shards * parts, tolerance)
    placed = keyed.withColumn("cell", run_number(F.col("sort_key"), splitters))
    shard = F.floor(F.col("cell") / parts).cast("int")
    if parts == 1:
        before = F.lit(0)
    else:
        counts = dict(placed.groupBy("cell").count().collect())
        starts = [sum(counts.get(c, 0) for c in range(cell - cell % parts, cell)) for cell in range(shards * parts)]
        before = F.element_at(F.lit(starts), F.col("cell") + 1)
    order = Window.partitionBy("cell").orderBy("sort_key", id_col)
    return (
        placed.withColumn("slot", (F.row_number().over(order) - 1 + before).cast("long"))
        .withColumn("shard", shard)
        .drop("cell", "sort_key")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = shard_by_bytes(rows, "doc_id", "size", 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
