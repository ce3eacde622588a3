"""Trie of the beginnings that conversations share, from vertical bitmaps.

Conversations are dealt by id into shards.  A shard keeps, for each position and
turn, the bitset of its conversations with that turn there.  From the root down, a
node's bitset is intersected with these postings: each result that isn't empty is a
child, its bits are the members and their number is its size.  A node is named by a
hash of its path, so the shards' nodes add up to those of the whole table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpath.storage import cut_lineage

#: A shard ends with the conversation that brings it to this many rows.
SHARD_ROWS = 8_192
#: ``ups`` names the nodes 1, 2, 4, 8 and so on levels above.
NODE = "path binary, ups array<binary>, depth long, conv_id long, n_convs long, words long, ends string"


def ordered_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for each conversation, with turn hashes null, and after it its turns in order."""
    text = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    rows = turns.select(
        "conv_id", F.lit(1).alias("kind"), "turn", F.xxhash64(*text).alias("key"), F.xxhash64(F.lit(1), *text).alias("more"),
        F.regexp_count(text[1], F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    ).where("conv_id is not null")
    rows = cut_lineage(rows, "turns")
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where("conv_id is not null"))
    starts = ids.distinct().withColumn("kind", F.lit(0))
    both = cut_lineage(rows.unionByName(starts, allowMissingColumns=True), "turns")
    order = F.col("conv_id"), F.col("kind"), F.col("turn").asc_nulls_first(), F.col("key"), F.col("more")
    return both.repartitionByRange("conv_id").sortWithinPartitions(*order)


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole conversations, ``SHARD_ROWS`` rows or a little more at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch.column("kind").to_numpy() == 0)
        done, size = 0, sum(b.num_rows for b in held)
        for start in starts:
            if size + start - done >= SHARD_ROWS:
                yield pa.Table.from_batches([*held, batch.slice(done, start - done)])
                held, size, done = [], 0, int(start)
        held.append(batch.slice(done))
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def shard_nodes(shard: pa.Table) -> Iterator[tuple]:
    """All nodes of a shard's conversations as rows of ``NODE``."""
    starts = np.flatnonzero(shard["kind"].to_numpy() == 0)
    ids = shard["conv_id"].to_numpy()[starts].tolist()
    lengths = (np.diff(np.append(starts, shard.num_rows)) - 1).tolist()
    keys = list(zip(shard["key"].to_pylist(), shard["more"].to_pylist(), strict=True))
    words = shard["words"].to_pylist()
    postings: dict[tuple, int] = {}
    ending: dict[int, int] = {}
    for i, (start, length) in enumerate(zip(starts.tolist(), lengths, strict=True)):
        ending[length] = ending.get(length, 0) | 1 << i
        for place in range(length):
            posting = place, keys[start + 1 + place]
            postings[posting] = postings.get(posting, 0) | 1 << i

    line: list[bytes] = []
    stack = [(0, (1 << len(ids)) - 1, b"")]
    while stack:
        depth, members, path = stack.pop()
        del line[depth:]
        ups = [line[depth - (1 << k)] for k in range(depth.bit_length())]
        line.append(path)
        first = _lowest(members)
        ended = members & ending.get(depth, 0)
        ends = ",".join(str(ids[i]) for i in _bits(ended)) if ended else None
        yield path, ups, depth, ids[first], members.bit_count(), words[starts[first] + depth] if depth else 0, ends
        rest = members & ~ended
        while rest:
            turn = keys[starts[_lowest(rest)] + 1 + depth]
            child = rest & postings[depth, turn]
            rest ^= child
            stack.append((depth + 1, child, hashlib.blake2b(path + repr(turn).encode(), digest_size=16).digest()))


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def end_digests(nodes: DataFrame) -> DataFrame:
    """``path`` and ``ends_sha256`` of all nodes at which conversations end.

    The shards' lists follow each other in the order of ids and are hashed one by one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, hashlib.sha256()
        for batch in batches:
            found = []
            for path, ends in zip(batch.column("path").to_pylist(), batch.column("ends").to_pylist(), strict=True):
                if path == current:
                    digest.update(b"," + ends.encode())
                    continue
                if current is not None:
                    found.append((current, digest.hexdigest()))
                current, digest = path, hashlib.sha256(ends.encode())
            yield _digest_rows(found)
        if current is not None:
            yield _digest_rows([(current, digest.hexdigest())])

    lists = nodes.where("ends is not null").select("path", "conv_id", "ends")
    return lists.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(run, "path binary, ends_sha256 string")


def _digest_rows(found: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.binary()), pa.array([f[1] for f in found], pa.string())], ["path", "ends_sha256"])


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """``nodes`` with each of ``values`` summed over the node and all below it.

    After ``k`` steps a node holds the sum of the nearest ``2**k`` levels; the next step
    adds the sums held by the nodes that far below it."""
    step = 0
    while not nodes.where(F.size("ups") > step).isEmpty():
        below = nodes.where(F.size("ups") > step).groupBy(F.col("ups")[step].alias("path")).agg(*[F.sum(v).alias(f"{v}#") for v in values])
        joined = nodes.join(below, "path", "left")
        nodes = cut_lineage(joined.withColumns({v: F.col(v) + F.coalesce(f"{v}#", F.lit(0)) for v in values}).select(nodes.columns), "sums")
        step += 1
    return nodes


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id`` (long), ``turn`` (a number, nulls first), ``role`` and
    ``text``; null roles and texts count as empty, and turns with equal numbers stand
    in the order of their hashes.  ``conversations`` may name conversations without
    turns.  Rows without ``conv_id`` are left out, and an empty table has no nodes.

    A node is named by ``conv_id``, its smallest member, and ``depth``, its number of
    turns; ``parent_conv_id`` is null at the root.  ``n_convs`` counts the members,
    ``n_children`` the next nodes and ``n_leaves`` the nodes without children from here
    on.  ``saved_tokens`` is the number of words that the members needn't store again
    when each node from here on is stored once.  ``ends_sha256`` is the hash of the
    comma-joined ids of conversations that end here.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("path", pa.binary()), ("ups", pa.list_(pa.binary())), *((c, pa.int64()) for c in ("depth", "conv_id", "n_convs", "words")), ("ends", pa.string()),
        ])
        for shard in shards(batches):
            rows = list(shard_nodes(shard))
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    found = cut_lineage(ordered_turns(turns, conversations).mapInArrow(run, NODE), "shard-nodes")
    merged = found.groupBy("path").agg(
        F.first("ups").alias("ups"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.first("words").alias("words"),
    )
    merged = cut_lineage(merged, "nodes")
    children = merged.where("depth > 0").groupBy(F.col("ups")[0].alias("path")).agg(F.count("*").alias("n_children"))
    nodes = merged.join(children, "path", "left").join(end_digests(found), "path", "left").select(
        "path", "ups", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
    nodes = subtree_sums(cut_lineage(nodes, "nodes"), ["n_leaves", "saved_tokens"])
    parents = merged.join(children, "path", "left_semi").select(F.col("path").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.withColumn("up", F.get("ups", F.lit(0))).join(parents, "up", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
