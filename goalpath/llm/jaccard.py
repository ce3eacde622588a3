"""Near-duplicate classes by an exact Jaccard join on word n-grams.

Two sets as similar as asked share nearly all their tokens.  So a set with too
many tokens found nowhere else has no partner and is dropped; of the others, the
tokens found elsewhere are put in two different global orders, by rising and by
falling hash, and partners must share one of the first few in each.  Within a group of sets that share a token,
all are compared with the most central one first; only pairs that this leaves in
different classes are compared too.  Before whole sets are, short sketches tell
how many tokens two sets differ in at least, which rules out most pairs that are
alike but not enough.  Classes are therefore exact, while pairs of a large group
are never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpath.llm import words as W
from goalpath.llm.repeats import shared_anchors
from goalpath.storage import cut_lineage, read_table

#: Share of a set's tokens that the first filter looks at, and how many more in short sets.
SAMPLE_SHARE, SAMPLE_MORE = 0.2, 16
SET = "text_key long, set_key long, n int, sampled int"
#: Most bits of the filter that picks candidates' texts before they move.
FILTER_BITS = 1 << 26
#: 64-bit words of a set's sketch.
SKETCH = [f"w{i}" for i in range(16)]


def token_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts as hashes in ascending order, and where each text's begin.

    A text with fewer than ``size`` words has one: all its words."""
    words = W.split(texts)
    hashes = W.word_hashes(words, lower=True)
    starts = W.gram_starts(words.bounds, size)
    tokens, rows = W.gram_hashes(hashes, size)[starts] if len(starts) else np.zeros(0, np.uint64), words.rows[starts]
    short = [(r, W.gram_hashes(hashes[a:b], b - a, 1)[0]) for r, (a, b) in enumerate(zip(words.bounds, words.bounds[1:], strict=False)) if 0 < b - a < size]
    if short:
        tokens, rows = np.append(tokens, np.array([t for _, t in short], np.uint64)), np.append(rows, [r for r, _ in short])
    order = np.lexsort((tokens, rows))
    tokens, rows = tokens[order], rows[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (rows[1:] != rows[:-1])
    return tokens[new], np.searchsorted(rows[new], np.arange(len(texts) + 1))


def _sampled(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Tokens whose hash is in the share that sets of these sizes look at; larger sets look at less."""
    share = np.minimum(1.0, SAMPLE_SHARE + SAMPLE_MORE / np.maximum(sizes, 1))
    return W.mixed(tokens, 5) / 2.0**64 < share


def sketches(tokens: np.ndarray, at: np.ndarray) -> pa.StructArray:
    """For each set, whether an odd number of its tokens fall on each of 1024 bits.

    A token that only one of two sets has changes one bit, so sketches differ in
    no more bits than their sets differ in tokens."""
    place = W.mixed(tokens, 7)
    word = (place >> np.uint64(6)) % np.uint64(len(SKETCH))
    bits = np.zeros((len(at) - 1, len(SKETCH)), np.uint64)
    np.bitwise_xor.at(bits, (np.repeat(np.arange(len(at) - 1), np.diff(at)), word.astype(np.int64)), np.uint64(1) << (place & np.uint64(63)))
    return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c).view(np.int64)) for c in bits.T], SKETCH)


def describe_sets(texts: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Each text's set (columns of ``SET``), and the sampled tokens of all sets.

    A token counts in the first filter (``place`` is 1) if every possible partner
    samples it too."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in W.slices(batches):
            tokens, at = token_sets(batch.column("text"), size)
            counts = np.diff(at)
            total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(tokens)))
            keys = W.mixed((total[at[1:]] - total[at[:-1]]) ^ W.mixed(counts.astype(np.uint64)), 6).view(np.int64)
            sizes = np.repeat(counts, counts)
            yield batch.column("text_key"), tokens, keys, counts, _sampled(tokens, sizes), _sampled(tokens, sizes * 100 / percent)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_key, _, keys, counts, _, counting in read(batches):
            sampled = np.bincount(np.repeat(np.arange(len(counts)), counts)[counting], minlength=len(counts))
            yield pa.RecordBatch.from_arrays([text_key, *map(pa.array, (keys, counts.astype(np.int32), sampled.astype(np.int32)))], ["text_key", "set_key", "n", "sampled"])

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, keys, counts, sampled, counting in read(batches):
            columns = tokens.view(np.int64), np.repeat(keys, counts), counting.astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(c[sampled]) for c in columns], ["anchor", "text_key", "place"])

    texts = texts.select("text_key", "text")
    return texts.mapInArrow(sets, SET), texts.mapInArrow(tokens, "anchor long, text_key long, place int")


def with_keys(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``texts`` whose ``text_key`` is in ``keys``, and a few others.

    The keys set one bit each of a filter of bounded size, so most other texts
    are left out where they are read.  With very many keys more texts pass."""
    size = min(FILTER_BITS, 1 << max(10, (16 * keys.count()).bit_length()))
    place = F.pmod("text_key", F.lit(size))
    words = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(text_key, {size}) % 64 AS INT))")).alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("text_key").to_numpy() & (size - 1)
            yield batch.filter(pa.array((bits[at >> 6] >> (at & 63)) & 1 == 1))

    return texts.select("text_key", "text").mapInArrow(run, "text_key long, text string")


def _spare(percent: int) -> Column:
    """Tokens that a set may have besides those of a partner."""
    return F.floor(F.col("n") * (100 - percent) / 100).cast("int")


def candidate_sets(texts: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All texts' sets, the sets that may have a partner with their prefixes, and the tokens of those sets."""
    described, tokens = describe_sets(texts, size, percent)
    described = cut_lineage(described, "sets")
    shared = shared_anchors(tokens).where("place = 1").groupBy("text_key").agg(F.count("*").alias("shared")).withColumnRenamed("text_key", "set_key")
    sets = described.where("n > 0").groupBy("set_key", "n", "sampled").agg(F.min("text_key").alias("text_key"))
    some = sets.join(shared, "set_key", "left").where(F.col("sampled") - F.coalesce("shared", F.lit(0)) <= _spare(percent))
    some = cut_lineage(some.select("text_key", "set_key", "n"), "candidates")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            tokens, at = token_sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_key"), batch.column("n"), pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(tokens.view(np.int64))), sketches(tokens, at)],
                ["set_key", "n", "tokens", "sketch"],
            )

    # Copies of a text meet in the same shuffle that the join needs.
    found = with_keys(texts, some).groupBy("text_key").agg(F.first("text").alias("text")).join(some, "text_key")
    fields = f"set_key long, n int, tokens array<long>, sketch struct<{', '.join(f'{w}: long' for w in SKETCH)}>"
    read_again = cut_lineage(found.select("set_key", "n", "text").mapInArrow(read, fields), "tokens")
    # Prefixes lie within this many tokens of either end; of the others only the number matters.
    reach = _spare(percent)
    place = F.when((F.col("pos") <= reach) | (F.col("pos") >= F.col("n") - reach - 1), F.col("pos")).otherwise(-1)
    rows = read_again.select("set_key", "n", F.posexplode("tokens").alias("pos", "anchor")).select("anchor", F.col("set_key").alias("text_key"), place.alias("place"))
    ends = F.sort_array(F.collect_list(F.when(F.col("place") >= 0, F.struct("place", "anchor"))))
    elsewhere = shared_anchors(rows, keep_anchor=True).groupBy(F.col("text_key").alias("set_key")).agg(F.count("*").cast("int").alias("shared"), ends.alias("ends"))
    lone = (F.col("n") - F.col("shared")).alias("lone")
    tokens = F.transform("ends", lambda e: e["anchor"])
    length = _spare(percent) - F.col("lone") + 1
    prefixed = (
        read_again.select("set_key", "n", "sketch").join(elsewhere, "set_key").select("set_key", "n", lone, "sketch", tokens.alias("ends")).where(F.col("lone") <= _spare(percent))
        .select("set_key", "n", "lone", "sketch", F.slice("ends", 1, length).alias("prefix_a"), F.slice(F.reverse("ends"), 1, length).alias("prefix_b"))
    )
    return described, cut_lineage(prefixed, "prefixes"), read_again.select("set_key", "n", "tokens")


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets could be similar enough if they had all tokens in common that others have."""
    n, lone = (lambda s: F.col(f"{s}.n")), (lambda s: F.col(f"{s}.lone"))
    return (100 + percent) * F.least(n(a) - lone(a), n(b) - lone(b)) >= percent * (n(a) + n(b))


def _near_sketches(a: str, b: str, percent: int) -> Column:
    """Whether two sets' sketches leave room for enough common tokens."""
    apart = sum((F.bit_count(F.col(f"{a}.sketch.{w}").bitwiseXOR(F.col(f"{b}.sketch.{w}"))) for w in SKETCH), F.lit(0))
    total = F.col(f"{a}.n") + F.col(f"{b}.n")
    return (100 + percent) * (total - apart) >= 2 * percent * total


def verify(pairs: DataFrame, sets: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that pass the second order's filter and are similar enough."""

    def attach(found: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
        for side in ("b", "a"):
            found = found.join(table.select(F.col("set_key").alias(side), F.struct("n", *columns).alias(f"{side}_set")), side)
        return found

    # Prefixes and sketches are short and go first. The few pairs left are written, so that only their sets travel whole.
    passed = attach(pairs, sets, "prefix_b", "sketch").where(_near_sketches("a_set", "b_set", percent) & F.arrays_overlap("a_set.prefix_b", "b_set.prefix_b"))
    passed = cut_lineage(passed.select("a", "b"), "pairs")
    needed = passed.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    common = F.size(F.array_intersect("a_set.tokens", "b_set.tokens"))
    whole = attach(passed, tokens.join(needed, "set_key", "left_semi"), "tokens")
    return whole.where((100 + percent) * common >= percent * (F.col("a_set.n") + F.col("b_set.n"))).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` for all nodes of ``links`` (``a``, ``b``); a class shares one label.

    Every node moves to its smallest neighbour and links move along, until each
    class has shrunk to one node."""
    labels, links = None, cut_lineage(links.where("a <> b"), "links")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = cut_lineage(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "moves")
        if labels is None:
            labels = moves.select(F.col("a").alias("node"), F.col("to").alias("label"))
        else:
            moved = labels.join(moves, labels.label == moves.a, "left")
            labels = moved.select("node", F.coalesce("to", "label").alias("label"))
        labels = cut_lineage(labels, "labels")
        ends = links.join(moves.withColumnsRenamed({"to": "x"}), "a").join(moves.withColumnsRenamed({"a": "b", "to": "y"}), "b")
        links = cut_lineage(ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    return labels if labels is not None else links.select(F.col("a").alias("node"), F.col("b").alias("label"))


def similar_sets(sets: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Links between sets that connect all classes; ``sets`` and ``tokens`` come from ``candidate_sets``."""
    groups = sets.select(F.explode("prefix_a").alias("token"), "set_key", "n", "lone")
    entry = F.struct("lone", "set_key", "n")
    centres = groups.groupBy("token").agg(F.min(entry).alias("b"), F.max("set_key").alias("most"), F.min("set_key").alias("least")).where("most > least")
    near = groups.withColumn("a", entry).join(centres, "token").where((F.col("a.set_key") != F.col("b.set_key")) & _may_link("a", "b", percent))
    links = cut_lineage(verify(near.select(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b")).distinct(), sets, tokens, percent), "links")
    labels = components(links).withColumnRenamed("node", "set_key")
    placed = groups.join(labels, "set_key", "left").withColumn("label", F.coalesce("label", "set_key"))
    mixed = placed.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("token")
    spread = placed.join(mixed, "token").join(sets.select("set_key", "sketch"), "set_key")
    rest = cut_lineage(spread.select("token", F.struct("set_key", "n", "lone", "label", "sketch").alias("a")), "rest")
    pairs = rest.join(rest.withColumnRenamed("a", "b"), "token").where((F.col("a.label") < F.col("b.label")) & _may_link("a", "b", percent) & _near_sketches("a", "b", percent))
    more = verify(pairs.select(F.col("a.set_key").alias("a"), F.col("b.set_key").alias("b")).distinct(), sets, tokens, percent)
    return links.unionByName(more)


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Two documents link when ``percent`` of the n-grams of ``size`` words that
    either has are in both.  ``component_id`` is the smallest id that links lead
    to.  Words are separated by ASCII white space and compared without ASCII
    case; a text with fewer words than ``size`` is one n-gram, and null or empty
    texts link with nothing.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.xxhash64(text).alias("text_key"), text.alias("text"))
    described, sets, tokens = candidate_sets(texts, size, percent)
    labels = components(similar_sets(sets, tokens, percent)).withColumnRenamed("node", "set_key")
    known = described.select("text_key", "set_key", "n").distinct().join(labels, "set_key", "left")
    rows = docs.select("doc_id", F.xxhash64(text).alias("text_key")).join(known, "text_key").withColumn("label", F.coalesce("label", "set_key"))
    rows = cut_lineage(rows.select("doc_id", F.col("n").cast("long").alias("n_shingles"), "label"), "classes")
    first = rows.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("first"), F.count("*").alias("size")).where("size > 1")
    joined = rows.join(first, "label", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("first", "doc_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of all documents that share 85 % of their four-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), 4, 85)
