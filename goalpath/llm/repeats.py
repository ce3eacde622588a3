"""Removal of passages that occur more than once in a corpus, found by shared anchors.

Every run of ``min_words`` words holds at least one anchor, the eight-word gram
with its lowest hash.  Only runs around an anchor that occurs at several places can
be repeated; these are compared whole, by their hashes, and those that overlap add
up to passages of any length.  Copies of one text count as one text that is
repeated as a whole, so a group of copies costs no more than a single text, and no
pairs of documents are ever formed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from goalpath.llm import words as W
from goalpath.storage import cut_lineage, read_table

MIN_WORDS = 35
SEED_WORDS = 8
PLACE = "text_key long, place int"
RESULT = "n_words long, n_removed long, kept_sha256 string, kept_text string"


def _slide(values: np.ndarray, width: int, pick: np.ufunc, beyond: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over the ``width`` values from each position on."""
    out, reach = values, 1
    while reach < width:
        step = min(reach, width - reach)
        moved = np.full(len(out), beyond, out.dtype)
        moved[:-step or None] = out[step:]
        out, reach = pick(out, moved), reach + step
    return out


def anchors(words: W.Words, hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gram hashes by position, the lowest of the run of ``min_words`` from there on (0 if none fits),
    and which grams are the lowest of some run."""
    size = min(SEED_WORDS, min_words)
    grams = np.full(len(hashes), np.iinfo(np.uint64).max, np.uint64)
    at = W.gram_starts(words.bounds, size)
    grams[at] = W.gram_hashes(hashes, size, 3)[at]
    runs = np.zeros(len(hashes), np.uint64)
    starts = W.gram_starts(words.bounds, min_words)
    width = min_words - size + 1
    runs[starts] = _slide(grams, width, np.minimum, np.iinfo(np.uint64).max)[starts]
    # The highest of the runs' lowest values that reach back to a position equals its own only at an anchor.
    best = _slide(runs[::-1], width, np.maximum, 0)[::-1]
    return grams, runs, (best == grams) & (best > 0)


def _batch(names: list[str], *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _places(words: W.Words, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each word position and its number there."""
    row = np.searchsorted(words.bounds, positions, side="right") - 1
    return row, (positions - words.bounds[row]).astype(np.int32)


def find_anchors(texts: DataFrame, min_words: int) -> DataFrame:
    """``anchor``, ``text_key`` and ``place`` (a word's number) of all anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            words = W.split(batch.column("text"))
            grams, _, chosen = anchors(words, W.word_hashes(words), min_words)
            at = np.flatnonzero(chosen)
            row, place = _places(words, at)
            yield _batch(["anchor", "text_key", "place"], grams[at].view(np.int64), batch.column("text_key").to_numpy()[row], place)

    return texts.select("text_key", "text").mapInArrow(run, f"anchor long, {PLACE}")


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Sorted rows again with the start of each group of equal keys; the last group of a batch is
    held back, but for groups longer than a batch, whose parts keep a row of overlap."""
    held: pa.RecordBatch | None = None
    for batch in batches:
        if held is not None:
            batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        starts = _starts(batch, keys)
        cut = starts[-1]
        if cut:
            yield batch.slice(0, cut), starts[:-1]
        elif batch.num_rows > 2:
            yield batch.slice(0, batch.num_rows - 1), starts
            cut = batch.num_rows - 2
        held = batch.slice(cut)
    if held is not None and held.num_rows:
        yield held, _starts(held, keys)


def _starts(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    new = np.ones(batch.num_rows, bool)
    new[1:] = np.any([(v := batch.column(k).to_numpy())[1:] != v[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


def shared_anchors(found: DataFrame, keep_anchor: bool = False) -> DataFrame:
    """Places of anchors that occur at two places or more, with the anchor if asked for.

    Rows are sorted over all tasks, so an anchor in very many texts is spread over
    several.  The groups at a task's ends may go on elsewhere and are taken as
    shared; a place too many here only costs a comparison later.
    """
    order = ["anchor", "text_key", "place"]
    names = [*order[1:], *order[:keep_anchor]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, last = True, None
        for batch, starts in _groups(batches, ["anchor"]):
            ends = np.append(starts[1:], batch.num_rows)
            columns = [batch.column(c).to_numpy() for c in names]
            key, place = columns[:2]
            other = (key[starts] != key[ends - 1]) | (place[starts] != place[ends - 1])
            if first:
                other[0], first = True, False
            if last is not None:
                yield last
            shared = np.repeat(other, ends - starts)
            yield _batch(names, *(c[shared] for c in columns))
            last = None if other[-1] else _batch(names, *(c[starts[-1] :] for c in columns))
        if last is not None:
            yield last

    return found.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, PLACE + ", anchor long" * keep_anchor)


def candidate_runs(texts: DataFrame, min_words: int) -> DataFrame:
    """Runs of ``min_words`` words whose lowest anchor is shared: two hashes, text, place and whether
    the whole text has copies.  ``texts`` has the column ``places`` of its shared anchors."""
    names = ["hash_a", "hash_b", "text_key", "place", "copied"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            words = W.split(batch.column("text"))
            hashes = W.word_hashes(words)
            grams, lowest, _ = anchors(words, hashes, min_words)
            places = batch.column("places")
            shared = np.repeat(words.bounds[:-1], places.value_lengths().to_numpy()) + places.flatten().to_numpy()
            seeds = np.full(len(grams), np.iinfo(np.uint64).max, np.uint64)
            seeds[shared] = grams[shared]
            width = min_words - min(SEED_WORDS, min_words) + 1
            at = np.flatnonzero((_slide(seeds, width, np.minimum, np.iinfo(np.uint64).max) == lowest) & (lowest > 0))
            row, place = _places(words, at)
            grams = W.gram_hashes(hashes, min_words, 4)[at] if len(at) else np.zeros(0, np.uint64)
            other = W.gram_hashes(W.mixed(hashes, 9), min_words, 5)[at] if len(at) else grams
            yield _batch(
                names, grams.view(np.int64), (other >> np.uint64(33)).astype(np.int32),
                batch.column("text_key").to_numpy()[row], place, batch.column("copied").to_numpy(zero_copy_only=False)[row],
            )

    return texts.select("text_key", "text", "places", "copied").mapInArrow(run, f"hash_a long, hash_b int, {PLACE}, copied boolean")


def repeated_runs(runs: DataFrame) -> DataFrame:
    """``text_key`` and ``place`` of runs that occur elsewhere too, in any text."""
    order = ["hash_a", "hash_b", "text_key", "place"]
    names = [*order, "repeated"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, waiting, needed = True, None, False
        for batch, starts in _groups(batches, ["hash_a", "hash_b"]):
            if needed:
                yield waiting
            counts = np.diff(np.append(starts, batch.num_rows))
            copied = batch.column("copied").to_numpy(zero_copy_only=False)
            repeated = np.repeat((counts > 1) | np.logical_or.reduceat(copied, starts), counts)
            columns = [batch.column(c).to_numpy() for c in order]
            # The first and last group of a task may go on in another: one row of each is passed on for that.
            out = repeated.copy()
            if first:
                out[0], first = True, False
            end = len(out) - 1
            yield _batch(names, *(c[:end][out[:end]] for c in columns), repeated[:end][out[:end]])
            waiting, needed = _batch(names, *(c[end:] for c in columns), repeated[end:]), out[end]
        if waiting is not None:
            yield waiting

    schema = f"hash_a long, hash_b int, {PLACE}, repeated boolean"
    found = cut_lineage(runs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, schema), "runs")
    # At most two rows of a task stand alone; each is repeated if its hashes are found in another task too.
    alone = found.where(~F.col("repeated"))
    elsewhere = (
        found.join(F.broadcast(alone.select("hash_a", "hash_b").distinct()), ["hash_a", "hash_b"])
        .groupBy("hash_a", "hash_b").agg(F.count_distinct("text_key", "place").alias("n")).where("n > 1").select("hash_a", "hash_b")
    )
    return found.where("repeated").select("text_key", "place").unionByName(
        alone.join(elsewhere, ["hash_a", "hash_b"]).select("text_key", "place")
    )


def find_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """By ``text_key``: whether the text has ``copies``, and the ``places`` at which repeated runs start.

    ``docs`` has the columns ``text_key`` and ``text``.  Texts without either are left out.
    """
    copies = docs.groupBy("text_key").count().where("count > 1").select("text_key", F.lit(True).alias("copied"))
    shared = shared_anchors(find_anchors(docs, min_words)).groupBy("text_key").agg(F.collect_set("place").alias("places"))
    texts = docs.groupBy("text_key").agg(F.first("text").alias("text"), (F.count("*") > 1).alias("copied"))
    runs = repeated_runs(candidate_runs(texts.join(shared, "text_key"), min_words))
    return runs.groupBy("text_key").agg(F.collect_list("place").alias("places")).join(copies, "text_key", "full")


def _keep(text: bytes, places: np.ndarray, copied: bool, min_words: int) -> tuple[int, int, bytes, bytes]:
    """Counts of all and of removed words, the kept words, and the text without the removed ones."""
    found = text.split()
    if copied and len(found) >= min_words:
        return len(found), len(found), b"", b""
    if not len(places):
        return len(found), 0, b" ".join(found), text
    gone = W.covered(len(found), places, min_words)
    words = W.split(pa.array([text.decode()]))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
    starts = np.append(words.starts, len(text))[edges]
    pieces = [text[a:b] for a, b in zip([0, *starts[1::2]], [*starts[::2], len(text)], strict=True)]
    kept = [word for word, out in zip(found, gone, strict=True) if not out]
    return len(found), int(gone.sum()), b" ".join(kept), b"".join(pieces)


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, keep: list[str] | None = None) -> DataFrame:
    """Cut every passage of ``min_words`` words or more that also starts anywhere else in ``docs``.

    Adds to the columns ``keep`` (default: all) ``n_words``, ``n_removed``,
    ``kept_sha256`` (of the kept words joined by single spaces) and ``kept_text``
    (the text with its own white space).  All occurrences go, judged on the
    input.  Words are separated by ASCII white space; null and short texts lose
    nothing.  Texts are told apart by a 64-bit hash and runs by 95 bits.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in RESULT_NAMES]
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(text.alias("text"), F.xxhash64(text).alias("text_key"))
    repeats = find_repeats(keyed, min_words).withColumnsRenamed({c: f"{c}#" for c in ("text_key", "places", "copied")})
    rows = docs.select(text.alias("text#"), F.xxhash64(text).alias("key#"), *keep).join(repeats, F.col("key#") == F.col("text_key#"), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches, "text#"):
            results = [
                _keep((text.as_py() or "").encode(), np.array(places.as_py() or [], np.int64), bool(copied.as_py()), min_words)
                for text, places, copied in zip(*batch.columns[:3], strict=True)
            ]
            yield pa.RecordBatch.from_arrays([
                *batch.columns[3:], pa.array([r[0] for r in results], pa.int64()), pa.array([r[1] for r in results], pa.int64()),
                pa.array([hashlib.sha256(r[2]).hexdigest() for r in results], pa.string()), pa.array([r[3].decode() for r in results], pa.string()),
            ], [*keep, *RESULT_NAMES])

    schema = StructType([*(docs.schema[c] for c in keep), *StructType.fromDDL(RESULT).fields])
    return rows.select("text#", "places#", "copied#", *keep).mapInArrow(run, schema)


RESULT_NAMES = [field.split()[0] for field in RESULT.split(", ")]


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents that are left without repeated passages."""
    return remove_repeats(read_table(spark, data_dir, "documents"), MIN_WORDS, ["doc_id"]).drop("kept_text")
