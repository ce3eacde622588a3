"""Benchmark decontamination with suffix arrays of the training text.

Each slice of training documents gets a suffix array over its words, which every
test suffix searches by bisection.  The array holds the suffixes that begin like
some test suffix; no other can match.  Documents stay whole in their slice, so
nothing is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpath.llm import words as W
from goalpath.storage import read_table

WINDOW = 10
SEED = 4
#: Text of test items that one pass sends to every task; more items take more passes.
PASS_BYTES = 16 << 20
FILTER_BITS = 22
_OTHER_WORD, _ANY_WORD = 0xFFFFFFFE, 0xFFFFFFFF
RESULT = "n_words long, n_hit long, longest_match long, items array<string>, hits array<int>"


@dataclass
class TestSuffixes:
    """Distinct windows of test items.  Window ``i`` has ``sizes[i]`` words and occurs in the items
    ``owners[first[i]:first[i + 1]]``; ``low`` and ``high`` bound all suffixes that begin with it."""

    vocabulary: np.ndarray
    seeds: dict[int, np.ndarray]
    low: np.ndarray
    high: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    owners: np.ndarray
    tails: list[np.ndarray]


def _packed(ids: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort the same way."""
    return np.ascontiguousarray(ids.astype(">u4")).view(f"S{4 * ids.shape[1]}").ravel()


def prepare_items(items: list[tuple[str | None, str | None]]) -> TestSuffixes:
    """Windows of ten words, or the whole item if it has fewer; items without words have none."""
    words = W.split(pa.array([text for _, text in items], pa.string()), W.ALPHANUMERIC)
    hashes = W.word_hashes(words, lower=True)
    vocabulary = np.unique(hashes)
    numbers = np.searchsorted(vocabulary, hashes) + 1
    found: dict[bytes, tuple[int, set[str], np.ndarray]] = {}
    seeds: dict[int, list[np.ndarray]] = {}
    for i, (item, _) in enumerate(items):
        start, end = words.bounds[i], words.bounds[i + 1]
        size = min(WINDOW, end - start)
        if not size:
            continue
        n = min(SEED, size)
        seeds.setdefault(int(n), []).append(W.gram_hashes(hashes[start:end], n)[: end - start - size + 1])
        for at in range(start, end - size + 1):
            entry = found.setdefault(numbers[at : at + size].tobytes(), (size, set(), numbers[at:end]))
            if item is not None:
                entry[1].add(item)
    keys = list(found)
    low = np.zeros((len(keys), WINDOW), np.int64)
    high = np.full((len(keys), WINDOW), _ANY_WORD, np.int64)
    for i, key in enumerate(keys):
        ids = np.frombuffer(key, np.int64)
        low[i, : len(ids)] = high[i, : len(ids)] = ids
    owners = [sorted(found[key][1]) for key in keys]
    return TestSuffixes(
        vocabulary, {n: _filter(np.concatenate(h)) for n, h in seeds.items()}, _packed(low), _packed(high),
        np.array([found[key][0] for key in keys], np.int64), np.cumsum([0, *map(len, owners)]),
        np.array([item for own in owners for item in own], object), [found[key][2] for key in keys],
    )


def _filter(hashes: np.ndarray) -> np.ndarray:
    out = np.zeros(1 << FILTER_BITS, bool)
    out[hashes >> np.uint64(64 - FILTER_BITS)] = True
    return out


def _suffix_array(words: W.Words, hashes: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start positions of candidate suffixes in order, their first ten words, and all words' numbers."""
    n = len(hashes)
    candidate = np.zeros(n, bool)
    for size, wanted in tests.seeds.items():
        grams = W.gram_hashes(hashes, size)
        candidate[: len(grams)] |= wanted[grams >> np.uint64(64 - FILTER_BITS)]
    starts = np.flatnonzero(candidate)
    near = W.covered(n + 1, starts, np.minimum(WINDOW, n - starts))[:n]
    numbers = np.full(n + 1, _OTHER_WORD, np.int64)
    at = np.searchsorted(tests.vocabulary, hashes[near])
    known = tests.vocabulary[np.minimum(at, len(tests.vocabulary) - 1)] == hashes[near]
    numbers[:n][near] = np.where(known, at + 1, _OTHER_WORD)
    ends = words.bounds[np.searchsorted(words.bounds, starts, side="right")]
    places = starts[:, None] + np.arange(WINDOW)
    keys = _packed(np.where(places < ends[:, None], numbers[np.minimum(places, n)], 0))
    order = np.argsort(keys, kind="stable")
    return starts[order], keys[order], numbers


def _match_lengths(starts: np.ndarray, suffix: np.ndarray, tests: TestSuffixes, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words that each match has in common with the whole rest of its test item."""
    length = tests.sizes[suffix].copy()
    rest = np.array([len(t) for t in tests.tails])[suffix]
    going = np.flatnonzero((length < rest) & (starts + length < ends))
    while len(going):
        wanted = tests.vocabulary[[tests.tails[suffix[i]][length[i]] - 1 for i in going]]
        going = going[hashes[starts[going] + length[going]] == wanted]
        length[going] += 1
        going = going[(length[going] < rest[going]) & (starts[going] + length[going] < ends[going])]
    return length


def find_matches(texts: pa.Array, tests: TestSuffixes, earlier: pa.Array | None = None) -> list:
    """The columns of ``RESULT`` for each text; ``earlier`` holds hit words of earlier passes."""
    words = W.split(texts, W.ALPHANUMERIC)
    n, rows = len(words.starts), len(texts)
    hit, longest = np.zeros(n, bool), np.zeros(rows, np.int64)
    items: list[set[str]] = [set() for _ in range(rows)]
    if n and len(tests.low):
        hashes = W.word_hashes(words, lower=True)
        starts, keys, _ = _suffix_array(words, hashes, tests)
        first, last = np.searchsorted(keys, tests.low, "left"), np.searchsorted(keys, tests.high, "right")
        counts = np.maximum(last - first, 0)
        suffix = np.repeat(np.arange(len(counts)), counts)
        place = np.repeat(first - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(len(suffix))
        begin = starts[place]
        row = np.searchsorted(words.bounds, begin, side="right") - 1
        hit = W.covered(n, begin, tests.sizes[suffix])
        np.maximum.at(longest, row, _match_lengths(begin, suffix, tests, hashes, words.bounds[row + 1]))
        for r, s in np.unique(np.column_stack((row, suffix)), axis=0):
            items[r].update(tests.owners[tests.first[s] : tests.first[s + 1]])
    spots = [np.flatnonzero(hit[a:b]) for a, b in zip(words.bounds, words.bounds[1:], strict=False)]
    if earlier is not None:
        spots = [np.union1d(spot, before.as_py() or []) for spot, before in zip(spots, earlier, strict=True)]
    return [
        pa.array(np.diff(words.bounds)), pa.array([len(s) for s in spots], pa.int64()), pa.array(longest),
        pa.array([sorted(i) for i in items], pa.list_(pa.string())), pa.array([s.astype(np.int32) for s in spots], pa.list_(pa.int32())),
    ]


def item_passes(benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> Iterator[list[tuple[str | None, str | None]]]:
    """The test items in parts of about ``pass_bytes``, by a hash of their text."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // pass_bytes + 1
    for part in range(parts):
        yield [tuple(row) for row in rows.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Verbatim test passages in every document.

    Adds to the columns ``keep`` (default: all) of ``docs``: ``n_words``,
    ``n_hit`` (words inside a passage of ten words, or of a whole shorter item),
    ``longest_match`` (words), ``items`` (ids, sorted as text) and ``hits``
    (the numbers of the hit words).  Words are ASCII letters, digits and other
    non-ASCII characters, compared without ASCII case.  Null and empty texts
    match nothing; an item without an id counts as a hit but is not listed.
    """
    sc = docs.sparkSession.sparkContext
    keep = docs.columns if keep is None else keep
    found = None
    for items in item_passes(benchmark, pass_bytes):
        shipped = sc.broadcast(prepare_items(items))
        if found is None:
            found = W.with_columns(docs, "text", RESULT, lambda texts, tests=shipped: find_matches(texts, tests.value), list(dict.fromkeys([*keep, "text"])))
        else:
            found = _next_pass(found, shipped)
    return found.select(*[c for c in keep if c not in RESULT_NAMES], *RESULT_NAMES)


RESULT_NAMES = [field.split()[0] for field in RESULT.split(", ")]


def _next_pass(found: DataFrame, shipped) -> DataFrame:
    """Search further test items and add what they hit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            new = dict(zip(RESULT_NAMES, find_matches(batch.column("text"), shipped.value, batch.column("hits")), strict=True))
            new["longest_match"] = pa.array(np.maximum(batch.column("longest_match").to_numpy(), new["longest_match"].to_numpy()))
            items = zip(batch.column("items").to_pylist(), new["items"].to_pylist(), strict=True)
            new["items"] = pa.array([sorted({*a, *b}) for a, b in items], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([new.get(name, batch.column(name)) for name in batch.schema.names], batch.schema.names)

    return found.mapInArrow(run, found.schema)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any verbatim test passage, with the columns they had."""
    marks = {name: f"contamination_{name}" for name in RESULT_NAMES if name in docs.columns}
    found = find_contamination(docs.withColumnsRenamed(marks), benchmark)
    return found.where("n_hit = 0").drop(*RESULT_NAMES).withColumnsRenamed({v: k for k, v in marks.items()}).select(*docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), ["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest_match",
    )
