"""Quality rules: fixed text rules, then boosted trees over document statistics.

The trees are fitted on a bounded sample of labelled documents and flattened
into numpy arrays, so a task scores a whole batch with a few array steps.  More
symbols, repeated lines or repeated passages never raise a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpath.llm import words as W
from goalpath.storage import cut_lineage, read_table

STATS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_distinct_words", "n_upper", "n_digits", "n_ends", "n_lines", "n_stutters",
)
STATS_SCHEMA = "doc_id long, " + ", ".join(f"{s} long" for s in STATS)
FEATURES = (
    "n_words", "mean_word", "symbols", "dup_lines", "repeats", "distinct", "upper", "digits", "ends", "mean_line", "stutters",
)
#: The sign that a feature's effect on the score must have; 0: any.
MONOTONE = (0, 0, -1, -1, -1, 0, 0, 0, 0, 0, -1)
REPEAT_WINDOW = 8
TRAINING_ROWS = 20_000


def _repeats(words: W.Words, hashes: np.ndarray) -> np.ndarray:
    """Words inside a window of eight words that its text holds twice or more."""
    starts = W.gram_starts(words.bounds, REPEAT_WINDOW)
    if not len(starts):
        return np.zeros(len(hashes), bool)
    keys = W.mixed(W.gram_hashes(hashes, REPEAT_WINDOW)[starts] + W.mixed(words.rows[starts].astype(np.uint64), 7))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return W.covered(len(hashes), starts[twice], REPEAT_WINDOW)


def _lines(words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """By text: lines that hold a word, and those among them that equal an earlier one."""
    n, rows = len(words.data), len(words.offsets) - 1
    breaks = np.flatnonzero(words.data == 10)
    starts = np.unique(np.concatenate((words.offsets[:-1], breaks + 1)))
    starts = starts[starts < n]
    row = np.searchsorted(words.offsets, starts, side="right") - 1
    ends = np.minimum(np.append(starts[1:], n), words.offsets[row + 1])
    ends = ends - ((ends > starts) & (words.data[ends - 1] == 10))
    full = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, row = starts[full], ends[full], row[full]
    keys = W.mixed(W.range_hashes(words.data, starts, ends) + W.mixed(row.astype(np.uint64), 7))
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(keys), bool)
    again[first] = False
    return np.bincount(row, minlength=rows), np.bincount(row[again], minlength=rows)


def _stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol = np.isin(W.BYTES, list(b"[#*$%&|<>]"[1:-1]))
    for batch in W.slices(batches):
        words = W.split(batch.column("text"))
        hashes = W.word_hashes(words)
        data, row = words.data, words.rows

        def in_text(flags: np.ndarray, words: W.Words = words) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[words.offsets])

        keys = np.unique(W.mixed(hashes + W.mixed(row.astype(np.uint64), 7)), return_index=True)[1]
        lines, dup_lines = _lines(words)
        stutters = np.zeros(len(hashes), bool)
        stutters[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
        letters = W.SPACED[data] & ((data & 0xC0) != 0x80)
        columns = (
            np.diff(words.bounds), in_text(letters), in_text(symbol[data]), dup_lines, words.per_row(_repeats(words, hashes)),
            np.bincount(row[keys], minlength=batch.num_rows), in_text((data >= 65) & (data <= 90)),
            in_text((data >= 48) & (data <= 57)), in_text(np.isin(data, list(b".!?"))), lines, words.per_row(stutters),
        )
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c.astype(np.int64)) for c in columns)], ["doc_id", *STATS]
        )


def document_stats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of counts for each row of ``docs``; a null or empty text counts zero everywhere."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_stats, STATS_SCHEMA)


def features(stats: dict[str, np.ndarray]) -> np.ndarray:
    """The trees' inputs, in the order of ``FEATURES``."""
    s = {k: np.asarray(v, np.float64) for k, v in stats.items()}
    words, chars, lines = (np.maximum(s[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.column_stack((
        s["n_words"], chars / words, s["n_symbols"] / words, s["n_dup_lines"] / lines, s["n_repeat_words"] / words,
        s["n_distinct_words"] / np.sqrt(words), s["n_upper"] / chars, s["n_digits"] / chars, s["n_ends"] / words,
        words / lines, s["n_stutters"] / words,
    ))


@dataclass
class Trees:
    """Boosted trees of one depth as arrays: ``feature`` and ``cut`` of each inner node and ``value``
    of each leaf, a row for each tree.  Node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of good quality for each row."""
        total = np.full(len(x), self.start)
        inner, rows = self.feature.shape[1], np.arange(len(x))
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, monotone: tuple[int, ...], n_trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64) -> Trees:
    """Fit boosted trees to 0/1 labels by second-order gain over quantile bins.

    A split on a constrained feature must order its two sides the required way,
    and the midpoint of their values bounds all that is below, so the score is
    monotone in that feature as a whole.
    """
    inner, n_features = 2**depth - 1, x.shape[1]
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(n_features)]
    binned = np.column_stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(edges)])
    rate_of_ones = np.clip(y.mean(), 0.001, 0.999)
    start = float(np.log(rate_of_ones / (1 - rate_of_ones)))
    total = np.full(len(y), start)
    out = Trees(np.zeros((n_trees, inner), np.int64), np.full((n_trees, inner), np.inf), np.zeros((n_trees, inner + 1)), start)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = y - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(len(y), np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for i in range(inner):
            low[[2 * i + 1, 2 * i + 2]], high[[2 * i + 1, 2 * i + 2]] = low[i], high[i]
            mine = np.flatnonzero(node == i)
            best = _best_split(binned[mine], gradient[mine], hessian[mine], edges, monotone, low[i], high[i])
            if best:
                j, k, left, right = best
                out.feature[t, i], out.cut[t, i] = j, edges[j][k]
                if monotone[j]:
                    lower, upper = (2 * i + 1, 2 * i + 2) if monotone[j] > 0 else (2 * i + 2, 2 * i + 1)
                    high[lower] = low[upper] = (left + right) / 2
            node[mine] = 2 * i + 1 + (x[mine, out.feature[t, i]] > out.cut[t, i])
        for leaf in range(inner, 2 * inner + 1):
            mine = node == leaf
            value = gradient[mine].sum() / (hessian[mine].sum() + 1.0)
            out.value[t, leaf - inner] = rate * np.clip(value, low[leaf], high[leaf])
        total += out.value[t, node - inner]
    return out


def _best_split(binned, gradient, hessian, edges, monotone, low, high):
    """Feature, cut and both sides' values of the split with the highest gain, or None."""
    best, found = 1e-6, None
    g, h = gradient.sum(), hessian.sum()
    for j, e in enumerate(edges):
        if not len(e) or not len(binned):
            continue
        left_g = np.cumsum(np.bincount(binned[:, j], gradient, len(e) + 1))[:-1]
        left_h = np.cumsum(np.bincount(binned[:, j], hessian, len(e) + 1))[:-1]
        left = np.clip(left_g / (left_h + 1), low, high)
        right = np.clip((g - left_g) / (h - left_h + 1), low, high)
        gain = left_g**2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g**2 / (h + 1)
        gain[(left_h < 1) | (h - left_h < 1) | ((right - left) * monotone[j] < 0)] = 0
        k = int(np.argmax(gain))
        if gain[k] > best:
            best, found = gain[k], (j, k, left[k], right[k])
    return found


def fit_quality(stats: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Trees fitted on at most ``rows`` labelled documents, chosen by a hash of their id.

    Without labelled documents every score is one half.  A bound on the hash
    leaves out nearly all other rows where they are read, so that tasks send
    little more than the sample together.
    """
    labelled = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    share = min(1.0, (1.1 * rows + 100) / max(labelled.count(), 1))
    place = F.xxhash64("doc_id")
    near = stats.join(labelled.where(place <= min(int((share - 0.5) * 2**64), 2**63 - 1)), "doc_id")
    sample = near.orderBy(place, "doc_id", "quality").limit(rows).toPandas()
    if sample.empty:
        return Trees(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 0.0)
    return fit_trees(features(sample), sample.quality.to_numpy(np.float64), MONOTONE)


def score_quality(stats: DataFrame, trees: Trees) -> DataFrame:
    """``stats`` with the column ``quality_score``, from 0 to 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = trees.score(features({s: batch.column(s).to_numpy() for s in STATS}))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*batch.schema.names, "quality_score"])

    return stats.mapInArrow(score, f"{STATS_SCHEMA}, quality_score double")


def quality_rules(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Counts, the fixed rules' verdict and the final verdict for each document.

    A document fails the fixed rules with fewer than 20 words or when more than
    30 % of its words lie in repeated passages; null and empty texts fail.  The
    rest is kept if the trees score it ``threshold`` or more.
    """
    stats = cut_lineage(document_stats(docs), "quality")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    scored = score_quality(stats, fit_quality(stats, labels))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality_score") >= threshold))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts for all documents."""
    result = quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return result.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality_score")
