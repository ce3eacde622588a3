"""Toxicity scores for text that may be disguised: noisy-channel deobfuscation.

Words written with digits or signs for letters, with repeated letters or with
their letters spaced out are decoded first: a character lattice holds what each
sign may stand for and where spaced-out letters may part into words, and the path
most likely under a character language model of the corpus is the restored word.  Words and word beginnings that go with toxic
labels then score the restored text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpath.llm import words as W
from goalpath.llm.language import LETTERS, held_out
from goalpath.storage import read_table

#: Letters that a sign may stand for.
LEET = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "+": "t", "|": "il"}
DIGITS = np.isin(W.BYTES, list(b"01345789"))
SIGNS = np.isin(W.BYTES, list(b"@$!+|"))
ASCII_LETTERS = LETTERS & (W.BYTES < 128)
#: What a spaced-out word may consist of.
SINGLE = (W.ALPHANUMERIC & (W.BYTES < 128)) | SIGNS
#: Symbols of the character model: a-z, then 0 for anything between words and 27 for other letters.
CLASSES = np.where(ASCII_LETTERS, (W.BYTES | 32) - 96, np.where(W.BYTES >= 128, 27, 0))
N_CLASSES = 28
#: Natural logarithm of the channel's odds: a sign instead of its letter, a letter written again, a sign that
#: stands for nothing, a gap between spaced-out letters that parts two words.
SWAPPED, REPEATED, DROPPED, PARTED = -1.0, -1.5, -12.0, -2.0
#: Spellings kept for each word, as one sign may stand for several letters.
SPELLINGS = 3
STEMS = (4, 5, 6)
TRAINING_ROWS, TRAINING_BYTES = 6_000, 30_000
THRESHOLD = 0.7


def character_counts(docs: DataFrame) -> np.ndarray:
    """How often each run of three symbols occurs in all texts; tasks send sums, not texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(N_CLASSES**3, np.int64)
        for batch in batches:
            data = W.text_bytes(batch.column("text"))[0]
            for start in range(0, len(data), W.SLICE_BYTES):
                codes = CLASSES[data[start : start + W.SLICE_BYTES + 2]]
                total += np.bincount((codes[:-2] * N_CLASSES + codes[1:-1]) * N_CLASSES + codes[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["run", "n"])

    out = np.zeros(N_CLASSES**3)
    for run, n in docs.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n")).collect():
        out[run] = n
    return out.reshape(N_CLASSES, N_CLASSES, N_CLASSES)


class Channel:
    """Restores disguised words under a character model."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(0) + 0.1
        backed = pairs / pairs.sum(1, keepdims=True)
        self.model = np.log((counts + 5 * backed[None]) / (counts.sum(2, keepdims=True) + 5)).tolist()
        self.known: dict[str, str] = {}

    def restore(self, word: str) -> list[str]:
        """The most likely plain spellings of a lower-case word, best first; at a space it may part into two."""
        if word not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[word] = self._decode(word)
        return self.known[word]

    def _decode(self, word: str) -> list[str]:
        model = self.model
        paths: dict[tuple[int, int], list[tuple[float, str]]] = {(0, 0): [(0.0, "")]}
        for sign in word:
            if sign == " ":
                parted = {}
                for (a, b), ways in paths.items():
                    parted.setdefault((b, 0), []).extend((cost + PARTED + model[a][b][0], text + " ") for cost, text in ways)
                paths |= {state: sorted(ways, reverse=True)[:SPELLINGS] for state, ways in parted.items()}
                continue
            plain = "a" <= sign <= "z"
            options = [(sign, 0.0)] if plain else [(c, SWAPPED) for c in LEET.get(sign, "")]
            following: dict[tuple[int, int], list[tuple[float, str]]] = {}
            for (a, b), ways in paths.items():
                for cost, text in ways:
                    # A letter may repeat the one before it, and a sign may stand for nothing.
                    if text and any(text[-1] == c for c, _ in options):
                        following.setdefault((a, b), []).append((cost + REPEATED, text))
                    elif not plain:
                        following.setdefault((a, b), []).append((cost + DROPPED, text))
                    for letter, odds in options:
                        c = ord(letter) - 96
                        following.setdefault((b, c), []).append((cost + odds + model[a][b][c], text + letter))
            paths = {state: sorted(set(ways), reverse=True)[:SPELLINGS] for state, ways in following.items()}
        ends = {text: cost + model[a][b][0] for (a, b), ways in paths.items() for cost, text in ways}
        return sorted(ends, key=lambda text: (-ends[text], text))[:SPELLINGS]


def disguised(words: W.Words) -> np.ndarray:
    """Words with a sign or digit among letters, or with a letter twice in a row."""
    data = words.data
    letter = np.zeros(len(data) + 2, bool)
    letter[1:-1] = ASCII_LETTERS[data]
    odd = (DIGITS[data] & (letter[:-2] | letter[2:])) | (SIGNS[data] & letter[2:])
    odd[1:] |= letter[2:-1] & (data[1:] == data[:-1])
    seen = np.concatenate(([0], np.cumsum(odd)))
    return seen[words.ends] > seen[words.starts]


#: Three or more single letters, digits or signs with anything else between them.
_SPACED_OUT = re.compile(r"(?<![^\W_])(?:[^\W_]|[@$!+|])(?:(?:[^\w@$!+|]|_)+(?:[^\W_]|[@$!+|])){2,}(?![^\W_])")
#: Longer words and runs are decoded in pieces that overlap by half, so each word of up to half the size is whole in one.
RUN_SIZE = 64


def _pieces(signs: str | list[str]) -> Iterator[str | list[str]]:
    for start in range(0, max(len(signs) - RUN_SIZE // 2, 1), RUN_SIZE // 2):
        yield signs[start : start + RUN_SIZE]


def spaced_out(text: str) -> Iterator[str]:
    """Runs of single characters in a lower-case text, with one space between them."""
    for match in _SPACED_OUT.finditer(text):
        signs = [c for c in match[0] if c in LEET or c.isalnum()]
        if any("a" <= c <= "z" for c in signs):
            yield from map(" ".join, _pieces(signs))


def restored_words(texts: pa.Array, channel: Channel) -> tuple[list[str], np.ndarray]:
    """The restored forms of all disguised words, and the text that each is from."""
    words = W.split(texts)
    found, rows = [], []
    row = words.rows
    odd = np.flatnonzero(disguised(words))
    hashes = W.range_hashes(words.data, words.starts[odd], words.ends[odd])
    order = np.lexsort((hashes, row[odd]))
    new = np.ones(len(odd), bool)
    new[1:] = (np.diff(hashes[order]) != 0) | (np.diff(row[odd][order]) != 0)
    for i in odd[order[new]]:
        word = words.data[words.starts[i] : words.ends[i]].tobytes().decode().strip(".,;:?!\"'()")
        for piece in _pieces(word):
            spellings = channel.restore(piece)
            found += spellings
            rows += [row[i]] * len(spellings)
    signs = W.split(texts, SINGLE)
    single = signs.ends - signs.starts == 1
    for r in np.unique(signs.rows[:-2][single[:-2] & single[1:-1] & single[2:]]):
        for run in spaced_out(texts[int(r)].as_py()):
            spellings = {*channel.restore(run.replace(" ", "")), *channel.restore(run)}
            found += spellings
            rows += [r] * len(spellings)
    return found, np.array(rows, np.int64)


def text_features(texts: pa.Array, channel: Channel) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings of the restored texts, and the text of each."""
    texts = pc.utf8_lower(pc.fill_null(texts, ""))
    restored, row = restored_words(texts, channel)
    both = []
    for words, rows in ((W.split(texts, LETTERS), None), (W.split(pa.array(restored, pa.string()), LETTERS), row)):
        own = words.rows if rows is None else rows[words.rows]
        both.append((W.word_hashes(words, seed=1), own))
        for size in STEMS:
            long = words.ends - words.starts > size
            both.append((W.range_hashes(words.data, words.starts[long], words.starts[long] + size, 2), own[long]))
    return np.concatenate([h for h, _ in both]), np.concatenate([r for _, r in both])


@dataclass
class Lexicon:
    """Features in ascending order and the share of documents with each that are toxic."""

    features: np.ndarray
    weights: np.ndarray
    base: float

    def score(self, texts: pa.Array, channel: Channel) -> np.ndarray:
        """The probability that at least one of a text's features marks it as toxic."""
        clean = np.full(len(texts), np.log1p(-self.base))
        if len(self.features):
            features, rows = text_features(texts, channel)
            at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
            hit = self.features[at] == features
            pairs = np.unique(np.column_stack((rows[hit], at[hit])), axis=0)
            np.add.at(clean, pairs[:, 0], np.log1p(-self.weights[pairs[:, 1]]))
        return 1 - np.exp(clean)


def _distinct_features(texts: pa.Array, chosen: np.ndarray, channel: Channel, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each chosen text's features once, only those ``among`` the given ones; a few texts at a time."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for part in np.array_split(chosen, len(chosen) // 200 + 1):
        features, rows = text_features(texts.take(pa.array(part, pa.int64())), channel)
        if among is not None:
            known = np.isin(features, among)
            features, rows = features[known], rows[known]
        order = np.lexsort((features, rows))
        features, rows = features[order], rows[order]
        new = np.ones(len(features), bool)
        new[1:] = (features[1:] != features[:-1]) | (rows[1:] != rows[:-1])
        found.append((features[new], part[rows[new]]))
    return np.concatenate([f for f, _ in found]), np.concatenate([r for _, r in found])


def fit_lexicon(texts: pa.Array, toxic: np.ndarray, channel: Channel) -> Lexicon:
    """A short list of features that explains the toxic labels.

    Each step takes the feature found in most toxic texts that none explains yet,
    if nearly all texts with it are toxic.  So words that merely stand beside the
    telling ones, as in copies of one toxic text, are passed over.  The list ends
    where a feature could be chance.
    """
    rate = float(np.clip(toxic.mean() if len(toxic) else 0.0, 0.001, 0.9))
    features, rows = _distinct_features(texts, np.flatnonzero(toxic), channel)
    names, n_toxic = np.unique(features, return_counts=True)
    names, n_toxic = names[n_toxic >= 3], n_toxic[n_toxic >= 3]
    known = np.isin(features, names)
    others, other_rows = _distinct_features(texts, np.flatnonzero(toxic == 0), channel, names)
    features, rows = np.concatenate((features[known], others)), np.concatenate((rows[known], other_rows))
    order = np.argsort(features, kind="stable")
    features, rows = features[order], rows[order]
    starts, ends = np.searchsorted(features, names), np.searchsorted(features, names, side="right")
    n = ends - starts
    least = max(3, int(np.ceil(np.log(max(len(names), 2)) / -np.log(rate))))
    candidates = np.flatnonzero((n_toxic >= least) & (n_toxic >= 0.9 * n))
    left, chosen = toxic.astype(bool).copy(), []
    while len(candidates):
        open_texts = np.array([left[rows[starts[c] : ends[c]]].sum() for c in candidates])
        best = int(np.argmax(open_texts))
        if open_texts[best] < least:
            break
        chosen.append(candidates[best])
        left[rows[starts[candidates[best]] : ends[candidates[best]]]] = False
        candidates = candidates[open_texts >= least]
    picked = np.sort(np.array(chosen, np.int64))
    return Lexicon(names[picked], n_toxic[picked] / (n[picked] + 1), min(0.5, left.mean() if len(left) else 0.0))


def fit_toxicity(docs: DataFrame, labels: DataFrame, channel: Channel, rows: int = TRAINING_ROWS) -> Lexicon:
    """Fit on at most ``rows`` labelled documents of up to ``TRAINING_BYTES``, chosen by a hash of the id."""
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    ids = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    short = docs.where(F.octet_length("text") <= TRAINING_BYTES).select("doc_id", "text")
    sample = short.join(ids, "doc_id").dropDuplicates(["text"]).toArrow()
    return fit_lexicon(sample.column("text").combine_chunks(), sample.column("toxic").to_numpy(), channel)


def score_toxicity(docs: DataFrame, channel: Channel, lexicon: Lexicon, keep: list[str] | None = None) -> DataFrame:
    """``toxicity``, from 0 to 1, for each text; null and empty texts get the rate of unexplained labels."""
    shipped = docs.sparkSession.sparkContext.broadcast((channel, lexicon))

    def run(texts: pa.Array) -> list[pa.Array]:
        channel, lexicon = shipped.value
        return [pa.array(lexicon.score(texts, channel))]

    return W.with_columns(docs, "text", "toxicity double", run, keep)


def train(docs: DataFrame, training: DataFrame, labels: DataFrame) -> tuple[Channel, Lexicon]:
    """The character model of all ``docs`` and the lexicon of the labelled ``training`` documents."""
    channel = Channel(character_counts(docs))
    return channel, fit_toxicity(training, labels, channel)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of those that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    found = score_toxicity(docs, *train(docs, docs, labels), ["doc_id"])
    return found.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    )
