"""Language identification by cross-parsing entropy.

A text is cut into the fewest phrases that all occur in a language's training
text; the language that needs the fewest phrases for each byte wins.  Suffix
automata find the phrases.  Words are parsed once for each slice of documents,
however often they occur, and all at the same time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpath.llm import words as W
from goalpath.storage import read_table

#: Bytes of ASCII letters and of all non-ASCII characters.
LETTERS = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
#: Training documents and bytes for each language.
TRAINING_DOCS, TRAINING_BYTES = 128, 24_000
#: Most characters that one training document gives, from any place in its text.
DOCUMENT_CHARS = 4000
#: Longer words are parsed in pieces of about this many bytes, cut between characters.
PIECE = 32
UNDETERMINED = "und"
RESULT = "lang_pred string, score double"


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the automaton of all substrings: by state and byte the next state, 0 for none.

    State 0 is never entered and state 1 is the start."""
    steps: list[dict[int, int]] = [{}, {}]
    link, length, last = [0, 0], [0, 0], 1
    for c in text:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(1)
        p = last
        while p and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(steps)
                steps.append(dict(steps[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = twin
                while p and steps[p].get(c) == q:
                    steps[p][c] = twin
                    p = link[p]
        last = new
    return steps


class Automata:
    """One automaton for each language over a common set of byte classes."""

    def __init__(self, training: dict[str, bytes]):
        self.languages = sorted(training)
        known = sorted(set(b"".join(training.values())))
        self.classes = np.zeros(256, np.int64)
        self.classes[known] = np.arange(1, len(known) + 1)
        self.width = len(known) + 1
        self.tables = []
        for language in self.languages:
            steps = suffix_automaton(training[language])
            table = np.zeros((len(steps), self.width), np.int32)
            for state, following in enumerate(steps):
                table[state, self.classes[list(following)]] = list(following.values())
            self.tables.append(table.ravel())

    def phrases(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Phrases that each byte range needs, with a space at either end, by range and language."""
        order = np.argsort(starts - ends, kind="stable")
        starts, ends = starts[order], ends[order]
        lengths = ends - starts
        out = np.zeros((len(starts), len(self.tables)), np.int32)
        space = self.classes[32]
        for k, table in enumerate(self.tables):
            state = np.full(len(starts), max(1, table[self.width + space]), np.int64)
            for at in range(int(lengths[0]) + 1 if len(lengths) else 0):
                active = int(np.searchsorted(-lengths, -at, side="right"))
                code = np.full(active, space)
                inside = int(np.searchsorted(-lengths, -at, side="left"))
                code[:inside] = self.classes[data[starts[:inside] + at]]
                following = table[state[:active] * self.width + code]
                broken = np.flatnonzero(following == 0)
                first = table[self.width + code[broken]]
                # The phrase so far ends; a byte that the language never has is one by itself.
                out[broken, k] += (state[broken] > 1).astype(np.int32) + (first == 0)
                following[broken] = np.maximum(first, 1)
                state[:active] = following
            out[:, k] += state > 1
        back = np.empty_like(out)
        back[order] = out
        return back


def predict(texts: pa.Array, automata: Automata) -> list[pa.Array]:
    """The columns of ``RESULT`` for each text."""
    texts = pc.fill_null(texts, "")
    lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
    words = W.split(pc.utf8_lower(texts), LETTERS)
    pieces = -(-(words.ends - words.starts) // PIECE)
    row = np.repeat(words.rows, pieces)
    number = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(words.starts, pieces) + number * PIECE
    for _ in range(3):
        starts -= (words.data[starts] & 0xC0 == 0x80) & (number > 0)
    last = np.append(number[1:] == 0, True)[: len(number)]
    ends = np.where(last, np.repeat(words.ends, pieces), np.append(starts[1:], 0)[: len(number)])
    _, first, same = np.unique(W.range_hashes(words.data, starts, ends), return_index=True, return_inverse=True)
    counts = automata.phrases(words.data, starts[first], ends[first])[same]
    total = np.column_stack([np.bincount(row, counts[:, k], len(texts)) for k in range(len(automata.languages))])
    order = np.argsort(total, axis=1, kind="stable")
    best = np.take_along_axis(total, order[:, :1], 1)[:, 0]
    second = np.take_along_axis(total, order[:, 1:2], 1)[:, 0] if total.shape[1] > 1 else np.inf
    score = np.where(lettered & (best > 0), 1 - best / np.maximum(best + second, 1), 0.0)
    names = np.array(automata.languages, object)[order[:, 0]]
    return [pa.array(np.where(lettered & (best > 0), names, UNDETERMINED), pa.string()), pa.array(score)]


def training_text(
    labelled: DataFrame, docs: int = TRAINING_DOCS, size: int = TRAINING_BYTES, document_chars: int = DOCUMENT_CHARS
) -> dict[str, bytes]:
    """At most ``size`` bytes of words for each language (column ``lang``), from up to ``docs`` documents.

    One document is taken from each of ``docs`` parts of a language by a hash of
    its text, so no group of rows is ever gathered.  Each gives an equal share,
    ``document_chars`` characters at most.  Its share begins anywhere in the text,
    by the same hash, and goes on at the text's beginning after its end, so
    openings that many texts have in common weigh no more than other parts."""
    order = F.xxhash64("text")
    begin = F.pmod(F.xxhash64("text", F.lit(2)), F.greatest(F.length("text"), F.lit(1))).cast("int")
    turned = F.concat(F.substr("text", begin + 1), F.lit(" "), F.substr("text", F.lit(1), begin))
    part = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(docs))
    sample = (
        labelled.where("lang is not null and text is not null").groupBy("lang", part.alias("part"))
        .agg(F.min_by(F.substring(turned, 1, document_chars), order).alias("text")).orderBy("lang", "part").collect()
    )
    found: dict[str, list[bytes]] = {}
    for row in sample:
        words = W.split(pa.array([row.text.lower()]), LETTERS)
        found.setdefault(row.lang, []).append(b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts, words.ends, strict=True)))
    shares = {language: size // len(texts) for language, texts in found.items()}
    return {language: b" " + b" ".join(t[: max(200, shares[language])] for t in texts)[:size] + b" " for language, texts in found.items()}


_automata: dict[int, Automata] = {}


def identify(docs: DataFrame, training: dict[str, bytes], keep: list[str] | None = None) -> DataFrame:
    """``lang_pred`` and ``score`` for each text.

    The score is the runner-up's share of both languages' phrases, from 0.5 for
    a tie to 1.  A null text or one without a letter is ``und`` with score 0, as
    is every text if there is no training text.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(training or {UNDETERMINED: b" "})
    key = hash(tuple(sorted(training.items())))

    def run(texts: pa.Array) -> list[pa.Array]:
        if key not in _automata:
            _automata.clear()
            _automata[key] = Automata(shipped.value)
        return predict(texts, _automata[key])

    return W.with_columns(docs, "text", RESULT, run, keep)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of all, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents, learned from the two thirds that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    found = identify(docs, training_text(docs.where(~held_out())), ["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
