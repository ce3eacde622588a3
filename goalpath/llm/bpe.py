"""Byte-pair encoding and decoding with forced boundaries.

Two neighbouring bytes that stand together in no vocabulary token can never be
merged, so a word may be cut between them.  Each fragment is encoded on its own
and the ids are put together again.  Short fragments recur across words, so most
of a text is encoded by lookup.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpath.storage import read_table

#: Control characters that Python's split() takes for white space and the tokenizer doesn't.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"
_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
#: Entries of a lookup, and the longest key that is kept.
KEPT_PIECES, KEPT_LENGTH = 500_000, 32


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Lookup(dict):
    """Computes missing entries and keeps those of short keys; starts anew when it has too many, so memory stays bounded."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= KEPT_LENGTH:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[key] = value
        return value


class WordBpe:
    """Encoder and decoder for a lower-casing word vocabulary in the JSON format of ``tokenizers``."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        self.end = model["end_of_word_suffix"]
        self.vocab: dict[str, int] = model["vocab"]
        self.merges = {tuple(pair if isinstance(pair, list) else pair.split(" ")): rank for rank, pair in enumerate(model["merges"])}
        self.merged = [a + b for a, b in self.merges]
        self.specials = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens = [""] * (1 + max([*self.vocab.values(), *self.specials.values()]))
        for token, i in [*self.vocab.items(), *self.specials.items()]:
            self.tokens[i] = token
        self.packed = {token: i.to_bytes(4, "little") for token, i in [*self.vocab.items(), *self.specials.items()]}
        self.symbols = byte_symbols()
        self.joined = {token[i : i + 2] for token in self.vocab for i in range(len(token.removesuffix(self.end)) - 1)}
        self.pattern = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")")
        self.fragments = Lookup(self._merge)
        self.pieces = Lookup(self._encode_piece)

    def cuts(self, word: str) -> list[str]:
        """The fragments of a word written in byte symbols; the last carries the word's end."""
        joined = self.joined
        at = [0, *[i for i in range(1, len(word)) if word[i - 1 : i + 1] not in joined], len(word)]
        fragments = [word[i:j] for i, j in zip(at, at[1:], strict=False)]
        fragments[-1] += self.end
        return fragments

    def _merge(self, fragment: str) -> bytes:
        """Ids of one fragment: the pair with the lowest rank merges first, the leftmost of equals."""
        ended = fragment.endswith(self.end)
        parts = list(fragment.removesuffix(self.end) if ended else fragment)
        if ended:
            parts[-1] += self.end
        parts = self._merge_long(parts) if len(parts) > 48 else self._merge_short(parts)
        return b"".join([self.packed[p] for p in parts if p in self.packed])

    def _merge_short(self, parts: list[str]) -> list[str]:
        rank, never = self.merges.get, len(self.merged)
        ranks = [rank(pair, never) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (low := min(ranks)) < never:
            i = ranks.index(low)
            parts[i : i + 2] = [self.merged[low]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), never)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), never)
        return parts

    def _merge_long(self, parts: list[str]) -> list[str]:
        """The same by a heap over a linked list, for fragments of any length."""
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if (r := self.merges.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = a + b, "", after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (r := self.merges.get(pair := (parts[k], parts[after[k]]))) is not None:
                    heapq.heappush(heap, (r, k, *pair))
        return [p for p in parts if p]

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of text without white space."""
        out = []
        for part in self.special_pattern.split(piece) if "<|" in piece else (piece,):
            if part in self.specials:
                out.append(self.packed[part])
                continue
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.pattern.findall(plain):
                out += [self.fragments[f] for f in self.cuts("".join([self.symbols[b] for b in word.encode()]))]
        return b"".join(out)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        pieces = _SPACE.split(text) if any(c in text for c in _NOT_SPACE) else text.split()
        return b"".join(map(self.pieces.__getitem__, pieces))

    def decode(self, ids: bytes) -> str:
        """The ids' tokens joined by spaces, as for a vocabulary without a decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_encoders: dict[str, WordBpe] = {}


def _encoder(definition: str) -> WordBpe:
    """One encoder for each worker process, so its lookups outlive a task."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = WordBpe(definition)
    return _encoders[key]


def encode_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    Returns for each row of ``docs`` its id, ``n_tokens``, ``ids_sha256`` and
    ``decoded_sha256``, and with ``with_ids`` the ``token_ids``.  ``vocabulary``
    is the path of the vocabulary file where the job starts; tasks get its
    content.  A null text is encoded like an empty one: no ids.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shipped = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(shipped.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                ids = [bpe.encode(text or "") for text in part.column("text").to_pylist()]
                columns = [
                    part.column("doc_id"),
                    pa.array([len(x) // 4 for x in ids], pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(bpe.decode(x).encode()).hexdigest() for x in ids]),
                ]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(x, "<u4").astype(np.int32) for x in ids], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids
    names = [column.split()[0] for column in schema.split(", ")]
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text for all documents."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(read_table(spark, data_dir, "documents"), vocabulary, with_ids=False)
