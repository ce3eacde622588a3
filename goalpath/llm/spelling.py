"""Groups of spelling variants: words of a corpus that one edit turns into each other.

The vocabulary becomes minimal acceptors, and an acceptor is composed with a
transducer of one edit and an acceptor again: every path of that composition is a
pair of near words.  The paths are enumerated in parts.  Words one edit apart share
their first or their last half, so a part holds the words with one such half, which
is the state that an acceptor of all words reaches by it.  A part with many words is
halved again, until what its words don't share is one letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalpath.storage import cut_lineage

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words from which on a part is halved.
PART_WORDS = 5_000
PART = ["size", "head", "tail"]

State = dict[str, tuple[int, int]]


def word_counts(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and ``n`` of all runs of letters with enough letters and occurrences; A-Z counts as a-z."""
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    found = docs.select(F.explode(words).alias("word")).where(F.length("word") >= min_length)
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def acceptor(words: list[str]) -> list[State]:
    """The minimal acceptor of sorted words of one length; the first state is final, the last initial.

    An arc leads from a letter to the next state and the number of words sorted before it."""
    states: list[State] = [{}]
    sizes, known = [1], {(): 0}
    open_arcs: list[list[tuple[str, int]]] = [[] for _ in range(len(words[0]) + 1)]
    for word, following in zip(words, [*words[1:], None], strict=True):
        same = -1 if following is None else next(i for i, (a, b) in enumerate(zip(word, following, strict=True)) if a != b)
        state = 0
        for depth in range(len(word) - 1, max(same, 0) - 1, -1):
            open_arcs[depth].append((word[depth], state))
            if depth > same:
                arcs = tuple(open_arcs[depth])
                open_arcs[depth] = []
                if arcs not in known:
                    known[arcs], before, new = len(states), 0, {}
                    for letter, target in arcs:
                        new[letter] = target, before
                        before += sizes[target]
                    states.append(new)
                    sizes.append(before)
                state = known[arcs]
    return states


def _common(a: list[State], b: list[State], start: tuple[int, int, int, int]) -> Iterator[tuple[int, int]]:
    """Numbers of the words that go on alike from two states."""
    stack = [start]
    while stack:
        p, q, i, j = stack.pop()
        if not p:
            yield i, j
            continue
        others = b[q]
        for letter, (target, before) in a[p].items():
            if letter in others:
                other, other_before = others[letter]
                stack.append((target, other, i + before, j + other_before))


def replaced(words: list[str]) -> Iterator[tuple[int, int]]:
    """Pairs of the sorted words that differ in one letter."""
    states = acceptor(words)
    stack = [(len(states) - 1, 0)]
    while stack:
        p, i = stack.pop()
        for (x, m), (y, n) in combinations(states[p].values(), 2):
            yield from _common(states, states, (x, y, i + m, i + n))
        stack += [(x, i + m) for x, m in states[p].values()]


def inserted(longer: list[str], shorter: list[str], at_end: bool) -> Iterator[tuple[int, int]]:
    """Pairs of sorted words of which the longer has one letter more, the last one only if ``at_end``.

    A letter inserted beside its like counts as the last of them, so no pair comes twice."""
    a, b = acceptor(longer), acceptor(shorter)
    stack = [(len(a) - 1, len(b) - 1, 0, 0)]
    while stack:
        p, q, i, j = stack.pop()
        if not q:
            if at_end:
                yield from ((i + m, j) for _, m in a[p].values())
            continue
        for extra, (x, m) in a[p].items():
            for letter, (y, n) in b[q].items():
                if letter == extra:
                    stack.append((x, y, i + m, j + n))
                elif letter in a[x]:
                    z, more = a[x][letter]
                    yield from _common(a, b, (z, y, i + m + more, j + n))


def _near(rests: list[str], size: int, at_end: bool) -> Iterator[tuple[int, int]]:
    """Pairs of positions in ``rests``, the unshared letters of a part's words; ``size`` is the shorter length."""
    short, long = ([i for i in sorted(range(len(rests)), key=rests.__getitem__) if len(rests[i]) == n] for n in (size, size + 1))
    texts = [[rests[i] for i in group] for group in (short, long)]
    if len(short) > 1:
        yield from ((short[i], short[j]) for i, j in replaced(texts[0]))
    if short and long:
        yield from ((long[i], short[j]) for i, j in inserted(texts[1], texts[0], at_end))


def _rest(size: Column, head: Column, tail: Column) -> Column:
    """The letters of a word between a shared head and tail."""
    word = F.col("word")
    return F.substring(word, F.length(head) + 1, F.length(word) - F.length(head) - F.length(tail))


def _halves(size: Column, low: Column, high: Column) -> Column:
    """The two parts of a word whose partner differs between ``low`` and ``high``, letters of the shorter word."""
    middle = F.floor((low + high) / 2).cast("int")

    def part(start: Column, stop: Column) -> Column:
        tail = size - stop
        return F.struct(
            size.alias("size"), F.substring(F.col("word"), F.lit(1), start).alias("head"),
            F.substring(F.col("word"), F.length("word") - tail + 1, tail).alias("tail"),
        )

    return F.array(part(low, middle), part(middle, high))


def vocabulary_parts(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """Each word with the parts (columns of ``PART``) in which it can meet a near one."""
    shortest = F.array(F.length("word"), F.length("word") - 1)
    rows = words.select("word", "n", F.explode(shortest).alias("size")).where("size > 1")
    rows = rows.select("word", "n", F.explode(_halves(F.col("size"), F.lit(0), F.col("size"))).alias("part")).select("word", "n", "part.*")
    done: DataFrame | None = None
    while True:
        rows = cut_lineage(rows, "parts")
        apart = F.col("size") - F.length("head") - F.length("tail")
        large = cut_lineage(rows.where(apart > 1).groupBy(*PART).count().where(F.col("count") > part_words).select(*PART), "large-parts")
        if large.isEmpty():
            return rows if done is None else done.unionByName(rows)
        small = rows.join(large, PART, "left_anti")
        done = small if done is None else done.unionByName(small)
        halves = _halves(F.col("size"), F.length("head"), F.col("size") - F.length("tail"))
        rows = rows.join(large, PART, "left_semi").select("word", "n", F.explode(halves).alias("part")).select("word", "n", "part.*")


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """``word``, ``n_near`` and ``best``, the count (negative) and text of its most frequent near word."""
    parts = vocabulary_parts(words, part_words)
    rest = _rest(F.col("size"), F.col("head"), F.col("tail"))
    groups = parts.groupBy(*PART).agg(F.collect_list(F.struct("n", rest.alias("rest"))).alias("words")).where(F.size("words") > 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[str, int, int, str]] = []
            lists = batch.column("words")
            counts, rests = (lists.flatten().field(i).to_pylist() for i in (0, 1))
            start = 0
            for size, head, tail, length in zip(*(batch.column(c).to_pylist() for c in PART), lists.value_lengths().to_pylist(), strict=True):
                ns, texts = counts[start : start + length], rests[start : start + length]
                start += length
                words = [head + text + tail for text in texts]
                near: dict[int, tuple[int, int, str]] = {}
                for pair in _near(texts, size - len(head) - len(tail), not tail):
                    for i, j in (pair, pair[::-1]):
                        seen = near.get(i)
                        other = (-ns[j], words[j])
                        near[i] = (1, *other) if seen is None else (seen[0] + 1, *min(seen[1:], other))
                found += [(words[i], *best) for i, best in near.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64(), pa.string()))],
                ["word", "n_near", "n", "near"],
            )

    found = groups.mapInArrow(run, "word string, n_near long, n long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("n", "near")).alias("best"))


def follow(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its links (``word``, ``form``) lead to; links form no circle."""
    found = cut_lineage(links.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = cut_lineage(found.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        if moved.where("further is not null").isEmpty():
            return found
        found = moved.select("word", "root")


def spelling_variants(words: DataFrame, ratio: int = 2, part_words: int = PART_WORDS) -> DataFrame:
    """Every word of ``words`` (``word``, ``n``) with the more frequent word it is a variant of.

    Words are near when one inserted, deleted or replaced character turns one into
    the other.  ``form`` is the near word of largest ``n`` (of equal ones the first
    in code-point order) if it has at least ``ratio`` (2 or more) times the word's own
    ``n``, ``form_n`` that word's ``n``, ``root`` the end of the chain of forms (the
    word itself without one) and ``n_near`` the number of near words.  ``words`` holds
    each word once, with two characters or more; null words are left out.
    """
    words = cut_lineage(words.where("word is not null").select("word", "n"), "words")
    near = words.join(near_words(words, part_words), "word", "left")
    chosen = -F.col("best.n") >= ratio * F.col("n")
    formed = cut_lineage(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, -F.col("best.n")).alias("form_n"),
    ), "forms")
    roots = follow(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
