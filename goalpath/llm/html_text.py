"""Main text of web pages by inferred site wrappers.

A wrapper is a union-free expression over the blocks of a site's pages: a fixed
order of containers, each of which may be optional or repeated, with texts that
are either the same on most pages or fill a slot.  Wrappers are inferred by aligning
the block sequences of pages of one host, first within each task, then across tasks.
The slots are the main text, inside ``article`` and ``main`` elements and beside
them.  Where a host has too few pages to tell, these elements name it by themselves.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import md5

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpath.storage import cut_lineage, read_table

_TAG = re.compile(
    r"<!--(?:(?!-->).)*(?:-->|\Z)|<(script|style|noscript|template|iframe|title|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # A quote begins a value only after an equals sign; any other one is part of the tag.
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold main text, and words of class, id or role that speak against it.
OUTSIDE_TAGS = frozenset("nav footer aside form menu dialog button select textarea option head".split())
OUTSIDE_WORDS = frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs footer sidebar ad ads advert adverts advertisement banner sponsor sponsored promo "
    "cookie cookies consent notice notices popup modal comment comments disqus respond replies share social newsletter subscribe related "
    "search login complementary contentinfo".split()
)
#: These hold no main text outside an article, but may hold its title inside one.
HEADER_WORDS = frozenset(["header", "masthead", "topbar"])
CONTENT_TAGS = frozenset(["article", "main"])
#: Names on these describe the layout of the page, as in ``has-sidebar``.
UNMARKED_TAGS = CONTENT_TAGS | {"html", "body"}
#: Elements that end when the next of the same name starts.
SIBLINGS = frozenset("p li dt dd tr td th option".split())
CONTENT, OPEN, OUTSIDE = "content", "open", "outside"
PATH_STEPS = 6
#: Pages that must share a text for it to count as the site's own.
TEMPLATE_PAGES = 3
#: Shorter texts, such as subheadings, may recur among the texts of a slot and still belong to them.
SENTENCE = 20
#: Containers within which an article's next block continues a repetition.
CYCLE = 8
#: Texts counted for each container; one on a share of its blocks above 1 in this number is never missed.
TEXTS = 500


def _state(name: str, attributes: str, parent: str) -> tuple[str, str]:
    """Whether an element is content, surely not, or open, and the word of its names that speaks against it."""
    words = set()
    if attributes:
        for found in _NAMES.findall(attributes):
            words.update(re.split(r"[^a-z0-9]+", "".join(found).lower()))
    if parent == OUTSIDE or name in OUTSIDE_TAGS or name == "header" and parent != CONTENT:
        return OUTSIDE, ""
    if name in UNMARKED_TAGS:
        return CONTENT if name in CONTENT_TAGS else parent, ""
    against = words & (OUTSIDE_WORDS if parent == CONTENT or "main" in words else OUTSIDE_WORDS | HEADER_WORDS)
    if against:
        return parent, min(against)
    return CONTENT if "main" in words else parent, ""


#: State, words that mark the containers from the outermost in, path of containers, text.
Block = tuple[str, str, str, str]


class _Blocks:
    """Collects a page's blocks of text while its tags open and close."""

    def __init__(self) -> None:
        self.done: list[tuple[str, tuple[int, ...], str, str]] = []
        self.stack: list[tuple[str, tuple[str, tuple[int, ...]], str]] = [("", (OPEN, ()), "")]
        self.opened: dict[str, int] = {}
        self.parts: list[str] = []
        self.marks: list[str] = []
        self.around: dict[str, set[tuple[int, ...]]] = {}

    def text(self, text: str) -> None:
        if text:
            self.parts.append(html.unescape(text) if "&" in text else text)

    def end_block(self) -> None:
        if self.parts:
            _, (state, marks), path = self.stack[-1]
            if text := " ".join("".join(self.parts).split()):
                self.done.append((state, marks, path, text))
            self.parts.clear()

    def open(self, name: str, attributes: str) -> None:
        inline = name in INLINE
        if not inline:
            self.end_block()
            self.end_sibling(name)
        if name in VOID:
            return
        _, parent, path = self.stack[-1]
        state, word = _state(name, attributes, parent[0])
        marks = parent[1]
        if word and len(marks) < PATH_STEPS:
            marks = (*marks, len(self.marks))
            self.marks.append(word)
        if name in CONTENT_TAGS and state == CONTENT and not self.opened.get("article"):
            self.around.setdefault(name, set()).add(marks)
        if inline and (state, marks) == parent and not self.opened.get(name):
            return
        if (state, marks) != parent:
            self.end_block()
        if not inline:
            path = ">".join([*path.split(">")[1 - PATH_STEPS :], name]) if path else name
        self.stack.append((name, (state, marks), path))
        self.opened[name] = self.opened.get(name, 0) + 1

    def blocks(self) -> list[Block]:
        """All blocks; what holds the page's articles or its main element is not marked by its names.

        Of several articles the least marked count, as comments may be articles too.
        """
        least = {name: min(map(len, found)) for name, found in self.around.items()}
        free = {mark for name, found in self.around.items() for marks in found if len(marks) == least[name] for mark in marks}
        return [(state, " ".join(self.marks[m] for m in marks if m not in free), path, text) for state, marks, path, text in self.done]

    def end_sibling(self, name: str) -> None:
        """A paragraph ends at the next block, a list item or cell at the next one."""
        last = next((frame[0] for frame in reversed(self.stack) if frame[0] not in INLINE), "")
        if last == "p" or last == name and name in SIBLINGS:
            self.close(last)

    def close(self, name: str) -> None:
        if name not in INLINE:
            self.end_block()
        while self.opened.get(name):
            last, state, _ = self.stack[-1]
            if state != self.stack[-2][1]:
                self.end_block()
            self.stack.pop()
            self.opened[last] -= 1
            if last == name:
                return


def page_blocks(page: str) -> list[Block]:
    """Blocks of text in page order; a tag that the page breaks off is no text."""
    blocks, at = _Blocks(), 0
    page += ">"  # ends such a tag, so that each one is read only once
    for tag in _TAG.finditer(page):
        blocks.text(page[at : tag.start()])
        at = tag.end()
        if name := (tag[3] or "").lower():
            if tag[2]:
                blocks.close(name)
            else:
                blocks.open(name, tag[4])
    blocks.text(page[at:-1])
    blocks.end_block()
    return blocks.blocks()


# A wrapper is a list of [container, optional, repeated, pages by text, pages, characters]; the first stands for the whole page.
Wrapper = list[list]
#: The marks of the containers that hold a site's main text, and its own texts as (container, digest).
Site = tuple[str, set[tuple[str, str]]]


def _container(block: Block) -> str:
    return "|".join(block[:3])


def _digest(text: str) -> str:
    """Sixteen digits of a hash, then the length."""
    return md5(text.encode("utf-8", "surrogatepass"), usedforsecurity=False).hexdigest()[:16] + str(len(text))


def _last_like(wrapper: Wrapper, container: str) -> list | None:
    """The item that a further block of this container repeats."""
    for item in wrapper[: -1 - (CYCLE if container.startswith(CONTENT) else 1) : -1]:
        if item[0] == container:
            return item
    return None


def page_wrapper(blocks: list[Block]) -> Wrapper:
    """The wrapper that describes one page: neighbouring blocks of one container become a repeated slot."""
    wrapper: Wrapper = [["", False, False, {}, 1, 0]]
    seen = set()
    for block in blocks:
        if block[0] == OUTSIDE:
            continue
        container, text = _container(block), _digest(block[3])
        if item := _last_like(wrapper, container):
            item[2] = True
        else:
            item = [container, False, False, {}, 1, 0]
            wrapper.append(item)
        item[5] += len(block[3])
        if (container, text) not in seen:
            seen.add((container, text))
            item[3][text] = 1
    return wrapper


def _add_texts(texts: dict[str, int], more: dict[str, int]) -> dict[str, int]:
    """Sums of both counts; where too many texts meet, all counts shrink alike and the rare ones go."""
    for text, n in more.items():
        texts[text] = texts.get(text, 0) + n
    if len(texts) <= 2 * TEXTS:
        return texts
    least = sorted(texts.values(), reverse=True)[TEXTS]
    return {text: n - least for text, n in texts.items() if n > least}


def align(a: Wrapper, b: Wrapper) -> Wrapper:
    """The wrapper of all pages that either describes; ``a`` and ``b`` are used up.

    Containers found in both add up their texts; those found in one only become
    optional, or repeated next to their like.
    """
    out: Wrapper = []

    def add(item: list) -> None:
        if like := _last_like(out, item[0]):
            like[1:] = [like[1] and item[1], True, _add_texts(like[3], item[3]), min(like[4] + item[4], out[0][4]), like[5] + item[5]]
        else:
            out.append(item)

    i = j = 0
    matcher = SequenceMatcher(None, [x[0] for x in a], [x[0] for x in b], autojunk=False)
    for start, other, size in matcher.get_matching_blocks():
        for item in [*a[i:start], *b[j:other]]:
            add([item[0], True, *item[2:]])
        for x, y in zip(a[start : start + size], b[other : other + size], strict=True):
            add([x[0], x[1] or y[1], x[2] or y[2], _add_texts(x[3], y[3]), x[4] + y[4], x[5] + y[5]])
        i, j = start + size, other + size
    return out


def describe_site(wrapper: Wrapper) -> Site | None:
    """What the wrapper tells of a site's main text; None if it is of too few pages.

    A text is the site's own if it is on most pages that have its container, in
    an article on most pages at all.  Names such as ``sidebar`` are overruled
    only where all text that differs is in containers that bear them.
    """
    if not wrapper or wrapper[0][4] < TEMPLATE_PAGES:
        return None
    own, differing = set(), {"": 0}
    for container, _, _, texts, pages, size in wrapper[1:]:
        state, marks, _ = container.split("|", 2)
        least = max(TEMPLATE_PAGES, (wrapper[0][4] if state == CONTENT else pages) / 2)
        common = [text for text, n in texts.items() if n >= least]
        left = size - sum(texts[text] * int(text[16:]) for text in common)
        own.update((container, text) for text in common if not left or int(text[16:]) >= SENTENCE)
        differing[marks] = differing.get(marks, 0) + left
    if not any(differing.values()):
        own = set()  # copies of one page: nothing tells its content from the site's text
    return _main_marks(differing), own


def _main_marks(sizes: dict[str, int]) -> str:
    """The marks of the containers with most text, none where any text is unmarked."""
    return "" if sizes[""] else max(sizes, key=lambda marks: (sizes[marks], -len(marks), marks))


def main_text(page: str | None, site: Site | None) -> str:
    """The page's main text, its blocks joined by spaces.

    That is all text in slots of the site's wrapper.  Without one it is the text
    of ``article`` and ``main`` elements, or all text of a page that has neither.
    Where such a page has only containers with names like ``sidebar``, those with most text count.
    """
    blocks = [block for block in page_blocks(page or "") if block[0] != OUTSIDE]
    hinted = any(state == CONTENT and not marks for state, marks, _, _ in blocks)
    main, own = site or ("", set())
    if hinted and not site:
        blocks = [block for block in blocks if block[0] == CONTENT]
    if own:
        again = [(_container(block), _digest(block[3])) in own for block in blocks]
        inside = [len(block[3]) * (-1 if known else 1) for block, known in zip(blocks, again, strict=True) if block[0] == CONTENT]
        # An article mostly of such texts is a copy of another, not a frame around a text of its own.
        copy = sum(inside) < 0
        blocks = [block for block, known in zip(blocks, again, strict=True) if not known or copy and block[0] == CONTENT]
    if not hinted:
        sizes = {"": 0}
        for _, marks, _, text in blocks:
            sizes[marks] = sizes.get(marks, 0) + len(text)
        main = _main_marks(sizes)
    return " ".join(text for _, marks, _, text in blocks if not marks or f"{main} ".startswith(f"{marks} "))


def host(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


WRAPPER_SCHEMA = "host string, wrapper string"
SITE_SCHEMA = "host string, site string"
#: Wrappers of one host that meet in one task.
FAN_IN = 64


def infer_sites(pages: DataFrame) -> DataFrame:
    """What the wrapper of each host of ``pages`` (columns ``host`` and ``html``) tells, as JSON.

    Every task folds its own pages first, so at most one wrapper for each host
    and task is shuffled; those of a large host meet in groups of bounded size.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Wrapper] = {}
        held = 0
        for batch in batches:
            for name, page in zip(batch.column("host").to_pylist(), batch.column("html"), strict=True):
                blocks = page_blocks(page.as_py() or "")
                if not blocks:
                    continue
                new = page_wrapper(blocks)
                held += len(blocks)
                wrappers[name] = align(wrappers[name], new) if name in wrappers else new
                if held > 300_000:
                    yield _rows(wrappers)
                    wrappers, held = {}, 0
        yield _rows(wrappers)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        found: Wrapper | None = None
        for text in sorted(group.wrapper):
            found = json.loads(text) if found is None else align(found, json.loads(text))
        return pd.DataFrame({"host": [group.host.iloc[0]], "wrapper": [json.dumps(found)]})

    def describe(group: pd.DataFrame) -> pd.DataFrame:
        site = describe_site(json.loads(join(group).wrapper[0]))
        return pd.DataFrame({"host": [group.host.iloc[0]], "site": [site and json.dumps([site[0], sorted(site[1])])]})

    partial = cut_lineage(pages.select("host", "html").mapInArrow(fold, WRAPPER_SCHEMA), "wrappers")
    most = partial.groupBy("host").count().agg(F.max("count")).first()[0] or 0
    while most > FAN_IN:
        parts = -(-most // FAN_IN)
        salted = partial.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(parts)))
        partial, most = salted.groupBy("host", "part").applyInPandas(join, WRAPPER_SCHEMA), parts
    return partial.groupBy("host").applyInPandas(describe, SITE_SCHEMA)


def _rows(wrappers: dict[str, Wrapper]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(
        {"host": pa.array(wrappers, pa.string()), "wrapper": pa.array(map(json.dumps, wrappers.values()), pa.string())}
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages``.

    Null and empty pages give an empty text; pages without a host share one
    wrapper.  Character references are decoded, white space inside a block is
    one space.
    """
    pages = pages.select("page_id", "url", host("url").alias("host"), "html")
    sites = cut_lineage(infer_sites(pages), "sites")  # small as a rule, so that the join need not shuffle the pages

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed: dict[str | None, Site | None] = {None: None}
        for batch in batches:
            texts = []
            for page, site in zip(batch.column("html"), batch.column("site"), strict=True):
                key = site.as_py()
                if key not in parsed:
                    main, own = json.loads(key)
                    parsed = {None: None, key: (main, set(map(tuple, own)))}
                texts.append(main_text(page.as_py(), parsed[key]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.join(sites, "host", "left").select("page_id", "url", "html", "site").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all stored pages."""
    return extract_text(read_table(spark, data_dir, "pages"))
