"""Main text of web pages by wrappers: patterns inferred from pages of the same host.

A page's token stream of tags and text is aligned with the host's pattern so
far.  Where the two differ, the pattern gets an optional group; elements that
follow each other under one tag become a repeated group.  Text that is the same
on most pages stays in the pattern as its constant text; other text becomes a
slot.  There are no alternatives in a pattern, so it is a union-free regular
expression.  The article or main element that holds most of a host's text is its
article, and every page's text is read from there.  Where there is none, a
page's text is what fills the slots outside page furniture.

Patterns are inferred within tasks and merged per host, so a host with very
many pages sends one small pattern per batch.
"""

from __future__ import annotations

import html as html_entities
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from hashlib import blake2b
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsense.llm.common import read_corpus, small_side

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    |<[/!?a-z][^>]*(?:>|\Z)
    |(?P<text>[^<]+|<)""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements without content, elements that begin a new block, and elements that are never article text.
MAX_DEPTH = 150
#: Constant text is on at least half of a host's pages, of which there must be this many.
LEAST_PAGES = 10
_TEXTS = 64
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCK = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
FURNITURE_TAGS = set("aside button dialog footer form head iframe menu nav object select svg".split())
#: Classes, ids and roles that mark page furniture, unless the element holds the article.
FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "disqus footer masthead menu nav navbar navigation newsletter notice notices pagination popup promo promoted related reply "
    "replies search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
ARTICLE_NAMES = {"articlebody", "main"}
#: Elements that an opening tag ends when they are still open.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


@dataclass
class Group:
    """A part of a pattern: an element, how it occurs, how much text its slots held, and its parts in order.

    ``texts`` counts the pages on which a slot held a text, by the text's key.
    Only the most frequent are kept, with counts too low by at most one in
    :data:`_TEXTS` of all.  The root counts its pages in ``chars``.
    """

    name: str
    optional: bool = False
    repeated: bool = False
    chars: int = 0
    parts: list[Group] = field(default_factory=list)
    texts: dict[int, int] = field(default_factory=dict)

    def packed(self) -> list:
        return [self.name, int(self.optional), int(self.repeated), self.chars, [p.packed() for p in self.parts], list(self.texts.items())]

    @staticmethod
    def unpacked(data: list) -> Group:
        return Group(data[0], bool(data[1]), bool(data[2]), data[3], [Group.unpacked(p) for p in data[4]], dict(data[5]))


def element_name(tag: str, attributes: str) -> str:
    """The tag with its classes, id, role and itemprop, numbers left out."""
    if "=" not in attributes:
        return tag
    values = {v.lower() for m in ATTRIBUTE.finditer(attributes) for v in (m[2] or m[3] or m[4] or "").split()}
    return ".".join([tag, *sorted({re.sub(r"[\W\d_]+", "-", v).strip("-") for v in values} - {""})])


def block_text(run: list[str]) -> str:
    """The text of a block from its pieces: references decoded, white space as one space."""
    return " ".join(html_entities.unescape("".join(run)).split())


def text_key(names: list[str], text: str) -> int | None:
    """Tells a block's text and the elements around it from others; None within an article, which is no template."""
    if any(map(is_article, names)):
        return None
    place = "/".join(name.lstrip("!") for name in names)
    return int.from_bytes(blake2b(f"{place} {text}".encode(errors="replace"), digest_size=7).digest())


def is_article(name: str) -> bool:
    tag, *words = name.split(".")
    return tag in ("article", "main") or bool(ARTICLE_NAMES & set(words))


@lru_cache(10_000)
def has_furniture_name(name: str) -> bool:
    """Whether classes, id or role name a block as furniture; elements within a line are part of its text."""
    tag, *words = name.split(".")
    return bool(FURNITURE_NAMES & set(words)) and tag in BLOCK and tag not in ("html", "body")


def is_furniture(name: str) -> bool:
    """Whether an element of :func:`marked_events` is page furniture."""
    return name[:1] == "!" or name.split(".")[0] in FURNITURE_TAGS


def page_events(page: str) -> Iterator[tuple[str, str]]:
    """``open``, ``close`` and ``text`` events with every element closed, also where the page leaves that out.

    Elements nested deeper than :data:`MAX_DEPTH` are closed at once, so what they hold belongs to those around
    them.  Articles and furniture still nest for another third of that depth.
    """
    stack: list[tuple[str, str]] = []
    flat: Counter[str] = Counter()

    def close_to(depth: int) -> Iterator[tuple[str, str]]:
        while len(stack) > depth:
            yield "close", stack.pop()[1]

    for token in TOKEN.finditer(page):
        if token["text"] is not None:
            yield "text", token["text"]
        elif token["tag"] is not None:
            tag = token["tag"].lower()
            if token["end"] and flat[tag]:
                flat[tag] -= 1
                yield from (("open", tag), ("close", tag))
                continue
            if token["end"]:
                depth = next((i for i in reversed(range(len(stack))) if stack[i][0] == tag), None)
                if depth is not None:
                    yield from close_to(depth)
                continue
            ended = CLOSED_BY.get(tag) or ({"p"} if tag in BLOCK else set())
            for i in reversed(range(len(stack))):
                if stack[i][0] in ended:
                    yield from close_to(i)
                    break
                if stack[i][0] in BLOCK and stack[i][0] != "p":
                    break
            name = element_name(tag, token["attributes"])
            yield "open", name
            nests = len(stack) < MAX_DEPTH or len(stack) < MAX_DEPTH * 4 // 3 and (tag in FURNITURE_TAGS or is_article(name))
            if tag in VOID or token["attributes"].endswith("/"):
                yield "close", name
            elif not nests:
                yield "close", name
                flat[tag] += 1
            else:
                stack.append((tag, name))
    yield from close_to(0)


def marked_events(page: str) -> list[tuple[str, str]]:
    """The events of a page, with ``!`` before the names of elements that are furniture by class, id or role.

    Names of elements that are or contain the article, or that hold most of the
    page's text, are not marked.  The article is the article or main element
    with the most text outside other elements with such names.
    """
    events = list(page_events(page))
    named = {value for kind, value in events if kind == "open" and has_furniture_name(value)}
    if not named:
        return events
    total, held = 0, dict.fromkeys(named, 0)
    around: list[str] = []
    open_articles: list[tuple[int, int]] = []
    found: list[tuple[int, tuple[str, ...]]] = []
    plain = 0
    for kind, value in events:
        if kind == "text":
            if plain or value.isspace():
                continue
            total += len(value)
            for name in set(around):
                held[name] += len(value)
            for at, depth in open_articles:
                if depth == len(around):
                    found[at] = (found[at][0] + len(value), found[at][1])
            continue
        furniture = value.split(".")[0] in FURNITURE_TAGS
        if kind == "open":
            plain += furniture
            if value in named:
                around.append(value)
            if is_article(value):
                open_articles.append((len(found), len(around)))
                found.append((0, tuple(around)))
        else:
            plain -= furniture
            if value in named:
                around.pop()
            if is_article(value):
                open_articles.pop()
    size, names = max(found, key=lambda x: (x[0], -len(x[1])), default=(0, ()))
    named -= {name for name, chars in held.items() if 2 * chars > total} | set(names if size else ())
    return [(kind, "!" + value if kind != "text" and value in named else value) for kind, value in events]


def align(ours: list[Group], theirs: list[Group]) -> list[Group]:
    """One list of parts that matches whatever either of two lists matches."""
    if [p.name for p in ours] == [p.name for p in theirs]:
        return [merge(a, b) for a, b in zip(ours, theirs, strict=True)]
    longest = [[0] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
    for i in reversed(range(len(ours))):
        for j in reversed(range(len(theirs))):
            same = ours[i].name == theirs[j].name
            longest[i][j] = 1 + longest[i + 1][j + 1] if same else max(longest[i + 1][j], longest[i][j + 1])
    merged, i, j = [], 0, 0
    while i < len(ours) and j < len(theirs):
        if ours[i].name == theirs[j].name:
            merged.append(merge(ours[i], theirs[j]))
            i, j = i + 1, j + 1
        elif longest[i + 1][j] >= longest[i][j + 1]:
            merged.append(_as_optional(ours[i]))
            i += 1
        else:
            merged.append(_as_optional(theirs[j]))
            j += 1
    merged += map(_as_optional, [*ours[i:], *theirs[j:]])
    return fold(merged)


def merge(a: Group, b: Group) -> Group:
    texts = dict(Counter(a.texts) + Counter(b.texts)) if a.texts and b.texts else a.texts or b.texts
    if len(texts) > _TEXTS:
        rest = sorted(texts.values(), reverse=True)[_TEXTS]
        texts = {key: n - rest for key, n in texts.items() if n > rest}
    return Group(a.name, a.optional or b.optional, a.repeated or b.repeated, a.chars + b.chars, align(a.parts, b.parts), texts)


def _as_optional(part: Group) -> Group:
    return Group(part.name, True, part.repeated, part.chars, part.parts, part.texts)


def fold(parts: list[Group]) -> list[Group]:
    """Runs of one element, or of two that take turns, as repeated groups."""
    folded: list[Group] = []
    for part in parts:
        for back in (1, 2):
            if len(folded) >= back and folded[-back].name == part.name:
                both = merge(folded[-back], part)
                both.repeated = True
                both.optional = folded[-back].optional and part.optional
                folded[-back] = both
                break
        else:
            folded.append(part)
    return folded


def infer_pattern(page: str) -> Group:
    """The pattern of a single page."""
    stack, hidden, seen = [Group("", chars=1)], 0, set()
    run: list[str] = []
    begun: tuple[Group, list[str]] | None = None

    def end_block() -> None:
        """Note the text of a block at its first slot, once for a page."""
        nonlocal begun
        if begun:
            key = text_key(begun[1], block_text(run))
            if key is not None and key not in seen:
                seen.add(key)
                begun[0].texts = {key: 1}
        run.clear()
        begun = None

    for kind, value in marked_events(page):
        if kind == "text":
            if not hidden:
                run.append(value)
            if not value.isspace():
                slot = Group("#", chars=len(value))
                stack[-1].parts.append(slot)
                if not hidden and not begun:
                    begun = slot, [group.name for group in stack[1:]]
            continue
        tag = value.split(".")[0].lstrip("!")
        if tag in BLOCK:
            end_block()
        elif tag == "br" and not hidden:
            run.append(" ")
        hidden += is_furniture(value) * (1 if kind == "open" else -1)
        if kind == "open":
            stack.append(Group(value))
        else:
            done = stack.pop()
            done.parts = fold(done.parts)
            stack[-1].parts.append(done)
    end_block()
    stack[0].parts = fold(stack[0].parts)
    return stack[0]


def articles(pattern: Group) -> list[tuple[int, list[str]]]:
    """Length and path of the outermost article and main elements outside page furniture that hold text."""

    def text(group: Group) -> int:
        return 0 if is_furniture(group.name) else group.chars + sum(map(text, group.parts))

    def below(group: Group, path: list[str]) -> Iterator[tuple[int, list[str]]]:
        for part in group.parts:
            if is_furniture(part.name):
                continue
            here = [*path, part.name]
            if is_article(part.name) and (size := text(part)):
                yield size, here
            else:
                yield from below(part, here)

    return list(below(pattern, []))


def article_path(pattern: Group) -> list[str]:
    """Names from the root to the article that holds most of a host's text; none without an article."""
    return max(articles(pattern), default=(0, []))[1]


def path_around_articles(pattern: Group) -> list[str]:
    """Names from the root to the innermost element that holds all articles of a page; none without an article."""
    levels = zip(*[path for _, path in articles(pattern)], strict=False)
    return [names[0] for names in takewhile(lambda names: len(set(names)) == 1, levels)]


def constant_texts(pattern: Group) -> list[int]:
    """Keys of the texts that at least half of a host's pages have in one place; none for a host of few pages."""
    found, groups = [], [pattern]
    while groups:
        group = groups.pop()
        found += [key for key, n in group.texts.items() if 2 * n >= pattern.chars]
        groups += group.parts
    return found if pattern.chars >= LEAST_PAGES else []


def main_text(page: str, path: list[str], constants: frozenset[int] = frozenset()) -> str:
    """The blocks of text inside the elements at ``path``, without furniture and constant texts, one to a line.

    Empty if the page has text in an article elsewhere, which this path would lose.
    """
    blocks: list[str] = []
    run: list[str] = []
    names: list[str] = []
    begun: list[str] | None = None
    hidden = 0

    def end_block() -> None:
        nonlocal begun
        text = block_text(run)
        if text and not (constants and text_key(begun or [], text) in constants):
            blocks.append(text)
        run.clear()
        begun = None

    for kind, value in marked_events(page):
        if kind == "text":
            if hidden:
                continue
            if names[: len(path)] == path:
                if begun is None and not value.isspace():
                    begun = list(names)
                run.append(value)
            elif not value.isspace() and any(map(is_article, names)):
                return ""
            continue
        tag = value.split(".")[0].lstrip("!")
        if tag in BLOCK:
            end_block()
        elif tag == "br":
            run.append(" ")
        if kind == "open":
            names.append(value)
            hidden += is_furniture(value) or tag == "header" and "article" not in {n.split(".")[0] for n in names}
        else:
            hidden -= is_furniture(value) or tag == "header" and "article" not in {n.split(".")[0] for n in names}
            names.pop()
    end_block()
    return "\n".join(blocks)


def read_page(page: str, path: list[str], constants: frozenset[int] = frozenset()) -> str:
    """The main text of a page by its host's path, or by its own pattern where that finds nothing or too little.

    A page of constant texts alone is a copy of others of its host, and keeps them.
    """
    for known in (constants, frozenset()) if constants else (constants,):
        text = main_text(page, path, known) or main_text(page, path_around_articles(infer_pattern(page)), known)
        if text:
            return text
    return ""


def host_of(url: Column) -> Column:
    """The host in lower case; empty without one."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    patterns: dict[str, Group] = {}

    def packed() -> pa.RecordBatch:
        values = [json.dumps(p.packed()) for p in patterns.values()]
        return pa.record_batch([pa.array(list(patterns), pa.string()), pa.array(values, pa.string())], names=["host", "pattern"])

    for batch in batches:
        for host, page in zip(batch["host"], batch["html"], strict=True):
            pattern, key = infer_pattern(page.as_py() or ""), host.as_py()
            patterns[key] = merge(patterns[key], pattern) if key in patterns else pattern
        if len(patterns) > 10_000:
            yield packed()
            patterns.clear()
    yield packed()


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, its ``pattern`` (JSON), the ``path`` of its article and its ``constants``, from all pages of the host."""

    def join_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, pattern = None, Group("")

        def row() -> pa.RecordBatch:
            columns = [pa.array([host]), pa.array([json.dumps(pattern.packed())]), pa.array([article_path(pattern)], pa.list_(pa.string()))]
            columns.append(pa.array([constant_texts(pattern)], pa.list_(pa.int64())))
            return pa.record_batch(columns, names=["host", "pattern", "path", "constants"])

        for batch in batches:
            for name, packed in zip(batch["host"].to_pylist(), batch["pattern"].to_pylist(), strict=True):
                new = Group.unpacked(json.loads(packed))
                if host is not None and name != host:
                    yield row()
                    pattern = Group("")
                host, pattern = name, merge(pattern, new) if pattern.parts else new
        if host is not None:
            yield row()

    parts = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(_infer, "host string, pattern string")
    return (
        parts.repartition("host").sortWithinPartitions("host", "pattern")
        .mapInArrow(join_patterns, "host string, pattern string, path array<string>, constants array<long>")
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    A null page and a page without article text have an empty text.  Pages
    without a host share one pattern.  A page that lacks the host's article
    element, or has others besides, is read by its own pattern.
    """
    wrappers = small_side(infer_wrappers(pages).select("host", "path", "constants"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, path, keys in zip(batch["html"], batch["path"].to_pylist(), batch["constants"].to_pylist(), strict=True):
                texts.append(read_page(page.as_py() or "", path, frozenset(keys)))
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.record_batch(columns, names=["page_id", "url", "text", "n_chars"])

    keyed = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    found = keyed.join(wrappers, "host").select("page_id", "url", "html", "path", "constants")
    return found.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each row of ``pages``."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))
