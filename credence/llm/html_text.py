"""Main text of web pages, found by consensus of the pages of a host.

Each page votes for the innermost container that holds nearly all of its running
text, named by its generalised path of tags and classes. The paths that win on a
host are then used to read its pages, as far as they hold nearly all of the text
that the page's own best container has. The pages also vote on parts of the article
whose names may mean clutter: text that many pages of a host repeat is a notice.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credence.llm.storage import stored

# Winning paths that are kept for each host, best first: sites use a few templates.
PATHS_PER_HOST = 5
# Letters, and share of the text, that may stand outside the main container: a date, a byline or a copyright line.
STRAY_LETTERS, STRAY_SHARE = 100, 0.1
# A part of the article that may be clutter by its name is left out if it has fewer unlinked letters than this, or more linked ones.
SHORT_BLOCK = 200
# It is a notice if this many different pages of the host have the same text there, and this share of them.
NOTICE_PAGES, NOTICE_SHARE = 3, 0.1

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_CLASS_OR_ROLE = re.compile(_NAMES.pattern.replace("|id", ""), re.IGNORECASE)
_CLASS = re.compile(r"\bclass\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("article body center div main section table td".split())
CLUTTER_TAGS = frozenset("aside button dialog footer form head header menu nav".split())
CLUTTER_NAMES = frozenset(
    """ad ads adv advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies dialog discussion disqus footer form gdpr header menu modal nav navbar navigation newsletter notice popup promo promoted related replies
    reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Of these, the names that parts of an article have too.
TOPIC_NAMES = frozenset("alert dialog discussion form header notice related search share social widget".split())
# An opening tag of the first kind ends an open element of the second kind.
ENDS = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
ENDS |= {tag: {"p"} for tag in "article aside blockquote div dl footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split()}


def _clutter_names(tag: str, attributes: str) -> set[str]:
    """Names of clutter with which a class, id or role of the element begins or ends."""
    if tag in ("html", "body", "article", "main") or not attributes:
        return set()
    # Headings and sections have ids that say what they are about.
    titled = tag in ("section", "h1", "h2", "h3", "h4", "h5", "h6") or "section" in _classes(attributes)
    found = (_CLASS_OR_ROLE if titled else _NAMES).findall(attributes)
    names = (re.split("[-_]+", name) for parts in found for part in parts for name in part.lower().split())
    return {end for name in names for end in (name[0], name[-1])} & CLUTTER_NAMES


def _classes(attributes: str) -> list[str]:
    names = _CLASS.search(attributes)
    return next(filter(None, names.groups()), "").lower().split() if names else []


def _digest(text: str) -> bytes:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest()


@dataclass
class _Block:
    """An element named like clutter: the block and the container around it, and the letters in it."""

    parent: int
    container: int
    topic: bool = False  # its names may as well be those of a part of the article
    letters: int = 0
    linked: int = 0

    def running(self) -> bool:
        return self.letters >= max(SHORT_BLOCK, self.linked)


class _Open:
    """The elements open at a place of the page, innermost last."""

    def __init__(self) -> None:
        self.elements: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]  # tag, container, in clutter, in a link, named block
        self._places: dict[str, list[int]] = defaultdict(list)
        self._containers = [0]

    def add(self, *element) -> None:
        self._places[element[0]].append(len(self.elements))
        if element[0] in CONTAINERS:
            self._containers.append(len(self.elements))
        self.elements.append(element)

    def close(self, tags: set[str], within: str | None = None) -> None:
        """Drop the nearest open element of ``tags`` and what is open inside it, if it is not outside the nearest ``within``.

        Containers are only closed by tags of containers.
        """
        nearest = max((self._places[tag][-1] for tag in tags if self._places[tag]), default=0)
        outside = within and self._places[within] and nearest < self._places[within][-1]
        if not nearest or outside or nearest < self._containers[-1] and not tags & CONTAINERS:
            return
        while len(self.elements) > nearest:
            tag = self.elements.pop()[0]
            self._places[tag].pop()
            if tag in CONTAINERS:
                self._containers.pop()


class Page:
    """The containers of a page and the text in each, clutter and the texts of ``notices`` left out."""

    def __init__(self, source: str, notices: frozenset[bytes] = frozenset()) -> None:
        self.tags, self.parents, self.scores = [""], [0], [0]
        self.paths = [b""]  # a digest of the tags and classes from the root, as deep pages have long paths
        self.texts: list[tuple[int, str]] = []
        self.doubtful: set[bytes] = set()  # digests of the texts that are kept in spite of their names
        self._pieces: list[tuple[int, int, str, int]] = []  # container, named block, text, score
        self._blocks = [_Block(0, 0)]  # the first is the page itself
        opened = _Open()
        at = 0
        # The sign added at the end completes a tag that is cut off there.
        for token in _TOKEN.finditer(source + ">"):
            self._add(source[at : token.start()], opened.elements[-1])
            at = token.end()
            tag = (token["tag"] or "").lower()
            if tag and tag not in INLINE:
                self._pieces.append((opened.elements[-1][1], opened.elements[-1][4], "\n", 0))
            if tag and token["end"]:
                opened.close({tag})
            elif tag and tag not in EMPTY:
                if tag in ENDS:
                    opened.close(ENDS[tag], within="table")
                _, container, clutter, link, block = opened.elements[-1]
                clutter = clutter or tag in CLUTTER_TAGS
                if not clutter and (names := _clutter_names(tag, token["attributes"])):
                    self._blocks.append(_Block(block, container, names <= TOPIC_NAMES))
                    block = len(self._blocks) - 1
                if tag in CONTAINERS and not clutter:
                    container = self._open(container, tag, token["attributes"])
                if tag == "h1" and not clutter:  # a headline is never stray
                    self._pieces.append((container, block, "", STRAY_LETTERS))
                    self._blocks[block].letters += STRAY_LETTERS
                opened.add(tag, container, clutter, link or tag == "a", block)
        self._add(source[at:], opened.elements[-1])
        self._keep(self._confirmed(notices) if len(self._blocks) > 1 else [True])

    def _keep(self, kept: list[bool]) -> None:
        """Take the text of the ``kept`` blocks and score the containers by all unlinked text in them."""
        self.scores = [0] * len(self.paths)
        self.texts = []
        for container, block, text, score in self._pieces:
            if kept[block]:
                self.texts.append((container, text))
                self.scores[container] += score
        for i in range(len(self.paths) - 1, 0, -1):
            self.scores[self.parents[i]] += self.scores[i]

    def _confirmed(self, notices: frozenset[bytes]) -> list[bool]:
        """Which blocks to keep: one with nearly all text of the page, and those inside the article whose names and text may belong to it."""
        for block in self._blocks[:0:-1]:
            self._blocks[block.parent].letters += block.letters
            self._blocks[block.parent].linked += block.linked
        kept = [True]
        for block in self._blocks[1:]:
            kept.append(kept[block.parent] and block.running() and _nearly_all(block.letters, self._blocks[0].letters))
        self._keep(kept)
        best = self.best()
        inside = self._inside(lambda i: i == best)
        doubtful: dict[int, list[str]] = {}
        for i, block in enumerate(self._blocks[1:], 1):
            if not kept[i] and kept[block.parent] and block.topic and block.running() and inside[block.container]:
                kept[i], doubtful[i] = True, []
            kept[i] = kept[i] and kept[block.parent]
        for _, i, text, _ in self._pieces:
            if i in doubtful:
                doubtful[i].append(text)
        for i, texts in doubtful.items():
            digest = _digest(" ".join("".join(texts).split()))
            self.doubtful.add(digest)
            kept[i] = digest not in notices
        for i, block in enumerate(self._blocks):
            kept[i] = kept[i] and kept[block.parent]
        return kept

    def _open(self, parent: int, tag: str, attributes: str) -> int:
        classes = sorted(re.sub("[0-9]+", "", name) for name in _classes(attributes))
        self.paths.append(_digest(f"{self.paths[parent].hex()}/{'.'.join([tag, *filter(None, classes)])}"))
        self.tags.append(tag)
        self.parents.append(parent)
        return len(self.paths) - 1

    def _add(self, text: str, place: tuple[str, int, bool, bool, int]) -> None:
        _, container, clutter, link, block = place
        if text and not clutter:
            text = html.unescape(text)
            size = len(text.strip())
            self._pieces.append((container, block, text, 0 if link else size))
            if link:
                self._blocks[block].linked += size
            else:
                self._blocks[block].letters += size

    def best(self) -> int:
        """The innermost container with nearly all running text of the page; parts of an article are not told apart."""
        best = 0
        for i in range(1, len(self.paths)):
            if self.parents[i] == best and self.tags[best] not in ("article", "main") and self.scores[i] > 0 and _nearly_all(self.scores[i], self.scores[0]):
                best = i
        return best

    def text(self, paths: list[bytes]) -> str:
        """Text of the containers at the first of ``paths`` that hold nearly all of the best container's, else of that one; blocks joined by a space."""
        best = self.best()
        within = self._inside(lambda i: i == best)
        for path in paths:
            inside = self._inside(lambda i: self.paths[i] == path)
            if any(inside) and _nearly_all(sum(s for s, a, b in zip(self._own(), inside, within) if a and b), self.scores[best]):
                if found := self._joined(inside):
                    return found
        return self._joined(within)

    def _own(self) -> list[int]:
        """Scores of the containers without those inside them."""
        own = list(self.scores)
        for i in range(1, len(own)):
            own[self.parents[i]] -= self.scores[i]
        return own

    def _inside(self, chosen: Callable[[int], bool]) -> list[bool]:
        inside: list[bool] = []
        for i, parent in enumerate(self.parents):
            inside.append(chosen(i) or i > 0 and inside[parent])
        return inside

    def _joined(self, inside: list[bool]) -> str:
        return " ".join("".join(text for container, text in self.texts if inside[container]).split())


def _nearly_all(part: int, whole: int) -> bool:
    return whole - part <= min(STRAY_LETTERS - 1, STRAY_SHARE * whole)


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path of each page's best container, and the parts of its text that may be notices."""
    for batch in batches:
        votes = []
        for host, source in zip(batch.column("host").to_pylist(), batch.column("html")):
            source = source.as_py() or ""
            page = Page(source)
            votes += [(host, _digest(source), kind, value) for kind, values in (("path", [page.paths[page.best()]]), ("notice", page.doubtful)) for value in values]
        columns = zip(*votes) if votes else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), kind) for c, kind in zip(columns, (pa.string(), pa.binary(), pa.string(), pa.binary()))], ["host", "page", "kind", "value"]
        )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for source, paths, notices in zip(*(batch.column(c) for c in ("html", "paths", "notices"))):
            texts.append(Page(source.as_py() or "", frozenset(notices.as_py() or [])).text(paths.as_py() or []))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "url")), pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Main text of every page: one row (``id``, ``url``, ``text``) per input row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    comments are left out; character references are decoded. A block named as one of
    these is left out at any length, unless it holds nearly all text of the page. Names that parts of
    an article have too (``TOPIC_NAMES``) only count inside it if the block is short, mostly
    links or repeated on many pages of the host. A page of which
    none of its host's winning paths holds nearly all text is read by its own best container. Null and empty
    pages, and pages of clutter only, have an empty text. Pages without a valid
    address count as one host.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_column, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"), host.alias("host"))
    votes = rows.select("host", "html").mapInArrow(_vote, "host string, page binary, kind string, value binary").distinct()
    votes = stored(votes.groupBy("host", "kind", "value").agg(F.count("*").alias("votes")), "host-votes")
    paths = votes.where("kind = 'path'")
    place = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("votes"), "value"))
    winners = paths.where("value <> X''").withColumn("place", place).where(F.col("place") <= PATHS_PER_HOST).groupBy("host")
    winners = winners.agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("paths"))
    # The share bounds the notices of a host by the parts that its pages have on average.
    repeated = votes.where(F.col("kind") == "notice").where(F.col("votes") >= NOTICE_PAGES)
    repeated = repeated.join(paths.groupBy("host").agg(F.sum("votes").alias("pages")), "host").where(F.col("votes") >= NOTICE_SHARE * F.col("pages"))
    notices = repeated.groupBy("host").agg(F.collect_list("value").alias("notices"))
    hosts = stored(winners.join(notices, "host", "full"), "hosts")
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.join(hosts, "host", "left").select("id", "url", "html", "paths", "notices").mapInArrow(_read, f"id {id_type}, url string, text string")
