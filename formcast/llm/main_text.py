"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Main content has many characters per tag and little link text. Each node gets a density score that
reflects this, and a *density sum*: the total density of its children. The node with the largest sum
contains the content. The minimum density on the path from the body to that node is the threshold
used to find additional content regions and to filter out link lists within them.

Boilerplate identified by the page outline (navigation, adverts, comments, etc.) counts as link text
and is never returned, since text alone can't distinguish a user comment from the article.
"""

import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.llm.html_tree import HEADING_TAGS, Node, parse
from formcast.llm.page_outline import Outline
from formcast.llm.words import text_or_empty

_PROSE_TAGS = HEADING_TAGS | {"p", "blockquote", "pre", "td", "th"}
_TEXT_PART_TAGS = _PROSE_TAGS - {"td"} | {
    "li",
    "ul",
    "ol",
    "dl",
    "dd",
    "figure",
    "figcaption",
}
# Link character ratio thresholds: the minimum for a link list and the upper bound for plain text.
_LINK_LIST_SHARE, _PASSAGE_LINK_SHARE = 0.7, 0.15
_MENU_LINKS = 3
# Separators between the links of a single-line menu.
_SEPARATOR_PATTERN = re.compile(" [|·•»›>/] ")
# Articles with at most this many characters are treated as teasers.
_ARTICLE_CHARS = 250


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``: each page's content blocks in document order, joined by single spaces.

    ``html`` is parsed in full, regardless of length or nesting depth. Character references are
    decoded and whitespace is collapsed. Null pages, empty pages and pages without content produce
    an empty string. Ties in density sum go to the first node. Pages are processed independently,
    without a shuffle, so duplicate rows are preserved.
    """

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array((extract_page_text(page.as_py()) for page in html), pa.string())

    return pages.withColumn("text", extract(text_or_empty("html")))


def extract_page_text(html: str) -> str:
    """Extract the main text of a single page."""
    page = _Page(parse(html))
    return " ".join(page.content())


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, weighted by the text-to-link ratio. Zero divisors count as 1."""
    if not chars:
        return 0.0
    non_link_chars = max(chars - link_chars, 1)
    tags = max(tags, 1)
    link_chars = max(link_chars, 1)
    link_tags = max(link_tags, 1)
    base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    return chars / tags * math.log(chars / link_chars * tags / link_tags, base)


class _Page(Outline):
    """A page outline with text density scores for each node."""

    def __init__(self, nodes: list[Node]):
        super().__init__(nodes)
        tag_counts = [node.links + bool(node.tag) for node in nodes]
        node_info = list(zip(nodes, tag_counts, self.is_furniture))
        self.link_chars = self.totals(
            [len(n.text) if f else n.link_chars for n, _, f in node_info]
        )
        link_tags = self.totals([tags if f else n.links for n, tags, f in node_info])
        link_ratio = self.link_chars[0] / max(self.chars[0], 1)
        counts = zip(self.chars, self.totals(tag_counts), self.link_chars, link_tags)
        self.density = [
            composite_density(*node_counts, link_ratio) for node_counts in counts
        ]
        self.density_sum = [0.0] * len(nodes)
        for i in range(1, len(nodes)):
            self.density_sum[nodes[i].parent] += self.density[i]

    def content(self) -> list[str]:
        """Return the texts of the densest region, similar regions, and the headline and its passages."""
        scope = self._scope()
        densest = max(range(scope, self.ends[scope]), key=self.density_sum.__getitem__)
        threshold = min(self.density[i] for i in self.path(densest))
        main_region = self._whole_region(densest)
        regions = {main_region, *self._continuations(main_region, threshold)}
        if headline := self._headline(min(regions)):
            regions.update([headline], self._passages(headline, min(regions)))
        texts, i, end = [], 0, 0
        while i < len(self.nodes):
            if i in regions:
                end = max(end, self.ends[i])
            if i < end and (self.is_furniture[i] or self._is_link_list(i, threshold)):
                i = self.ends[i]
                continue
            if i < end and self.nodes[i].text:
                texts.append(self.nodes[i].text)
            i += 1
        return texts

    def _scope(self) -> int:
        """Return the search root: the only full article, else the only ``main``, else the body.

        A full article has an ``h1`` and non-link text. A short article is treated as a teaser
        unless it has the only ``h1`` headline and that headline contains no link.
        """
        titles = [i for i in self.headlines if self.nodes[i].tag == "h1"]
        has_single_title = len(titles) == 1 and not self.link_chars[titles[0]]
        min_chars = self.chars[titles[0]] if has_single_title else _ARTICLE_CHARS
        articles, main_nodes = [], []
        for i, node in enumerate(self.nodes):
            if node.tag == "main" and self._prose(i):
                main_nodes.append(i)
            elif node.tag == "article" and self._prose(i) > min_chars:
                articles += [i] * (
                    bisect_left(titles, i) < bisect_left(titles, self.ends[i])
                )
        return next(
            (matches[0] for matches in (articles, main_nodes) if len(matches) == 1), 0
        )

    def _whole_region(self, densest: int) -> int:
        """Return the article enclosing or making up most of the densest node, else its container."""
        path = self.path(densest)
        if articles := [i for i in path if self.nodes[i].tag == "article"]:
            return articles[-1]
        region = next(i for i in path if self.nodes[i].tag not in _TEXT_PART_TAGS)
        for i in range(region, self.ends[region]):
            if self.nodes[i].tag == "article" and 2 * self._prose(i) > self._prose(
                region
            ):
                return i
        return region

    def _continuations(self, main_region: int, threshold: float) -> list[int]:
        """Find nodes with the main region's tag and classes, pruning subtrees below the threshold."""
        tag, classes = kind = self.nodes[main_region].kind
        # With no class to match on, also require a comparable density sum.
        min_density_sum = (
            0 if classes or tag == "section" else self.density_sum[main_region] / 2
        )
        matches, i = [], 0
        while i < len(self.nodes):
            if self.density[i] < threshold:
                i = self.ends[i]
            elif i < main_region < self.ends[i] or self.nodes[i].kind != kind:
                i += 1
            else:
                matches += [i] * (self.density_sum[i] >= min_density_sum)
                i = self.ends[i]
        return matches

    def _headline(self, start: int) -> int | None:
        """Return the last headline before the content, unless it is a link or the content has one.

        A headline followed by a menu is treated as the site or menu title, unless it is an ``h1``
        and the content starts without a heading. An ``h2`` applies only within its own container.
        """
        last = max((i for i in self.headlines if i < self.ends[start]), default=start)
        if last >= start or self.link_chars[last]:
            return None
        precedes_menu = self._has_menu(last, start)
        if self.nodes[last].tag == "h2":
            return (
                None
                if precedes_menu or self.ends[self.nodes[last].parent] <= start
                else last
            )
        tags = (
            self.nodes[n.parent].tag
            for n in self.nodes[start : self.ends[start]]
            if n.text
        )
        return None if precedes_menu and next(tags, None) in HEADING_TAGS else last

    def _passages(self, headline: int, start: int) -> Iterator[int]:
        """Yield plain-text leads and short sections from the container of the headline and content.

        If that container is the body, stop at the content, since later nodes may be unrelated.
        """
        ancestors = self.path(headline)[1:]
        container = next(
            i for i in ancestors if self.nodes[i].tag not in ("header", "hgroup")
        )
        if self.ends[container] <= start or self._has_menu(container, start):
            return
        i = self.ends[headline]
        while i < (self.ends[container] if container else start):
            if i < start < self.ends[i]:
                i += 1
                continue
            tags = {
                self.nodes[child].tag
                for child in self.children(i)
                if self._prose(child)
            }
            is_plain_text = (
                self.nodes[i].tag in _TEXT_PART_TAGS or tags <= _TEXT_PART_TAGS
            )
            if (
                is_plain_text
                and self.link_chars[i] < _PASSAGE_LINK_SHARE * self.chars[i]
            ):
                yield i
            i = self.ends[i]

    def _has_menu(self, start: int, end: int) -> bool:
        """Return whether the node range has enough standalone links to count as a menu."""
        items = (
            n
            for n in self.nodes[start:end]
            if n.link_chars >= _LINK_LIST_SHARE * len(n.text)
        )
        return sum(node.links for node in items) >= _MENU_LINKS

    def _is_link_list(self, index: int, threshold: float) -> bool:
        node = self.nodes[index]
        is_link_row = (
            node.links >= _MENU_LINKS and self._prose(index) < len(" | ") * node.links
        )
        if is_link_row and _SEPARATOR_PATTERN.search(node.text):
            return True
        is_prose = (node.tag or self.nodes[node.parent].tag) in _PROSE_TAGS
        is_link_heavy = self.link_chars[index] >= _LINK_LIST_SHARE * self.chars[index]
        return (
            not is_prose
            and is_link_heavy
            and self.density[index] < max(threshold, 1e-9)
        )

    def _prose(self, index: int) -> int:
        return self.chars[index] - self.link_chars[index]
