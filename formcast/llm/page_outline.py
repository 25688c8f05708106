"""Detect headlines and boilerplate from the structure of a page.

Boilerplate (``is_furniture``) is everything around the content: menus, ads, notices, comments, etc.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

from formcast.llm.html_tree import HEADING_TAGS, Node

# Elements that never wrap the main content.
_LANDMARK_TAGS = frozenset("aside footer header nav".split())
_POST_TAGS = frozenset("article div li section".split())
# Text of up to this many characters is treated as a label or byline rather than a paragraph.
_LINE_CHARS = 80


class Outline:
    """A page's nodes, indexed in document order. A subtree is ``range(node, ends[node])``."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.ends = [i + size for i, size in enumerate(self.totals([1] * len(nodes)))]
        self.chars = self.totals([len(node.text) for node in nodes])
        is_headline = self._headline_flags()
        self.is_furniture = self._marked_furniture(self.totals(is_headline))
        self.headlines = [
            i for i, flag in enumerate(is_headline) if flag and not self.is_furniture[i]
        ]
        if comments := self._unmarked_posts():
            flags = [flag or i in comments for i, flag in enumerate(self.is_furniture)]
            self.is_furniture = self._inherited(flags)

    def totals(self, values: list[int]) -> list[int]:
        """Return the sum of ``values`` over each node and its descendants."""
        totals = list(values)
        for i in range(len(values) - 1, 0, -1):
            totals[self.nodes[i].parent] += totals[i]
        return totals

    def path(self, index: int) -> list[int]:
        """Return the indices of a node and its ancestors, up to the body."""
        path = [index]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        return path

    def children(self, index: int) -> Iterator[int]:
        """Yield the indices of a node's direct children."""
        child = index + 1
        while child < self.ends[index]:
            yield child
            child = self.ends[child]

    def _inherited(self, node_flags: list[bool]) -> list[bool]:
        flags = list(node_flags)
        for i in range(1, len(node_flags)):
            flags[i] = flags[i] or flags[self.nodes[i].parent]
        return flags

    def _headline_flags(self) -> list[bool]:
        """Flag every ``h1``, plus the first eligible ``h2`` if no ``h1`` is outside a landmark.

        An ``h2`` inside marked boilerplate is eligible only if there is no unmarked paragraph.
        """
        nodes = self.nodes
        flags = [node.tag == "h1" for node in nodes]
        is_excluded = self._inherited(
            [n.is_furniture and n.tag in _LANDMARK_TAGS for n in nodes]
        )
        if any(flag and not excluded for flag, excluded in zip(flags, is_excluded)):
            return flags
        is_marked = self._inherited([node.is_furniture for node in nodes])
        unmarked = (node for node, marked in zip(nodes, is_marked) if not marked)
        if any(len(node.text) - node.link_chars > _LINE_CHARS for node in unmarked):
            is_excluded = is_marked
        for i, node in enumerate(nodes):
            if (
                node.tag == "h2"
                and not is_excluded[i]
                and not nodes[node.parent].is_furniture
            ):
                flags[i] = True
                break
        return flags

    def _marked_furniture(self, n_headlines: list[int]) -> list[bool]:
        """Flag the nodes in subtrees that the markup identifies as boilerplate.

        Some pages wrap everything in a form, or in a class such as ``sidebar-layout``, so markers
        are ignored on nodes that contain the ``main`` element, or a headline and most of the text.
        An article nested in the one that has the headline is treated as a reply.
        """
        n_main = self.totals([node.tag == "main" for node in self.nodes])
        flags, in_article = [False], [False]
        for i, node in enumerate(self.nodes[1:], 1):
            is_article = node.tag == "article"
            in_article.append(
                in_article[node.parent] or (is_article and n_headlines[i] > 0)
            )
            is_marked = node.is_furniture or (
                is_article and in_article[i] and not n_headlines[i]
            )
            may_wrap = node.tag not in _LANDMARK_TAGS
            is_wrapper = (
                may_wrap and n_headlines[i] and 2 * self.chars[i] > self.chars[0]
            )
            flags.append(
                flags[node.parent] or (is_marked and not (n_main[i] or is_wrapper))
            )
        return flags

    def _unmarked_posts(self) -> set[int]:
        """Find unmarked comments: siblings with the same structure that start with a linked byline.

        Only nodes after the main article are searched. That is the ``article`` containing the
        headline, or else the block containing the headline and a paragraph. Table rows are always
        treated as data, regardless of their structure.
        """
        if not self.headlines:
            return set()
        nodes, headline = self.nodes, self.headlines[-1]
        min_chars = self.chars[headline] + _LINE_CHARS
        containers = [i for i in self.path(headline) if self.chars[i] > min_chars] or [
            0
        ]
        article = next(
            (i for i in containers if nodes[i].tag == "article"), containers[0]
        )
        sibling_groups, byline = defaultdict(list), None
        for i in reversed(range(self.ends[article], len(nodes))):
            node = nodes[i]
            if node.text:
                is_label = (
                    len(node.text) <= _LINE_CHARS
                    and nodes[node.parent].tag not in HEADING_TAGS
                )
                byline = node.text if is_label and node.links else None
            elif byline and self.chars[i] > len(byline) and node.tag in _POST_TAGS:
                layout = tuple(
                    kind for kind, _ in groupby(nodes[c].kind for c in self.children(i))
                )
                sibling_groups[node.parent, node.kind, layout].append(i)
        return {i for group in sibling_groups.values() if len(group) > 1 for i in group}
