"""The main text of web pages, by scoring containers in the page's tree.

Every paragraph passes points for its length and commas to the containers around
it, fewer the farther away they are. A container's points are discounted by the
share of its text that is in links. The best container shows where the article is:
the whole article around it is kept, and those of its siblings that score well or
read like text; their blocks, in page order, are the main text. Pages are taken one by one inside each partition, without a shuffle.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text. (A form may: some pages lie in one as a whole.)
DROPPED = set(
    "annotation aside audio button canvas dialog embed fieldset footer head iframe input label link menu meta nav noscript "
    "object script select style svg template textarea title video".split()
)
#: Elements that begin a new block of text.
BLOCKS = set(
    "address article blockquote body caption center dd details div dl dt figcaption figure form h1 h2 h3 h4 h5 h6 header hr html li "
    "main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that points are given for.
PARAGRAPHS = set("blockquote dd li p pre td".split())
#: An open paragraph ends before these.
_ENDS_P = BLOCKS - {"body", "caption", "html", "tbody", "td", "tfoot", "th", "thead", "tr"} | {"nav", "aside", "footer"}
#: An open element of the kind ends before another of its group, inside the nearest of the containers.
_ENDS_LIKE = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

#: Words in an element's class, id or role that mark what isn't part of an article ...
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|combx|comments?|comment-?list|complementary|consent|contentinfo|cookies?|disqus|"
    r"footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promo\w*|related|replies|respond|"
    r"search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: ... and words that mark an article, which weigh more.
ARTICLE_WORDS = re.compile(r"(?:^|[\s_-])(?:article|body|content|entry|hentry|main|page|post|story|text)(?:$|[\s_-])", re.IGNORECASE)
#: Words that mark readers' comments, but not those that say whether a page takes any.
COMMENT_WORDS = re.compile(
    r"(?:^|[\s_-])(?:comments?|replies|respond|disqus)(?![_-](?:open|closed|on|off|enabled|disabled))(?:$|[\s_-])", re.IGNORECASE
)
#: Elements that a name alone doesn't take out of an article ...
_TEXT = set("article main p h1 h2 h3 h4 h5 h6".split())
#: ... and those that it does if they are mostly links.
_LISTS = set("blockquote dl figure ol pre table ul".split())


class Node:
    __slots__ = ("tag", "parent", "children", "points", "chars", "link_chars", "favoured", "doubtful")

    def __init__(self, tag: str, parent: Node | None, favoured: bool = False) -> None:
        self.tag, self.parent, self.favoured = tag, parent, favoured
        self.children: list[Node | str] = []
        self.points, self.chars, self.link_chars, self.doubtful = 0.0, 0, 0, tag == "form"


class _Tree(HTMLParser):
    """The page's elements and texts, without what is never main text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.skipped: list[str] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.skipped:
            if tag not in VOID:
                self.skipped.append(tag)
            return
        if tag in ("html", "body"):
            return
        if tag in _ENDS_P:
            self._close({"p"}, {"td", "th", "li", "div", "article", "section", "main", "blockquote", "dd"})
        if tag in _ENDS_LIKE:
            self._close(*_ENDS_LIKE[tag])
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        favoured = tag in ("article", "main") or bool(ARTICLE_WORDS.search(names))
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" or k == "style" and re.search(r"display\s*:\s*none", v or "") for k, v in attrs)
        within = self._inside_article()
        aside = tag not in _TEXT and ASIDE_WORDS.search(names) and not favoured
        comments = COMMENT_WORDS.search(names) and (within or tag not in _TEXT)
        # Lists and the like in an article are judged by their links once they are read.
        doubtful = within and aside and not comments and tag in _LISTS
        # A header inside an article holds its title; any other is the page's.
        heads_page = tag == "header" and not within
        if tag in DROPPED or hidden or aside and not doubtful or heads_page or comments:
            if tag not in VOID:
                self.skipped.append(tag)
            return
        node = Node(tag, self.at, favoured)
        node.doubtful = node.doubtful or bool(doubtful)
        self.at.children.append(node)
        if tag not in VOID:
            self.at = node

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            if tag in self.skipped:
                while self.skipped.pop() != tag:
                    pass
            return
        node = self.at
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.at.children.append(data)

    def _close(self, tags: set[str], within: set[str]) -> None:
        node, last = self.at, None
        while node.parent and node.tag not in within:
            if node.tag in tags:
                last = node
            node = node.parent
        if last:
            self.at = last.parent

    def _inside_article(self) -> bool:
        node = self.at
        while node and node.tag not in ("article", "main"):
            node = node.parent
        return node is not None


def main_text(html: str | None) -> str:
    """The main text of one page: blocks in page order, joined by a space; empty if there is none."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    nodes = _in_order(tree.root)
    if any(n.doubtful for n in nodes):
        _settle(nodes)
        nodes = _in_order(tree.root)
    _score(nodes)
    best = max(nodes, key=_worth)
    if not best.chars:
        return ""
    return " ".join(block for node in _with_siblings(_article_of(best)) for block in _blocks(node))


def _in_order(root: Node) -> list[Node]:
    out, left = [], [root]
    while left:
        node = left.pop()
        out.append(node)
        left.extend(c for c in reversed(node.children) if isinstance(c, Node))
    return out


def _settle(nodes: list[Node]) -> None:
    """Take out forms, unless an article or most of the page lies in them, and doubtful lists that are mostly links."""
    chars, links, articles = {}, {}, {}
    for node in reversed(nodes):
        inner = [c for c in node.children if isinstance(c, Node)]
        key = id(node)
        chars[key] = sum(len(c.strip()) for c in node.children if isinstance(c, str)) + sum(chars[id(c)] for c in inner)
        links[key] = chars[key] if node.tag == "a" else sum(links[id(c)] for c in inner)
        articles[key] = node.tag in ("article", "main") or any(articles[id(c)] for c in inner)
    whole = chars[id(nodes[0])]
    for node in nodes:
        if node.doubtful:
            size = chars[id(node)]
            keep = articles[id(node)] or 2 * size > whole if node.tag == "form" else 2 * links[id(node)] < size
            if not keep:
                node.parent.children.remove(node)


def _score(nodes: list[Node]) -> None:
    """Sum up characters and link characters, and pass paragraphs' points to what is around them."""
    commas: dict[int, int] = {}
    for node in reversed(nodes):
        own = [re.sub(r"\s+", " ", c) for c in node.children if isinstance(c, str)]
        size = sum(len(c) for c in own if c != " ")
        node.chars += size
        node.link_chars = node.chars if node.tag == "a" else node.link_chars
        n = commas.pop(id(node), 0) + sum(len(re.findall("[,،、，]", c)) for c in own)
        # Text right inside a container counts like a paragraph of its own.
        if node.tag in PARAGRAPHS or size > 25 and node.tag in BLOCKS:
            length = node.chars if node.tag in PARAGRAPHS else size
            points, share, above = 1 + n + min(length / 100, 30), 1.0, node if node.tag not in PARAGRAPHS else node.parent
            while above and share > 0.1:
                above.points += points * share
                above, share = above.parent, share / 2
            n = 0
        if node.parent:
            node.parent.chars += node.chars
            node.parent.link_chars += node.link_chars
            commas[id(node.parent)] = commas.get(id(node.parent), 0) + n


def _worth(node: Node) -> float:
    if node.tag in PARAGRAPHS and node.tag != "td" or node.tag not in BLOCKS:
        return -1.0
    favour = 25 if node.favoured else 0
    return (node.points + favour * bool(node.points)) * (1 - node.link_chars / max(node.chars, 1))


def _article_of(best: Node) -> Node:
    """The outermost article around a container, else the nearest main element, else the nearest favoured one, else itself."""
    around = [best]
    while around[-1].parent:
        around.append(around[-1].parent)
    articles = [n for n in around if n.tag == "article"][-1:]
    mains = [n for n in around if n.tag == "main"]
    return [*articles, *mains, *(n for n in around if n.favoured), best][0]


def _with_siblings(best: Node) -> list[Node]:
    """The best container, and siblings that score well beside it or are paragraphs of running text."""
    if not best.parent:
        return [best]
    least, kept = max(10.0, _worth(best) / 5), []
    for node in best.parent.children:
        if not isinstance(node, Node):
            continue
        links = node.link_chars / max(node.chars, 1)
        reads = node.tag == "p" and (node.chars > 80 and links < 0.25 or 0 < node.chars <= 80 and not links)
        title = node.tag in ("h1", "h2") and node.chars and not links and best.tag not in ("article", "main")
        if node is best or reads or title or _worth(node) >= least:
            kept.append(node)
    return kept


def _blocks(root: Node) -> list[str]:
    """Texts of the blocks in ``root``, white space runs as one space."""
    blocks, run, left = [], [], [root]
    while left:
        node = left.pop()
        if isinstance(node, str):
            run.append(node)
        elif node is None or node.tag in BLOCKS and (node.children or node.tag == "hr"):
            blocks.append("".join(run))
            run = []
            if node:
                left.append(None)
                left.extend(reversed(node.children))
        elif node.tag == "br":
            run.append(" ")
        else:
            left.extend(reversed(node.children))
    return [b for b in (" ".join(x.split()) for x in [*blocks, "".join(run)]) if b]


def extract(html: str | Column) -> Column:
    """The main text of a column of pages; a NULL or empty page, or one without main text, gives an empty text."""

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype="object")

    return texts(html)
