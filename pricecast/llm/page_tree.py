"""Parse a web page into a tree of arbitrarily nested containers, with their text as leaf nodes."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property
from html.parser import HTMLParser

import xxhash

# Elements grouped by layout role, following the HTML standard.
CONTAINER_TAGS = frozenset(
    "article aside dialog div footer form header main menu nav section table td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS.union(
    "address blockquote body caption center dd details dl dt fieldset figcaption figure hr legend "
    "li ol p pre summary th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button iframe noscript script select style svg template textarea title video".split()
)

# Tags, ARIA roles and class/id tokens that suggest boilerplate rather than main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog navigation search".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu nav navbar navigation newsletter notice popup promo related share "
    "sidebar social sponsor sponsored subscribe".split()
)

# Class/id tokens that describe an element's position or presentation rather than its content.
LAYOUT_NAMES = frozenset(
    "area articles bar block bottom box buttons container icons inner item left links list main "
    "page panel posts primary reader right section site slot top user widget wrap wrapper".split()
)


@dataclass(eq=False)
class Node:
    """A container element, or the text directly inside one. `key` is stable across a site's pages.

    `doubt` is a boilerplate score from 0 to 1, based on the element's own markup.
    """

    key: int
    parent: "Node | None" = None
    doubt: float = 0.0
    in_article: bool = False
    in_main: bool = False
    is_text: bool = False
    layout: list[str] = field(default_factory=list)
    seen: dict[str, int] = field(default_factory=dict)
    runs: list[str] = field(default_factory=list)
    marks: set[str] = field(default_factory=set)
    link_chars: int = 0

    def child(self, name: str, **overrides) -> "Node":
        """Create the next child node with the given name."""
        self.seen[name] = self.seen.get(name, 0) + 1
        key = stable_hash(f"{self.key} {name} {self.seen[name]}")
        return Node(
            key,
            self,
            **{"in_article": self.in_article, "in_main": self.in_main, **overrides},
        )

    @cached_property
    def text(self) -> "Node":
        """The leaf node that holds the text directly inside this container."""
        return self.child("#text", is_text=True)

    def features(self) -> set[str]:
        """Return the words, link targets and tags of a leaf node."""
        return self.marks.union(" ".join(self.runs).lower().split())


# A block of text such as a paragraph, as a list of (leaf node, text run) pairs.
Block = list[tuple[Node, str]]


def stable_hash(text: str) -> int:
    """Return a 63-bit hash that is deterministic across processes."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace")) >> 1


def parse_page(site: str, html: str) -> tuple[list[Node], list[Block]]:
    """Return a page's nodes, parents before children, and its visible blocks in document order."""
    parser = _PageParser(Node(stable_hash(site)))
    parser.feed(html)
    parser.close()
    return parser.nodes, parser.blocks


def _name_boilerplate_score(name: str) -> float:
    """Return the fraction of non-layout tokens in a class or id that indicate boilerplate."""
    tokens = [
        token for token in re.findall("[a-z]+", name) if token not in LAYOUT_NAMES
    ]
    return sum(token in BOILERPLATE_NAMES for token in tokens) / max(len(tokens), 1)


def _boilerplate_score(tag: str, role: str, names: list[str], parent: Node) -> float:
    # These names are unreliable: heading ids repeat the heading text, and page-level classes
    # describe every part of the page.
    if tag in HEADING_TAGS or tag in ("html", "body", "main"):
        return 0.0
    is_site_header = (tag == "header" or "header" in names) and not (
        parent.in_article or parent.in_main
    )
    if is_site_header or tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        return 1.0
    return max(map(_name_boilerplate_score, names), default=0.0)


class _PageParser(HTMLParser):
    """An HTML parser that tolerates unclosed tags and unmatched end tags, as browsers do."""

    def __init__(self, root: Node):
        super().__init__(convert_charrefs=True)
        self.nodes, self.blocks = [root], [[]]
        # Stack of open elements as (tag, container). The container is None for hidden content.
        self._open: list[tuple[str, Node | None]] = [("", root)]
        self._open_tags = Counter()

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is unused here."""
        return j

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, like a browser. The base class raises on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif (tag in BLOCK_TAGS or tag in CONTAINER_TAGS) and self._open[-1][1]:
            self._end_block()
            self.handle_endtag("p")
            if tag == "li" and self._open[-1][0] == "li":
                self.handle_endtag("li")
        if tag not in VOID_TAGS:
            parent = self._open[-1][1]
            attributes = {name: value or "" for name, value in attrs}
            self._open.append((tag, parent and self._enter(tag, attributes, parent)))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag, node = self._open.pop()
            self._open_tags[closed_tag] -= 1
            if node and (closed_tag in BLOCK_TAGS or closed_tag in CONTAINER_TAGS):
                self._end_block()

    def handle_data(self, data: str) -> None:
        if not (node := self._open[-1][1]):
            return
        leaf = node.text
        self.blocks[-1].append((leaf, data))
        if text := data.strip():
            if not leaf.runs:
                self.nodes.append(leaf)
            leaf.runs.append(text)
            if self._open_tags["a"] and not self._open_tags["h1"]:
                leaf.link_chars += len(text)

    def _enter(self, tag: str, attributes: dict[str, str], parent: Node) -> Node | None:
        """Return the container for an element's content: a new node, `parent`, or None if hidden."""
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        if is_hidden or tag in NON_CONTENT_TAGS:
            return None
        element_id, classes, role = (
            attributes.get(name, "").lower() for name in ("id", "class", "role")
        )
        score = _boilerplate_score(tag, role, f"{element_id} {classes}".split(), parent)
        if tag not in CONTAINER_TAGS and not score:
            parent.text.marks.add(f"<{tag} {attributes.get('href', '')}>")
            return parent

        # Keep short numbers in classes (widths or variants). Strip the rest, which identify posts.
        name = " ".join(
            [tag, re.sub("[0-9]", "", element_id), re.sub("[0-9]{3,}", "", classes)]
        )
        # Collapse consecutive siblings with the same name into a single layout entry.
        if parent.layout[-1:] != [name]:
            parent.layout.append(name)
        in_article = parent.in_article or tag == "article"
        in_main = parent.in_main or "main" in (tag, role)
        self.nodes.append(
            parent.child(name, doubt=score, in_article=in_article, in_main=in_main)
        )
        return self.nodes[-1]

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])
