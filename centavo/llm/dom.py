"""Parse an HTML page into a tree of container nodes with text blocks at the leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash


def _to_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by their effect on text extraction. All other tags are treated as inline.
_CONTAINER_TAGS = _to_name_set(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav"
    " ol search section table td ul"
)
_BLOCK_TAGS = _CONTAINER_TAGS | _to_name_set(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup hr legend li p pre"
    " summary tbody tfoot th thead tr"
)
_IGNORED_TAGS = _to_name_set(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video"
)
_VOID_TAGS = _to_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IMPLIED_TAGS = _to_name_set("body head html")

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = _to_name_set("aside dialog footer form header menu nav search")
_BOILERPLATE_ROLES = _to_name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_KEYWORDS = _to_name_set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent"
    " cookie cookies footer header masthead menu nav navbar navigation newsletter notice popup"
    " promo related share sidebar social sponsor sponsored subscribe"
)
# Exact class names or ids that can mark the main content on pages without `article` or `main`.
_CONTENT_NAMES = _to_name_set(
    "article article-body content entry entry-content main main-content post post-content story"
)
# Prefixes of classes that describe a layout or topic, such as `has-sidebar` or `tag-social`.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_MARKUP_START_PATTERN = re.compile("<[A-Za-z/!?]")
_NUMBER_PATTERN = re.compile("[0-9]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Containers nested deeper than this are merged into their ancestor's node; no text is lost.
_MAX_NODE_DEPTH = 48
_MENU_LINK_DENSITY = 0.6


class Block(NamedTuple):
    """A text block, its `leaf` node ID, and whether its markup qualifies it as main content."""

    leaf: int
    text: str
    eligible: bool


class Node(NamedTuple):
    """One page's occurrence of a node in the site's style tree.

    `path` lists the node IDs from the root to this node. Each ID is a hash of the host and the
    elements on the path, so it is stable across a site's pages. `style` is a hash of the node's
    sequence of children.
    """

    path: list[int]
    style: int


def parse(host: str, html: str) -> tuple[list[Node], list[Block]]:
    """Return a page's nodes that contain text, and its blocks in order. Accepts malformed HTML."""
    parser = _PageParser(host)
    parser.feed(html)
    parser.close()
    return parser.nodes(), parser.blocks()


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


@dataclass(slots=True)
class _Container:
    """A container node. Its direct text blocks, excluding nested containers, form one leaf."""

    path: list[int]
    children: list[str] = field(default_factory=list)
    namesakes: dict[str, int] = field(default_factory=dict)
    block_tags: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0

    @property
    def leaf(self) -> int:
        return _hash("", self.path[-1])

    def add_child(self, signature: str) -> "_Container":
        self.children.append(signature)
        self.namesakes[signature] = occurrence = self.namesakes.get(signature, 0) + 1
        return _Container(
            [*self.path, _hash(f"{signature} {occurrence}", self.path[-1])]
        )


class _Element(NamedTuple):
    """An open element and the context flags that apply to the text inside it."""

    tag: str
    container: _Container
    unseen: bool = False
    aside: bool = False
    in_main: bool = False
    in_article: bool = False
    in_content: bool = False
    in_link: bool = False


class _PageParser(HTMLParser):
    def __init__(self, host: str):
        super().__init__()
        self._containers = [_Container([_hash(host)])]
        self._open = [_Element("", self._containers[0])]
        self._n_open = Counter()
        self._pending: list[str] = []
        self._texts: list[tuple[_Element, str]] = []

    def nodes(self) -> list[Node]:
        leaves = [
            Node(
                [*container.path, container.leaf], _hash(" ".join(container.block_tags))
            )
            for container in self._containers
            if container.block_tags
        ]
        nonempty_node_ids = {node_id for leaf in leaves for node_id in leaf.path}
        return leaves + [
            Node(container.path, _hash("\n".join(container.children)))
            for container in self._containers
            if container.path[-1] in nonempty_node_ids
        ]

    def blocks(self) -> list[Block]:
        """Return the text blocks, flagging those eligible as main content.

        If the page marks up an article or, failing that, a main section, only that part is
        eligible. Otherwise, leaves with high link density are treated as menus, and a content
        class or id is trusted if it covers most of the remaining text.
        """

        def get_priority(element: _Element) -> int:
            markup_score = 2 * element.in_main + element.in_article
            is_menu = (
                not markup_score
                and element.container.link_chars
                > _MENU_LINK_DENSITY * element.container.chars
            )
            return -1 if element.aside or is_menu else markup_score

        priorities = [get_priority(element) for element, _ in self._texts]
        max_priority = max([0, *priorities])
        chars_by_content_flag = Counter()
        for (element, text), priority in zip(self._texts, priorities):
            chars_by_content_flag[element.in_content] += len(text) * (
                priority == max_priority == 0
            )
        include_unlabeled = chars_by_content_flag[True] <= chars_by_content_flag[False]
        return [
            Block(
                element.container.leaf,
                text,
                priority == max_priority and (element.in_content or include_unlabeled),
            )
            for (element, text), priority in zip(self._texts, priorities)
        ]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag == "br":
            self._pending.append(" ")
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return
        if (
            tag in _BLOCK_TAGS
            and self._n_open["p"]
            and not self._inside_unseen_element()
        ):
            self.handle_endtag("p")
        if tag in ("li", "td", "tr") and self._open[-1].tag in (
            tag,
            "td" if tag == "tr" else tag,
        ):
            self.handle_endtag(tag)
        element = self._inside(
            self._open[-1], tag, {name: value or "" for name, value in attrs}
        )
        if element.aside != self._open[-1].aside:
            self._end_block()
        self._open.append(element)
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            if self._open[-1].aside != self._open[-2].aside:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pending.append(data)
            if element.in_link:
                element.container.link_chars += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![` as a comment, as browsers do. The base class fails on unknown sections."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        if not _MARKUP_START_PATTERN.match(
            self.rawdata
        ):  # A match means the page was truncated mid-tag
            super().close()
        self._end_block()

    def _inside_unseen_element(self) -> bool:
        return self._open[-1].unseen and any(self._n_open[tag] for tag in _IGNORED_TAGS)

    def _inside(self, parent: _Element, tag: str, attrs: dict[str, str]) -> _Element:
        container = parent.container
        role = attrs.get("role", "")
        id_and_classes = f"{attrs.get('id', '')} {attrs.get('class', '')}"
        if tag in _CONTAINER_TAGS and len(container.path) < _MAX_NODE_DEPTH:
            container = container.add_child(
                f"{tag} {_NUMBER_PATTERN.sub('', id_and_classes)}"
            )
            self._containers.append(container)

        boilerplate_hints = (
            _find_boilerplate_keywords(id_and_classes) if attrs else set()
        )
        if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
            boilerplate_hints.add(role or tag)
        if parent.in_article or parent.in_main:
            boilerplate_hints.discard(
                "header"
            )  # A header here contains the article's heading
        is_main = "main" in (tag, role)
        is_hidden = (
            "hidden" in attrs
            or "style" in attrs
            and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
        )
        return _Element(
            tag,
            container,
            unseen=parent.unseen or tag in _IGNORED_TAGS or bool(is_hidden),
            aside=not is_main and (parent.aside or bool(boilerplate_hints)),
            in_main=parent.in_main or is_main,
            in_article=parent.in_article or "article" in (tag, role),
            in_content=parent.in_content
            or not _CONTENT_NAMES.isdisjoint(id_and_classes.split()),
            in_link=(
                "href" in attrs
                if tag == "a"
                else parent.in_link and tag not in _CONTAINER_TAGS
            ),
        )

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            element = self._open[-1]
            element.container.block_tags.append(element.tag)
            element.container.chars += len(text)
            self._texts.append((element, text))
        self._pending.clear()


def _find_boilerplate_keywords(id_and_classes: str) -> set[str]:
    names = " ".join(
        name
        for name in id_and_classes.split()
        if not name.startswith(_MODIFIER_PREFIXES)
    )
    return {
        word.lower() for word in _NAME_WORD_PATTERN.findall(names)
    } & _BOILERPLATE_KEYWORDS
