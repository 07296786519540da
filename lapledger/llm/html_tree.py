"""Lenient HTML parser that builds a tree of text blocks and removes elements whose markup indicates boilerplate."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# Standard HTML tags, grouped by how they affect the text structure of a page.
INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set("iframe noembed noframes script style textarea title".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
DOCUMENT_TAGS = {"html", "head", "body"}
BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer label menu nav noscript object select svg template video".split()
)
PARAGRAPH_CLOSING_TAGS = HEADING_TAGS | set(
    "address article aside blockquote details div dl fieldset figure footer form header hr main menu nav ol p pre "
    "section table ul".split()
)
# Start tag -> (tags it implicitly closes, scope tags). A more recently opened scope tag prevents the implicit close.
IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol", "menu"]),
    "dd": (["dd", "dt"], ["dl"]),
    "dt": (["dd", "dt"], ["dl"]),
    "td": (["td", "th"], ["table"]),
    "th": (["td", "th"], ["table"]),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(
        PARAGRAPH_CLOSING_TAGS,
        (["p"], ["button", "noscript", "object", "table", "template"]),
    ),
}

# ARIA roles and class/id keywords that commonly indicate boilerplate.
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
COMMENT_KEYWORDS = set("comment comments discussion replies reply responses".split())
BOILERPLATE_KEYWORDS = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies footer masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related share sidebar social sponsor "
    "sponsored subscribe widget".split()
)

MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
NAME_TOKEN_PATTERN = re.compile(
    r"[A-Z]?[a-z][a-z0-9]*|[A-Z0-9]+(?![a-z])|[0-9][a-z0-9]*"
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
LONG_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Node:
    """An element or, if `text` is set, a text block: the text and inline markup between two block-level tags.

    `is_furniture` and `may_be_furniture` flag definite and possible boilerplate. The counts initially cover only
    this node and are later aggregated over its subtree.
    """

    tag: str
    parent: "Node | None"
    classes: str = ""
    text: str = ""
    is_furniture: bool = False
    may_be_furniture: bool = False
    children: list["Node"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0


def parse_html_tree(html: str) -> list[Node]:
    """Parse a page into nodes in document order, starting with the body. Tolerates deep nesting and malformed HTML."""
    builder, position = _TreeBuilder(), 0
    while match := MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : match.start()])
        closing_slash, tag, raw_attributes = match.groups("")
        position, tag = match.end(), tag.lower()
        if not tag or tag in DOCUMENT_TAGS:
            continue
        if closing_slash:
            builder.close(tag)
        elif tag in RAW_TEXT_TAGS:
            position = (
                position
                if raw_attributes.endswith("/")
                else RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
            )
        else:
            builder.open(tag, raw_attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return _remove_boilerplate(builder.nodes)


class _TreeBuilder:
    """Builds nodes using a stack of open elements. Inline elements are pushed too, but share their block's node."""

    def __init__(self):
        self.nodes = [Node("body", None)]
        self._stack: list[tuple[str, Node, bool]] = [("body", self.nodes[0], False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = self._links = 0

    def add_text(self, text: str) -> None:
        _, _, skip_text = self._stack[-1]
        if text and not skip_text:
            text = (
                unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._parts.append(text)
            if self._depths["a"]:
                self._link_chars += len(" ".join(text.split()))

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if tag == "br":
            self._parts.append(" ")
            return
        attributes = {
            name.lower(): "".join(value_groups)
            for name, *value_groups in ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        is_boilerplate, may_be_boilerplate = _classify_boilerplate(
            tag, attributes, in_article=self._innermost(["article", "main"]) > 0
        )
        _, node, skip_text = self._stack[-1]
        if tag in INLINE_TAGS:
            self._links += tag == "a"
            skip_text = skip_text or is_boilerplate or may_be_boilerplate
        else:
            self.end_block()
            node = Node(
                tag,
                node,
                attributes.get("class", ""),
                "",
                is_boilerplate,
                may_be_boilerplate,
            )
            skip_text = False
            self.nodes.append(node)
        if tag not in VOID_TAGS and not (
            raw_attributes.endswith("/")
            and tag not in INLINE_TAGS
            and tag not in PARAGRAPH_CLOSING_TAGS
        ):
            self._depths[tag].append(len(self._stack))
            self._stack.append((tag, node, skip_text))

    def close(self, tag: str) -> None:
        if depth := self._innermost(HEADING_TAGS if tag in HEADING_TAGS else [tag]):
            self._close_from(depth)
        elif tag in ("p", "br"):
            self.end_block()

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            counts = {
                "chars": len(text),
                "link_chars": self._link_chars,
                "tags": self._links,
                "links": self._links,
            }
            self.nodes.append(Node("", self._stack[-1][1], text=text, **counts))
        self._parts, self._link_chars, self._links = [], 0, 0

    def _innermost(self, tags: list[str] | set[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths[tag])), default=0
        )

    def _close_from(self, depth: int) -> None:
        tag, node, skip_text = self._stack[depth]
        if tag in INLINE_TAGS and node is not self._stack[-1][1]:
            # Close only the misnested inline element. Block elements opened inside it stay open.
            self._depths[tag].pop()
            self._stack[depth] = "", node, skip_text
            return
        if tag not in INLINE_TAGS:
            self.end_block()
        while len(self._stack) > depth:
            if tag := self._stack.pop()[0]:
                self._depths[tag].pop()


def _classify_boilerplate(
    tag: str, attributes: dict[str, str], in_article: bool
) -> tuple[bool, bool]:
    """Return whether an element is always boilerplate, and whether it is boilerplate unless it wraps the article."""
    class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    tokens = {token.lower() for token in NAME_TOKEN_PATTERN.findall(class_and_id)}
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or is_hidden
        or attributes.get("role") in BOILERPLATE_ROLES
        or HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
        or (tag == "header" and not in_article)
        or (
            tag not in INLINE_TAGS
            and tag not in ("article", "main")
            and not tokens.isdisjoint(COMMENT_KEYWORDS)
        )
    )
    is_page_header = (
        "header" in tokens
        and not in_article
        and tokens.isdisjoint({"article", "entry", "post", "story"})
    )
    return is_boilerplate, tag == "form" or is_page_header or not tokens.isdisjoint(
        BOILERPLATE_KEYWORDS
    )


def _remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Prune boilerplate subtrees and populate `children` for the remaining nodes."""
    nodes = _prune_nodes(nodes, {node for node in nodes if node.is_furniture})
    candidates = {node for node in nodes if node.may_be_furniture}
    nodes = (
        _prune_nodes(nodes, candidates - _find_article_wrappers(nodes))
        if candidates
        else nodes
    )
    for node in nodes[1:]:
        node.parent.children.append(node)
    return nodes


def _prune_nodes(nodes: list[Node], dropped: set[Node]) -> list[Node]:
    for node in nodes:
        if node.parent in dropped:
            dropped.add(node)
    return [node for node in nodes if node not in dropped]


def _find_article_wrappers(nodes: list[Node]) -> set[Node]:
    """Return the longest `article` (or else `main`) element and its ancestors.

    If the page has neither, return the elements that contain an `h1` and more than half of the non-link text.
    """
    char_counts = dict.fromkeys(nodes, 0)
    h1_ancestors = set()
    for node in reversed(nodes[1:]):
        char_counts[node.parent] += char_counts[node] + node.chars - node.link_chars
        if node.tag == "h1" or node in h1_ancestors:
            h1_ancestors.add(node.parent)
    landmarks = [node for node in nodes if node.tag == "article"] or [
        node for node in nodes if node.tag == "main"
    ]
    if not landmarks:
        return {
            node
            for node in h1_ancestors
            if 2 * char_counts[node] > char_counts[nodes[0]]
        }
    wrappers = set()
    wrapper = max(landmarks, key=char_counts.get)
    while wrapper:
        wrappers.add(wrapper)
        wrapper = wrapper.parent
    return wrappers
