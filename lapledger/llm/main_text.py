"""Main content extraction from web pages using composite text density.

Based on Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Article content has many
characters per tag and little link text, and its container has many such high-density children.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from lapledger.llm.arrays import to_list
from lapledger.llm.columns import with_text_columns
from lapledger.llm.html_tree import HEADING_TAGS, Node, parse_html_tree

# Elements that only ever hold part of the content and are never treated as its container.
TEXT_BLOCK_TAGS = HEADING_TAGS | {
    "",
    "blockquote",
    "dd",
    "dl",
    "dt",
    "figcaption",
    "figure",
    "li",
    "ol",
    "p",
    "pre",
    "ul",
}
MAX_LINK_DENSITY = 0.8


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add the main content of each full HTML page as `text`, and its length in code points as `n_chars`.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single space in document
    order. Null, empty and boilerplate-only pages produce an empty string. Density ties go to the first subtree.
    All rows are preserved, and existing columns with the output names are overwritten.
    """
    extracted_df = with_text_columns(pages, html, _extract_text_batch, "text string")
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    nodes = parse_html_tree(html)
    _accumulate_subtree_counts(nodes)
    density = {node: composite_density(node, nodes[0]) for node in nodes}
    content_nodes = _find_content_roots(nodes, density)
    for node in nodes:
        if node.parent in content_nodes and not _is_link_list(node):
            content_nodes.add(node)
    return " ".join(node.text for node in nodes if node.text and node in content_nodes)


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, penalized by the proportion of link text and link tags. Zero divisors count as 1."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    node_link_term = node.chars / max(node.chars - node.link_chars, 1) * link_chars
    page_link_term = body.link_chars / body.chars * node.chars
    log_base = math.log(node_link_term + page_link_term + math.e)
    return (
        node.chars
        / tags
        * math.log(node.chars / link_chars * tags / max(node.links, 1), log_base)
    )


def _extract_text_batch(pages: pa.Array) -> list[list[str]]:
    return [[extract_page_text(page) for page in to_list(pages)]]


def _accumulate_subtree_counts(nodes: list[Node]) -> None:
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.tags += node.tags + bool(node.tag)
        node.parent.links += node.links


def _find_content_roots(nodes: list[Node], density: dict[Node, float]) -> set[Node]:
    """Return the roots of the subtree with the highest density sum and of the other sections of the same article.

    The threshold is the minimum density on the path from that subtree to the body. For every node reachable from the
    body without dropping below the threshold, the highest-sum subtree under each child is a candidate. Candidates
    structurally similar to the main subtree are included as sections. Any sibling of a section that meets the
    threshold is also included, regardless of tag and class.
    """
    density_sums = {
        node: sum(density[child] for child in node.children) for node in nodes
    }
    best_subtrees: dict[Node, Node] = {}
    for node in reversed(nodes):
        best_subtrees[node] = max(
            [node, *(best_subtrees[child] for child in node.children)],
            key=density_sums.get,
        )
    containers = _find_text_containers(nodes)
    current = best_subtrees[nodes[0]]
    main_root, threshold = containers[current], math.inf
    if _is_link_list(main_root):
        return set()
    while current:
        threshold, current = min(threshold, density[current]), current.parent
    roots, stack = {main_root}, [nodes[0]]
    while stack:
        node = stack.pop()
        if density[node] >= threshold and node not in roots:
            roots.update(
                section
                for child in node.children
                if _are_similar_sections(
                    section := containers[best_subtrees[child]], main_root
                )
            )
            stack += node.children
    roots |= {
        node
        for node in _find_sibling_nodes(roots, nodes)
        if density[node] >= threshold and not _is_layout_boilerplate(node)
    }
    return roots | _find_preceding_headings(roots, nodes)


def _find_text_containers(nodes: list[Node]) -> dict[Node, Node]:
    """Map each node to its text container, so that short lines next to a long paragraph are not dropped.

    The container is the enclosing article, or otherwise the nearest container that does not just wrap a single block.
    """
    block_counts = dict.fromkeys(nodes, 0)
    for node in reversed(nodes[1:]):
        block_counts[node] += bool(node.text)
        block_counts[node.parent] += block_counts[node]
    containers = {nodes[0]: nodes[0]}
    for node in nodes[1:]:
        enclosing = containers[node.parent]
        is_fragment = (
            node.tag in TEXT_BLOCK_TAGS
            or enclosing.tag == "article"
            or (block_counts[node] == 1 and enclosing.parent is not None)
        )
        containers[node] = (
            enclosing if is_fragment and node.tag not in ("article", "main") else node
        )
    return containers


def _are_similar_sections(node: Node, other: Node) -> bool:
    """Check whether two sections share a tag, classes and a parent or grandparent. An `article` never matches."""
    if (
        node.tag == "article"
        or (node.tag, node.classes) != (other.tag, other.classes)
        or not node.parent
    ):
        return False
    is_identifiable = bool(node.classes) or node.tag == "section"
    return is_identifiable and (
        node.parent is other.parent or node.parent.parent is other.parent.parent
    )


def _find_sibling_nodes(roots: set[Node], nodes: list[Node]) -> list[Node]:
    """Return the siblings of each section, or of a wrapper that only adds headings. Skips `article` and `main` roots."""
    sections, parents = set(roots), set()
    for node in reversed(nodes[1:]):
        if (
            node in sections
            and node.tag not in ("article", "main")
            and node.parent not in parents
        ):
            parents.add(node.parent)
            if all(
                sibling is node or sibling.tag in HEADING_TAGS or not sibling.chars
                for sibling in node.parent.children
            ):
                sections.add(node.parent)
    return [node for node in nodes if node.parent in parents]


def _is_layout_boilerplate(node: Node) -> bool:
    """Check whether a node is a menu, or a layout table cell with a single bare text node, such as a notice."""
    return _is_link_list(node) or (
        node.tag == "td" and [child.tag for child in node.children] == [""]
    )


def _find_preceding_headings(roots: set[Node], nodes: list[Node]) -> set[Node]:
    """Return sibling headings that precede a content root. Headings are too short to meet the density threshold."""
    headings, parents = set(), set()
    for node in reversed(nodes):
        if node in roots and node.tag not in ("article", "main"):
            parents.add(node.parent)
        elif node.tag in HEADING_TAGS and node.parent in parents:
            headings.add(node)
    return headings


def _is_link_list(node: Node) -> bool:
    return node.links > 1 and node.link_chars > MAX_LINK_DENSITY * node.chars
