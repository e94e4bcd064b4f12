"""Extract a page's main content using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and little link text. The container with the highest sum of child
densities is the content root. The minimum density on the path from it to the body is the threshold
that other regions must meet. If an article element encloses the root, the whole article is selected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

from quaymart.llm.pages.dom import BLOCK_TAGS, CONTAINER_TAGS, HEADING_TAGS, Node


def extract_main_text(nodes: list[Node]) -> str:
    """Return the text of the main content, one block per line."""
    _unmark_content_wrappers(nodes)
    compute_densities(nodes)
    content_root = max(
        (node for node in nodes if node.tag in CONTAINER_TAGS),
        key=lambda node: node.density_sum,
    )
    path = content_root.path()
    threshold = min(node.density for node in path)
    expanded_root = next(
        (node for node in reversed(path) if node.tag == "article"), content_root
    )
    regions = _iter_content_regions(expanded_root.path(), threshold)
    return "\n".join(
        filter(
            None,
            (
                block
                for region in regions
                for block in _iter_text_blocks(region, threshold)
            ),
        )
    )


def compute_densities(nodes: list[Node]) -> None:
    """Set the counts, density and density sum of every node in place. Boilerplate text counts as link text."""
    for node in nodes[1:]:
        node.furniture |= node.parent.furniture
    _compute_node_counts(nodes)
    link_ratio = nodes[0].link_chars / max(nodes[0].chars, 1)
    for node in nodes:
        if node.furniture or not node.chars:
            continue
        node.density = composite_density(
            node.chars, node.tags, node.link_chars, node.link_tags, link_ratio
        )
        if node.parent:
            node.parent.density_sum += node.density
        if node.tag in CONTAINER_TAGS:
            text_lengths = (
                len(child.strip()) for child in node.children if isinstance(child, str)
            )
            node.density_sum += sum(
                composite_density(chars, 0, 0, 0, link_ratio)
                for chars in text_lengths
                if chars
            )


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that penalizes links. Zero denominators are treated as one."""
    tags = max(tags, 1)
    clamped_link_chars = max(link_chars, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * clamped_link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / clamped_link_chars * tags / max(link_tags, 1), base)
    )


def _compute_node_counts(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        chars = link_chars = tags = link_tags = 0
        for child in node.children:
            if isinstance(child, str):
                chars += len(child.strip())
            else:
                chars = chars + child.chars
                link_chars = link_chars + child.link_chars
                tags = tags + child.tags + 1
                link_tags = link_tags + child.link_tags + (child.tag == "a")
        node.chars, node.tags, node.link_tags = chars, tags, link_tags
        node.link_chars = chars if node.tag == "a" or node.furniture else link_chars


def _unmark_content_wrappers(nodes: list[Node]) -> None:
    """Clear the boilerplate flag on content wrappers, such as a form or a "sidebar-layout" container.

    A wrapper qualifies if it contains the main element, or the first h1 and most of the page's text.
    """
    for tag in ("main", "h1"):
        landmark = next((node for node in nodes if node.tag == tag), nodes[0])
        if wrappers := [
            node for node in landmark.path() if node.furniture and node.tag != "header"
        ]:
            _compute_node_counts(nodes)
            for node in wrappers:
                node.furniture = tag == "h1" and 2 * node.chars <= nodes[0].chars


def _iter_content_regions(path: list[Node], threshold: float) -> Iterator[Node]:
    """Yield the content root, other regions that meet the threshold, and their leading headings, in document order."""
    content_root = path[0]
    body = path[-1]
    path_nodes = set(path)
    link_ratio = body.link_chars / max(body.chars, 1)
    stack, headings = [body], []
    while stack:
        node = stack.pop()
        if node in path_nodes and node is not content_root:
            stack.extend(
                child
                for child in reversed(
                    list(_iter_child_nodes(node, path_nodes, link_ratio))
                )
                if child.chars
            )
        elif (
            node is content_root
            or not node.furniture
            and node.density >= threshold
            and not _is_link_heavy_container(node, threshold)
        ):
            yield from (*headings, node)
            headings = []
        elif _is_heading(node):
            headings.append(node)
        else:
            headings = []


def _iter_child_nodes(
    node: Node, path_nodes: set[Node], link_ratio: float
) -> Iterator[Node]:
    """Yield the children of ``node``, scoring each run of text and inline elements as one synthetic paragraph."""

    def is_standalone(child: Node | str) -> bool:
        return isinstance(child, Node) and (
            child.tag in BLOCK_TAGS or child in path_nodes
        )

    for standalone, children in groupby(node.children, is_standalone):
        if standalone:
            yield from children
            continue
        para = Node("p", node, furniture=node.furniture)
        para.children = list(children)
        _compute_node_counts([para])
        if para.chars:
            para.density = composite_density(
                para.chars, para.tags, para.link_chars, para.link_tags, link_ratio
            )
            yield para


def _is_heading(node: Node) -> bool:
    """Return whether ``node`` is a non-boilerplate heading, or wraps one and has no other text."""
    while node and node.tag not in HEADING_TAGS:
        node = next(
            (
                child
                for child in node.children
                if isinstance(child, Node) and child.chars == node.chars
            ),
            None,
        )
    return bool(node) and not node.furniture


def _iter_text_blocks(region: Node, threshold: float) -> Iterator[str]:
    """Yield the text of each block, skipping boilerplate and link-heavy containers at or below the threshold."""
    stack, parts = [None, region], []
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            parts.append(item)
            continue
        if parts and (item is None or item.tag in BLOCK_TAGS):
            yield " ".join("".join(parts).split())
            parts = []
        if (
            item is None
            or item.furniture
            or item is not region
            and _is_link_heavy_container(item, threshold)
        ):
            continue
        if item.tag in BLOCK_TAGS:
            stack.append(None)
        stack.extend(reversed(item.children))


def _is_link_heavy_container(node: Node, threshold: float) -> bool:
    is_container = node.tag in ("div", "ol", "section", "table", "ul")
    return (
        is_container
        and node.density <= threshold
        and 3 * node.link_chars > 2 * node.chars
    )
