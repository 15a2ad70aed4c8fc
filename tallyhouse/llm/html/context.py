"""Context features for each block: its tag path and the text statistics of its container."""

from collections import Counter
from functools import lru_cache
from math import log1p
from typing import NamedTuple

from tallyhouse.llm.html import names
from tallyhouse.llm.html.blocks import Block, Element, AttributeHints

NUM_NUMERIC_FEATURES = 14


class BlockContext(NamedTuple):
    """Context inferred from a block's ancestors.

    Attributes:
        role: `content` or `furniture` (boilerplate), from the nearest ancestor that indicates
            either; otherwise `plain`.
    """

    role: str = "plain"
    in_article: bool = False
    in_furniture: bool = False


class TagPaths(NamedTuple):
    """The paths from the root of a page to each of its blocks.

    Attributes:
        marks: a (feature, start, end) entry for each tag, attribute token and inferred role, with
            a half-open block range. A block's path has every feature whose range covers it, once.
        settings: the context of each block.
    """

    marks: list[tuple[str, int, int]]
    settings: list[BlockContext]


def build_tag_paths(page: list[Block]) -> TagPaths:
    """Build the tag paths for a page of any depth, visiting each element once."""
    contexts: dict[Element | None, BlockContext] = {None: BlockContext()}
    feature_ranges, range_ends = [], {}
    total_prose_chars = sum(len(text) - link_chars for text, link_chars, _ in page)
    for index, (_, _, leaf) in enumerate(page):
        unvisited, element = [], leaf
        while element not in contexts:
            unvisited.append(element)
            element = element.parent
        for node in reversed(unvisited):
            # An element holding the headline and most of the text is a page wrapper. Its names,
            # such as "sidebar-left", describe the page layout rather than the element's own role.
            is_shell = node.tag in ("html", "body") or (
                node.headlines > 0
                and node.blocks > 2
                and node.prose > total_prose_chars / 2
            )
            traits = node.tag, node.naming, is_shell, leaf.tag in names.HEADING_TAGS
            contexts[node], node_features = _derive_child_context(
                contexts[node.parent], *traits
            )
            for feature in node_features:
                if range_ends.get(feature, 0) <= index:
                    range_ends[feature] = index + node.blocks
                    feature_ranges.append((feature, index, index + node.blocks))
    return TagPaths(feature_ranges, [contexts[block.element] for block in page])


def measures(page: list[Block]) -> list[tuple[float, ...]]:
    """Compute numeric features per block: length, link density, container stats and relative position."""
    containers = [_find_container(block.element) for block in page]
    prose_by_container = Counter()
    for (text, link_chars, _), container in zip(page, containers):
        prose_by_container[container] += len(text) - link_chars
    max_prose_chars = max(prose_by_container.values(), default=0) + 1
    total_prose_chars = prose_by_container.total() + 1
    container_features = {
        container: (
            prose_chars / max_prose_chars,
            prose_chars / total_prose_chars,
            prose_by_container[container.parent] / max_prose_chars,
            container.linked / (container.linked + container.prose),
            container.headlines > 0,
            container.blocks == len(page),
        )
        for container, prose_chars in prose_by_container.items()
    }

    rows, after_headline = [], False
    for (text, link_chars, element), container, previous in zip(
        page, containers, [None, *containers]
    ):
        after_headline = after_headline or element.tag == "h1"
        depth_delta = container.depth - previous.depth if previous else 0
        scaled_length = min(log1p(len(text)), 6) / 2 - 2
        text_features = (
            scaled_length,
            3 * link_chars / len(text),
            text[-1] in ".!?",
            "©" in text,
        )
        position_features = (
            container is previous,
            depth_delta > 0,
            depth_delta < 0,
            after_headline,
        )
        rows.append(text_features + container_features[container] + position_features)
    return rows


def _find_container(element: Element) -> Element:
    """Return the nearest element that also contains other blocks, skipping single-block wrappers."""
    while element.blocks == 1 and element.parent:
        element = element.parent
    return element


@lru_cache(maxsize=2**12)
def _derive_child_context(
    outer: BlockContext,
    tag: str,
    naming: AttributeHints,
    is_shell: bool,
    starts_with_heading: bool,
) -> tuple[BlockContext, tuple[str, ...]]:
    """Return the context inside an element and the path features that the element contributes."""
    if is_shell:
        tag = "div" if tag == "form" else tag
        allowed_words = () if tag == "body" else names.CONTENT_WORDS
        naming = AttributeHints(
            tuple(word for word in naming.words if word in allowed_words)
        )
    role = _infer_role(outer, tag, naming, starts_with_heading)
    words = naming.words
    if role in ("lead", "topic"):
        # Tags and tokens don't have their usual meaning here, so learn them as separate features.
        tag = f"{role}:{tag}"
        words = [f"{role}:{word}" for word in sorted(naming.furniture)]
    child_context = BlockContext(
        role if role in ("content", "furniture") else outer.role,
        outer.in_article or tag == "article",
        outer.in_furniture or role == "furniture",
    )
    role_features = (f"role:{role}", f"role:{outer.role}>{role}") if role else ()
    return child_context, (f"<{tag}>", *words, *role_features)


def _infer_role(
    outer: BlockContext, tag: str, naming: AttributeHints, starts_with_heading: bool
) -> str | None:
    """Infer an element's role. Content may have its own header (`lead`) and titled sections (`topic`)."""
    is_content = tag in names.CONTENT_TAGS or any(
        w in names.CONTENT_WORDS for w in naming.words
    )
    if tag not in names.BOILERPLATE_TAGS and (not naming.furniture or tag == "main"):
        return "content" if is_content else None
    if outer.role == "content" or tag in names.HEADING_TAGS:
        if naming.furniture | (names.BOILERPLATE_TAGS & {tag}) == {"header"}:
            return "lead"
        is_section = (
            tag == "section"
            or starts_with_heading
            and tag not in names.BOILERPLATE_TAGS
        )
        if is_section and naming.may_be_topic:
            return "topic"
    return "furniture"
