"""Split HTML, even if malformed, into leaf text blocks in a single linear pass."""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from tallyhouse.llm.html import names

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.S,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.I) for tag in names.RAW_TEXT_TAGS
}
_NAMING_ATTRIBUTE = re.compile(
    r"""\s(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_BY_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_HIDDEN = re.compile(r"\shidden(?![\w-])", re.I)
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{100,};?")

_BOILERPLATE = frozenset(
    word for words in names.BOILERPLATE_WORDS.values() for word in words
)
_BOILERPLATE_STEMS = tuple(word for word in _BOILERPLATE if len(word) > 5)


class AttributeHints(NamedTuple):
    """Classification hints parsed from an element's attributes.

    Attributes:
        words: tokens from its class, id, role and itemprop, and from a custom element's tag name.
        furniture: the tokens that indicate boilerplate.
        may_be_topic: whether all boilerplate tokens come from the id and could be a section topic.
    """

    words: tuple[str, ...] = ()
    furniture: frozenset[str] = frozenset()
    may_be_topic: bool = False
    is_hidden: bool = False


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with counts aggregated over its subtree."""

    tag: str
    parent: "Element | None"
    depth: int
    naming: AttributeHints
    is_unseen: bool
    blocks: int = 0
    prose: int = 0
    linked: int = 0
    headlines: int = 0


class Block(NamedTuple):
    """A run of text between block-level tags, with the number of its characters inside links."""

    text: str
    linked: int
    element: Element


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed.

    Tags not known to be block-level are treated as inline and do not split a sentence. The text of
    an inline element marked as an ad or similar becomes its own block, to be classified separately.
    """
    parser, position = _ParserState(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            parser.end_tag(tag)
        elif attributes.endswith("/") and parser.is_foreign(tag):
            continue
        elif tag in names.RAW_TEXT_TAGS:
            position = _RAW_TEXT_ENDS[tag].search(html, position).end()
        else:
            parser.start_tag(tag, attributes)
    parser.add_text(html[position:])
    return parser.finish()


@dataclass(slots=True)
class _OpenElement:
    """An open element, its buffered text, and a count of untracked nested elements with the same tag."""

    element: Element
    texts: list[str]
    linked: int = 0
    namesakes: int = 0


class _ParserState:
    """The stack of open elements. Inline elements are tracked only if their text is kept separate."""

    def __init__(self):
        self._in_link = False
        self._blocks: list[Block] = []
        self._open = [_OpenElement(Element("", None, 0, AttributeHints(), False), [])]
        self._by_tag: dict[str, list[_OpenElement]] = defaultdict(list)

    def is_foreign(self, tag: str) -> bool:
        return tag in names.FOREIGN_TAGS or any(
            map(self._by_tag.get, names.FOREIGN_TAGS)
        )

    def add_text(self, raw: str) -> None:
        current = self._open[-1]
        if current.texts or not raw.isspace():
            text = unescape(_OVERLONG_CHAR_REF.sub("�", raw)) if "&" in raw else raw
            current.texts.append(text)
            current.linked += len(text.strip()) if self._in_link else 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        if is_block := tag in names.BLOCK_TAGS:
            self._end_block()
        if tag in names.VOID_TAGS:
            return
        hints = _parse_attributes(tag, attributes)
        if is_block:
            if self._by_tag["p"] and not any(
                map(self._by_tag.get, names.NON_TEXT_TAGS)
            ):
                self._close("p")
            while self._open[-1].element.tag in names.IMPLIED_END_TAGS.get(tag, ()):
                self._close(self._open[-1].element.tag)
        if is_block or self._stands_apart(tag, hints):
            parent = self._open[-1].element
            is_hidden = (
                hints.is_hidden or parent.is_unseen or tag in names.NON_TEXT_TAGS
            )
            self._open.append(
                _OpenElement(
                    Element(tag, parent, parent.depth + 1, hints, is_hidden), []
                )
            )
            self._by_tag[tag].append(self._open[-1])
        elif self._by_tag[tag]:
            self._by_tag[tag][-1].namesakes += 1

    def end_tag(self, tag: str) -> None:
        if tag in names.BLOCK_TAGS:
            self._end_block()
        if tag in names.BLOCK_TAGS or tag == "a":
            self._in_link = False
        if (tag_stack := self._by_tag[tag]) and tag_stack[-1].namesakes:
            tag_stack[-1].namesakes -= 1
        elif tag_stack:
            self._close(tag)

    def finish(self) -> list[Block]:
        while len(self._open) > 1:
            self._close(self._open[-1].element.tag)
        self._end_block()
        return self._blocks

    def _stands_apart(self, tag: str, hints: AttributeHints) -> bool:
        """Check whether an inline element's text should be separated from the surrounding text."""
        if (
            hints.is_hidden
            or tag in names.NON_TEXT_TAGS
            or tag in names.BOILERPLATE_TAGS
        ):
            return True
        parent = self._open[-1]
        if parent.texts or parent.element.tag in names.PARAGRAPH_TAGS:
            return not hints.furniture.isdisjoint(names.BOILERPLATE_WORDS["advert"])
        return bool(hints.furniture)

    def _end_block(self) -> None:
        current = self._open[-1]
        if not current.texts:
            return
        text = " ".join("".join(current.texts).split())
        element = current.element
        if text and not element.is_unseen:
            link_chars = min(current.linked, len(text))
            self._blocks.append(Block(text, link_chars, element))
            element.blocks += 1
            element.prose += len(text) - link_chars
            element.linked += link_chars
            element.headlines += element.tag == "h1"
        current.texts, current.linked = [], 0

    def _close(self, tag: str) -> None:
        """Close the innermost open element with the given tag, along with its open descendants."""
        depth = self._by_tag[tag][-1].element.depth
        while len(self._open) > depth:
            self._end_block()
            closed = self._open.pop().element
            self._by_tag[closed.tag].pop()
            parent = closed.parent
            parent.blocks += closed.blocks
            parent.prose += closed.prose
            parent.linked += closed.linked
            parent.headlines += closed.headlines


@lru_cache(maxsize=2**12)
def _parse_attributes(tag: str, attributes: str) -> AttributeHints:
    attr_values = [
        *_NAMING_ATTRIBUTE.findall(attributes),
        ("tag", tag if "-" in tag else ""),
    ]
    words = [
        (attr.lower(), word.lower())
        for attr, value in attr_values
        for word in _NAME_WORD.findall(value)
    ]
    # "has-sidebar" and "no-ads" describe what an element contains; they don't make it boilerplate.
    boilerplate_words = [
        (attr, word)
        for (_, prev_word), (attr, word) in zip([("", ""), *words], words)
        if (word in _BOILERPLATE or word.startswith(_BOILERPLATE_STEMS))
        and prev_word not in ("has", "with", "no")
    ]
    is_hidden = _HIDDEN_BY_STYLE.search(attributes) or _HIDDEN.search(
        _QUOTED.sub("", attributes)
    )
    return AttributeHints(
        tuple(word for _, word in words),
        frozenset(word for _, word in boilerplate_words),
        all(
            attr == "id" and word in names.TOPIC_WORDS
            for attr, word in boilerplate_words
        ),
        bool(is_hidden),
    )
