"""Labelled training pages: synthetic layouts, and real pages weakly labelled from their markup."""

from collections.abc import Iterator
from random import Random

from tallyhouse.llm.common import prose
from tallyhouse.llm.html import names
from tallyhouse.llm.html.blocks import Block, extract_leaf_blocks
from tallyhouse.llm.html.context import build_tag_paths

Example = tuple[list[Block], list[bool]]

# Prefixes each block of a synthetic article; stripped when the labels are extracted.
_MAIN_CONTENT_MARKER = "\ue000"

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "comments": "section",
}
# Paragraph markup styles, weighted by how many sites out of twenty use each.
_PARAGRAPH_TEMPLATE_WEIGHTS = {
    "<p>{}</p>": 14,
    "<div>{}</div>": 2,
    "<div><p>{}</p></div>": 2,
    "{}<br>": 2,
}
_NEUTRAL_WORDS = (
    "wrapper container page site inner row col grid box item list block left".split()
)

# Common boilerplate phrases.
_PHRASES = {
    "menu": (
        "Home",
        "About",
        "Contact",
        "News",
        "Next",
        "Previous",
        "Startseite",
        "Accueil",
    ),
    "header": ("Skip to content", "Sign in", "Welcome to"),
    "footer": (
        "&copy; 2020",
        "All rights reserved.",
        "Privacy policy",
        "Terms",
        "Impressum",
    ),
    "sidebar": ("Related articles", "Most read", "You may also like", "Read more"),
    "notice": (
        "We use cookies to improve your experience.",
        "Accept all cookies",
        "Notice:",
    ),
    "advert": ("Advertisement", "Sponsored", "Buy now", "Special offer", "Anzeige"),
    "form": (
        "Subscribe to our newsletter",
        "Your email",
        "Search",
        "Submit",
        "Sign up",
    ),
    "comments": ("Comments", "Leave a reply", "Reply", "says:", "wrote:", "2 days ago"),
    "sharing": ("Share this", "Follow us", "Posted by", "Tags:"),
}


def generate_synthetic_pages(count: int, seed: int = 0) -> Iterator[Example]:
    """Yield random labelled pages that use semantic tags, semantic class names, both or neither."""
    rng = Random(seed)
    sentence_pool = [prose.generate_sentences(rng, 1, 1) for _ in range(2000)]
    for _ in range(count):
        blocks = extract_leaf_blocks(_SyntheticLayout(rng, sentence_pool).page())
        unmarked = [
            block._replace(text=block.text.removeprefix(_MAIN_CONTENT_MARKER))
            for block in blocks
        ]
        yield unmarked, [
            block.text.startswith(_MAIN_CONTENT_MARKER) for block in blocks
        ]


def self_labelled(html: str) -> Example | None:
    """Label the non-boilerplate blocks inside a page's `<article>` as main content.

    Return None unless the page has exactly one `<article>` and it contains main content.
    """
    blocks = extract_leaf_blocks(html)
    is_main = [
        context.in_article and (block.element.tag == "h1" or not context.in_furniture)
        for context, block in zip(build_tag_paths(blocks).settings, blocks)
    ]
    return (
        (blocks, is_main)
        if html.lower().count("<article") == 1 and any(is_main)
        else None
    )


class _SyntheticLayout:
    """Page generator for one synthetic site with randomly chosen markup conventions."""

    def __init__(self, rng: Random, sentences: list[str]):
        self._random, self._sentences = rng, sentences
        self._tags, self._classes = self._chance(0.55), self._chance(0.7)
        self._paragraph = rng.choices(
            list(_PARAGRAPH_TEMPLATE_WEIGHTS), _PARAGRAPH_TEMPLATE_WEIGHTS.values()
        )[0]

    def page(self) -> str:
        layout_weights = {
            self._in_columns: 80,
            self._in_a_table: 7,
            self._flat: 7,
            self._bare: 6,
        }
        return self._random.choices(list(layout_weights), layout_weights.values())[0]()

    def _in_columns(self) -> str:
        top = self._some(notice=0.3, header=0.6, menu=0.85, advert=0.4)
        main_column = self._article() + self._some(
            sharing=0.2, sidebar=0.25, comments=0.5, form=0.2
        )
        if self._chance(0.5):
            main_column = self._box(
                "main", ["main", "content"], self._some(menu=0.2) + main_column
            )
        columns = [main_column, self._some(sidebar=0.5, advert=0.2)]
        self._random.shuffle(columns)
        body = (
            top + self._wrapped("".join(columns)) + self._some(footer=0.9, notice=0.2)
        )
        return f"<html><body>{self._wrapped(body)}</body></html>"

    def _in_a_table(self) -> str:
        def render_cell(*kinds: str) -> str:
            return (
                f"<td>{self._contents(self._random.choice(kinds))}</td>"
                * self._chance(0.8)
            )

        article = f"<td>{self._headline()}{self._running_text(1, 12)}</td>"
        main_row = (
            render_cell("menu") + article + render_cell("sidebar", "advert", "sharing")
        )
        rows = render_cell("header", "menu"), main_row, render_cell("footer", "sharing")
        return f"<html><body><table><tr>{'<tr>'.join(rows)}</table></body></html>"

    def _flat(self) -> str:
        article = self._headline() + self._running_text(1, 12)
        footer = f"<p>{self._links(2)}</p>" * self._chance(0.6) + self._some(
            footer=0.6, comments=0.2
        )
        return f"<html><body>{self._links(2)}{article}{footer}</body></html>"

    def _bare(self) -> str:
        return "<html><body>" * self._chance(0.5) + self._running_text(1, 4)

    def _headline(self) -> str:
        tag = self._random.choice(("h1",) * 8 + ("h2", "h2", "div"))
        return f"<{tag}>{_MAIN_CONTENT_MARKER}{self._words(8)}</{tag}>" * self._chance(
            0.93
        )

    def _article(self) -> str:
        header = self._headline()
        is_header_outside = self._chance(0.12)
        if header.startswith("<h1>") and self._chance(0.3):
            has_lead = self._tags and not is_header_outside and self._chance(0.7)
            header += f"<p>{_MAIN_CONTENT_MARKER}{self._text(3)}</p>" * has_lead
            header = self._box(
                "header", ["header"], header + self._some(self._tags, sharing=0.6)
            )
        body = self._running_text(1, self._random.choice((2, 6, 12, 30)))
        for _ in range(
            self._random.choice((0, 0, 1, 2)) if self._tags or self._classes else 0
        ):
            boilerplate_kind = self._random.choice(
                ("advert", "advert", "sidebar", "form", "notice", "menu")
            )
            body += self._part(boilerplate_kind, telling=True) + self._running_text(
                1, 5
            )
        if self._chance(0.3):
            sections = [
                body,
                *(self._running_text(1, 6) for _ in range(self._random.randrange(3))),
            ]
            body = "".join(
                self._box("section", names.CONTENT_WORDS, section)
                for section in sections
            )
        if self._tags and self._chance(0.3):
            body += "".join(
                self._titled_section() for _ in range(self._random.randint(1, 3))
            )
        if self._tags or self._classes:
            body += self._some(telling=True, sharing=0.2, footer=0.1, comments=0.15)
        if is_header_outside:
            return header + self._box("article", names.CONTENT_WORDS, body)
        return self._box("article", names.CONTENT_WORDS, header + body)

    def _titled_section(self) -> str:
        """Generate an article section whose id is its topic, which may resemble a boilerplate name."""
        words = [
            self._random.choice(sorted(names.TOPIC_WORDS)),
            prose.word(self._random),
        ]
        slug = "-".join(self._random.sample(words, self._random.randint(1, 2)))
        title = _MAIN_CONTENT_MARKER + slug.replace("-", " ").capitalize()
        text = self._running_text(1, 4)
        if self._chance(0.25):
            return f'<h2 id="{slug}">{title}</h2>{text}'
        tag = self._random.choice(("section", "section", "div"))
        return f'<{tag} id="{slug}"><h2>{title}</h2>{text}</{tag}>'

    def _running_text(self, min_passages: int, max_passages: int) -> str:
        return "".join(
            self._passage()
            for _ in range(self._random.randint(min_passages, max_passages))
        )

    def _passage(self) -> str:
        draw = self._random.random()
        if draw < 0.05:
            return f"<ul>{''.join(f'<li>{_MAIN_CONTENT_MARKER}{self._words(9)}' for _ in range(3))}</ul>"
        if draw < 0.07:
            return f"<table><tr>{''.join(f'<td>{_MAIN_CONTENT_MARKER}{self._words(3)}' for _ in range(3))}</table>"
        if draw < 0.09:
            outer_tag, inner_tag = self._random.choice(
                (("blockquote", "p"), ("figure", "figcaption"))
            )
            return f"<{outer_tag}><{inner_tag}>{_MAIN_CONTENT_MARKER}{self._text(2)}</{outer_tag}>"
        if draw < 0.19:
            tag = self._random.choice(("h2", "h2", "h3", "h4", "blockquote", "pre"))
            return f"<{tag}>{_MAIN_CONTENT_MARKER}{self._words(9)}</{tag}>"
        if draw < 0.32:
            text = self._phrase(self._random.choice(list(_PHRASES)))
        elif draw < 0.45:
            text = f"{self._text(2)} {self._link(4)} {self._text(1)}"
        else:
            text = self._text(6)
        return self._paragraph.format(_MAIN_CONTENT_MARKER + text)

    def _some(self, telling: bool = False, **probabilities: float) -> str:
        selected = (
            kind
            for kind, probability in probabilities.items()
            if self._chance(probability)
        )
        return "".join(self._part(kind, telling) for kind in selected)

    def _part(self, kind: str, telling: bool) -> str:
        if kind == "advert" and self._chance(0.25):
            tag, name = map(
                self._random.choice, (("span", "ins"), names.BOILERPLATE_WORDS[kind])
            )
            return f'<{tag} class="{name}">{self._phrase(kind)} {self._text(2)}</{tag}>'
        tag = _SEMANTIC_TAGS.get(kind, "div")
        inner_html = self._wrapped(self._contents(kind))
        needs_name = telling and tag not in names.BOILERPLATE_TAGS
        return self._box(tag, names.BOILERPLATE_WORDS[kind], inner_html, needs_name)

    def _contents(self, kind: str) -> str:
        phrase = self._phrase(kind)
        item_range = range(self._random.randint(1, 5))
        heading = f"<h3>{phrase}</h3>" * self._chance(0.7)
        if kind == "menu":
            return self._links(2)
        if kind == "form":
            return f"<p>{phrase}</p><label>{self._words(3)}</label><button>{phrase}</button>"
        if kind == "comments":
            return heading + "".join(self._comment() for _ in item_range)
        if kind == "sidebar" and self._chance(0.25):
            return heading + "".join(self._teaser() for _ in item_range)
        if kind == "sidebar" and self._chance(0.7):
            return heading + self._links(8) + f"<p>{self._text(3)}" * self._chance(0.4)
        if kind == "header" and self._chance(0.4):
            return f"<h1>{self._random.choice((self._link, self._words))(3)}</h1><p>{phrase}</p>"
        text = self._random.choice((phrase, self._text(4), f"{phrase} {self._text(2)}"))
        text += f" {self._link(3)}" * self._chance(0.3)
        return (
            f"<p>{text}</p>" * self._random.randint(1, 2) if self._chance(0.5) else text
        )

    def _teaser(self) -> str:
        tag = self._random.choice(("article", "div"))
        return f"<{tag}><h3>{self._link(8)}</h3><p>{self._text(2)}</p></{tag}>"

    def _comment(self) -> str:
        text = f"<p>{self._text(5)}</p>"
        if self._chance(0.3):
            text = self._box("div", ["content", "body", "text"], text)
        author = (
            f"<div>{self._link(2)} {self._phrase('comments')}</div>" * self._chance(0.6)
        )
        tag = self._random.choice(("div", "div", "li", "article"))
        return self._box(tag, ["comment", "comment", "item"], author + text)

    def _box(
        self, tag: str, words: list[str], inner_html: str, needs_name: bool = False
    ) -> str:
        name = prose.word(self._random) if self._chance(0.5) else ""
        is_named = (
            needs_name or self._classes and not (self._tags and self._chance(0.4))
        )
        if is_named:
            name = self._random.choice(words)
            if self._chance(0.4):
                name += "-" + self._random.choice(
                    [*_NEUTRAL_WORDS, prose.word(self._random)]
                )
        tag = tag if self._tags and not (is_named and self._chance(0.2)) else "div"
        return f'<{tag} {"id" if self._chance(0.2) else "class"}="{name}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str) -> str:
        while self._chance(0.25):
            name = (
                self._random.choice([*_NEUTRAL_WORDS, "content"])
                if self._classes
                else ""
            )
            inner_html = f'<div class="{name}">{inner_html}</div>'
        return inner_html

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self._random.randint(1, 7))]
        if self._chance(0.4):
            return self._random.choice((" | ", " | ", "<br>")).join(links) + "<br>"
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(max_words)}</a>'

    def _phrase(self, kind: str) -> str:
        return (
            self._random.choice(_PHRASES[kind]) if self._chance(0.5) else self._words(4)
        )

    def _words(self, max_words: int) -> str:
        words = self._text(1).split()[: self._random.randint(1, max_words)]
        return " ".join(words).rstrip(".") + "." * self._chance(0.3)

    def _text(self, max_sentences: int) -> str:
        return " ".join(
            self._random.choices(
                self._sentences, k=self._random.randint(1, max_sentences)
            )
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
