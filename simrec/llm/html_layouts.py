"""Generate labelled synthetic training pages by placing real paragraphs in random site layouts.

A crawl only provides labels for pages with semantic markup, which are the easy cases. These layouts
also include descriptive class names instead of semantic tags, or no hints at all, so the labeller
has to learn from link density, length, wording and neighbouring blocks.
"""

import string
from collections.abc import Sequence
from html import escape
from random import Random

from simrec.llm.html_blocks import Block, extract_text_blocks

# Maps each page component to its semantic tag, class names and typical phrases.
PAGE_COMPONENTS = {
    "header": (
        "header",
        ["header", "masthead"],
        ["Sign in", "Skip to content", "Welcome"],
    ),
    "menu": (
        "nav",
        ["menu", "navbar", "breadcrumbs"],
        ["Home", "About us", "Contact", "Menu"],
    ),
    "notice": (
        "dialog",
        ["cookie-notice", "consent"],
        ["This site uses cookies.", "Accept all"],
    ),
    "advert": (
        "aside",
        ["ad", "sponsored", "promo"],
        ["Advertisement", "Sponsored", "Buy now!"],
    ),
    "sidebar": (
        "aside",
        ["sidebar", "related"],
        ["Related posts", "Most read", "Share this"],
    ),
    "form": (
        "form",
        ["newsletter", "search"],
        ["Subscribe to our newsletter", "Search"],
    ),
    "comments": (
        "aside",
        ["comments", "replies"],
        ["Comments", "Leave a reply", "3 comments"],
    ),
    "footer": (
        "footer",
        ["footer", "copyright"],
        ["© All rights reserved.", "Privacy policy"],
    ),
    "article": ("article", ["content", "post", "entry-content", "main"], []),
}
BLOCK_TEMPLATES = (
    "<h2>{}</h2>",
    "<h3>{}</h3>",
    "<ul><li>{}<li>{}<li>{}</ul>",
    "<ol><li>{}<li>{}</ol>",
    "<blockquote><p>{}</p></blockquote>",
    "<pre>{}</pre>",
    "<div>{}</div>",
    "<section><h2>{}</h2><p>{}</p></section>",
    "<table><tr><th>{}<td>{}<tr><td>{}<td>{}</table>",
    "<figure><figcaption>{}</figcaption></figure>",
    "<dl><dt>{}<dd>{}</dl>",
    "<hr><p>{}</p>",
)
PARAGRAPH_TEMPLATES = (
    *["<p>{}</p>"] * 6,
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "{}<br><br>",
)
COMMENT_TEMPLATES = (
    "<div><div>{}</div><p>{}</p></div>",
    "<div>{}<p>{}</p></div>",
    "<p>{} {}</p>",
)
TABLE_TEMPLATES = ("<table><tr>{}<tr>{}<tr>{}</table>", "<table><tr>{}</table>" * 3)
MAIN_CONTENT_TEMPLATES = ("<main>{}</main>", "<div id=content>{}</div>")
# Private-use character prefixed to article blocks so their labels can be recovered after parsing.
_ARTICLE_MARKER = "\ue000"


def generate_synthetic_page(
    paragraphs: Sequence[str], rng: Random
) -> tuple[list[Block], list[bool]]:
    """Generate a random page and return its blocks and labels (True for article blocks)."""
    blocks = extract_text_blocks(_SyntheticSite(paragraphs, rng).page())
    labels = [block.text.startswith(_ARTICLE_MARKER) for block in blocks]
    for block in blocks:
        block.text = block.text.removeprefix(_ARTICLE_MARKER) or block.text
    return blocks, labels


class _SyntheticSite:
    def __init__(self, paragraphs: Sequence[str], rng: Random):
        self._paragraphs, self._random = paragraphs, rng
        self._marking = rng.choice([0.0, 0.0, 0.5, 0.9, 1.0])
        self._box = rng.choice(["div", "div", "div", "section", "td", "td", "hr"])
        self._name_length = rng.choice([0, 7, 7])
        self._clutter = rng.choice([0.0, 0.5, 1.0, 1.0, 1.0, 1.0])

    def page(self) -> str:
        top = self._some(0.6, "notice", "header", "menu", "advert")
        middle = self._some(0.2, "sidebar", "menu") + self._article()
        middle += self._some(0.5, "comments", "sidebar", "advert")
        bottom = self._some(0.7, "form", "footer")
        if self._box == "td":
            return "<body>" + self._random.choice(TABLE_TEMPLATES).format(
                top, middle, bottom
            )
        middle = self._wrapped(middle)
        if self._random.random() < 0.25:
            middle = self._random.choice(MAIN_CONTENT_TEMPLATES).format(middle)
        return "<body>" + self._wrapped(top + middle + bottom)

    def _article(self) -> str:
        rng = self._random
        body = []
        paragraph_template = rng.choice(PARAGRAPH_TEMPLATES)
        for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 12, 20])):
            if rng.random() < 0.8:
                body.append(
                    paragraph_template.format(
                        self._main_text(rng.choice([3, 1000, 1000, 1000]))
                    )
                )
            else:
                template = rng.choice(BLOCK_TEMPLATES)
                texts = (
                    self._main_text(rng.randint(1, 20))
                    for _ in range(template.count("{}"))
                )
                body.append(template.format(*texts))
            if rng.random() < 0.1:
                body.append(
                    self._part(rng.choice(["advert", "form", "sidebar", "comments"]), 1)
                )
        heading_tag = rng.choice(["h1", "h1", "h2"])
        has_title = rng.random() < 0.4 + self._clutter / 2
        title = (
            f"<{heading_tag}>{self._main_text(9)}</{heading_tag}>" if has_title else ""
        )
        if self._box != "td" and rng.random() < 0.7 - self._clutter / 2:
            # Plain pages put text directly in the body, sometimes without an enclosing paragraph.
            bare_text = self._main_text(1000) if rng.random() < 0.2 else ""
            return title + bare_text + "".join(body[bool(bare_text) :])
        if self._box == "div" and rng.random() < 0.25:
            # Some sites mark only the text below the title as content.
            return self._wrapped(
                title + self._marked("article", "".join(body), self._marking), 0.7
            )
        inner_html = self._wrapped(title, 0.2) + self._wrapped("".join(body))
        return self._marked("article", inner_html, self._marking)

    def _main_text(self, max_words: int) -> str:
        words = escape(self._words(max_words)).split(" ")
        if self._random.random() < 0.15:
            words[-1] = self._link(words[-1])
        return _ARTICLE_MARKER + " ".join(words)

    def _some(self, include_prob: float, *components: str) -> str:
        selected = (
            component
            for component in components
            if self._random.random() < include_prob * self._clutter
        )
        return "".join(self._part(component, self._marking) for component in selected)

    def _part(self, component: str, semantic_prob: float) -> str:
        rng = self._random
        phrase = rng.choice(PAGE_COMPONENTS[component][2]) if rng.random() < 0.6 else ""
        line = escape(self._words(rng.choice([1, 3, rng.randint(2, 25)])))
        if component == "comments":
            template = rng.choice(COMMENT_TEMPLATES)
            inner_html = f"<h3>{phrase}</h3>" + "".join(
                template.format(escape(self._words(2)), escape(self._words(40)))
                for _ in range(rng.randint(1, 4))
            )
        elif component == "header" and rng.random() < 0.5:
            inner_html = f"<h1>{escape(self._words(2))}</h1>{self._links(phrase)}"
        elif component == "menu":
            inner_html = self._links(phrase)
        elif component == "sidebar":
            inner_html = f"<h3>{phrase}</h3>{self._links('')}" + rng.choice(
                ["", f"<p>{line}</p>"]
            )
        else:
            template = rng.choice(["{} {}", "<p>{} {}</p>", "<div>{}</div><p>{}</p>"])
            inner_html = template.format(
                phrase, self._link(line) if rng.random() < 0.2 else line
            )
        return self._marked(component, inner_html, semantic_prob)

    def _links(self, first_text: str) -> str:
        rng = self._random
        other_texts = (
            escape(self._words(rng.randint(1, 5))) for _ in range(rng.randint(2, 6))
        )
        links = [self._link(text) for text in (first_text, *other_texts) if text]
        return (
            " | ".join(links)
            if rng.random() < 0.3
            else f"<ul><li>{'<li>'.join(links)}</ul>"
        )

    def _marked(self, component: str, inner_html: str, semantic_prob: float) -> str:
        """Wrap `inner_html` in the component's semantic tag or class, or in a generic container."""
        tag, class_names, _ = PAGE_COMPONENTS[component]
        if self._random.random() >= semantic_prob:
            return self._wrapped(inner_html, 1, self._box)
        if self._random.random() < 0.5:
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{self._random.choice(class_names)}">{inner_html}</div>'

    def _wrapped(
        self, inner_html: str, wrap_prob: float = 0.3, tag: str = "div"
    ) -> str:
        class_name = "".join(
            self._random.choices(string.ascii_lowercase, k=self._name_length)
        )
        wrapped = (
            f"<hr>{inner_html}<hr>"
            if tag == "hr"
            else f'<{tag} class="{class_name}">{inner_html}</{tag}>'
        )
        return wrapped if self._random.random() < wrap_prob else inner_html

    def _words(self, max_words: int) -> str:
        words = self._random.choice(self._paragraphs).split()
        start = self._random.randint(0, max(len(words) - max_words, 0))
        return " ".join(words[start : start + max_words])

    @staticmethod
    def _link(text: str) -> str:
        return f'<a href="/">{text}</a>'
