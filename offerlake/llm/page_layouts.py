"""Generates synthetic labelled pages with common web layouts and random text.

Labelled pages from a crawl tend to come from only a few sites. Synthetic pages expose the extractor to other markup
conventions, including nested `div`s without semantic class names, where text and structure are the only signals.
"""

import random
from string import ascii_lowercase

from offerlake.llm.page_parts import PART_NAMES, PART_TAGS


def generate_example_pages(count: int, seed: int = 0) -> list[tuple[str, list[str]]]:
    """Generate `count` random pages as `(html, main text blocks)` pairs."""
    rng = random.Random(seed)
    return [_LayoutGenerator(rng).page() for _ in range(count)]


class _LayoutGenerator:
    def __init__(self, rng: random.Random):
        self._rng, self._main = rng, []
        # Probabilities that this site uses semantic tags and semantic class names.
        self._tag_rate, self._name_rate = rng.choice(
            [(0.9, 0.3), (0.9, 0.9), (0, 1), (0.3, 0.9), (0, 0)]
        )
        # On some pages the comments and teasers are far longer than the article.
        self._wordiness = rng.choice([1, 1, 4]) if self._name_rate else 1

    def page(self) -> tuple[str, list[str]]:
        if self._rng.random() < 0.08:
            return self._plain_page(), self._main
        article = self._article()
        middle = self._some(self._sidebar, self._advert, self._menu) + article
        middle += self._some(self._comments, self._sidebar, self._advert, self._form)
        for _ in range(self._rng.randint(0, 2)):
            middle = self._part("wrapper", middle)
        top = self._some(self._notice, self._header, self._menu, self._advert)
        return (
            f"<html><body>{top}{middle}{self._some(self._footer, self._footer, self._notice)}",
            self._main,
        )

    def _plain_page(self) -> str:
        """Generate a page with text directly in the body and minimal boilerplate."""
        body = (
            self._several(self._paragraph, 1, 4)
            if self._rng.random() < 0.6
            else self._loose_text()
        )
        return (
            self._some(self._menu)
            + body
            + (self._some(self._footer) if self._name_rate else "")
        )

    def _article(self) -> str:
        rng = self._rng
        title = (
            self._content(rng.choice(["h1", "h1", "h1", "h2"]), self._words(3, 12))
            if rng.random() < 0.9
            else ""
        )
        builders = [
            self._paragraph,
            self._subheading,
            self._list,
            self._quote,
            self._table,
            self._insert,
        ]
        body = self._paragraph() if rng.random() < 0.9 else self._loose_text()
        body += "".join(
            builder()
            for builder in rng.choices(
                builders, [20, 2, 1, 1, 1, 2], k=rng.randint(0, 10)
            )
        )
        title = (
            f"<header>{title}</header>"
            if rng.random() < 0.2 * self._tag_rate
            else title
        )
        body = self._part("article", body) if rng.random() < 0.3 else body
        return self._part("article", title + body + self._insert())

    def _paragraph(self) -> str:
        rng = self._rng
        text = rng.choices(
            [self._sentences(1, 6), self._words(1, 6) + ".", self._words(1, 40)],
            [7, 2, 1],
        )[0]
        link = self._words(1, 4) if len(text) > 60 and rng.random() < 0.3 else ""
        self._main.append(f"{link} {text}".strip())
        return f'<p><a href="/">{link}</a> {text}</p>'

    def _loose_text(self) -> str:
        self._main.append(self._sentences(1, 8))
        return self._main[-1]

    def _subheading(self) -> str:
        return self._content(self._rng.choice(["h2", "h3", "h4"]), self._words(1, 7))

    def _list(self) -> str:
        tag = self._rng.choice(["ul", "ol"])
        return f"<{tag}>{self._several(lambda: self._content('li', self._words(2, 15)), 2, 6)}</{tag}>"

    def _quote(self) -> str:
        return self._content(
            self._rng.choice(["blockquote", "pre", "figcaption", "div"]),
            self._sentences(1, 3),
        )

    def _table(self) -> str:
        return f"<table><tr>{self._several(lambda: self._content('td', self._words(1, 5)), 2, 8)}</table>"

    def _insert(self) -> str:
        """Generate optional in-article boilerplate. Without semantic markup, only links are distinguishable."""
        semantic_builders = (
            [self._advert, self._form, self._comments, self._footer, self._notice]
            if self._name_rate
            else []
        )
        return (
            self._rng.choice([self._menu, self._sidebar, *semantic_builders])()
            if self._rng.random() < 0.6
            else ""
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 2))

    def _header(self) -> str:
        tag = self._rng.choice(["div", "p", "h1", "h2"])
        return self._part(
            "header",
            f"<{tag}>{self._words(1, 6)}</{tag}>" + self._some(self._menu, self._form),
        )

    def _footer(self) -> str:
        copyright_notice = self._maybe_paragraph(f"&copy; {self._sentences(1, 2)}")
        return self._part(
            "footer", self._some(lambda: self._links(1, 2)) + copyright_notice
        )

    def _sidebar(self) -> str:
        teaser = self._some(lambda: f"<p>{self._sentences(1, 3 * self._wordiness)}</p>")
        return self._part(
            "sidebar", f"<h3>{self._words(1, 3)}</h3>" + (teaser or self._links(3, 9))
        )

    def _notice(self) -> str:
        button = self._some(lambda: f"<button>{self._words(1, 2)}</button>")
        return self._part(
            "notice", self._maybe_paragraph(self._sentences(1, 2)) + button
        )

    def _advert(self) -> str:
        link = self._some(lambda: f'<a href="/">{self._words(1, 4)}</a>')
        return self._part("advert", self._maybe_paragraph(self._sentences(1, 2)) + link)

    def _form(self) -> str:
        controls = f"<label>{self._words(1, 3)}</label><input><button>{self._words(1, 2)}</button>"
        return self._part(
            "form", self._some(lambda: f"<p>{self._sentences(1, 1)}</p>") + controls
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._some(
                lambda: f'<div><a href="/">{self._words(1, 2)}</a></div>'
            )
            text = self._sentences(1, 5 * self._wordiness)
            if self._name_rate and self._rng.random() < 0.3:
                return f"<p>{text}</p>"
            return self._part("comment", author + self._maybe_paragraph(text))

        tag = self._rng.choice(["h2", "h3", "div"])
        return self._part(
            "comments",
            f"<{tag}>{self._words(0, 2)}</{tag}>{self._several(build_comment, 1, 5)}",
        )

    def _links(self, min_words: int, max_words: int) -> str:
        item_template, list_template = self._rng.choice(
            [("<li>{}</li>", "<ul>{}</ul>"), ("{} ", "{}")]
        )
        links = self._several(
            lambda: item_template.format(
                f'<a href="/">{self._words(min_words, max_words)}</a>'
            ),
            2,
            7,
        )
        return list_template.format(links)

    def _part(self, part_type: str, inner_html: str) -> str:
        rng = self._rng
        tag = (
            rng.choice(PART_TAGS.get(part_type, ["div"]))
            if rng.random() < self._tag_rate
            else "div"
        )
        needs_class = (
            self._name_rate
            and tag in ("div", "section")
            and part_type not in ("article", "wrapper")
        )
        class_name = (
            rng.choice(PART_NAMES[part_type])
            if needs_class or rng.random() < self._name_rate
            else ""
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _content(self, tag: str, text: str) -> str:
        self._main.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _maybe_paragraph(self, text: str) -> str:
        return self._rng.choice([text, f"<p>{text}</p>"])

    def _some(self, *builders) -> str:
        return "".join(builder() for builder in builders if self._rng.random() < 0.45)

    def _several(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self._rng.randint(min_count, max_count))
        )

    def _sentences(self, min_count: int, max_count: int) -> str:
        return self._several(
            lambda: f"{self._words(4, 18)}. ", min_count, max_count
        ).strip()

    def _words(self, min_count: int, max_count: int) -> str:
        word_lengths = self._rng.choices(
            range(2, 9), k=self._rng.randint(min_count, max_count)
        )
        return " ".join(
            "".join(self._rng.choices(ascii_lowercase, k=length))
            for length in word_lengths
        )
