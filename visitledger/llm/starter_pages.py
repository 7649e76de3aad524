"""Synthetic pages in common layouts, with their main text, for training without labelled data.

The words are placeholders, since the model sees only structure, names and lengths. Sections are
marked by semantic tags, by descriptive classes or not at all, so the model depends on neither.
"""

import random

# Semantic tag and common class names for each page section.
_PAGE_SECTIONS = {
    "masthead": ("header", "header site-header masthead"),
    "menu": ("nav", "nav menu main-menu breadcrumb"),
    "notice": ("div", "cookie-notice consent alert"),
    "advert": ("div", "ad advert sponsor promo article-ad"),
    "sidebar": ("aside", "sidebar widget"),
    "related": ("aside", "related share related-posts post-tags"),
    "form": ("form", "newsletter search"),
    "comments": ("section", "comments post-comments discussion"),
    "comment": ("article", "comment reply comment-content"),
    "footer": ("footer", "footer site-footer legal"),
    "main": ("main", "main content main-content page"),
    "article": ("article", "article post entry story"),
    "heading": ("header", "entry-header post-title title"),
    "body": ("div", "entry-content article-body text"),
    "wrapper": ("div", "wrapper container row has-sidebar"),
}


def generate_starter_pages(count: int, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``count`` pairs of HTML and expected main text."""
    return [
        _PageGenerator(random.Random(f"{seed}/{index}")).render()
        for index in range(count)
    ]


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self._chance = rng
        self._style = rng.choice(["tags", "tags", "classes", "classes", "plain"])
        self._lines: list[str] = []

    def render(self) -> tuple[str, str]:
        content = self._article() if self._style == "plain" or self._maybe(0.95) else ""
        content += self._some(0.4, "related", "comments", "advert", "form")
        if self._maybe(0.5):
            content = self._part("main", content)
        columns = [
            self._some(0.2, "sidebar", "menu"),
            content,
            self._some(0.4, "sidebar"),
        ]
        if self._maybe(0.15):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</table>",
            ]
        content = "".join(columns)
        if self._maybe(0.5):
            content = self._part("wrapper", content)
        header = self._some(0.55, "notice", "masthead", "menu", "advert")
        body = (
            header
            + content
            + self._some(0.9, "footer")
            + self._some(0.2, "notice", "hidden")
        )
        if self._maybe(0.3):
            body = self._part("wrapper", body)
        return f"<html><body>{body}</body></html>", "\n".join(self._lines)

    def _article(self) -> str:
        title = (
            self._kept("h1" if self._maybe(0.85) else "h2", 1, 12)
            if self._maybe(0.9)
            else ""
        )
        if title and self._maybe(0.25):
            title = self._part("heading", title)
        sections = [
            "".join(
                self._block() for _ in range(self._chance.choice([1, 1, 2, 3, 5, 8]))
            )
            for _ in range(self._chance.choice([1, 1, 1, 2, 3]))
        ]
        if len(sections) > 1:
            sections = [f"<section>{section}</section>" for section in sections]
        body = "".join(sections)
        if self._maybe(0.35):
            body = self._part("body", body)
        boilerplate = self._some(0.15, "related")
        if self._style != "plain":
            boilerplate += self._some(
                0.12, "footer", "comments", "form", "notice", "sidebar"
            )
        article = title + body + boilerplate
        return self._part("article", article) if self._maybe(0.9) else article

    def _block(self) -> str:
        """Render a paragraph, sometimes followed by another element common in articles."""
        block = self._kept("p", 1, self._chance.choice([8, 40, 120]))
        repeats = range(self._chance.randint(2, 4))
        match self._chance.randrange(24):
            case 0 | 1:
                return block + self._kept("h2", 1, 8)
            case 2 | 3:
                return f"{block}<ul>{''.join(self._kept('li', 1, 15) for _ in repeats)}</ul>"
            case 4:
                return f"{block}<blockquote>{self._kept('p', 4, 40)}</blockquote>"
            case 5:
                rows = (
                    f"<tr>{self._kept('td', 1, 3)}{self._kept('td', 1, 6)}</tr>"
                    for _ in repeats
                )
                return f"{block}<table>{''.join(rows)}</table>"
            case 6 | 7:
                return block + self._kept("div", 3, 80)
            case 8 | 9 if self._style != "plain":
                return block + self._clutter("advert")
            case 10:
                return block + self._clutter("hidden")
        return block

    def _clutter(self, section: str) -> str:
        repeats = range(self._chance.randint(1, 4))
        links = [
            f'<a href="#">{self._words(1, 5)}</a>' for _ in range(len(repeats) + 1)
        ]
        links_html = (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._maybe(0.6)
            else " ".join(links)
        )
        filler = self._words(3, self._chance.choice([12, 30, 70]))
        filler = f"<p>{filler}</p>" if self._maybe(0.5) else filler
        match section:
            case "hidden":
                return f"<div hidden>{filler}</div>"
            case "masthead":
                inner_html = (
                    self._chance.choice([f"<h1>{links[0]}</h1>", self._words(1, 6)])
                    + links_html
                )
            case "menu":
                inner_html = links_html
            case "related":
                inner_html = (
                    f"<h3>{self._words(1, 3)}</h3>" * self._maybe(0.5) + links_html
                )
            case "sidebar" | "footer":
                inner_html = filler * self._maybe(0.8) + links_html * self._maybe(0.6)
            case "notice" | "form":
                inner_html = (
                    filler + f"<button>{self._words(1, 2)}</button>" * self._maybe(0.7)
                )
            case "comments":
                inner_html = f"<h3>{self._words(1, 3)}</h3>" * self._maybe(0.6)
                inner_html += "".join(self._clutter("comment") for _ in repeats)
            case "comment":
                author = self._chance.choice([links[0], self._words(1, 4), ""])
                inner_html = f"<div>{author}</div>" * bool(author) + filler * len(
                    repeats
                )
            case _:
                inner_html = filler + links[0] * self._maybe(0.4)
        return self._part(section, inner_html)

    def _part(self, section: str, inner_html: str) -> str:
        tag, classes = _PAGE_SECTIONS[section]
        if self._style != "tags" and tag != "form":
            tag = "div"
        use_class = self._style != "plain" and (
            tag in ("div", "section") or self._maybe(0.3)
        )
        class_name = self._chance.choice(classes.split()) if use_class else "x"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        """Render an element and append its text to the expected main text."""
        text = self._words(min_words, max_words)
        link_text = self._words(1, 3) if self._maybe(0.1) else ""
        self._lines.append(f"{text} {link_text}".strip())
        return f'<{tag}>{text} <a href="#">{link_text}</a></{tag}>'

    def _some(self, probability: float, *sections: str) -> str:
        return "".join(
            self._clutter(section) for section in sections if self._maybe(probability)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._chance.randint(min_words, max_words)
        return " ".join(
            f"w{word_id}" for word_id in self._chance.choices(range(10_000), k=count)
        )

    def _maybe(self, probability: float) -> bool:
        return self._chance.random() < probability
