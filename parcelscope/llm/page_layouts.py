"""Synthetic labelled pages in common layouts, used as training data for unlabelled corpora.

Each example surrounds an article with typical boilerplate, marked up with semantic tags,
descriptive class names or opaque class names. The extractor uses only structural features, so the
text is a placeholder: article blocks repeat one letter and all other blocks repeat another.
"""

import random

_MAIN, _OTHER = "m", "x"

# Maps each page section to its semantic tag, followed by commonly used class names.
_MARKUP = {
    "article": (
        "article",
        "content",
        "post",
        "entry-content",
        "story-body",
        "main",
        "article",
    ),
    "menu": ("nav", "menu", "main-nav", "navbar", "breadcrumbs", "pagination"),
    "header": ("header", "site-header", "masthead", "topbar"),
    "footer": ("footer", "site-footer", "copyright", "legal"),
    "sidebar": ("aside", "sidebar", "widget", "related-posts", "right-rail"),
    "notice": ("div", "cookie-banner", "notice", "consent", "modal"),
    "advert": ("div", "ad", "ad-slot", "sponsored-content", "promo"),
    "form": ("form", "newsletter", "search", "login"),
    "comments": ("section", "comments", "comment-list", "discussion"),
    "sharing": ("div", "share", "post-meta", "tags", "social-links"),
}

# Page templates with top, middle and bottom placeholders, mapped to their sampling weights.
_SHELLS = {
    "{}{}{}": 10,
    "<div>{}{}{}</div>": 5,
    "<table><tr><td>{}<tr><td>{}<tr><td>{}</table>": 3,
    "<form>{}{}{}</form>": 1,
    '<div class="page nav-open">{}{}{}</div>': 1,
}


def is_article_text(block: str) -> bool:
    """Return whether a text block from `example_page` belongs to the article."""
    return _MAIN in block


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.draw = rng
        self.style = rng.choice(["tags", "tags", "classes", "classes", "plain"])

    def prose(self, letter: str, min_words: int, max_words: int) -> str:
        """Generate placeholder text about as long as `min_words` to `max_words` words."""
        n_words = min_words * (max_words / min_words) ** self.draw.random()
        return letter * round(n_words * self.draw.uniform(3, 7))

    def paragraph(
        self, letter: str, min_words: int, max_words: int, tag: str = "p"
    ) -> str:
        inline = self.draw.choice(["", "", "", "", "a", "b"])
        extra = f" <{inline}>{self.prose(letter, 1, 3)}</{inline}>" if inline else ""
        return f"<{tag}>{self.prose(letter, min_words + 8 * (inline == 'a'), max_words + 8)}{extra}</{tag}>"

    def heading(self, letter: str, level: int) -> str:
        return f"<h{level}>{self.prose(letter, 1, 12)}</h{level}>"

    def links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self.prose(_OTHER, 1, max_words)}</a>'
            for _ in range(self.draw.randint(2, 6))
        ]
        list_html = "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"
        return self.draw.choice([list_html, list_html, " | ".join(links)])

    def maybe(self, probability: float, html: str) -> str:
        return html if self.draw.random() < probability else ""

    def wrap(self, part: str, inner_html: str) -> str:
        tag, *class_names = _MARKUP[part]
        if self.style == "plain" and tag != "form":
            return f'<div class="c{self.draw.randrange(99)}">{inner_html}</div>'
        if tag == "form" or (self.style == "tags" and tag not in ("div", "section")):
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{self.draw.choice(class_names)}">{inner_html}</div>'

    def comment(self) -> str:
        tag = self.draw.choice(["div", "article"]) if self.style == "tags" else "div"
        class_name = (
            ""
            if self.style == "plain"
            else self.draw.choice(["", "comment", "post", "text"])
        )
        author = f"<div><b>{self.prose(_OTHER, 1, 3)}</b></div>"
        inner_html = self.maybe(0.7, author) + self.paragraph(_OTHER, 3, 90)
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def furniture(self, part: str) -> str:
        text = self.draw.choice(
            [self.paragraph(_OTHER, 3, 40), self.prose(_OTHER, 3, 30)]
        )
        title = self.heading(_OTHER, self.draw.choice([1, 2]))
        heading = self.maybe(0.6, self.heading(_OTHER, 3))
        button = f"<button>{self.prose(_OTHER, 1, 2)}</button>"
        inner_html = {
            "menu": lambda: self.links(2),
            "header": lambda: self.draw.choice([title, title, text])
            + self.maybe(0.5, self.links(2)),
            "footer": lambda: self.maybe(0.5, self.links(3)) + text,
            "sidebar": lambda: heading
            + self.maybe(0.5, text)
            + self.maybe(0.8, self.links(9)),
            "notice": lambda: text + self.maybe(0.6, button),
            "advert": lambda: self.draw.choice([text, f'<a href="/">{text}</a>']),
            "form": lambda: self.maybe(0.5, text)
            + f"<label>{_OTHER * 5}</label><input>{button}",
            "comments": lambda: heading
            + "".join(self.comment() for _ in range(self.some(8))),
            "sharing": lambda: self.links(2),
        }[part]()
        return self.wrap(part, inner_html)

    def some(self, max_count: int) -> int:
        return round(max_count ** self.draw.random())

    def several(self, probability: float, *parts: str) -> str:
        return "".join(
            self.furniture(part) for part in parts if self.draw.random() < probability
        )

    def article_block(self, tag: str) -> str:
        def render_items(item_tag: str) -> str:
            texts = [self.prose(_MAIN, 1, 14) for _ in range(self.draw.randint(2, 4))]
            return "".join(f"<{item_tag}>{text}</{item_tag}>" for text in texts)

        factories = [
            lambda: self.paragraph(_MAIN, 1, 160, tag),
            lambda: self.heading(_MAIN, 2),
            lambda: f"<ul>{render_items('li')}</ul>",
            lambda: f"<table><tr>{render_items('th')}</tr><tr>{render_items('td')}</tr></table>",
            lambda: f"<blockquote>{self.paragraph(_MAIN, 5, 60)}</blockquote>",
            lambda: f"<section>{self.heading(_MAIN, 2)}{self.paragraph(_MAIN, 9, 90)}</section>",
            lambda: self.furniture("sharing" if self.style == "plain" else "advert"),
            lambda: f"<div hidden>{self.paragraph(_OTHER, 3, 40)}</div>",
        ]
        return self.draw.choices(factories, [24, 3, 2, 1, 1, 1, 2, 0.5])[0]()

    def article(self) -> str:
        tag = self.draw.choice(["p", "p", "p", "div"])
        body = "".join(self.article_block(tag) for _ in range(self.some(24) - 1))
        body = (
            self.paragraph(_MAIN, 20 if self.style == "plain" else 1, 160, tag) + body
        )
        body = self.draw.choice([body, body, f"<div>{body}</div>"])
        title = self.maybe(0.9, self.heading(_MAIN, self.draw.choice([1, 1, 1, 1, 2])))
        if self.style != "plain":
            body += self.several(
                0.15, "sharing", "sidebar", "form", "notice", "footer", "comments"
            )
            title = self.draw.choice([title, title, title, self.wrap("header", title)])
        if title.startswith("<h1") and self.draw.random() < 0.15:
            return f"<div>{title}{self.wrap('article', body)}</div>"
        return self.wrap("article", title + body)

    def html(self) -> str:
        article = self.article()
        # Many sites use descriptive markup for the article but not for the surrounding boilerplate.
        self.style = self.draw.choice([self.style, self.style, "plain"])
        middle = self.several(0.2, "menu", "advert", "sidebar") + article
        middle += self.several(0.35, "sharing", "comments", "form", "sidebar", "advert")
        wrappers = ["{}", "{}", "<div>{}</div>"]
        if self.style != "plain":
            wrappers += [
                "<main>{}</main>",
                '<div class="content with-sidebar">{}</div>',
            ]
        top = self.several(0.55, "notice", "header", "menu", "advert")
        bottom = self.several(0.8, "footer") + self.several(0.15, "notice")
        template = self.draw.choices(list(_SHELLS), list(_SHELLS.values()))[0]
        return template.format(top, self.draw.choice(wrappers).format(middle), bottom)

    def fragment(self) -> str:
        """Generate a page containing only article content or only boilerplate."""
        self.style = "tags"
        paragraphs = "".join(self.paragraph(_MAIN, 1, 160) for _ in range(self.some(6)))
        return self.draw.choice(
            [
                self.prose(_MAIN, 1, 200),
                self.maybe(0.5, self.heading(_MAIN, 1)) + paragraphs,
                f"<div>{paragraphs}</div>",
                self.several(
                    0.5, "header", "menu", "advert", "form", "sidebar", "footer"
                ),
            ]
        )


def example_page(number: int) -> str:
    """Generate a deterministic example HTML page, using `number` as the seed."""
    generator = _PageGenerator(random.Random(number))
    return generator.html() if number % 4 else generator.fragment()
