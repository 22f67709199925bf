"""Made-up web pages that teach where main text stands.

Names help, but not everywhere: whatever surrounds an article can be called after menus or
comments, forms can hold whole pages, and many boxes have names that say nothing. On such pages
only the shape of the text tells an article from a menu, a footer or a list of comments.
"""

from __future__ import annotations

import random
from collections.abc import Callable

#: Begins every run of main text: a private character that no page uses.
MAIN = "\ue000"
MAIN_NAMES = "article content main story post entry text body article-body post-content entry-content main-content blog-post".split()
OTHER_NAMES = {
    "menu": "nav menu navigation navbar topnav main-menu breadcrumb toolbar".split(),
    "header": "header masthead site-header banner top".split(),
    "footer": "footer site-footer copyright bottom legal".split(),
    "side": "sidebar aside widget side-column related recommended more teaser".split(),
    "advert": "ad ads advert promo sponsor sponsored banner-ad".split(),
    "notice": "cookie-notice cookie consent notice popup newsletter subscribe login".split(),
    "share": "share social tags meta follow".split(),
    "comments": "comments comment-list discussion replies responses reader-comments".split(),
}
TAGS = {"menu": ["nav"], "header": ["header"], "footer": ["footer"], "side": ["aside"], "notice": ["form"], "comments": ["section"]}


class _Page:
    def __init__(self, rng: random.Random, words: list[str]):
        self.rng, self.words = rng, words
        self.named = rng.random() < 0.6  # whether this page's boxes have telling names

    def sentences(self, low: int, high: int, mark: str = "") -> str:
        left, out = self.rng.randint(low, high), []
        while left > 0:
            n = min(left, self.rng.randint(5, 18))
            out.append(" ".join(self.rng.choice(self.words) for _ in range(n)).rstrip(",") + ".")
            left -= n
        return mark + " ".join(out)

    def label(self) -> str:
        return " ".join(self.rng.choice(self.words).rstrip(",") for _ in range(self.rng.randint(1, 4)))

    def nonsense(self) -> str:
        """A name without meaning: letters of a build tool, or any word."""
        if self.rng.random() < 0.5:
            return "".join(self.rng.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(self.rng.randint(2, 7)))
        return self.rng.choice(self.words).rstrip(",")

    def box(self, inner: str, names: list[str], tags: list[str] = (), named: bool | None = None) -> str:
        named = self.named if named is None else named
        tag = self.rng.choice(tags) if tags and named and self.rng.random() < 0.5 else self.rng.choice(["div", "div", "section"])
        name = self.rng.choice(names) if named else self.nonsense()
        attribute = "" if self.rng.random() < (0.4 if tag not in ("div", "section") or not named else 0.0) else f' {self.rng.choice(["class", "id"])}="{name}"'
        return f"<{tag}{attribute}>{inner}</{tag}>"

    def links(self, low: int, high: int) -> str:
        links = [f'<a href="#">{self.label()}</a>' for _ in range(self.rng.randint(low, high))]
        if self.rng.random() < 0.6:
            return "<ul>" + "".join(f"<li>{x}</li>" for x in links) + "</ul>"
        return " ".join(links)

    def other(self, kind: str) -> str:
        rng = self.rng
        if kind == "comments":
            item = lambda: self.box(f"<{tag}>{self.label()}</{tag}><p>{self.sentences(3, 40)}</p>", ["comment", "reply"])
            tag = rng.choice(["b", "h4", "div", "span"])
            inner = rng.choice(["", f"<h3>{self.label()}</h3>"]) + "".join(item() for _ in range(rng.randint(1, 7)))
            if rng.random() < 0.3:
                inner = f"<p>{self.label()}: {self.sentences(3, 25)}</p>" * rng.randint(1, 4)
        elif kind in ("menu", "share"):
            inner = self.links(2, 9)
        elif kind == "header":
            inner = rng.choice([f"<h1>{self.label()}</h1>", f"<p>{self.label()}</p>", self.label()]) + rng.choice(["", self.links(2, 6)])
        elif kind == "side":
            teasers = "".join(f'<div><a href="#">{self.label()}</a><p>{self.sentences(3, 12)}</p></div>' for _ in range(rng.randint(1, 4)))
            inner = f"<h3>{self.label()}</h3>" + rng.choice([self.links(2, 8), teasers])
        else:
            text = self.sentences(2, 25)
            inner = rng.choice([text, f"<p>{text}</p>", f"<p>{text}</p>{self.links(1, 4)}", f"<p>{text}</p><button>{self.label()}</button>"])
        return self.box(inner, OTHER_NAMES[kind], TAGS.get(kind, ()))

    def article(self) -> str:
        rng, out = self.rng, []
        if rng.random() < 0.85:
            out.append(f"<h1>{MAIN}{self.label()}</h1>")
        # Without a telling name the article has to be one by its size.
        for _ in range(rng.randint(1 if self.named else 4, 10)):
            text = self.sentences(4, rng.choice([20, 60, 110]), MAIN)
            if rng.random() < 0.2:
                text += f' <a href="#">{self.label()}</a> {self.sentences(3, 20)}'
            out.append(f"<p>{text}</p>")
            if rng.random() < 0.12:
                out.append(f"<h2>{MAIN}{self.label()}</h2>")
            if rng.random() < 0.08:
                out.append("<ul>" + "".join(f"<li>{self.sentences(2, 12, MAIN)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>")
            if rng.random() < 0.08:
                out.append(self.other(rng.choice(["advert", "side", "share", "notice"])))
        return self.box("".join(out), MAIN_NAMES, ["article", "main"])

    def around(self, inner: str) -> str:
        """An element around the article and more, with any name at all."""
        kind: Callable = lambda: self.rng.choice(self.rng.choice([MAIN_NAMES, *OTHER_NAMES.values()]))
        name = self.rng.choice([self.nonsense, lambda: f"has-{kind()}", lambda: f"page-with-{kind()}", lambda: f"{kind()}-top", kind, lambda: "wrapper"])()
        tag = self.rng.choice(["div", "div", "div", "form", "section"])
        return f'<{tag} class="{name}">{inner}</{tag}>'


def training_page(rng: random.Random, words: list[str]) -> str:
    """A page; runs of main text begin with ``MAIN``."""
    page = _Page(rng, words)
    some = lambda kinds, most: "".join(page.other(k) for k in rng.sample(kinds, rng.randint(0, most)))
    inner = page.article()
    if rng.random() < 0.5:
        inner = page.around(some(["side", "share", "advert"], 1) + inner + some(["comments", "side", "share"], 2))
    before, after = some(["menu", "header", "notice", "advert", "side"], 4), some(["comments", "side", "advert", "share", "notice"], 3)
    inner = before + inner + after + (page.other("footer") if rng.random() < 0.8 else "")
    for _ in range(rng.choice([0, 0, 1, 2])):
        inner = page.around(inner)
    name = page.around("").split('"')[1]
    return f"<html><head><title>{page.label()}</title></head>" + rng.choice(["<body>", f'<body class="{name}">']) + inner + "</body></html>"
