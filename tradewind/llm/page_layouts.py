"""Training pages for the block labeller: common page layouts with invented text.

No landed page says which of its blocks are the article, so the labeller learns
from pages built here, where that is known. Layouts vary in the elements and
class names that sites use for articles and for everything around them; words
are invented, so that only structure, length and a few telling words matter.
"""

from __future__ import annotations

import random

ARTICLES = [("article", ""), ("main", ""), ("article", "post"), ("article", "entry content"), ("div", "article-body"),
            ("div", "post-content"), ("div", "entry-content"), ("section", "story"), ("div", "main-text"), ("div", "content")]
BOILERPLATE = {
    "menu": [("nav", ""), ("nav", "menu"), ("ul", "nav"), ("div", "navbar"), ("div", "breadcrumb")],
    "top": [("header", ""), ("div", "header"), ("div", "masthead")],
    "bottom": [("footer", ""), ("div", "footer"), ("footer", "site-footer")],
    "side": [("aside", ""), ("aside", "sidebar"), ("div", "sidebar"), ("div", "related"), ("div", "widget")],
    "advert": [("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "sponsored"), ("div", "promo banner")],
    "notice": [("div", "cookie-notice"), ("div", "consent"), ("div", "notice"), ("div", "popup")],
    "form": [("form", ""), ("form", "newsletter"), ("form", "search"), ("div", "subscribe")],
    "comments": [("section", "comments"), ("div", "comments"), ("div", "comment-list"), ("ol", "comments")],
}
TELLING = {"notice": "cookies accept privacy policy consent", "form": "email subscribe newsletter search sign",
           "bottom": "© copyright reserved rights terms", "comments": "reply says comment", "advert": "sponsored buy offer"}


def _words(rng: random.Random, low: int, high: int) -> str:
    letters = "abcdefghijklmnopqrstuvwxyzäéñ"
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(rng.randint(low, high))) + "."


def training_page(seed: int) -> tuple[str, set[str]]:
    """A page and the texts of its article's blocks."""
    rng = random.Random(seed)
    main: set[str] = set()

    def own(low: int, high: int) -> str:
        text = _words(rng, low, high)
        main.add(text)
        return text

    def boilerplate(kind: str) -> str:
        tag, names = rng.choice(BOILERPLATE[kind])
        telling = TELLING.get(kind, "").split()
        items = []
        for _ in range(rng.choice([1, 1, 3, 6]) if kind != "menu" else rng.randint(3, 9)):
            text = _words(rng, 1, 4 if kind == "menu" else 40 if kind in ("comments", "advert", "side") else 14)
            text = f"{rng.choice(telling)} {text}" if telling and rng.random() < 0.6 else text
            inner = f'<a href="/x">{text}</a>' if kind == "menu" or rng.random() < 0.2 else text
            wrap = rng.choice(["li", "li", "div"]) if kind == "menu" else rng.choice(["p", "div", "li", ""])
            items.append(f"<{wrap}>{inner}</{wrap}>" if wrap else inner + "<hr>")
        body = "".join(items)
        if kind == "menu" and tag != "ul" and rng.random() < 0.7:
            body = f"<ul>{body}</ul>"
        return f'<{tag} class="{names}">{body}</{tag}>' if names else f"<{tag}>{body}</{tag}>"

    tag, names = rng.choice(ARTICLES)
    title = f"<h1>{own(1, 12)}</h1>"
    blocks = []
    for _ in range(rng.choice([1, 2, 4, 8, 15])):
        kind = rng.random()
        if kind < 0.7:
            blocks.append(f"<p>{own(1, 90)}</p>")
        elif kind < 0.8:
            blocks.append(f"<p><b>{own(1, 20)}<br><p>{own(5, 60)}</p>")
        elif kind < 0.9:
            blocks.append(f"<h2>{own(1, 8)}</h2>")
        else:
            items = "".join(f"<li>{own(1, 15)}</li>" for _ in range(rng.randint(1, 4)))
            blocks.append(rng.choice([f"<ul>{items}</ul>", f"<blockquote>{own(3, 40)}</blockquote>"]))
        if rng.random() < 0.06:
            blocks.append(boilerplate(rng.choice(["advert", "side", "form"])))
    if rng.random() < 0.15:
        blocks.append(boilerplate("comments"))
    body = title + "".join(blocks)
    article = f'<{tag} class="{names}">{body}</{tag}>' if names else f"<{tag}>{body}</{tag}>"
    before = [boilerplate(k) for k in ("notice", "top", "menu", "advert", "side") if rng.random() < 0.45]
    after = [boilerplate(k) for k in ("side", "comments", "advert", "form", "bottom") if rng.random() < 0.45]
    return f"<html><head><title>x</title></head><body>{''.join(before)}{article}{''.join(after)}</body></html>", main
