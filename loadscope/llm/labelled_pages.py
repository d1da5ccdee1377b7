"""Labelled web pages to train the main-text model on.

Pages are composed from the parts that sites are built of.  Each part is tagged
as main text or not; names of classes and ids, order, lengths and wrappers vary
at random, and words are random letters, so nothing but structure is learnt.
"""

from __future__ import annotations

import random

#: Class and id names that sites give to containers of main text.
MAIN = "article post entry content main story body text page-content post-body article-body entry-content blog-post prose".split()
#: The same for each kind of other part, with the tags used.
OTHER = {
    "nav": ("nav div ul", "nav menu navbar breadcrumb breadcrumbs pagination main-menu toc links skip"),
    "header": ("header div", "header masthead site-header top banner logo branding topbar"),
    "footer": ("footer div", "footer site-footer copyright legal bottom colophon imprint"),
    "sidebar": ("aside div section", "sidebar side widget related recommended trending popular more-stories rail tags"),
    "notice": ("div section aside", "cookie notice consent gdpr alert popup modal overlay cookie-banner message"),
    "advert": ("div aside section", "ad ads advert advertisement sponsor sponsored promo promotion ad-slot"),
    "form": ("form", "newsletter subscribe signup login search contact form"),
    "comments": ("div section ol", "comments comment replies disqus respond discussion comment-list reader-comments"),
    "share": ("div ul", "share social follow share-buttons meta author byline"),
}


def compose_page(seed: int) -> tuple[str, list[int]]:
    """HTML of one page, and for each of its text blocks whether it is main text."""
    draw = random.Random(seed)
    labels: list[int] = []
    word = lambda: "".join(draw.choices("etaoinsrhldcum", k=draw.randint(2, 9)))

    def words(low: int, high: int, sentences: bool = False) -> str:
        text = " ".join(word() for _ in range(draw.randint(low, high)))
        return text.capitalize() + draw.choice(".?!...") if sentences else text

    def prose(most: int) -> str:
        return " ".join(words(3, 18, True).replace(" ", draw.choice([" ", ", "]), 1) for _ in range(draw.randint(1, most)))

    def block(tag: str, text: str, label: int) -> str:
        labels.append(label)
        return f"<{tag}>{text}</{tag}>"

    def named(names: list[str]) -> str:
        return draw.choice(["", f' class="{draw.choice(names)}"', f' id="{draw.choice(names)}"', f' class="{draw.choice(names)} {word()}"'])

    def other(kind: str) -> str:
        tags, names = OTHER[kind]
        tag, parts = draw.choice(tags.split()), []
        name = named(names.split())
        while tag in ("div", "section", "ul", "ol") and not name:
            name = named(names.split())
        if draw.random() < 0.3 and tag not in ("ul", "ol"):
            return block(tag, prose(4) if draw.random() < 0.7 else words(2, 12), 0).replace(f"<{tag}>", f"<{tag}{name}>", 1)
        for _ in range(draw.randint(1, 5)):
            style = draw.random()
            if kind in ("comments", "notice", "advert") and style < 0.7:
                parts.append(block("p", prose(6), 0))
            elif kind in ("nav", "share", "header") or style < 0.5:
                parts.append(block("li" if tag in ("ul", "ol", "nav") else "div", f'<a href="/{word()}">{words(1, 4)}</a>', 0))
            else:
                parts.append(block(draw.choice(["p", "h3", "div", "label" if kind == "form" else "p"]), prose(3) if draw.random() < 0.5 else words(1, 8), 0))
        return f"<{tag}{name}>{''.join(parts)}</{tag}>"

    def main() -> str:
        parts = [block("h1", words(3, 12), 1)]
        for _ in range(draw.randint(1, 9)):
            style = draw.random()
            if style < 0.62:
                text = prose(7)
                parts.append(block("p", text.replace(" ", f' <a href="/{word()}">{word()}</a> ', 1) if draw.random() < 0.3 else text, 1))
            elif style < 0.72:
                parts.append(block(draw.choice(["h2", "h3"]), words(1, 7), 1))
            elif style < 0.8:
                parts.append("<ul>" + "".join(block("li", words(2, 15), 1) for _ in range(draw.randint(2, 5))) + "</ul>")
            elif style < 0.88:
                parts.append("<blockquote>" + block("p", words(6, 30, True), 1) + "</blockquote>")
            elif style < 0.92:
                parts.append("<table><tr>" + "".join(block("td", words(1, 4), 1) for _ in range(3)) + "</tr></table>")
            else:
                parts.append(other(draw.choice(["advert", "sidebar", "share", "form", "notice"])))
        if draw.random() < 0.3:
            parts.append(other("comments"))
        tag = draw.choice(["article", "article", "main", "div", "section"])
        name = named(MAIN)
        while tag in ("div", "section") and not name:
            name = named(MAIN)
        return f"<{tag}{name}>{''.join(parts)}</{tag}>"

    before = draw.sample(["nav", "header", "notice", "advert", "form", "sidebar"], draw.randint(0, 4))
    after = draw.sample(["comments", "sidebar", "advert", "form", "share", "notice"], draw.randint(0, 3)) + ["footer"] * (draw.random() < 0.8)
    wrap = draw.choice([("", ""), ('<div class="wrapper">', "</div>"), ('<div id="page"><div class="container">', "</div></div>")])
    page = "".join([*(other(k) for k in before), main(), *(other(k) for k in after)])
    return f"<!DOCTYPE html><html><head><title>{words(2, 6)}</title></head><body>{wrap[0]}{page}{wrap[1]}</body></html>", labels


def labelled_pages(n: int = 600) -> list[tuple[str, list[int]]]:
    return [compose_page(seed) for seed in range(n)]
