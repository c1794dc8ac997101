"""Labelled practice pages: common page layouts filled with random words, every element marked."""

from __future__ import annotations

import random

MARK = 'data-main="{}"'
SYLLABLES = "an ber co de en fi gar ho in ka lo mer no or pa qui ra se ti un ver wa yo zu".split()


class Layout:
    """Writes one page; elements of the main text are marked 1 and all others 0."""

    def __init__(self, seed: int):
        self.r = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        r = self.r
        n = int(least * (most / least) ** r.random())
        out = ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) + ("" if r.random() < 0.88 else r.choice(".,.;!")) for _ in range(n)]
        return " ".join(out).capitalize() + ("." if r.random() < 0.8 else "")

    def el(self, tag: str, main: bool, inner: str, name: str = "") -> str:
        kind = f' {self.r.choice(("class", "class", "id"))}="{name}"' if name else ""
        return f"<{tag}{kind} {MARK.format(int(main))}>{inner}</{tag}>"

    def links(self, name: str = "") -> str:
        items = "".join(self.el("li", False, self.el("a", False, self.words(1, 4))) for _ in range(self.r.randint(1, 12)))
        return self.el(self.r.choice(("ul", "ul", "ol")), False, items, name)

    def menu(self) -> str:
        r = self.r
        names = ("nav", "main-menu", "navbar top", "site-navigation", "breadcrumbs")
        return self.el("nav", False, self.links()) if r.random() < 0.5 else self.el("div", False, self.links(), r.choice(names))

    def aside(self) -> str:
        """A box that is not part of the text: advert, notice, form, related links or sharing buttons."""
        r = self.r
        kind = r.randrange(6)
        if kind == 0:
            return self.el("div", False, self.words(1, 60), r.choice(("ad", "ads", "advert", "sponsored-box", "banner-ad", "promo")))
        if kind == 1:
            return self.el("div", False, self.el("p", False, self.words(4, 40)) + self.el("button", False, self.words(1, 2)),
                           r.choice(("cookie-notice", "consent", "newsletter", "privacy-banner", "notice", "popup")))
        if kind == 2:
            return self.el("form", False, self.el("label", False, self.words(1, 4)) + "<input>" + self.el("button", False, "Ok"))
        if kind == 3:
            return self.el("div", False, self.links(), r.choice(("related", "share", "social-links", "tags", "pagination")))
        if kind == 4:
            return self.el("aside", False, self.el("h3", False, self.words(1, 4)) + self.el("p", False, self.words(3, 80)) + self.links())
        return self.el("div", False, self.el("p", False, self.words(3, 60)) + self.links(), r.choice(("sidebar", "widget", "side-bar right")))

    def comments(self) -> str:
        r = self.r
        each = "".join(self.el(r.choice(("li", "div")), False, self.el("b", False, self.words(1, 2)) + self.el(
            "p", False, self.words(2, 80)), r.choice(("comment", "reply", ""))) for _ in range(r.randint(1, 8)))
        return self.el(r.choice(("section", "div")), False, self.el("h3", False, self.words(1, 3)) + each,
                       r.choice(("comments", "comment-list", "discussion", "disqus_thread", "replies")))

    def paragraph(self) -> str:
        r = self.r
        text = self.words(1, 250)
        if r.random() < 0.3:
            text += self.el(r.choice(("b", "i", "a", "em", "span")), True, self.words(1, 60)) + " " + self.words(1, 30)
        if r.random() < 0.2:
            text += "<br>" + self.words(1, 40)
        return self.el("p", True, text)

    def block(self) -> str:
        r = self.r
        kind = r.random()
        if kind < 0.7:
            return self.paragraph()
        if kind < 0.8:
            return self.el(r.choice(("h2", "h3")), True, self.words(1, 9))
        if kind < 0.88:
            items = (self.el("a", True, self.words(1, 5)) if r.random() < 0.3 else self.words(1, 30) for _ in range(r.randint(1, 7)))
            return self.el(r.choice(("ul", "ol")), True, "".join(self.el("li", True, x) for x in items))
        if kind < 0.92:
            return self.el("blockquote", True, self.paragraph())
        if kind < 0.95:
            return self.el("pre", True, self.words(1, 60))
        if kind < 0.98:
            rows = (self.el("tr", True, "".join(self.el("td", True, self.words(1, 6)) for _ in range(3))) for _ in range(r.randint(1, 5)))
            return self.el("table", True, "".join(rows))
        return self.el("figure", True, self.el("figcaption", True, self.words(2, 20)))

    def page(self) -> str:
        r = self.r
        blocks = [self.el("h1", True, self.words(1, 12))] if r.random() < 0.85 else []
        blocks += [self.block() for _ in range(int(30 ** r.random()))]
        if r.random() < 0.25:
            blocks.insert(r.randint(1, len(blocks)), self.aside())
        if r.random() < 0.15:
            blocks.append(self.comments())
        style = r.random()
        if style < 0.55:
            text = self.el("article", True, "".join(blocks), r.choice(("", "", "post", "entry")))
        elif style < 0.9:
            text = self.el(r.choice(("div", "section", "td")), True, "".join(blocks),
                           r.choice(("content", "article-body", "post-content", "entry", "story", "main-text")))
        else:
            text = self.el("div", True, "".join(blocks))
        around = [text] + [self.aside() for _ in range(r.choice((0, 0, 1, 2)))]
        if r.random() < 0.2:
            around.append(self.comments())
        if r.random() < 0.3:
            around.insert(0, self.aside())
        inner = "".join(around)
        if r.random() < 0.4:
            inner = self.el(r.choice(("main", "div")), True, inner, r.choice(("", "wrapper", "container", "page", "content")))
        head = self.menu() if r.random() < 0.5 else self.el("header", False, self.el("a", False, self.words(1, 3)) + self.menu())
        foot = self.words(3, 50) + (self.links() if r.random() < 0.4 else "")
        foot = self.el("footer", False, foot) if r.random() < 0.7 else self.el("div", False, foot, r.choice(("footer", "copyright", "legal")))
        body = f"{head}{inner}{foot}" if r.random() < 0.95 else inner
        return f'<html {MARK.format(1)}><head {MARK.format(0)}><title {MARK.format(0)}>x</title></head><body {MARK.format(1)}>{body}</body></html>'
