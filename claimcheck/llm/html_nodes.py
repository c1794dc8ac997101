"""A tolerant reader of web pages: the element tree, its texts, and measures of every element."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

import numpy as np

# A quote opens a string only as the first character of a value; anywhere else it is an ordinary one.
ATTRIBUTES = r"""(?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+)*+"""
TAG = re.compile(rf"<(?:!--.*?(?:--!?>|$)|[!?][^>]*(?:>|$)|(/?)([a-zA-Z][^\s/>]*)({ATTRIBUTES})(?:>|$))", re.S)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN = re.compile(r"(?:^|\s)(?:hidden|aria-hidden\s*=\s*[\"']?true)|display\s*:\s*none", re.I)
SPACE = re.compile(r"[ \t\n\r\f\v\xa0]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is plain text up to their end tag.
RAW = frozenset("script style title textarea noscript iframe template xmp noembed noframes".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp
 small span strike strong sub sup time tt u var wbr""".split())
# Open elements that a start tag closes, if no element of the second set lies between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}), "body": ({"head"}, set()),
}
SCOPE = frozenset("table td th caption button object".split())

KIND = {name: i for i, names in enumerate((
    "html body", "nav menu aside footer dialog", "header hgroup", "form button select input fieldset textarea",
    "script style title noscript iframe template head svg canvas", "article main", "section div", "p blockquote pre",
    "h1 h2 h3 h4 h5 h6", "ul ol dl li dt dd", "table tr td th tbody thead tfoot caption", "figure figcaption picture",
), 1) for name in names.split()}
MENU_WORDS = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs button buttons comment comments consent
 cookie cookies copyright discussion disqus footer form gdpr legal login masthead menu modal nav navbar navigation newsletter
 notice pagination popup privacy promo promoted promotion related replies reply search share sharing sidebar signup social
 sponsor sponsored subscribe tags toolbar widget""".split())
TEXT_WORDS = frozenset("article body content entry main page post story text".split())
FEATURES = ("kind", "own_menu", "own_text", "above_menu", "above_text", "above_menu_kind", "above_article", "depth", "chars",
            "share", "links", "density", "children", "siblings", "place", "like", "signs", "hidden")


class Page:
    """Elements in page order with their parents, and the texts between tags with the element that holds them."""

    def __init__(self, html: str):
        self.tag, self.parent, self.attributes = ["#page"], [-1], [""]
        self.texts: list[tuple[int, str]] = []
        # Open elements from the outermost one, and for each name where it stands among them, so that
        # none of the others needs a look when a tag closes some.
        self._stack, self._open = [0], defaultdict(list)
        self._read(html)

    def _read(self, html: str) -> None:
        tag, parent, stack, at = self.tag, self.parent, self._stack, 0
        while True:
            found = TAG.search(html, at)
            text = html[at:found.start()] if found else html[at:]
            if text:
                self.texts.append((stack[-1], text))
            if not found:
                return
            at = found.end()
            closing, name, attributes = found.groups()
            if not name:
                continue
            name = name.lower()
            if closing:
                if self._open[name]:
                    self._close_from(self._open[name][-1])
                continue
            self._close_for(name)
            if name == "br":
                self.texts.append((stack[-1], " "))
            tag.append(name)
            parent.append(stack[-1])
            self.attributes.append(attributes)
            if name in RAW:
                end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>?", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif name not in VOID and not (attributes.endswith("/") and name not in INLINE and name not in KIND):
                self._open[name].append(len(stack))
                stack.append(len(tag) - 1)

    def _close_from(self, place: int) -> None:
        for node in self._stack[place:]:
            self._open[self.tag[node]].pop()
        del self._stack[place:]

    def _innermost(self, names: Iterable[str]) -> int:
        """The place of the innermost open element with one of the names, 0 if none is open."""
        return max((self._open[name][-1] for name in names if self._open[name]), default=0)

    def _close_for(self, name: str) -> None:
        names, stop = CLOSES.get(name, (frozenset(), SCOPE))
        if name not in INLINE:
            names = names | {"p"}
        while (place := self._innermost(names)) and place >= self._innermost(stop | SCOPE):
            closed = self.tag[self._stack[place]]
            self._close_from(place)
            if closed != "p":
                return

    def features(self) -> np.ndarray:
        """One row per element, in the order of FEATURES."""
        n = len(self.tag)
        chars, links, signs, size = [0] * n, [0] * n, [0] * n, [1] * n
        for node, text in self.texts:
            text = text.strip()
            chars[node] += len(text)
            signs[node] += text.count(".") + text.count(",")
        children, like, place, seen = [0] * n, [0] * n, [0] * n, {}
        rows = np.zeros((n, len(FEATURES)))
        own = [(0, 0, 0)] * n
        above = [(0, 0, 0, 0, 0)] * n
        for i in range(1, n):
            p, name = self.parent[i], self.tag[i]
            kind = KIND.get(name, 0)
            menu = text = 0
            if self.attributes[i]:
                for values in NAMED.findall(self.attributes[i]):
                    tokens = {t.lower() for t in TOKEN.findall("".join(values))}
                    menu += len(tokens & MENU_WORDS)
                    text += len(tokens & TEXT_WORDS)
            own[i] = (kind, menu, text)
            pk, pm, pt = own[p]
            am, at, ak, aa, depth = above[p]
            above[i] = (am + pm, at + pt, ak + (pk in (2, 4, 5)), aa + (pk == 6), depth + 1)
            place[i] = children[p]
            children[p] += 1
            seen[p, name] = seen.get((p, name), 0) + 1
        for i in range(n - 1, 0, -1):
            p = self.parent[i]
            if self.tag[i] == "a":
                links[i] = chars[i]
            chars[p] += chars[i]
            links[p] += links[i]
            signs[p] += signs[i]
            size[p] += size[i]
        for i in range(n):
            p, c = max(self.parent[i], 0), max(chars[i], 1)
            kind, menu, text = own[i]
            am, at, ak, aa, depth = above[i]
            rows[i] = (kind, menu, text, am, at, ak, aa, depth, chars[i], chars[i] / max(chars[0], 1), links[i] / c,
                       chars[i] / size[i], children[i], children[p], place[i], seen.get((p, self.tag[i]), 1), signs[i] / c,
                       bool(self.attributes[i]) and bool(HIDDEN.search(self.attributes[i])))
        return rows

    def keep(self, odds: np.ndarray) -> np.ndarray:
        """The best set of elements in which the parent of each kept element is kept too.

        ``odds`` are the log-odds that an element belongs to the main text. The value of keeping
        an element is its own odds and the best values of its children; a branch whose value is
        not positive goes as a whole.
        """
        value = odds.tolist()
        for i in range(len(value) - 1, 0, -1):
            if value[i] > 0:
                value[self.parent[i]] += value[i]
        kept = np.zeros(len(value), bool)
        kept[0] = True
        for i in range(1, len(value)):
            kept[i] = value[i] > 0 and kept[self.parent[i]]
        return kept

    def text(self, kept: np.ndarray) -> str:
        """The text of the kept elements: one line per block."""
        block = [0] * len(self.tag)
        for i in range(1, len(self.tag)):
            block[i] = block[self.parent[i]] if self.tag[i] in INLINE else i
        lines: list[str] = []
        parts: list[str] = []
        last = 0
        for node, text in self.texts:
            if block[node] != last:
                lines.append("".join(parts))
                parts = []
                last = block[node]
            if kept[node]:
                parts.append(unescape(text))
        lines.append("".join(parts))
        return "\n".join(x for x in (SPACE.sub(" ", line).strip(" ") for line in lines) if x)
