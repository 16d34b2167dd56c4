"""Text blocks of an HTML page, and labelled sample pages to learn from."""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from html.parser import HTMLParser

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never shown as part of the page.
HIDDEN = frozenset("head noscript script select style svg template textarea title iframe object".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that can stand in a head; any other, or text, ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that the next one of the same kind closes.
SIBLINGS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}}


@dataclass
class Block:
    """One leaf block: its text, its elements from the outside in as (tag, words
    of class, id and role), how many characters are links, and the number of each
    of its elements in the page."""

    text: str
    path: list[tuple[str, tuple[str, ...]]]
    linked: int
    elements: list[int]


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.path: list[tuple[str, tuple[str, ...]]] = []
        self.elements: list[int] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.hidden = self.opened = 0

    def flush(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.blocks.append(Block(text, list(self.path), self.linked, list(self.elements)))
        self.parts, self.linked = [], 0

    def _close(self, depth: int) -> None:
        if any(tag in BLOCKS for tag, _ in self.path[depth:]):
            self.flush()
        self.hidden -= sum(tag in HIDDEN for tag, _ in self.path[depth:])
        del self.path[depth:], self.elements[depth:]

    def _end_head(self) -> None:
        """Close a head that is the innermost open element; its end tag may be left out."""
        if self.path and self.path[-1][0] == "head":
            self._close(len(self.path) - 1)

    def _break(self, tag: str) -> None:
        """End the head, the block or the line where ``tag`` does."""
        if self.hidden and tag not in IN_HEAD:
            self._end_head()
        if tag in BLOCKS:
            self.flush()
        elif tag == "br":
            self.parts.append(" ")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._break(tag)
        for depth in range(len(self.path) - 1, -1, -1) if tag in SIBLINGS else ():
            if self.path[depth][0] in SIBLINGS[tag]:
                self._close(depth)
                break
            if self.path[depth][0] in BLOCKS:
                break
        if tag not in VOID:
            names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            self.path.append((tag, tuple(re.findall(r"[a-z]+", names.lower()))))
            self.opened += 1
            self.elements.append(self.opened)
            self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._break(tag)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.path) - 1, -1, -1):
            if self.path[depth][0] == tag:
                self._close(depth)
                break

    def handle_data(self, data: str) -> None:
        if self.hidden and data.strip():
            self._end_head()
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) if any(tag == "a" for tag, _ in self.path) else 0


def read_blocks(html: str) -> list[Block]:
    """The leaf blocks of a page in order. Character references are decoded, and
    white space inside a block becomes one space."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader.blocks


#: Parts of a page around and inside the article: what they are, and ways that
#: sites mark them up. {0} stands for text, {1} for links.
_FRAMES = [
    "<article>{0}</article>", "<main>{0}</main>", "<main><article>{0}</article></main>", '<div class="content">{0}</div>', '<div id="main-content">{0}</div>',
    '<div class="post-body">{0}</div>', '<div class="entry-content">{0}</div>', '<section class="article">{0}</section>', "<div><div>{0}</div></div>",
    '<table><tr><td class="text">{0}</td></tr></table>', '<div class="wrapper"><article class="post">{0}</article></div>',
]
_OTHERS = [
    "<nav><ul>{1}</ul></nav>", '<ul class="menu">{1}</ul>', '<div id="navigation">{1}</div>', '<div class="breadcrumb">{1}</div>', "<header><div>{0}</div>{1}</header>",
    '<div class="header">{0}</div>', "<footer>&copy; {0}</footer>", '<div id="footer"><p>{0}</p>{1}</div>', "<aside><h3>{0}</h3><p>{0}</p></aside>",
    '<div class="sidebar"><p>{0}</p><ul>{1}</ul></div>', '<div class="ad">{0}</div>', '<div class="advert banner">{0}</div>', '<div class="sponsored promo"><p>{0}</p></div>',
    '<div class="cookie-notice"><p>{0}</p><button>{0}</button></div>', '<div id="consent" role="dialog">{0}</div>', '<div class="notice alert">{0}</div>',
    "<form><label>{0}</label><input><button>{0}</button></form>", '<div class="newsletter subscribe"><p>{0}</p></div>', '<div class="share social">{1}</div>',
    '<div class="related"><h3>{0}</h3><ul>{1}</ul></div>', '<section id="comments"><h2>{0}</h2><div class="comment"><p>{0}</p></div><div class="comment"><p>{0}</p><p>{0}</p></div></section>',
    '<div class="comments"><article class="comment"><p>{0}</p></article></div>', '<ol class="commentlist"><li>{0}</li><li>{0}</li></ol>',
]
_BODIES = ["<p>{0}</p>", "<p>{0}</p>", "<p>{0}", "<p>{0}<br>{0}</p>", "<div>{0}</div>", "<ul><li>{0}</li><li>{0}</li></ul>", "<h2>{0}</h2>", "<blockquote>{0}</blockquote>", "<p><b>{0}</b></p>", "<pre>{0}</pre>"]


def labelled_pages(count: int = 300, seed: int = 5, renamed: bool = False) -> list[tuple[list[Block], list[int]]]:
    """Sample pages as blocks with labels, 1 for the article's own text.

    The pages are put together from the markup above in ever new ways, with
    filler words; article texts carry a mark that gives the label and is removed.
    ``renamed`` pages call their classes and ids by meaningless words, new ones on
    each page, so that only the structure and the texts tell the parts apart. Their
    articles are never very short, as nothing would tell those from what is around.
    """
    pick = random.Random(seed)
    syllables = ["la", "ren", "to", "mi", "sha", "ver", "un", "est", "ko", "di"]

    def text(mark: str = "") -> str:
        words = ["".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(int(pick.lognormvariate(2.5, 1.1)) + 1)]
        return mark + " ".join(words).capitalize() + pick.choice([".", ".", ".", "", "!"])

    def filled(form: str, mark: str = "") -> str:
        links = "".join(f'<li><a href="/x">{text()[:20]}</a></li>' for _ in range(pick.randint(2, 6)))
        return re.sub(r"\{0\}", lambda _: text(mark), form.replace("{1}", links))

    pages = []
    for _ in range(count):
        body = [filled("<h1>{0}</h1>", "\x02")] + [filled(pick.choice(_BODIES), "\x02") for _ in range(pick.randint(4 if renamed else 0, 12))]
        for _ in range(pick.choice([0, 0, 1, 2])):  # inside the article's element
            body.insert(pick.randint(1, len(body)), filled(pick.choice(_OTHERS)))
        around = [filled(pick.choice(_OTHERS)) for _ in range(pick.randint(1, 7))]
        around.insert(pick.randint(0, len(around)), pick.choice(_FRAMES).replace("{0}", "".join(body)))
        html = "".join(around)
        if renamed:
            names = {name: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for name in sorted(set(re.findall(r'(?:class|id)="([^"]*)"', html)))}
            html = re.sub(r'(class|id)="([^"]*)"', lambda found: f'{found[1]}="{names[found[2]]}"', html)
        blocks = read_blocks(f"<html><body>{html}</body></html>")
        labels = [int("\x02" in block.text) for block in blocks]
        for block in blocks:
            block.text = block.text.replace("\x02", "")
        pages.append((blocks, labels))
    return pages
