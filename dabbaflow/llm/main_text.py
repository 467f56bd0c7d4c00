"""The main text of web pages, by composite text density.

Each element has a density: characters for each tag in it, lowered by the share
of characters and tags that are links.  The element whose children have the
largest sum of densities is the body of the article.  The least density on the
way from there up to the page's body is the threshold for its neighbours: what
stands beside it and is at least as dense belongs to the article too.
Elements that never hold an article's text (menus, forms, adverts, comments and
so on) are left out before anything is measured.  Names such as "discussion" or
"header" are page furniture beside an article but may be topics or titles inside
it, so there they remove nothing but lists of links.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that run in a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark math q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
LEFT_OUT = set("head title nav footer aside button select dialog menu noscript iframe object svg canvas audio video template textarea".split())
#: Elements whose content is no markup.
RAW = "script style noscript template textarea iframe title".split()
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Words in class, id or role of readers' comments, and of other parts that are no article's text wherever they stand.
COMMENTS = set("comment commentlist comments disqus replies respond".split())
CLEAR = set("ad ads advert adverts advertisement advertising adsense breadcrumb breadcrumbs complementary contentinfo navbar promo share sharing sidebar sponsor sponsored".split())
#: Words of parts that belong to the page around an article, but that can name a part of its text too.
DOUBTFUL = set(("alert banner byline consent cookie cookies disclaimer discussion footer gdpr header masthead menu modal nav navigation newsletter notice notification pager pagination popup "
                "promotion recommended related reply search signup skip social subscribe subscription tags toc toolbar widget").split())
#: Names that tell a state or a topic of what they stand on, such as has-sidebar, comments-open or tag-ads.
_STATE = re.compile(r"(?:has|no|with|without|category|tag)[-_].*|.*[-_](?:open|closed|enabled|disabled|on|off)")
#: An open element that ends when one of the others begins beside it.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
_NAME = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
_PLAIN = re.compile(r"[^>\"']*")
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in RAW}
#: An attribute: its whole name, and its value in one of three notations.
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_READ = {"class", "id", "role", "hidden", "aria-hidden", "style"}


class Element:
    __slots__ = ("tag", "parent", "parts", "marked", "extent", "block", "chars", "linked", "titles", "tags", "links", "density", "total")

    def __init__(self, tag: str, parent: Element | None, marked: str = "", extent: str = ""):
        self.tag, self.parent, self.parts, self.marked, self.extent = tag, parent, [], marked, extent
        self.block = parent.block if parent and tag in INLINE else self  # the nearest that is not inline
        self.chars = self.linked = self.titles = self.links = 0
        self.tags, self.density, self.total = 1, 0.0, 0.0

    def children(self) -> list[Element]:
        return [p for p in self.parts if isinstance(p, Element)]


def _read_attributes(tag: str, attributes: str) -> tuple[str, str]:
    """What an element's attributes say that it is, and "article" or "main" if it is one.

    The first is "hidden", "comments", "clear", "doubtful", "section" (a section
    whose id alone has such a word), "comment section" (likewise, of comments) or "".
    """
    extent, names = tag if tag in ("article", "main") else "", {"class": [], "role": [], "id": []}
    for name, *values in _ATTRIBUTE.findall(attributes) if attributes.strip() else ():
        value, name = "".join(values).lower(), name.lower()
        if name not in _READ:
            continue
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return "hidden", extent
        if name in names:
            names[name] += [x for x in value.split() if not _STATE.fullmatch(x)]
    extent = extent or next((x for x in names["role"] if x in ("article", "main")), "")
    if tag in ("html", "body", "main") or not any(names.values()):
        return "", extent
    if tag == "article":
        return "comments" if any(re.match("comments?(?![a-z])", x) for x in names["class"]) else "", extent
    words = lambda *kinds: {w for k in kinds for x in names[k] for w in re.split(r"[^a-z0-9]+", x)}
    section = tag == "section" or "section" in names["class"]
    found = words("class", "role") if section or tag in HEADINGS else words("class", "role", "id")
    if found & COMMENTS:
        return "comments", extent
    if found & CLEAR:
        return "clear", extent
    if tag in HEADINGS:
        return "", extent
    if found & DOUBTFUL:
        return "doubtful", extent
    by_id = words("id") if section else set()
    return "comment section" if by_id & COMMENTS else "section" if by_id & (CLEAR | DOUBTFUL) else "", extent


def _tokens(page: str) -> Iterator[tuple[str, str, str, str]]:
    """(text before it, "/" for an end tag, name, attributes) of each tag, in one pass; the name is empty for what is no element.

    A comment, tag or raw element that never ends reaches to the end of the page.
    """
    last = at = 0
    closed = {'"', "'"}  # quotes that still end somewhere
    while (at := page.find("<", at)) >= 0:
        slash = name = attributes = ""
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4) + 3
            end = end if end > 2 else len(page)
        elif page[at + 1 : at + 2] in ("!", "?"):
            end = page.find(">", at) + 1 or len(page)
        elif found := _NAME.match(page, at + 1):
            (slash, name), begin = found.groups(), found.end()
            end = _PLAIN.match(page, begin).end()
            while end < len(page) and page[end] != ">":
                close = page.find(page[end], end + 1) if page[end] in closed else -1
                if close < 0:
                    closed.discard(page[end])
                end = _PLAIN.match(page, max(end, close) + 1).end()
            if end == len(page) and (first := page.find(">", begin)) >= 0:
                end, closed = first, set()  # quotes are out of step: tags end at the next > from here on
            attributes, name, end = page[begin:end], name.lower(), min(end + 1, len(page))
            if name in _RAW_END and not slash:
                raw = _RAW_END[name].search(page, end)
                end, name = raw.end() if raw else len(page), ""
        else:
            at += 1
            continue
        yield page[last:at], slash, name, attributes
        last = at = end
    yield page[last:], "", "", ""


def parse(page: str) -> Element:
    """The elements of a page; end tags may be missing, as browsers allow."""
    root = open_ = Element("html", None)
    still_open, inline_open = Counter(), Counter()  # blocks on the way up from here, and inline elements of each block

    def leave(new: Element) -> Element:
        at = open_
        while at is not new:
            (still_open if at.block is at else inline_open)[at.tag if at.block is at else (at.block, at.tag)] -= 1
            at = at.parent
        return new

    for text, slash, tag, attributes in _tokens(page):
        if text:
            open_.parts.append(html.unescape(text))
        if not tag:
            continue
        if slash:
            if inline_open[open_.block, tag] if tag in INLINE else still_open[tag]:
                at = open_
                while at.tag != tag:
                    at = at.parent
                open_ = leave(at.parent)
        elif tag in VOID:
            if tag in ("br", "hr"):
                open_.parts.append(" ")
        elif tag != "html":
            at = open_ if tag in INLINE else open_.block
            if at.parent and (at.tag == "p" and tag not in INLINE or tag in CLOSED_BY.get(at.tag, ())):
                open_ = leave(at.parent)
            if tag == "body" and open_.tag == "head":
                open_ = leave(open_.parent)
            child = Element(tag, open_, *_read_attributes(tag, attributes))
            open_.parts.append(child)
            if not attributes.endswith("/") or tag not in ("svg", "path"):
                open_ = child
                if child.block is child:
                    still_open[tag] += 1
                else:
                    inline_open[child.block, tag] += 1
    return root


def _in_order(root: Element) -> list[Element]:
    """All elements, parents before their children."""
    found, stack = [], [root]
    while stack:
        found.append(stack.pop())
        stack += found[-1].children()[::-1]
    return found


def _measure(root: Element) -> None:
    elements = _in_order(root)
    for e in reversed(elements):
        own = sum(len("".join(p.split())) for p in e.parts if isinstance(p, str))
        children = e.children()
        e.chars = own + sum(c.chars for c in children)
        e.tags = max(1, sum(c.tags + 1 for c in children))
        e.links = sum(c.links for c in children) + (e.tag == "a")
        e.linked = e.chars if e.tag == "a" else sum(c.linked for c in children)
        e.titles = e.linked if e.tag in HEADINGS else sum(c.titles for c in children)
    share = root.linked / max(1, root.chars)
    for e in reversed(elements):
        if e.chars:
            plain = max(1, e.chars - e.linked)
            base = math.log(e.chars / plain * e.linked + share * e.chars + math.e)
            adjusted = e.chars / max(1, e.linked) * e.tags / max(1, e.links)
            e.density = e.chars / e.tags * max(0.0, math.log(adjusted) / math.log(base + 1e-9) if base > 1.0001 else math.log(adjusted + 1))
        e.total = sum(c.density for c in e.children()) or e.density


def _above(element: Element) -> list[Element]:
    """An element and all that enclose it."""
    path = [element]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def _enclosing(elements: list[Element]) -> set[Element]:
    """All that enclose any of the elements."""
    found = set()
    for e in elements:
        while e.parent and e.parent not in found:
            e = e.parent
            found.add(e)
    return found


def _lists_links(element: Element) -> bool:
    """Whether most of its text is links, those in headings aside."""
    return element.linked - element.titles > element.chars / 2


def _prune(root: Element) -> dict[Element, list[Element | str]]:
    """Takes out what never belongs to an article, and what does not outside of one.

    Returns the parts of elements that lost some of the latter, with these.
    """
    _measure(root)
    half = root.chars / 2
    elements = _in_order(root)
    landmarks = [e for e in elements if e.extent or e.tag in ("h1", "h2")]
    around_first, around = {*landmarks[:1]} | _enclosing(landmarks[:1]), {*landmarks} | _enclosing(landmarks)
    # a main element that has an article in it also has what stands beside the article
    wide = {e for e in _enclosing([e for e in landmarks if e.extent == "article"]) if e.extent == "main"}
    extents = {}  # how many article and main elements an element lies in
    for e in elements:
        extents[e] = extents.get(e.parent, 0) + bool(e.extent)
    all_extents = sum(bool(e.extent) for e in landmarks)

    def wraps(e: Element) -> bool:
        """Whether it is a part of the page's frame with the article in it, whatever its name says."""
        if e.chars <= half:
            return False
        if e.marked.startswith("comment"):
            return e in around_first
        return e in around or extents[e] == all_extents

    inside, text, code, doubted = set(), set(), set(), {}
    for e in elements:
        if e.tag in ("article", "main") or e.parent in inside:
            inside.add(e)
        if e.extent and e not in wide or e.parent in text:
            text.add(e)
        if e.tag in ("pre", "code") or e.parent in code:
            code.add(e)
        kept, sure = [], []
        for p in e.parts:
            mark = "" if isinstance(p, str) or e in code and p.marked != "hidden" else p.marked
            if not isinstance(p, str) and (p.tag in LEFT_OUT or p.tag == "header" and e not in inside or p.tag == "form" and not wraps(p)):
                continue
            if mark == "hidden" and p.chars <= half or mark in ("comments", "clear") and not wraps(p):
                continue
            if mark == "doubtful" and p.chars <= half and _lists_links(p):
                continue
            kept.append(p)
            if mark not in ("doubtful", "section", "comment section") or e in text or wraps(p):
                sure.append(p)
        e.parts = sure
        if len(sure) < len(kept):
            doubted[e] = kept
    return doubted


def _restore(best: Element, body: Element, doubted: dict[Element, list[Element | str]]) -> set[Element]:
    """Puts back what lies inside the densest element, and the block with its title beside it, which is returned."""
    if best is body:
        return set()
    below = [best]
    for e in below:
        e.parts = doubted.get(e, e.parts)
        below += e.children()
    # a later heading is that of a section, no title
    titled = any(e.tag == "h1" for e in below) or next((e.tag for e in best.children() if e.chars), "") in HEADINGS
    has_title = lambda element: any(x.tag in ("h1", "h2") for x in _in_order(element))
    inner = best
    for e in _above(best)[1:]:
        if titled or e is body:
            break
        sure = set(e.parts)
        titles = {p for p in doubted.get(e, ()) if not isinstance(p, str) and p not in sure and has_title(p)}
        if titles:
            e.parts = [p for p in doubted[e] if p in sure or p in titles]
            return titles
        titled = e.tag in ("h1", "h2") or inner is best and has_title(best) or any(has_title(p) for p in e.children() if p is not inner)
        inner = e
    return set()


def _text(element: Element) -> str:
    """The text of an element, its blocks apart by one space."""
    found, stack = [], [element]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            found.append(part)
        elif part.tag in INLINE:
            stack += part.parts[::-1]
        else:
            stack += [" ", *part.parts[::-1], " "]
    return " ".join("".join(found).split())


def main_text(page: str | None) -> str:
    """The article of a page; empty if it has no text."""
    root = parse(page or "")
    doubted = _prune(root)
    root = next((e for e in _in_order(root) if e.tag == "body"), root)
    _measure(root)
    if not root.chars:
        return ""
    best = max(_in_order(root), key=lambda e: e.total)
    path = [best]
    while path[-1] is not root:
        path.append(path[-1].parent)
    threshold = min(e.density for e in path)
    titles = _restore(best, root, doubted)
    # an article element that encloses the best one is the page's own word for its extent
    top = next((e for e in path[::-1] if e.tag in ("article", "main")), best)
    if top is best or top.tag == "main":
        on_path = set(path)
        for e in path[path.index(best) + 1 :]:
            kept = [p for p in e.parts if not isinstance(p, str) and (p in on_path or p in titles or p.density >= threshold and p.chars > p.linked * 2 or re.fullmatch("h[1-6]|header|hgroup", p.tag))]
            e.parts = kept
        top = path[-1]
    return _text(top)


def extract_main_text(pages: DataFrame, key: str = "page_id", source: str = "html") -> DataFrame:
    """One row (key, text) for each row of pages; null and empty pages have an empty text.

    Character references are decoded, white space inside a block becomes one
    space, and blocks follow each other in page order with one space between.
    """
    chosen = pages.select(pages[key], pages[source].alias("_page"))

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(text=[main_text(page) for page in frame.pop("_page")])

    return chosen.mapInPandas(extract, f"`{key}` {dict(chosen.dtypes)[key]}, text string")
