"""The text blocks of a web page and the elements that hold them.

Inline elements are part of their block's text.  What a page's markup itself
says to be no article text is marked as furniture: menus, forms, adverts and
the like.  Markup is often wrong, so an element that holds the article is never
furniture, whatever it is called.

Parsing and all later steps go through the elements in page order, so that
pages may be nested as deeply as they like.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

_ATTRIBUTES = r"(?:\"[^\"]*\"|'[^']*'|[^>\"'])*"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMES = re.compile(r"(?<![\w-])(class|id|role|lang)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without readable text of their own; they do not part the text around them.
SILENT = frozenset("audio button canvas datalist map math object select svg template video".split())
#: Elements that an opening tag of the same group closes if they are still open.
_CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}}
_CLOSED_BY_NEXT |= {"td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that are often not closed.
_OFTEN_OPEN = frozenset("p li dt dd tr td th option".split())
#: Blocks that end an open paragraph.
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section "
    "table ul".split()
)
CONTENT_TAGS = frozenset(["article", "main"])
FURNITURE_TAGS = frozenset("nav aside footer menu dialog head".split())
#: Elements that may be called furniture by a name; headings and paragraphs are named after what they say.
_NAMED_TAGS = frozenset("div section ul ol dl table header fieldset details".split())
#: Whole class, id or role names of furniture, alone or with a word for its place or shape.
FURNITURE_NAMES = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|global|user|reader|mobile)[-_]?)?"
    r"(?:nav|navbar|navigation|menu|breadcrumbs?|masthead|header|footer|contentinfo|sidebar|complementary|widgets?|ads?|"
    r"advert|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|"
    r"share|sharing|social|related|recommended|comments?|disqus|replies|respond|login|search|pagination|pager)"
    r"(?:[-_]?(?:area|articles|banner|bar|block|box|buttons?|container|form|icons|item|links|list|menu|notice|posts|"
    r"section|slot|stories|thread|unit|widget|wrapper|\d+))*",
    re.I,
)


@dataclass
class Page:
    """Block elements in page order and the texts they hold.

    Element k has the tag ``tags[k]``, the names ``names[k]`` and lies in
    element ``parents[k]``; element 0 is the page.  ``blocks`` are pairs of
    element and text.
    """

    tags: list[str] = field(default_factory=lambda: ["html"])
    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [-1])
    blocks: list[tuple[int, str]] = field(default_factory=list)
    lang: str = ""


def parse(page: str) -> Page:
    """The block elements and texts of a page, furniture included."""
    out = Page()
    open_blocks = [0]
    silent: list[str] = []  # open elements without readable text, and what is open inside them
    run: list[str] = []

    def end_run() -> None:
        if run:
            text = "".join(run)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                out.blocks.append((open_blocks[-1], text))
            run.clear()

    place = 0
    for token in _TOKEN.finditer(page):
        if token.start() > place and not silent:
            run.append(page[place : token.start()])
        place = token.end()
        if not token[3]:
            continue
        tag, closing, attributes = token[3].lower(), token[2], token[4]
        if silent:
            if not closing:
                if tag not in VOID and tag not in _OFTEN_OPEN and not attributes.endswith("/"):
                    silent.append(tag)
                continue
            if tag in silent:
                del silent[len(silent) - 1 - silent[::-1].index(tag) :]
                continue
            if all(out.tags[k] != tag for k in open_blocks[1:]):
                continue
            silent.clear()  # the end of a block around it ends a silent element that was never closed
        if tag in SILENT:
            if not closing and not attributes.endswith("/"):
                silent.append(tag)
            continue
        if tag in INLINE or "-" in tag:
            if tag == "br":
                run.append(" ")
            continue
        end_run()
        if closing:
            for depth in range(len(open_blocks) - 1, 0, -1):
                if out.tags[open_blocks[depth]] == tag:
                    del open_blocks[depth:]
                    break
            continue
        inner = out.tags[open_blocks[-1]]
        if len(open_blocks) > 1 and (inner in _CLOSED_BY_NEXT.get(tag, ()) or (inner == "p" and tag in _ENDS_PARAGRAPH)):
            open_blocks.pop()
        if tag in VOID:
            continue
        found = {name.lower(): a or b or c for name, a, b, c in _NAMES.findall(attributes)} if "=" in attributes else {}
        if tag == "html":
            out.lang = found.get("lang", "")
            continue
        out.tags.append(tag)
        out.names.append(" ".join(found[name] for name in ("class", "id", "role") if name in found))
        out.parents.append(open_blocks[-1])
        open_blocks.append(len(out.tags) - 1)
    if not silent:
        run.append(page[place:])
    end_run()
    return out


def article_blocks(page: Page) -> list[int]:
    """Indexes of the page's blocks that are no furniture.

    If ``article`` or ``main`` elements hold such blocks, only theirs count.
    """
    size = [0] * len(page.tags)
    for node, text in page.blocks:
        size[node] += len(text)
    for node in range(len(size) - 1, 0, -1):
        size[page.parents[node]] += size[node]

    # Where the article is: in the largest such element, else around the first heading, else where most text is.
    texts = [node for node in range(1, len(size)) if size[node]]
    marks = [node for node in texts if page.tags[node] in CONTENT_TAGS] or [n for n in texts if page.tags[n] == "h1"][:1]
    around, node = set(), max(marks, key=size.__getitem__, default=-1)
    while node >= 0:
        around.add(node)
        node = page.parents[node]

    inside = [tag in CONTENT_TAGS for tag in page.tags]
    furniture = [False] * len(size)
    for node in range(1, len(size)):
        up, tag = page.parents[node], page.tags[node]
        inside[node] |= inside[up]
        called = tag in FURNITURE_TAGS or tag == "form" or (tag == "header" and not inside[up])
        called |= tag in _NAMED_TAGS and any(FURNITURE_NAMES.fullmatch(name) for name in page.names[node].split())
        holds = node in around if marks else 2 * size[node] > size[0]
        furniture[node] = furniture[up] or (called and not holds)
    left = [k for k, (node, _) in enumerate(page.blocks) if not furniture[node]]
    return [k for k in left if inside[page.blocks[k][0]]] or left
