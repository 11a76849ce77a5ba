"""Fault-tolerant HTML parsing that extracts one line of text per block element."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, replace

# Matches a comment, non-text element, tag or declaration. If unterminated, each runs to the end.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<closes>/?)(?P<tag>[a-z][^\s/>]*)"
    r"""(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# HTML elements grouped by their effect on text extraction.
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = set(
    "article aside body center div footer form header main nav section td".split()
)
_BLOCKS = (
    _HEADINGS
    | _CONTAINERS
    | set(
        "address blockquote caption dd details dialog dl dt fieldset figcaption figure".split()
    )
    | set("hr li menu ol p pre summary table th tr ul".split())
)
_BOILERPLATE_TAGS = set(
    "aside button dialog footer label menu nav select svg template video".split()
)

# ARIA roles and class/id tokens that indicate boilerplate.
_BOILERPLATE_NAMES = set(
    """ad ads adsbygoogle advert advertisement adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog footer gdpr
    masthead menu modal nav navbar navigation newsletter notice pagination popup promo related
    replies reply search share sharing sidebar social sponsor sponsored subscribe toolbar""".split()
)

# Prefixes of modifier classes such as `has-sidebar`, which do not identify the element itself.
_MODIFIER_WORDS = {"category", "has", "is", "no", "tag", "with"}


@dataclass(frozen=True)
class DomContext:
    """The position of a text fragment in the DOM.

    `container` identifies the innermost layout element, and `depth` counts enclosing containers.
    `layout` is a hash shared by containers with the same nesting and names. An article is treated
    as a single container. `in_furniture` marks boilerplate or hidden content.
    """

    container: int = 0
    depth: int = 0
    layout: int = 0
    in_main: bool = False
    in_article: bool = False
    in_heading: bool = False
    in_link: bool = False
    in_header: bool = False
    in_form: bool = False
    in_furniture: bool = False

    @property
    def is_shown(self) -> bool:
        """Whether text here can be main content. In headers, only inner-header headings qualify."""
        is_headline = self.in_heading and (
            self.in_article or self.in_main or self.depth > 1
        )
        return not (
            self.in_furniture or self.in_form or self.in_header and not is_headline
        )


@dataclass(frozen=True)
class Line:
    """The text of one block and its DOM context.

    `unlinked` counts characters outside links. `borders` counts container boundaries crossed since
    the previous line.
    """

    text: str
    unlinked: int
    borders: int
    place: DomContext


def extract_text_lines(page: str) -> list[Line]:
    """Extract a page's text blocks, skipping boilerplate such as menus, ads and comments."""
    parser, position = _ParserState(), 0
    for match in _MARKUP.finditer(page):
        parser.read(page[position : match.start()])
        position = match.end()
        if match["closes"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"], position)
    parser.read(page[position:])
    parser.end_line()
    return parser.lines


class _ParserState:
    """Tracks the stack of open elements and buffers the text of the current line."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self.stack: list[tuple[str, DomContext]] = [("", DomContext())]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[tuple[str, DomContext]] = []
        self.shallowest = 0
        self.after_break = False

    def read(self, text: str) -> None:
        context = self.stack[-1][1]
        if text and context.is_shown:
            self.pieces.append(
                (html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)), context)
            )
            self.after_break &= text.isspace()

    def open(self, tag: str, attributes: str, position: int) -> None:
        if tag in _BLOCKS or tag == "br" and self.after_break:
            self.end_line()
        elif tag == "br":
            self.read(" ")
            self.after_break = True
        # Implied end tags: a block closes an open <p>, and links, list items and table cells close
        # an open element with the same tag.
        if tag in _BLOCKS:
            self.close("p")
        if (
            tag == "a"
            or tag == self.stack[-1][0]
            and tag in ("li", "dd", "dt", "td", "th")
        ):
            self.close(tag)
        if (
            tag not in _VOID
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self.stack.append(
                (tag, _child_context(self.stack[-1][1], tag, attributes, position))
            )
            self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_line()
        target_open_count = self.open_tags[tag] - 1
        while self.open_tags[tag] > max(target_open_count, 0):
            if tag not in _BLOCKS and self.stack[-1][0] in _CONTAINERS:
                break
            self.open_tags[self.stack.pop()[0]] -= 1
        self.shallowest = min(self.shallowest, self.stack[-1][1].depth)

    def end_line(self) -> None:
        if text := _join_fragments(self.pieces):
            ctx = next(ctx for fragment, ctx in self.pieces if fragment.strip())
            non_link_text = _join_fragments(
                [item for item in self.pieces if not item[1].in_link]
            )
            prev_depth = self.lines[-1].place.depth if self.lines else 0
            boundaries = (
                prev_depth + ctx.depth - 2 * min(self.shallowest, prev_depth, ctx.depth)
            )
            self.lines.append(Line(text, len(non_link_text), boundaries, ctx))
            self.shallowest = ctx.depth
        self.pieces, self.after_break = [], False


def _join_fragments(fragments: list[tuple[str, DomContext]]) -> str:
    return " ".join("".join([fragment for fragment, _ in fragments]).split())


def _child_context(
    parent: DomContext, tag: str, raw_attrs: str, position: int
) -> DomContext:
    """Return the context for an element opened inside `parent`."""
    if parent.in_furniture and tag != "main" or tag in ("html", "body"):
        return parent
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    names = _names(attributes, with_id=tag not in _HEADINGS)
    is_main = tag == "main" or attributes.get("role") == "main"
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or not names.isdisjoint(_BOILERPLATE_NAMES)
        or "hidden" in attributes
        or _HIDING_STYLE.search(attributes.get("style", "")) is not None
    )
    if tag in _CONTAINERS and (tag == "article" or not parent.in_article):
        label = attributes.get("class") or (tag != "section" and attributes.get("id"))
        layout = hash((parent.layout, tag, label))
        parent = replace(
            parent, container=position, depth=parent.depth + 1, layout=layout
        )
    return replace(
        parent,
        in_main=parent.in_main or is_main,
        in_article=parent.in_article or is_article,
        in_heading=tag in _HEADINGS or parent.in_heading and tag not in _BLOCKS,
        in_link=parent.in_link or tag == "a" and "href" in attributes,
        in_header=(parent.in_header or tag == "header" or "header" in names)
        and not is_main,
        in_form=tag == "form" or parent.in_form and not (is_main or is_article),
        in_furniture=is_boilerplate and not is_main,
    )


def _names(attributes: dict[str, str], with_id: bool) -> set[str]:
    """Split an element's role, classes and optionally id into tokens, ignoring modifiers."""
    keys = ("role", "class", "id") if with_id else ("role", "class")
    names = set()
    for name in " ".join(attributes.get(key, "") for key in keys).split():
        for part in map(str.lower, _NAME_PART.findall(name)):
            if part in _MODIFIER_WORDS:
                break
            names.add(part)
    return names
