"""Parse an HTML page into text blocks and the hashed DOM subtrees that contain them."""

import re
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass, field
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple
from zlib import crc32

# Tags grouped by their semantics in the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark
    nobr q rp rt ruby s samp script small span strike strong style sub sup svg time tt u var
    wbr""".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in class names and ids that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu nav navbar navigation newsletter notice pagination popup
    promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)
_WHITESPACE = re.compile(r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MAX_LINK_DENSITY = 0.7


class Block(NamedTuple):
    """A paragraph-level text block. ``is_main`` is true unless the markup indicates boilerplate."""

    text: str
    is_main: bool


class Subtree(NamedTuple):
    """A block-level element with ``size`` characters of text, spanning blocks ``[first, end)``.

    ``hash`` fingerprints its tags and text. ``slot`` is a hash of its DOM path (tags and class
    names from the root), or ``None`` if the element is inside an article or contains the headline.
    """

    hash: int
    slot: int | None
    in_article: bool
    size: int
    first: int
    end: int


def parse_page(html: str) -> tuple[list[Block], list[Subtree]]:
    """Return visible blocks in page order and their enclosing subtrees. Tolerates malformed HTML."""
    parser = _PageParser()
    parser.feed(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    _mark_boilerplate(parser.elements)
    content_runs = [
        run for run in parser.runs if run.size and not run.parent.is_furniture
    ]
    max_priority = max((run.parent.closeness for run in content_runs), default=0)

    blocks, block_ids = [], []
    for block_id, group in groupby(parser.runs, key=lambda run: run.block):
        runs = list(group)
        main_runs = [
            r
            for r in runs
            if r.parent.closeness == max_priority and not r.parent.is_furniture
        ]
        if text := _normalize_whitespace(
            "".join(run.text for run in main_runs or runs)
        ):
            blocks.append(
                Block(
                    text,
                    bool(main_runs) and (max_priority > 0 or not _is_menu(main_runs)),
                )
            )
            block_ids.append(block_id)
    subtrees = []
    for element in parser.elements:
        first = bisect_left(block_ids, element.first)
        end = bisect_left(block_ids, element.end)
        if first < end and element.tag not in _INLINE_TAGS:
            in_article = element.closeness > 0
            path_hash = None if in_article or element.has_headline else element.slot
            subtrees.append(
                Subtree(element.hash, path_hash, in_article, element.size, first, end)
            )
    return blocks, subtrees


@dataclass(slots=True)
class _Element:
    """A parsed HTML element.

    ``closeness`` is its content priority: 2 inside an article, 1 elsewhere in the main region, and
    0 otherwise.
    """

    tag: str
    parent: "_Element | None" = None
    first: int = 0
    end: int = 0
    closeness: int = 0
    is_unseen: bool = False
    is_link: bool = False
    is_furniture: bool = False
    is_suspect: bool = False
    has_headline: bool = False
    size: int = 0
    hash: int = 0
    slot: int = 0
    children: list[str] = field(default_factory=list)


class _TextRun(NamedTuple):
    text: str
    size: int
    block: int
    parent: _Element


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.elements = [_Element("")]
        self.runs: list[_TextRun] = []
        self._open = self.elements[:]
        self._open_blocks = [""]
        self._open_tags: Counter[str] = Counter()
        self._block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag not in _INLINE_TAGS
        self._block += is_block
        if tag in _VOID_TAGS:
            return
        if is_block:
            while (
                open_tag := self._open_blocks[-1]
            ) == "p" or open_tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.handle_endtag(open_tag)
            self._open_blocks.append(tag)
        element = _classify_element(
            tag, {name: value or "" for name, value in attrs}, self._open[-1]
        )
        element.first = self._block
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self._block += tag in ("p", "br")
        elif tag in _INLINE_TAGS and tag not in _IGNORED_TAGS:
            while self._open[-1].tag in _INLINE_TAGS and self._end_element() != tag:
                pass
        else:
            while self._end_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        parent = self._open[-1]
        if not parent.is_unseen:
            stripped = data.strip()
            self.runs.append(_TextRun(data, len(stripped), self._block, parent))
            parent.size += len(stripped)
            parent.children.append(stripped)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises on most such sections."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._open:
            self._end_element()

    def _end_element(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element.tag not in _INLINE_TAGS:
            self._open_blocks.pop()
            self._block += 1
        element.end = self._block
        content = (
            f"<{element.tag} {element.closeness}>{''.join(element.children)}".encode()
        )
        element.hash = int.from_bytes(
            blake2b(content, digest_size=8).digest(), signed=True
        )
        if (parent := element.parent) and element.size:
            parent.children.append(f"<{element.hash}>")
            parent.size += element.size
            parent.has_headline |= element.has_headline
        return element.tag


def _classify_element(
    tag: str, attributes: dict[str, str], parent: _Element
) -> _Element:
    """Build an element and classify its role in the page from its tag, attributes and parent."""
    role = attributes.get("role", "").lower()
    is_article = "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
    is_main = "main" in (tag, role)
    tokens, is_hidden = set(), False
    if attributes and tag not in ("html", "body", "main"):
        class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
        tokens = set(re.findall("[a-z0-9]+", class_and_id.lower()))
        style = attributes.get("style", "")
        is_hidden = "hidden" in attributes or bool(_HIDDEN_STYLE.search(style))
    # A header in an article or the main region holds the headline; any other is a site header.
    is_site_header = not parent.closeness and (tag == "header" or "header" in tokens)
    return _Element(
        tag,
        parent,
        closeness=max(parent.closeness, 2 * is_article, int(is_main)),
        is_unseen=parent.is_unseen or tag in _IGNORED_TAGS or is_hidden,
        is_link=parent.is_link or (tag == "a" and "href" in attributes),
        is_furniture=tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES,
        is_suspect=tag == "form"
        or is_site_header
        or not tokens.isdisjoint(_BOILERPLATE_KEYWORDS),
        has_headline=tag == "h1" or is_main,
        slot=crc32(
            " ".join([tag, *sorted(filter(str.isalpha, tokens))]).encode(), parent.slot
        ),
    )


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Flag boilerplate elements and propagate the flag to their descendants.

    A suspected element containing the headline and most of the text is treated as a layout wrapper.
    """
    root, *descendants = elements
    for element in descendants:
        is_wrapper = element.has_headline and 2 * element.size > root.size
        is_boilerplate = element.is_suspect and (
            element.tag == "header" or not is_wrapper
        )
        element.is_furniture |= element.parent.is_furniture or is_boilerplate


def _is_menu(runs: list[_TextRun]) -> bool:
    link_chars = sum(run.size for run in runs if run.parent.is_link)
    return link_chars > _MAX_LINK_DENSITY * sum(run.size for run in runs)


def _normalize_whitespace(text: str) -> str:
    return _WHITESPACE.sub(" ", text).strip(" ")
