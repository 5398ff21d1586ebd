"""Parse HTML into the flat sequence of tags and text blocks scored by main-text extraction."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Token kinds other than tag names. BOX_WORD is a word directly in a container, with no paragraph.
WORD, BOX_WORD, LINK_WORD = WORDS = "#word", "#box-word", "#link-word"
FURNITURE, TEXT_BOX, INNER_BOX = "#furniture", "#text-box", "#inner-box"
# Replaces the anchor tags of a link-only block outside any element marked as content.
MENU_ENTRY = "#menu-entry"

# HTML elements grouped by layout role. All other elements are treated as inline.
LANDMARK_TAGS = frozenset("html head body main article".split())
CONTAINER_TAGS = frozenset("div section center header".split())
BOILERPLATE_TAGS = frozenset("nav menu aside footer form dialog".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """p hgroup blockquote pre address hr ul ol li dl dt dd figure figcaption
    table caption thead tbody tfoot tr th td details summary fieldset""".split()
)
BLOCK_TAGS = LANDMARK_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS | TEXT_BLOCK_TAGS
IGNORED_TAGS = frozenset("button select svg canvas object audio video template".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Keywords in a class, id or role attribute that mark an element as boilerplate or content.
BOILERPLATE_HINTS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager masthead topbar footer
    contentinfo copyright sidebar aside complementary widget related recommended share sharing
    social notice cookie cookies consent gdpr alert popup modal banner ad ads advert adverts
    advertisement sponsor sponsored promo newsletter subscribe signup login comment comments
    reply replies discussion""".split()
)
CONTENT_HINTS = frozenset("article content main post entry story".split())

# Short tags repeat often, so parsing them is cached. Long tags may contain inline images.
MAX_CACHED_TAG_LENGTH = 200

_TOKEN = re.compile(
    r"""((?:[^<]++|<(?![a-z/!?]))++)
      | <!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\2\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Names such as "has-sidebar" or "category-social" describe an element's state or topic.
_STATE_NAME = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|\bcomments-(?:open|closed)"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z][a-z]{2})")


class Item(NamedTuple):
    """A block-level tag or text block, and whether it is inside an ``<article>``."""

    tokens: dict[str, int]
    text: str
    in_article: bool


class _Element(NamedTuple):
    """An open element, with its token kind and the flags inherited by its descendants."""

    name: str = ""
    kind: str = ""
    skipped: bool = False
    in_article: bool = False
    in_content: bool = False


# A tag or text token: (element or None for text, is opening tag, text, parent element).
_Token = tuple[_Element | None, bool, str, _Element]


@dataclass
class _SkippedRegion:
    """A boilerplate region's text length and the start offsets of the tags enclosing its h1."""

    characters: int = 0
    around_headline: Collection[int] = ()


def parse_page_items(html: str) -> list[Item]:
    """Return block-level tags and text blocks in order, counting inline tags with their block.

    Some sites wrap the whole page in a form or in a container with a name like "sidebar-right".
    If a boilerplate region contains both a headline and most of the page's text, the page is
    parsed again with that region included.
    """
    skipped_regions = []
    items = _build_items(_visible_tokens(html, (), skipped_regions))
    total_chars = sum(len(item.text) for item in items) + sum(
        region.characters for region in skipped_regions
    )
    for region in skipped_regions:
        if region.around_headline and 2 * region.characters > total_chars:
            return _build_items(_visible_tokens(html, region.around_headline, []))
    return items


def _build_items(tokens: Iterator[_Token]) -> list[Item]:
    items, text_parts, token_counts = [], [], {}
    in_link = in_headline = False
    enclosing = _Element()

    def flush_block() -> None:
        if token_counts.keys() & WORDS == {LINK_WORD} and not enclosing.in_content:
            token_counts[MENU_ENTRY] = max(1, token_counts.pop("a", 0) // 2)
        if token_counts:
            items.append(
                Item(
                    dict(token_counts),
                    " ".join("".join(text_parts).split()),
                    enclosing.in_article,
                )
            )
        text_parts.clear()
        token_counts.clear()

    last_kind, word_kind = None, WORD
    for element, is_opening, text, parent in tokens:
        if element is None:
            text_parts.append(text)
            if word_count := len(text.split()):
                last_kind, enclosing = (
                    LINK_WORD if in_link and not in_headline else word_kind
                ), parent
                token_counts[last_kind] = token_counts.get(last_kind, 0) + word_count
        elif element.name in BLOCK_TAGS or element.name == last_kind == "br":
            flush_block()
            items.append(Item({element.kind: 1}, "", parent.in_article))
            if element.name != "br":
                is_bare_container = (
                    is_opening
                    and element.name in CONTAINER_TAGS
                    and not element.in_content
                )
                word_kind = BOX_WORD if is_bare_container else WORD
                in_headline = is_opening and element.name == "h1"
        else:
            last_kind, enclosing = element.kind, parent
            token_counts[last_kind] = token_counts.get(last_kind, 0) + 1
            if last_kind == "a":
                in_link = is_opening
            elif last_kind == "br":
                text_parts.append(" ")
    flush_block()
    return items


def _visible_tokens(
    html: str, wrapper_offsets: Collection[int], skipped_regions: list[_SkippedRegion]
) -> Iterator[_Token]:
    """Yield the page's tokens, omitting scripts, styles and comments.

    Each boilerplate region yields only its opening tag and is appended to ``skipped_regions``.
    Tags starting at ``wrapper_offsets`` are exempt from the boilerplate hint and form checks.
    """
    stack = [_Element()]
    open_tag_counts = Counter()
    skipped_offsets = []

    def close_element(name: str) -> _Element:
        while True:
            element = stack.pop()
            open_tag_counts[element.name] -= 1
            if element.skipped:
                skipped_offsets.pop()
            if element.name == name:
                return element

    for token in _TOKEN.finditer(html):
        text, _, closing_slash, name, attributes = token.groups()
        if not name:
            if text and stack[-1].skipped:
                skipped_regions[-1].characters += len(text.strip())
            elif text:
                yield None, False, unescape(text), stack[-1]
            continue
        name = name.lower()
        if closing_slash:
            if open_tag_counts[name] and not (element := close_element(name)).skipped:
                yield element, False, "", stack[-1]
            continue
        if (
            stack[-1].name == "p"
            and name in BLOCK_TAGS
            or stack[-1].name == name in ("li", "td")
        ):
            close_element(stack[-1].name)
        parent = stack[-1]
        starts_with_text = html[token.end() : token.end() + 80].lstrip()[:1] not in "<"
        parse_tag = (
            _open_element
            if len(attributes) < MAX_CACHED_TAG_LENGTH
            else _open_element.__wrapped__
        )
        element = parse_tag(
            name, attributes, parent, starts_with_text, token.start() in wrapper_offsets
        )
        if not (parent.skipped and element.skipped):
            yield element, True, "", parent
        elif name == "h1" and not skipped_regions[-1].around_headline:
            skipped_regions[-1].around_headline = frozenset(skipped_offsets)
        if name not in VOID_TAGS and not (attributes.endswith("/") and name != "a"):
            stack.append(element)
            open_tag_counts[name] += 1
            if element.skipped:
                if not skipped_offsets:
                    skipped_regions.append(_SkippedRegion())
                skipped_offsets.append(token.start())


@lru_cache(maxsize=1024)
def _open_element(
    name: str, attributes: str, parent: _Element, starts_with_text: bool, wraps: bool
) -> _Element:
    attr_values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    # A heading's id repeats its text and says nothing about its layout role.
    hint_attrs = ("class", "role") if name in HEADING_TAGS else ("class", "id", "role")
    labels = " ".join(attr_values.get(key, "") for key in hint_attrs)
    labels = f"{labels} {_CAMEL_CASE_BOUNDARY.sub('-', labels)}".lower()
    hints = set(re.findall("[a-z]+", _STATE_NAME.sub("", labels)))
    is_hidden = (
        "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
        or _HIDING_STYLE.search(attr_values.get("style", ""))
    )
    # Some sites never close their menu, so stop skipping where the content starts.
    resumes_content = (
        name == "main" or name == "article" and parent.name in ("form", "nav", "header")
    )
    should_skip = name not in ("html", "body", "main") and (
        is_hidden
        or name in BOILERPLATE_TAGS
        and not (wraps and name == "form")
        or name in IGNORED_TAGS
        or "header" in (name, *hints)
        and not parent.in_content
        or not (
            wraps
            or hints.isdisjoint(BOILERPLATE_HINTS)
            or parent.name in ("pre", "code")
        )
    )
    if should_skip or parent.skipped and not resumes_content:
        return parent._replace(name=name, kind=FURNITURE, skipped=True)
    kind = "span" if name == "a" and "href" not in attr_values else name
    if name in CONTAINER_TAGS and (parent.in_content or starts_with_text):
        kind = INNER_BOX if parent.in_content else TEXT_BOX
    is_content = (
        name in ("article", "main")
        or name in CONTAINER_TAGS
        and not hints.isdisjoint(CONTENT_HINTS)
    )
    in_article = parent.in_article or name == "article"
    return _Element(name, kind, False, in_article, parent.in_content or is_content)
