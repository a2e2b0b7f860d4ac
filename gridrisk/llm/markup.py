"""Tokenize possibly malformed HTML into the tag and text tokens scored during extraction."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML elements, grouped by structural role.
TEXT_BLOCKS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li ol p pre "
    "tbody td tfoot th thead tr ul".split()
)
CONTAINERS = frozenset(
    "address aside center details dialog div fieldset footer form header menu nav section summary "
    "table".split()
)
LANDMARKS = frozenset("article body head html main".split())
_BLOCK_TAGS = TEXT_BLOCKS | CONTAINERS | LANDMARKS
_SEMANTIC_TAGS = frozenset(
    "article aside footer form header main menu nav section".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg video".split()
)

# Class, id and role keywords that commonly indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer footer masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Class, id and role keywords that commonly indicate the main content.
_CONTENT_NAMES = frozenset("article content entry main post story".split())
# A class with one of these describes a layout, topic or state, as in 'has-sidebar' or 'menu-open'.
_QUALIFIERS = frozenset("category closed has no open tag with without".split())

_ATTRIBUTE_LIST_PATTERN = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(iframe|noscript|script|style|template|textarea|title)(?=[\s>]).*?(?:</\1\s*+>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class DomContext(NamedTuple):
    """A token's DOM context: its enclosing block, class/id/role keywords and ancestor flags."""

    block: str = "body"
    names: tuple[str, ...] = ()
    in_link: bool = False
    in_article: bool = False
    in_form: bool = False
    in_margin: bool = False

    @property
    def is_furniture(self) -> bool:
        """Whether the markup indicates boilerplate, such as a menu, advert, form or comment."""
        return self.in_form or self.in_margin


class Token(NamedTuple):
    """An HTML tag such as 'p' or '/p', or decoded text if ``tag`` is empty."""

    offset: int
    tag: str
    text: str
    place: DomContext


def tokenize(html: str) -> Iterator[Token]:
    """Yield a page's tag and text tokens, skipping comments, scripts, styles and similar markup."""
    stack = [("", DomContext())]
    open_tag_counts = Counter()
    cursor = 0

    def close_element(tag: str) -> DomContext:
        while True:
            closed_tag, context = stack.pop()
            open_tag_counts[closed_tag] -= 1
            if closed_tag == tag:
                return context

    for match in _MARKUP_PATTERN.finditer(html):
        context = stack[-1][1]
        if cursor < match.start():
            yield Token(
                cursor, "", _decode_entities(html[cursor : match.start()]), context
            )
        cursor = match.end()
        _, slash, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if slash:
            yield Token(
                match.start(),
                f"/{tag}",
                "",
                close_element(tag) if open_tag_counts[tag] else context,
            )
            continue
        if tag in _BLOCK_TAGS and (
            context.block == "p" or context.block == tag in _SIBLING_CLOSED_TAGS
        ):
            close_element(context.block)
        context = _build_child_context(stack[-1][1], tag, attributes)
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            stack.append((tag, context))
            open_tag_counts[tag] += 1
        yield Token(match.start(), tag, "", context)
    if cursor < len(html):
        yield Token(cursor, "", _decode_entities(html[cursor:]), stack[-1][1])


def without_hints(token: Token) -> Token:
    """Strip semantic hints from a token, as if the page layout used only plain 'div' elements."""

    def normalize_tag(tag: str) -> str:
        return "div" if tag in _SEMANTIC_TAGS else tag

    slash, tag = ("/", token.tag[1:]) if token.tag.startswith("/") else ("", token.tag)
    context = DomContext(normalize_tag(token.place.block), in_link=token.place.in_link)
    return token._replace(tag=slash + normalize_tag(tag), place=context)


def render_plain_text(tokens: list[Token]) -> str:
    """Join text blocks with blank lines, dropping boilerplate. Consecutive <br>s end a block."""
    blocks, after_break = [[]], False
    for _, tag, text, context in tokens:
        if tag.lstrip("/") in _BLOCK_TAGS or (tag == "br" and after_break):
            blocks.append([])
        elif not context.is_furniture:
            blocks[-1].append(" " if tag == "br" else text)
        after_break = tag == "br" or (after_break and not text.strip())
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def _decode_entities(text: str) -> str:
    # Truncate long numeric references to avoid Python's int digit limit; they stay out of range.
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


def _build_child_context(parent: DomContext, tag: str, attributes: str) -> DomContext:
    names, is_hidden = _parse_attributes(attributes) if attributes else ((), False)
    is_main = tag in ("article", "main") or names == ("main",)
    is_page_header = "header" in (tag, *names) and not parent.in_article
    has_boilerplate_name = tag not in (
        "html",
        "body",
        "main",
    ) and not _BOILERPLATE_NAMES.isdisjoint(names)
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS or is_page_header or has_boilerplate_name or is_hidden
    )
    return DomContext(
        tag if tag in _BLOCK_TAGS else parent.block,
        names if names and tag in _BLOCK_TAGS else parent.names,
        parent.in_link or tag == "a",
        parent.in_article
        or is_main
        or (tag == "div" and not _CONTENT_NAMES.isdisjoint(names)),
        # Some sites wrap the whole page in a form, or in a layout named after its sidebar.
        tag == "form" or (parent.in_form and not is_main),
        is_boilerplate or (parent.in_margin and tag != "main"),
    )


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return the keywords in an element's class, id and role, and whether it is hidden."""
    names, is_hidden = [], False
    for key, value in _ATTRIBUTE_PATTERN.findall(attributes):
        key = key.lower()
        if key in ("class", "id", "role"):
            for identifier in value.split():
                words = [
                    word.lower() for word in _NAME_WORD_PATTERN.findall(identifier)
                ]
                names += words if _QUALIFIERS.isdisjoint(words) else []
        elif key == "hidden" or (
            key == "style" and "display:none" in "".join(value.split())
        ):
            is_hidden = True
    return tuple(dict.fromkeys(names)), is_hidden
