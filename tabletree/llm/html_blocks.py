"""Split HTML into blocks of visible text and classify each block by its enclosing markup.

Malformed HTML is handled as in browsers where it affects extraction: an end tag closes any elements still open
inside it, unmatched end tags are ignored, and a truncated page keeps the text it has.
"""

import html
import re
from collections import Counter
from enum import IntEnum


class Zone(IntEnum):
    """A block's role as inferred from markup. `FURNITURE` is boilerplate such as navigation, ads and comments."""

    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2
    ARTICLE_HEADER = 3
    FURNITURE = 4
    HIDDEN = 5


# HTML elements grouped by how they are rendered.
_RAW_TEXT = "script|style|title|textarea|noscript|noframes|iframe"
_HIDDEN = {
    "template",
    "svg",
    "select",
    "datalist",
    "button",
    "object",
    "video",
    "audio",
    "canvas",
}
_VOID = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_CLOSED_BY_SIBLING = {"dd", "dt", "li", "p", "td", "th", "tr"}
_BLOCKS = {
    *"address article blockquote body br caption center details div dl fieldset figcaption figure hgroup hr".split(),
    *"html legend main ol pre section summary table tbody tfoot thead ul".split(),
    *_HEADINGS,
    *_BOILERPLATE_TAGS,
    *_CLOSED_BY_SIBLING,
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = {
    *"ad ads advert adverts advertisement banner promo sponsor sponsored".split(),
    *"breadcrumb breadcrumbs menu nav navbar navigation pager pagination search".split(),
    *"complementary contentinfo footer masthead related share sharing sidebar social widget".split(),
    *"alert consent cookie cookies dialog modal newsletter notice popup signup subscribe".split(),
    *"comment comments replies".split(),
}
# Exact class names and ids that indicate the main content container.
_MAIN_NAMES = {
    "article",
    "article-body",
    "content",
    "entry",
    "main",
    "main-content",
    "post",
    "story",
}

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    rf"|({_RAW_TEXT})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_STATE_NAME = re.compile(r"\b(?:has|no|with|tag|category)[-_]\S+")
_LINK_DENSITY_THRESHOLD = 0.7


def extract_text_blocks(page: str) -> list[tuple[str, Zone]]:
    """Return the visible blocks in document order, with character references decoded and whitespace collapsed."""
    blocks, fragments, link_chars = [], [], 0
    open_elements, open_counts, zone = [("", Zone.UNMARKED)], Counter(), Zone.UNMARKED

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(fragments).split()):
            is_menu = (
                zone < Zone.ARTICLE
                and link_chars > _LINK_DENSITY_THRESHOLD * sum(map(str.isalnum, text))
            )
            blocks.append((text, Zone.FURNITURE if is_menu else zone))
        fragments.clear()
        link_chars = 0

    def close_element(tag: str) -> None:
        while open_counts[tag]:
            closed_tag, _ = open_elements.pop()
            open_counts[closed_tag] -= 1
            if closed_tag == tag:
                break

    tokens = [*_MARKUP.split(page.removeprefix("\ufeff")), None, "/", "html", ""]
    for text, slash, tag, attributes in zip(
        tokens[0::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if text and (element_zone := open_elements[-1][1]) != Zone.HIDDEN:
            # Drop inline boilerplate, such as a share link, from lines that also contain other text.
            if (
                element_zone != zone
                and fragments
                and zone == Zone.FURNITURE
                and not text.isspace()
            ):
                fragments.clear()
            if not fragments:
                zone = element_zone
            if element_zone == zone or element_zone != Zone.FURNITURE:
                fragments.append(html.unescape(text))
                link_chars += (
                    sum(map(str.isalnum, fragments[-1]))
                    if open_counts["a"] and zone < Zone.ARTICLE
                    else 0
                )
        if not tag:
            continue
        if (tag := tag.lower()) in _BLOCKS and fragments:
            flush_block()
        if slash:
            close_element(tag)
        elif (
            tag not in _VOID
            and not attributes.endswith(("'/", '"/', " /"))
            and attributes != "/"
        ):
            if tag in _BLOCKS or tag == "a":
                close_element("a" if tag == "a" else "p")
            if tag in _CLOSED_BY_SIBLING and open_elements[-1][0] == tag:
                close_element(tag)
            open_elements.append(
                (tag, _classify_zone(tag, attributes, open_elements[-1][1]))
            )
            open_counts[tag] += 1
    return blocks


def _classify_zone(tag: str, attributes: str, parent_zone: Zone) -> Zone:
    if parent_zone == Zone.HIDDEN or tag in _HIDDEN:
        return Zone.HIDDEN
    if tag in ("html", "body") or parent_zone == Zone.FURNITURE and tag not in _BLOCKS:
        return parent_zone
    role, names, keywords = "", (), ()
    if attributes:
        parsed_attrs = {
            key: value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes.lower())
        }
        if "hidden" in parsed_attrs or "display:none" in parsed_attrs.get(
            "style", ""
        ).replace(" ", ""):
            return Zone.HIDDEN
        role = parsed_attrs.get("role", "")
        names = f"{parsed_attrs.get('class', '')} {parsed_attrs.get('id', '')}".split()
        keywords = re.findall("[a-z]+", _STATE_NAME.sub("", " ".join([*names, role])))
    if "main" in (tag, role):
        return Zone.MAIN
    if tag == "header" or "header" in keywords and tag not in _HEADINGS:
        return (
            Zone.ARTICLE_HEADER
            if parent_zone in (Zone.ARTICLE, Zone.ARTICLE_HEADER)
            else Zone.FURNITURE
        )
    if (
        parent_zone == Zone.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(keywords)
    ):
        return Zone.FURNITURE
    if tag == "article":
        # The HTML spec uses nested <article> elements for reader comments.
        return Zone.FURNITURE if parent_zone == Zone.ARTICLE else Zone.ARTICLE
    if (
        parent_zone == Zone.UNMARKED
        and tag in _BLOCKS
        and not _MAIN_NAMES.isdisjoint(names)
    ):
        return Zone.MAIN
    return (
        Zone.ARTICLE
        if parent_zone == Zone.ARTICLE_HEADER and tag in _HEADINGS
        else parent_zone
    )
