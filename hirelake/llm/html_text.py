"""Extract the visible text, title, links and meta tags from HTML in a single linear-time pass."""

import re
from html import unescape
from typing import NamedTuple

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
# Matches a comment, a non-rendered element, any other tag, or a declaration. Unclosed markup
# extends to the end of the page, as in a browser.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|noscript|template)(?=[\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)

# HTML elements that render on their own lines.
_BLOCKS = """
    address article aside blockquote br caption dd details div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table tr ul
""".split()
# Sentinel that preserves line breaks while the source whitespace is collapsed.
_BREAK = "\0"
_SEPARATORS = {
    prefix + tag: separator
    for tags, separator in ((_BLOCKS, _BREAK), (("td", "th"), " "))
    for tag in tags
    for prefix in ("", "/")
}
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "iframe": "src",
    "img": "src",
    "link": "href",
}


class Page(NamedTuple):
    text: str
    title: str | None
    links: list[dict[str, str]]
    metas: list[dict[str, str]]


def parse_html(html: str) -> Page:
    """Parse HTML into a ``Page`` with one line of text per block.

    Link URLs are not resolved or normalized. Malformed markup never raises.
    """
    leading_text, *rest = _MARKUP.split(html.replace(_BREAK, ""))
    text_parts = [leading_text]
    title = None
    links = []
    metas = []
    for hidden_tag, hidden_text, tag, attributes, tail_text in zip(
        *[iter(rest)] * 5, strict=True
    ):
        if tag:
            tag = tag.lower()
            if tag in _SEPARATORS:
                text_parts.append(_SEPARATORS[tag])
            elif tag == "meta":
                metas.append(_parse_attributes(attributes))
            elif tag in _LINK_ATTRIBUTES:
                url = _parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag])
                links += [{"tag": tag, "url": url}] if url else []
        elif hidden_tag and title is None and hidden_tag.lower() == "title":
            title = _clean_text(hidden_text)
        text_parts.append(tail_text)
    lines = map(_clean_text, filter(None, "".join(text_parts).split(_BREAK)))
    return Page("\n".join(filter(None, lines)), title, links, metas)


def _parse_attributes(text: str) -> dict[str, str]:
    matches = _ATTRIBUTE.findall(text)
    return {name.lower(): unescape("".join(values)) for name, *values in matches}


def _clean_text(text: str) -> str:
    return " ".join(unescape(text).split())
