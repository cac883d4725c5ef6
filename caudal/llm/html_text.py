"""Extract visible text, title, meta tags and links from possibly malformed HTML in linear time."""

import re
from dataclasses import dataclass, field
from html import unescape

from caudal.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Block elements start a new line of text; table cells only separate words.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption dd details div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table
    title tr ul""".split()
)
_CELL_TAGS = frozenset({"td", "th"})
# Elements that link to another resource, mapped to their URL attribute.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "base": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}

_INSIDE_TAG = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |(?P<raw>script|style|title)(?![\w-])(?P<raw_inside>{_INSIDE_TAG})>?
            (?P<content>.*?)(?:</(?P=raw)\b[^>]*+>?|\Z)
        |/?(?P<name>[a-z][\w:-]*+)(?P<inside>{_INSIDE_TAG})>?
        |[!?][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{20,}")


@dataclass
class Page:
    """The result of `parse_html`. Link URLs are kept as written, not resolved."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_html(markup: str) -> Page:
    """Strip tags, comments, scripts and styles; each block becomes a whitespace-normalized line."""
    page, lines, pos = Page(), [[]], 0
    for tag in _MARKUP.finditer(markup):
        lines[-1].append(markup[pos : tag.start()])
        pos = tag.end()
        name = (tag["raw"] or tag["name"] or "").lower()
        attr_text = tag["raw_inside"] or tag["inside"]
        if name == "title" and tag["raw"] and page.title is None:
            page.title = _normalize_text(tag["content"])
            lines.append([tag["content"]])
        if name in _BLOCK_TAGS:
            lines.append([])
        elif name in _CELL_TAGS:
            lines[-1].append(" ")
        elif name == "meta" and attr_text:
            page.metas.append(_parse_attributes(attr_text))
        elif (
            name in _LINK_ATTRIBUTES
            and attr_text
            and (url := _parse_attributes(attr_text).get(_LINK_ATTRIBUTES[name]))
        ):
            page.links.append(
                {"path": f"{name.upper()}@/{_LINK_ATTRIBUTES[name]}", "url": url}
            )
    lines[-1].append(markup[pos:])
    page.text = "\n".join(
        filter(None, (_normalize_text("".join(line)) for line in lines))
    )
    return page


def _normalize_text(text: str) -> str:
    return " ".join(_unescape_entities(text).split())


def _unescape_entities(text: str) -> str:
    return unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text)) if "&" in text else text


def _parse_attributes(attr_text: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(attr_text))
    return {
        name.lower(): _unescape_entities("".join(value)) for name, *value in matches
    }
