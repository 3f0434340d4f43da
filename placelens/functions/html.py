"""Anchor extraction from HTML bodies.

Spark has no HTML tokenizer, so this is the one place where Python runs per
row: an Arrow UDF drives the standard library's ``html.parser`` over each body
on the executors and returns its hrefs in document order.  The rules are those of an HTML tokenizer: tag and attribute
names in any case, double-, single- or un-quoted values, a valueless ``href``
gives ``""``, the last of two ``href`` attributes wins, and anchors inside
comments or elements that hold text only (``<script>``, ``<title>``, ...) are
not tags.  Character references are decoded as in attributes: ``&amp;`` gives
``&``, but ``&copy=1`` and ``&region`` stay, as they belong to a URL's query.
Relative links are not resolved and values are not trimmed.

Nearly all bodies hold plain markup only (see ``PLAIN``), which one regular
expression reads several times faster.  Any other body goes to the parser.

The module is registered to pickle by value, so executors need only the
standard library, not this package.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

BODIES = 64   # bodies whose hrefs are held as Python strings at once

ATTRIBUTE = re.compile(r"""[\s/]*([^\s/>][^\s/>=]*)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")

# Elements whose content is text up to their end tag.
TEXT_ELEMENTS = ("script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp")

# The next <a> tag (group "a", not set at the end of the body) behind any stretch of plain markup, which has one
# reading only: closed comments without "--", tags with well-formed attributes, text elements with their end tags.
ATTRIBUTES = r"""(?:\s++[a-z][a-z0-9:_-]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[!#-&(-<?-~À-ᙿ][!-=?-~À-ᙿ]*+))?+)*+\s*+/?+>"""
TEXT_ELEMENT = "|".join(rf"<{name}{ATTRIBUTES}(?<!/>)(?:[^<]++|<(?!/\s*{name}))*+</{name}\s*+>" for name in TEXT_ELEMENTS)
PLAIN = re.compile(rf"""
    (?: [^<&]++ | &(?!\#) | &\#(?:[0-9]++|x[0-9a-f]++)(?![0-9a-f]) | <(?![a-z/!?])
      | </[a-z][a-z0-9]*+\s*+>
      | <(?!(?:a|{"|".join(TEXT_ELEMENTS)})[\s/>])[a-z][a-z0-9]*+{ATTRIBUTES}
      | {TEXT_ELEMENT}
      | <!--(?!-?>)(?:[^-]++|-(?!-))*+--> | <!doctype[^>]*+>
    )*+ (?: (?P<a><a{ATTRIBUTES}) | \Z )""", re.VERBOSE | re.IGNORECASE | re.ASCII)
REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([A-Za-z0-9]+;?)(=?))")


def decode_attribute(value: str) -> str:
    """An attribute's value with its character references decoded.

    A name without a semicolon is a reference only where no letter, digit or
    equals sign follows it.
    """
    def decode(found: re.Match) -> str:
        name, equals = found.groups()
        if name and (name not in html5 or equals and not name.endswith(";")):
            return found[0]
        return unescape(found[0].removesuffix("=") if equals else found[0]) + (equals or "")
    return REFERENCE.sub(decode, value) if "&" in value else value


def tag_href(tag: str) -> str | None:
    """The decoded href of an ``<a ...>`` tag, None without one."""
    href = None
    for name, value in ATTRIBUTE.findall(tag[2:]):
        if name.lower() == "href":
            href = value[1:-1] if value[:1] in ("'", '"') and value[-1:] == value[:1] and len(value) > 1 else value
    return None if href is None else decode_attribute(href)


class AnchorCollector(HTMLParser):
    """Collects the href of every ``<a>`` start tag that carries one."""

    CDATA_CONTENT_ELEMENTS = TEXT_ELEMENTS   # even behind <script/>

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.hrefs: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag != "a":
            return
        # The parser decodes values by the rules of plain text, so they are read again from the tag.
        href = tag_href(self.get_starttag_text())
        if href is not None:
            self.hrefs.append(href)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)


def plain_hrefs(html: str) -> list[str] | None:
    """The hrefs of a body of plain markup; None where a body holds anything else."""
    hrefs, at = [], 0
    while found := PLAIN.match(html, at):
        if found["a"] is None:
            return hrefs
        hrefs.append(tag_href(found["a"]))
        at = found.end()
    return None


def anchor_hrefs(html: str | None) -> list[str]:
    """The hrefs of one body, in document order; [] for a NULL or empty body."""
    if not html:
        return []
    plain = plain_hrefs(html)
    if plain is not None:
        return [href for href in plain if href is not None]
    parser = AnchorCollector()
    parser.feed(html)
    parser.close()
    return parser.hrefs


@F.arrow_udf(T.ArrayType(T.StringType()))
def extract_hrefs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Array of anchor hrefs per HTML body.

    Spark hands over thousands of bodies at once where a table is large.  They
    stay in Arrow's memory; only one body at a time becomes a Python string, and
    the hrefs go back a few bodies at a time.
    """
    for html in batches:
        for start in range(0, len(html), BODIES):
            yield pa.array([anchor_hrefs(body.as_py()) for body in html.slice(start, BODIES)], pa.list_(pa.string()))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
