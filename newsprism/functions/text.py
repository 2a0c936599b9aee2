"""Text cleaning for Portuguese news articles.

Column expressions run inside the JVM (combining, tokenising, stop words,
display text).  HTML stripping and accent folding need a real HTML parser
and Unicode normalisation, which Spark SQL lacks; they run as
Arrow functions over small per-value helpers from the standard library.

The cleaning order matters and is kept on purpose: text is lower-cased,
then accents are folded, then HTML is stripped.  Entities are therefore
decoded after folding, so ``a&ccedil;&atilde;o`` keeps its accents.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Prefixes of the combined article text.
TITLE_PREFIX = "Título: "
CONTENT_PREFIX = "; Conteúdo: "
# Readable form of the combined text: the title prefix is removed and the
# content prefix becomes a colon and two spaces.
READABLE_CONTENT_SEPARATOR = ":  "
PREVIEW_CHARS = 120

# Leading or trailing Unicode white space and the separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+\z"
# Word tokens (runs of letters, digits, underscore) and single other non-space characters.
TOKEN_PATTERN = r"(?U)[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s\x{1C}-\x{1F}]"
# TF-IDF terms: two or more letters, digits or underscores, in any script.
TERM_PATTERN = r"(?U)[\p{L}\p{N}_]{2,}"


def strip_edges(col: Column | str) -> Column:
    """Remove leading and trailing white space (including U+001C..U+001F)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def combine_columns(
    title: Column | str,
    content: Column | str,
    title_prefix: str = TITLE_PREFIX,
    content_prefix: str = CONTENT_PREFIX,
) -> Column:
    """``'Título: <title>; Conteúdo: <content>'`` from the stripped parts; null if either is null."""
    return F.concat(F.lit(title_prefix), strip_edges(title), F.lit(content_prefix), strip_edges(content))


def readable_text(combined: Column | str) -> Column:
    """Combined text without the title prefix and with the content prefix as a colon."""
    c = F.col(combined) if isinstance(combined, str) else combined
    return F.replace(F.replace(c, F.lit(TITLE_PREFIX), F.lit("")), F.lit(CONTENT_PREFIX), F.lit(READABLE_CONTENT_SEPARATOR))


def preview_text(combined: Column | str, chars: int = PREVIEW_CHARS) -> Column:
    """The first ``chars`` characters of the text, unmodified."""
    c = F.col(combined) if isinstance(combined, str) else combined
    return F.substring(c, 1, chars)


class _TextOnly(HTMLParser):
    """Collects text nodes outside comments and dropped elements.

    Open elements are kept on a stack: an end tag closes everything opened after its element, so
    a parent's end also ends an unclosed caption, and an end tag without a start is ignored.
    """

    DROPPED = frozenset({"script", "style", "figcaption"})
    EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[str] = []
        self.open: list[str] = []
        self.dropped_from: int | None = None

    def handle_starttag(self, tag, attrs):
        if tag in self.EMPTY:
            return
        if tag in self.DROPPED and self.dropped_from is None:
            self.dropped_from = len(self.open)
        self.open.append(tag)

    def handle_startendtag(self, tag, attrs):
        pass

    def handle_endtag(self, tag):
        if tag not in self.open:
            return
        while self.open.pop() != tag:
            pass
        if self.dropped_from is not None and len(self.open) <= self.dropped_from:
            self.dropped_from = None

    def handle_data(self, data):
        if self.dropped_from is None:
            self.parts.append(data)


_TRAILING_OPEN_TAG = re.compile(r"<[A-Za-z/!?][^>]*\Z")
_ANY_TAG = re.compile(r"<!--.*?-->|<(script|style|figcaption)\b.*?</\1\s*>|<[^>]*>", re.S | re.I)


def html_to_text(html: str | None, separator: str = "") -> str | None:
    """Plain text of an HTML fragment, blank lines removed.

    Comments and ``script``, ``style`` and ``figcaption`` elements are dropped
    with their contents, other tags are removed and their text kept, entities
    are decoded and text pieces are joined with ``separator``.  Lines that are
    empty or white space only are deleted; the others are kept untrimmed.
    """
    if html is None:
        return None
    source = _TRAILING_OPEN_TAG.sub("", html)
    parser = _TextOnly()
    try:
        parser.feed(source)
        parser.close()
        text = separator.join(parser.parts)
    except Exception:
        import html as html_lib

        text = html_lib.unescape(_ANY_TAG.sub(separator, source))
    return "\n".join(line for line in text.split("\n") if line.strip())


def fold_accents_value(text: str | None) -> str | None:
    """NFKD form without combining marks (category Mn): accents go, ligatures split, ß stays."""
    if text is None:
        return None
    text = unicodedata.normalize("NFKD", text)
    for mark in [ch for ch in set(text) if unicodedata.category(ch) == "Mn"]:
        text = text.replace(mark, "")
    return text


def clean_value(text: str | None) -> str | None:
    """Lower-case, fold accents, then strip HTML: the text that is split into tokens."""
    if text is None:
        return None
    return html_to_text(fold_accents_value(text.lower()))


#: Texts of a batch that are Python strings at the same time.
TEXTS_AT_ONCE = 256


def map_texts(fn: Callable[[str], object], texts: pa.Array, kind: pa.DataType) -> pa.Array:
    """``fn`` of each text, null for null.  A batch of long texts is never held as Python objects as a whole."""
    parts = (texts.slice(start, TEXTS_AT_ONCE).to_pylist() for start in range(0, len(texts), TEXTS_AT_ONCE))
    return pa.concat_arrays([pa.array([None if text is None else fn(text) for text in part], kind) for part in parts] or [pa.array([], kind)])


@F.arrow_udf(T.StringType())
def strip_html(texts: pa.Array) -> pa.Array:
    """HTML body to plain text (see ``html_to_text``)."""
    return map_texts(html_to_text, texts, pa.string())


@F.arrow_udf(T.StringType())
def fold_accents(texts: pa.Array) -> pa.Array:
    """Accent folding by compatibility decomposition (see ``fold_accents_value``)."""
    return map_texts(fold_accents_value, texts, pa.string())


@F.arrow_udf(T.StringType())
def clean_text(texts: pa.Array) -> pa.Array:
    """Lower-case, fold accents and strip HTML in one pass over each value."""
    return map_texts(clean_value, texts, pa.string())


def tokenize(col: Column | str) -> Column:
    """Word tokens and single punctuation tokens, in order."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)


def clean_tokens(text: Column | str) -> Column:
    """Tokens of a text after lower-casing, accent folding and HTML stripping."""
    c = F.col(text) if isinstance(text, str) else text
    return tokenize(clean_text(c))


def tfidf_terms(text: Column | str) -> Column:
    """TF-IDF terms: runs of two or more word characters of the lower-cased text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(c), F.lit(TERM_PATTERN), 0)
