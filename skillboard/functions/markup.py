"""Expressions that parse non-nested HTML tables, ignoring tag case, attribute order and quoting."""

import re
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from skillboard.functions.arithmetic import let
from skillboard.functions.literals import map_lookup
from skillboard.functions.text import find_all, find_first, full_match, remove, strip

# Placeholder that the site substitutes for text that looks like an email address.
PROTECTED_PLACEHOLDER = "[email\N{NO-BREAK SPACE}protected]"

# Possessive quantifiers prevent a regex stack overflow on long pages.
# Matches one token inside a tag; quoted values may contain '>'.
_TAG_TOKEN = r"""(?:[^\s>"']++|\s++|"[^"]*+"|'[^']*+')"""
_TAG_END = r"""[^>"']*+(?:>|(?:[^>"']++|"[^"]*+"|'[^']*+')++>)"""
_NAME_END = r"(?=[\s/>])"

_TAG = rf"</?[a-zA-Z]{_TAG_END}"
_HIDDEN = rf"(?is)<(?:!--.*?(?:-->|\z)|(script|style){_NAME_END}.*?(?:</\1\s*>|\z))"
_ROW = rf"(?i)<tr{_NAME_END}{_TAG_END}((?:[^<]++|<(?!/?tr{_NAME_END}))*+)"
_CELL = rf"(?i)<td{_NAME_END}{_TAG_END}((?:[^<]++|<(?!/?t[dh]{_NAME_END}))*+)"
_ENTITY_OR_TEXT = r"[^&]+|&(?:#\d+;?|#[xX]\p{XDigit}+;?|\p{Alnum}+;?)?"

# Spark map lookups are linear scans, so put the common low code points first.
_NAMED_ENTITIES = {f"&{name}": html5[name] for name in sorted(html5, key=html5.get)}
# HTML decodes the numeric entities 128 to 159 as Windows-1252.
_WINDOWS_1252 = {code: unescape(f"&#{code};") for code in range(128, 160)}


def strip_hidden_markup(html: Column) -> Column:
    """Remove comments, scripts and stylesheets from `html`."""
    return remove(html, _HIDDEN)


def extract_table(html: Column, classes: str) -> Column:
    """Return inner HTML of the first table with exactly `classes`; null if absent or truncated."""
    class_pattern = r"\s+".join(map(re.escape, classes.split()))
    value_pattern = rf"""(?-i:"\s*{class_pattern}\s*"|'\s*{class_pattern}\s*'|{class_pattern}{_NAME_END})"""
    tag_pattern = (
        rf"<table{_attribute_prefix_pattern('class')}\s*=\s*{value_pattern}{_TAG_END}"
    )
    return find_first(html, rf"(?i){tag_pattern}((?:[^<]++|<(?!/table\s*>))*+)</table")


def extract_opening_tag(
    html: Column, name: str, css_class: str | None = None
) -> Column:
    """Return the first opening `name` tag, optionally filtered by `css_class`; null if absent."""
    condition = _NAME_END
    if css_class is not None:
        class_pattern = re.escape(css_class)
        quoted_patterns = (
            rf"{q}(?:[^{q}]*\s)?{class_pattern}(?:\s[^{q}]*)?{q}" for q in "\"'"
        )
        value_pattern = rf"(?-i:{'|'.join(quoted_patterns)}|{class_pattern}{_NAME_END})"
        condition = rf"{_attribute_prefix_pattern('class')}\s*=\s*{value_pattern}"
    return find_first(html, rf"(?i)<{name}{condition}{_TAG_END}", 0)


def extract_attribute(tag: Column, name: str) -> Column:
    """Return an attribute's value from an opening tag, or null if it is missing."""
    value_pattern = r"""["']?((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
    return find_first(
        tag, rf"(?i)\A<\w+{_attribute_prefix_pattern(name)}(?:\s*=\s*{value_pattern})?"
    )


def table_cells(table: Column) -> Column:
    """Split a non-nested table into rows, each an array of the inner HTML of its `td` cells."""
    return F.transform(find_all(table, _ROW), lambda row: find_all(row, _CELL))


def cell_text(cell: Column) -> Column:
    """Extract a cell's visible text: remove tags, decode entities once and trim whitespace."""
    text = F.when(cell.contains("<"), remove(cell, _TAG)).otherwise(cell)
    return strip(F.when(cell.contains("&"), _decode_entities(text)).otherwise(text))


def reveal_protected(encoded: Column) -> Column:
    """Decode an obfuscated hex string whose first byte is the XOR key for the remaining bytes.

    Each byte decodes to one Latin-1 character. Returns null for non-hex input.
    """
    key = _hex_to_int(F.substring(encoded, 1, 2))
    hex_pairs = find_all(F.substr(encoded, F.lit(3)), "..?", 0)
    chars = F.transform(
        hex_pairs, lambda pair: F.char(_hex_to_int(pair).bitwiseXOR(key))
    )
    return F.when(full_match(encoded, r"\p{XDigit}+"), F.array_join(chars, ""))


def _attribute_prefix_pattern(name: str) -> str:
    """Build a regex that matches from the end of a tag's name through the attribute `name`."""
    return rf"""(?=\s){_TAG_TOKEN}*?(?<=[\s"']){re.escape(name)}(?=[\s=/>])"""


def _hex_to_int(digits: Column) -> Column:
    return F.conv(digits, 16, 10).cast("int")


def _decode_entities(text: Column) -> Column:
    def decode_token(token: Column) -> Column:
        return (
            F.when(~token.startswith("&"), token)
            .when(token == "&nbsp;", "\N{NO-BREAK SPACE}")
            .when(token.startswith("&#"), _decode_numeric_entity(token))
            .otherwise(F.coalesce(map_lookup(_NAMED_ENTITIES, token, "string"), token))
        )

    return F.array_join(
        F.transform(find_all(text, _ENTITY_OR_TEXT, 0), decode_token), ""
    )


def _decode_numeric_entity(entity: Column) -> Column:
    code = F.coalesce(
        find_first(entity, r"&#0*(\d{1,7});?\z").cast("int"),
        _hex_to_int(find_first(entity, r"&#[xX]0*(\p{XDigit}{1,6});?\z")),
    )
    return let(code, _decode_code_point)


def _decode_code_point(code: Column) -> Column:
    is_valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    return (
        F.when(code.between(128, 159), map_lookup(_WINDOWS_1252, code, "string"))
        .when(is_valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )
