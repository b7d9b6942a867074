"""Text decoding and field splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(value: Column) -> Column:
    """Bytes as UTF-8 text; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def decode_latin1(payload: Column) -> Column:
    """Bytes as ISO-8859-1 text: every byte is the character of that code."""
    return F.decode(payload, "ISO-8859-1")


def strip_trailing_commas(text: Column) -> Column:
    """Remove the commas at the very end of the text (nothing else)."""
    return F.rtrim(text, F.lit(","))


def split_fields(text: Column) -> Column:
    """Split at every comma after dropping trailing commas.

    Trailing empty fields disappear while inner and leading empty fields stay,
    so ``1,2,u,US,`` has four fields and ``1,2,u,US,t,,`` five.  An empty text
    is one empty field.
    """
    return F.split(strip_trailing_commas(text), ",", -1)


# Lines whose every field is free of double quotes or wholly quoted.  Possessive repeats keep the regex engine from
# recursing on long fields.
PLAIN_CSV = r'^(?:"(?:[^"]++|"")*+"|[^",]*+)(?:,(?:"(?:[^"]++|"")*+"|[^",]*+))*+\z'


def is_plain_csv(line: Column) -> Column:
    """Whether a CSV line's quoting is unambiguous: inner quotes are doubled and only in wholly quoted fields."""
    return line.rlike(PLAIN_CSV)


def first_csv_fields(line: Column, n: int) -> Column:
    """A CSV line up to the end of its ``n``-th field.

    CSV parsers give up on lines of very many fields, so whoever needs the
    first few cuts the others off before parsing.  Text between a closing
    quote and the next comma belongs to its field, and a quote that is never
    closed is plain text.
    """
    field = r'(?:"(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
    return F.regexp_extract(line, f"^{field}(?:,{field}){{0,{n - 1}}}", 0)


def csv_field_count(line: Column) -> Column:
    """Number of fields of a CSV line with double-quoted fields.

    Doubled quotes are removed first and quoted sections next, so commas
    inside quotes do not count.  Neither pattern repeats a group, which would
    recurse in the regex engine on long fields.
    """
    unquoted = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), '"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


# How a text with line breaks is kept on one line: an escape character and a letter for each.  Texts without line
# breaks or escape characters stay as they are.
LINE_ESCAPES = (("\x1b", "\x1be"), ("\n", "\x1bn"), ("\r", "\x1br"))


def one_line(text: Column) -> Column:
    """The text as a single line, from which ``from_one_line`` restores it."""
    for character, escaped in LINE_ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(escaped))
    return text


def from_one_line(line: Column) -> Column:
    """The text that ``one_line`` was given."""
    for character, escaped in reversed(LINE_ESCAPES):
        line = F.replace(line, F.lit(escaped), F.lit(character))
    return line
