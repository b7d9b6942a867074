"""Random row tokens and exact token counting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_token(run_id: str, key: Column | None = None) -> Column:
    """A 32-digit lower-case hex token for each row.

    By default it is the MD5 of a random UUID and the run id, so it carries no
    row content, equal rows get different tokens and reruns differ.  With
    ``key`` it is the MD5 of run id and key, which is repeatable; use that only
    for tests and never key it on a card or phone number.
    """
    source = F.uuid() if key is None else key.cast("string")
    return F.md5(F.concat_ws("|", F.lit(run_id), source))


def token_count(text: Column, token: str = "Type") -> Column:
    """How many pieces equal ``token`` when text is split at every space.

    Only U+0020 separates, so tabs and no-break spaces join words, and two
    spaces give an empty piece.  Matching is exact and case-sensitive.
    """
    pieces = F.split(text, " ", -1)
    return F.size(F.filter(pieces, lambda p: p == F.lit(token))).cast("int")
