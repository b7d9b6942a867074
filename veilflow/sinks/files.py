"""Customer rows as tuple text or quoted CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How the quoted CSV is written: every field in double quotes, inner quotes
# doubled, spaces kept, UTF-8, null as an empty quoted field.
QUOTED_CSV_OPTIONS = {
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
}


def tuple_line(*cols: Column) -> Column:
    """``(a,b,c)`` with the raw values, null written as nothing, no quoting."""
    return F.concat(F.lit("("), F.concat_ws(",", *[F.coalesce(c, F.lit("")) for c in cols]), F.lit(")"))


def quoted_csv_line(*cols: Column) -> Column:
    """One CSV line with every field quoted and inner quotes doubled."""
    quoted = [F.concat(F.lit('"'), F.replace(F.coalesce(c, F.lit("")), F.lit('"'), F.lit('""')),
                       F.lit('"')) for c in cols]
    return F.concat_ws(",", *quoted)


def write_tuple_text(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write one ``(a,b,...)`` line per row as text files; fail if ``path`` exists."""
    cols = columns or df.columns
    (df.select(tuple_line(*[F.col(c) for c in cols]).alias("value"))
     .write.mode("errorifexists").text(path))


def write_quoted_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Replace ``path`` with UTF-8 CSV files, every field quoted.

    With ``header`` each file starts with the quoted column names.
    """
    (df.write.mode("overwrite").options(**QUOTED_CSV_OPTIONS)
     .option("header", "true" if header else "false").csv(path))
