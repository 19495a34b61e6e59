"""CSV handling on raw text lines with built-in functions.

A line without quotes is cut at its commas. Others are cut into fields by a possessive
pattern (comma separator, double-quote quoting, ``""`` escapes), so the time is linear
in the line and no line is parsed to the width of another. No Python touches the data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A comma, then a quoted field (up to its closing quote or the end) or a bare one.
FIELD = r''',("(?:[^"]++|"")*+(?:"|\z)|[^,]*+)'''
QUOTED = r'''^"((?:[^"]++|"")*+)'''


def strip_cr(line: Column) -> Column:
    """Remove one trailing carriage return left by CRLF exports."""
    return F.when(F.endswith(line, F.lit("\r")), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def with_fields(df: DataFrame, text: str, out: str = "fields") -> DataFrame:
    """``df`` plus ``out``: the CSV fields of column ``text`` as an array of strings,
    unquoted; a NULL text has a NULL array.

    The split runs inside a generator (``explode`` of a one-element array), so it is
    evaluated once per row: the optimizer can neither copy it into pushed-down filters
    and join keys nor collapse it into later projections.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col(text)), F.lit(FIELD), 1)
    quoted = F.transform(
        raw,
        lambda t: F.when(
            F.startswith(t, F.lit('"')), F.replace(F.regexp_extract(t, QUOTED, 1), F.lit('""'), F.lit('"'))
        ).otherwise(t),
    )
    fields = F.when(F.contains(F.col(text), F.lit('"')), quoted).otherwise(F.split(text, ",", -1))
    return df.select("*", F.explode(F.array(fields)).alias(out))


def filled(field: Column) -> Column:
    """A field's text, NULL if it is empty."""
    return F.nullif(field, F.lit(""))
