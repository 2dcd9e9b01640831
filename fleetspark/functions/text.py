"""Text splitting and typing for delimited files and message lines.

Fields follow the JVM's ``String.split`` on a literal separator, which drops
trailing empty fields but keeps leading and inner ones; an empty string gives
one empty field and a string of separators only gives none.  Spark's ``split``
keeps every field, so :func:`split_fields` trims trailing separators first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: Column | str, sep: str) -> Column:
    """Split on every ``sep`` with trailing empty fields dropped.

    ``''`` gives ``['']``; only separators gives ``[]``; otherwise trailing
    separators are removed and the rest is split, keeping leading and inner
    empty fields.  NULL gives NULL.  A final ``\\r`` or ``\\n`` stays part of
    the last field.
    """
    col = _col(text)
    pattern = re.escape(sep)
    if len(sep) == 1:
        trimmed = F.rtrim(col, F.lit(sep))
    else:
        trimmed = F.regexp_replace(col, f"(?:{pattern})+\\z", "")
    return (
        F.when(col == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, pattern, -1))
    )


def tokenize_column(text: Column | str) -> Column:
    """Space-separated tokens of a message value (see :func:`split_fields`).

    Only U+0020 separates; tabs, newlines and other spaces stay in tokens.
    """
    return split_fields(text, " ")


def strip_quotes(text: Column | str) -> Column:
    """Remove every double quote, inner ones too."""
    return F.translate(_col(text), '"', "")


def int32_text(text: Column | str) -> Column:
    """Parse text that is an optional sign then ASCII digits within 32-bit range.

    Anything else (quotes, spaces, blanks, ``NA``, overflow) gives NULL.
    Leading zeros are allowed, as in the JVM's integer parser.  One anchored
    pattern bounds the significant digits to ten, so the 64-bit cast below it
    cannot overflow and only the 32-bit range is left to test.
    """
    col = _col(text)
    value = F.when(col.rlike(r"^[+-]?0*[0-9]{1,10}\z"), col.try_cast("bigint"))
    return F.when(value.between(INT32_MIN, INT32_MAX), value.cast("int"))


def label_nulls(col: Column | str, label: str) -> Column:
    """Replace NULL with a fixed label; ``''`` stays as it is."""
    return F.coalesce(_col(col), F.lit(label))
