"""Column expressions for splitting raw log lines into fields.

Log layouts are positional: a line is cut on a separator and fields are
picked by 0-based position.  The collectors' convention (the JVM's
``String.split``) drops trailing empty fields while keeping inner and
leading ones, so ``a,b,,`` has two fields and ``a,,b`` has three.  All
helpers here are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(line: Column | str) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def split_fields(line: Column | str, sep: str) -> Column:
    """Split on a literal separator, dropping trailing empty fields.

    Leading and inner empty fields stay.  A line of separators only
    gives ``['']`` and an empty line ``['']``; both have fewer fields than
    any layout needs, so they are rejected like other short lines.
    """
    quoted = re.escape(sep)
    trimmed = F.regexp_replace(_col(line), f"(?:{quoted})+\\z", "")
    return F.split(trimmed, quoted, -1)


def field(fields: Column, pos: int) -> Column:
    """The field at 0-based ``pos``, or null when the line is shorter."""
    return F.get(fields, pos)


def is_ascii_digits(c: Column) -> Column:
    """True when ``c`` is one or more ASCII digits and nothing else."""
    return F.coalesce(c.rlike("\\A[0-9]+\\z"), F.lit(False))


def digits_to_long(c: Column, max_value: int) -> Column:
    """ASCII digits as bigint when at most ``max_value``, else null.

    Leading zeros are allowed; values too large for ``max_value`` (or for
    bigint) give null instead of failing the job.
    """
    stripped = F.regexp_replace(c, "\\A0+(?=[0-9])", "")
    fits = is_ascii_digits(c) & (F.length(stripped) <= len(str(max_value)))
    value = F.when(fits, stripped.try_cast("decimal(20,0)"))
    return F.when(value <= F.lit(max_value), value.cast("bigint"))


def is_plain_integer(c: Column) -> Column:
    """True for an optionally signed decimal integer that fits in int."""
    return F.coalesce(c.rlike("\\A[-+]?[0-9]+\\z"), F.lit(False)) & c.try_cast("int").isNotNull()
