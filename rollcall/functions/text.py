"""Text helpers shared by every rule.

Extracts arrive untrimmed, with tabs, non-breaking spaces and other Unicode
blanks around values.  Spark's one-argument ``trim`` only removes the ASCII
space, so the rules below trim an explicit set of white-space characters.  Everything stays a
native Catalyst expression, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every white-space code point: tab, line feed, vertical tab, form feed,
# carriage return, the four ASCII separators, space, next line, no-break space,
# ogham space, the en quad to hair space range, line and paragraph
# separators, narrow no-break space, medium mathematical space and
# ideographic space.  Trimming this set equals Python's str.strip().
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: Column | str) -> Column:
    """Accept a column or a column name."""
    return F.col(f"`{c}`") if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode blanks included."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text; never null itself."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def not_blank(c: Column | str) -> Column:
    return ~is_blank(c)


def blank_to_null(c: Column | str) -> Column:
    """The stripped value, or null when that is empty."""
    s = strip(c)
    return F.when(s != F.lit(""), s)


def null_str() -> Column:
    return F.lit(None).cast("string")
