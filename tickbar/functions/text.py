"""Text clean-up that matches Python's ``str.strip``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts: ASCII tab, newline, vertical
# tab, form feed, carriage return, the separators U+001C..U+001F, space, and the
# Unicode spaces U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029,
# U+202F, U+205F and U+3000.  Spark's trim() removes only the space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(col: Column) -> Column:
    """Remove leading and trailing white space; null stays null."""
    return F.btrim(col, F.lit(WHITESPACE))


def blank(col: Column) -> Column:
    """True when the text is null, empty or only white space.

    Trimmed on the left only, which stops at the first other character.
    """
    return col.isNull() | (F.ltrim(col, F.lit(WHITESPACE)) == F.lit(""))
