"""Text tests and transforms on category codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when deciding whether a code is blank:
# tab, line feed, vertical tab, form feed, carriage return, the file, group,
# record and unit separators, the space, and the Unicode space, line and
# paragraph separators except the no-break spaces U+00A0, U+2007 and U+202F.
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}"
)
NON_WHITESPACE = f"[^{WHITESPACE_CLASS}]"


def is_blank(code: Column) -> Column:
    """True when the code is NULL, empty or only white space."""
    return code.isNull() | ~code.rlike(NON_WHITESPACE)


def is_not_blank(code: Column) -> Column:
    """True when the code holds at least one character that is not white space."""
    return code.isNotNull() & code.rlike(NON_WHITESPACE)


def top_level_category(code: Column) -> Column:
    """The text before the first '.', or the whole code; never trimmed."""
    return F.substring_index(code, ".", 1)
