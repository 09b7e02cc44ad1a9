"""Text predicates that follow the tracking clients' notion of blank text.

The clients treat a value as blank when it is null or when Python's ``str.strip()``
leaves nothing.  Python strips the Unicode white-space characters plus the four
separators U+001C..U+001F, which Java's ``(?U)\\s`` class does not contain, so the
class below adds them explicitly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode white space plus U+001C..U+001F.
PY_SPACE_CLASS = r"[\s\x{1c}-\x{1f}]"

_BLANK_RE = r"(?U)^" + PY_SPACE_CLASS + r"*$"
_STRIP_RE = r"(?U)^" + PY_SPACE_CLASS + r"+|" + PY_SPACE_CLASS + r"+$"


def is_blank(c: Column) -> Column:
    """True when ``c`` is null or only white space in Python's sense."""
    return c.isNull() | c.rlike(_BLANK_RE)


def py_strip(c: Column) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()`` does."""
    return F.regexp_replace(c, _STRIP_RE, "")


def contains_ci(c: Column, needle: str) -> Column:
    """Case-insensitive literal substring test (``%`` and ``_`` are ordinary characters)."""
    return F.contains(F.lower(c), F.lower(F.lit(needle)))


def preview(c: Column, n: int) -> Column:
    """First ``n`` code points of ``c`` followed by ``...`` when it is longer."""
    return F.when(c.isNull(), F.lit(None)).when(
        F.char_length(c) > n, F.concat(F.substring(c, 1, n), F.lit("..."))
    ).otherwise(c)
