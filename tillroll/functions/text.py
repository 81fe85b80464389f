"""Title cleaning with Python's notion of whitespace.

Python's ``\\s`` and ``str.strip`` know 29 whitespace code points, Java's
default ``\\s`` only six; the explicit class below keeps the two in step.
"""

from pyspark.sql import Column, functions as F

# The 29 code points Python treats as whitespace: TAB..CR, FS..US, SPACE,
# NEL, NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD..HAIR SPACE, LINE SEPARATOR,
# PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE and
# IDEOGRAPHIC SPACE.
UNICODE_WHITESPACE = (
    r"\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

_NOT_KEPT = f"[^a-zA-Z0-9{UNICODE_WHITESPACE}]"
_EDGE_SPACE = rf"\A[{UNICODE_WHITESPACE}]+|[{UNICODE_WHITESPACE}]+\z"


def strip_space(col: Column) -> Column:
    """Delete whitespace at both ends."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def clean_title(col: Column) -> Column:
    """Delete all but ASCII letters, digits and whitespace, then strip the ends.

    Inner runs of whitespace stay as they are; null stays null.
    """
    return strip_space(F.regexp_replace(col, _NOT_KEPT, ""))
