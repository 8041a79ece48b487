"""Column expressions on text shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space and the ASCII controls from tab to carriage return separate words.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of maximal runs without white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def visible_length(text: Column) -> Column:
    """Number of code points outside white space."""
    return F.length(F.translate(text, WHITE_SPACE, ""))


# Lower-cases A-Z and turns every other ASCII character that is neither letter nor digit into a space.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """UTF-8 bytes of the text's maximal runs of letters, digits and characters beyond ASCII; none for None."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()
