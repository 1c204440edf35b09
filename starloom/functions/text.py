"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind: blanks, tabs, line breaks,
# no-break spaces and the other Unicode space separators.
_EDGE_SPACE = r"^[\s\x0B\x{1C}-\x{1F}\x{85}\p{Z}]+|[\s\x0B\x{1C}-\x{1F}\x{85}\p{Z}]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only
    removes blanks)."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def is_alphabetic(text) -> Column:
    """Non-empty and made only of Unicode letters (accents included)."""
    return _col(text).rlike(r"^\p{L}+$")


def char_length(text) -> Column:
    """Length in characters, blanks included."""
    return F.char_length(_col(text))


def derive_email(first, last, domain: str) -> Column:
    """First name, last name and ``@domain``, no separator, case kept."""
    return F.concat(_col(first), _col(last), F.lit("@" + domain))
