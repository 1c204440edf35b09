"""Screening of generated SQL text, as column expressions.

The rules: remove every Markdown ```sql opener with the blanks and line
breaks after it, then every remaining fence; trim; cut before the first
semicolon outside a single-quoted literal; trim again and end with one ``;``.
A statement is accepted only when it starts with SELECT (any case), so WITH,
DROP, DELETE, UPDATE, prose and empty text are refused. Screening is not a
security boundary: an accepted SELECT still runs with the session's rights.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import strip_space

# Longest prefix made of text outside quotes and whole (or unterminated)
# single-quoted literals, i.e. everything before the first free semicolon.
_BEFORE_FREE_SEMICOLON = r"^((?:[^;']++|'[^']*+(?:'|$))*+)"


def screen_statement(text) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    unfenced = F.replace(F.regexp_replace(t, r"```sql[ \t\r\n]*", ""), F.lit("```"), F.lit(""))
    trimmed = strip_space(unfenced)
    first = strip_space(F.regexp_extract(trimmed, _BEFORE_FREE_SEMICOLON, 1))
    return F.when(t.isNotNull(), F.concat(first, F.lit(";")))


def is_select(statement) -> Column:
    s = F.col(statement) if isinstance(statement, str) else statement
    return F.coalesce(F.upper(s).startswith("SELECT"), F.lit(False))
