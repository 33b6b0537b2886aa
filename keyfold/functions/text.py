"""Text helpers: the delimiter split rule and record rendering.

Split rule: splitting on a delimiter keeps leading and inner empty tokens but
drops trailing ones, and a non-empty input made only of delimiters gives no
token, while the empty input gives one empty token.  Spark's ``split`` keeps
every token, so trailing delimiters are stripped first (anchored with ``\\z``,
the very end of the text, so a final line break is not treated as an end).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(text: Column, delimiter: str = " ") -> Column:
    """Array of tokens of ``text`` under the split rule for a one-character delimiter."""
    lit = "\\" + delimiter if delimiter in ".^$|?*+()[]{}\\" else delimiter
    stripped = F.regexp_replace(text, f"(?:{lit})+\\z", "")
    return F.when(text.isNull(), F.lit(None)).when(
        (F.length(text) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>")
    ).otherwise(F.split(stripped, lit, -1))


def first_field(text: Column, delimiter: str = ",") -> Column:
    """Text before the first delimiter, or the whole text without one."""
    return F.substring_index(text, delimiter, 1)


def render_tuple(*parts: Column) -> Column:
    """``(a,b,c)`` text of a tuple; a NULL part is written as ``null``."""
    texts = [F.coalesce(p.cast("string"), F.lit("null")) for p in parts]
    return F.concat(F.lit("("), F.concat_ws(",", *texts), F.lit(")"))


def render_user(username: Column, password: Column) -> Column:
    """``UserInfo{username='u', password='p'}`` text of a user record."""
    return F.concat(
        F.lit("UserInfo{username='"), username, F.lit("', password='"), password, F.lit("'}")
    )
