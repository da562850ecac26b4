"""Typing of loosely typed text values (seed documents arrive with mixed types).

Every rule is a built-in column expression; values that do not fit become
null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date-time layouts found in the seed documents, tried in this order (day-first for the slash layout).
TIMESTAMP_FORMATS = (
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss.SSS",
    "yyyy/MM/dd HH:mm:ss",
    "dd/MM/yyyy HH:mm",
)
TRUE_TOKENS = ("true",)
FALSE_TOKENS = ("false",)
_INTEGER = r"^[+-]?[0-9]+(\.0+)?$"
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def coerce_integer(text: Column) -> Column:
    """A whole number given as a number or text; a trailing ``.0+`` is dropped.
    Anything else (fractions, words, overflow) is null."""
    digits = F.regexp_replace(text, r"\.0+$", "")
    return F.when(text.rlike(_INTEGER), digits.try_cast("long"))


def coerce_double(text: Column) -> Column:
    """A number, or text holding a plain decimal number, as a double; else null."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def coerce_boolean_text(text: Column) -> Column:
    """``true``/``false`` in any letter case, trimmed, as the text 'True'/'False'."""
    token = F.lower(F.trim(text))
    return F.when(token.isin(*TRUE_TOKENS), F.lit("True")).when(token.isin(*FALSE_TOKENS), F.lit("False"))


def coerce_timestamp(text: Column, formats: tuple[str, ...] = TIMESTAMP_FORMATS) -> Column:
    """The first of ``formats`` that parses the text completely, as a UTC timestamp."""
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in formats])


def parity_group(user_id: Column) -> tuple[Column, Column]:
    """(groupId, groupName): 0 'Evens' or 1 'Odds'; never negative."""
    gid = F.pmod(user_id, F.lit(2))
    return gid, F.when(gid == 0, F.lit("Evens")).when(gid == 1, F.lit("Odds"))


def display_name(user_id: Column) -> Column:
    return F.concat(F.lit("User "), user_id.cast("string"))
