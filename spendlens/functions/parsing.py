"""Lenient parsing of exported text into dates and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendlens.functions.text import strip_ws

# Date layouts: the text's shape and Spark's pattern.  Years have four digits,
# months and days one or two.
YEAR_FIRST = (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d")
MONTH_FIRST = (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy")
# Optional sign, digits with an optional point and fraction (or a point and
# fraction alone), optional exponent.  Currency signs, thousands separators,
# parentheses, inf and NaN do not match.
ZERO_SHAPE = r"^[+-]?(0+\.?0*|\.0+)([eE][+-]?\d+)?$"
AMOUNT_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# The same number without its sign, whose whole digits may be grouped in threes.
GROUPED_NUMBER = r"((\d{1,3}(,\d{3})+|\d+)\.?\d*|\.\d+)([eE][+-]?\d+)?"
CURRENCY = r"((\$|USD) *)?"
MARKED_SHAPE = rf"^{CURRENCY}[+-]?{GROUPED_NUMBER}$"
BRACKETED_SHAPE = rf"^{CURRENCY}\({CURRENCY}{GROUPED_NUMBER}\)$"


def parse_date(c: Column | str, layouts=(YEAR_FIRST,)) -> Column:
    """DATE from text in one of ``layouts`` after stripping white space; null
    when the text has another layout or names no real calendar day."""
    s = strip_ws(c)
    # The cast reads year-first dates the same way, only much faster.
    read = lambda pattern: s.try_cast("date") if pattern == YEAR_FIRST[1] else F.try_to_date(s, pattern)
    return F.coalesce(*[F.when(s.rlike(shape), read(pattern)) for shape, pattern in layouts])


def parse_amount(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """DECIMAL(precision, scale) from decimal text, rounded half away from zero.

    The cast works on the exact decimal value, so ``2.675`` gives 2.68; values
    that do not fit the type become null.
    """
    s = strip_ws(c)
    kind = f"decimal({precision},{scale})"
    # Zero is zero with any exponent, also one that the cast rejects.
    return F.when(s.rlike(ZERO_SHAPE), F.lit(0).cast(kind)).when(s.rlike(AMOUNT_SHAPE), s.try_cast(kind))


def parse_marked_amount(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Like :func:`parse_amount`, and also reads ``$`` or ``USD`` before the
    number, commas between groups of three digits, and a number in brackets
    as negative: ``($1,064.00)`` is -1064.00.  ``-$5`` stays null."""
    s = strip_ws(c)
    value = parse_amount(F.translate(s, "$USD ,()", ""), precision, scale)
    return F.when(s.rlike(BRACKETED_SHAPE), -value).when(s.rlike(MARKED_SHAPE), value).cast(f"decimal({precision},{scale})")
