"""Text expressions: null tokens, Unicode-aware stripping and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that count as missing in an export; matched exactly, case-sensitive.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

# White space removed by stripping: ASCII tab, newline, vertical tab, form
# feed and carriage return; the separators 0x1C-0x1F; space; next line;
# no-break space; ogham space; U+2000-U+200A; line and paragraph separators;
# narrow no-break, medium mathematical and ideographic spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# The same without the space, as ranges of a regular expression.
_UNUSUAL_SPACE = r"\t-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """The value, or null when it equals one of ``tokens`` exactly."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    ``trim`` with an explicit character set: plain ``trim`` only removes
    spaces, and a regular expression would scan every position of long
    memo-like descriptions.
    """
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Any non-letter ends a run, so ``health/BEAUTY`` becomes ``Health/Beauty``.
    ``initcap`` only starts words after a space, so a space is inserted after
    every non-letter, ``initcap`` applied, and each inserted space removed
    again (every non-letter is followed by exactly one inserted space, so the
    pairs line up).  Most categories hold only letters and spaces and need
    ``initcap`` alone.
    """
    c = _col(c)
    spaced = F.regexp_replace(c, r"(\P{L})", "$1 ")
    by_letters = F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")
    return F.when(c.rlike(r"[^\p{L} ]"), by_letters).otherwise(F.initcap(c))


def single_spaced(c: Column | str) -> Column:
    """Stripped text with every run of white space as one space.

    Most texts are printable ASCII with single spaces.  A short pattern tells
    them apart, and only the others are searched for every kind of white space.
    """
    s = strip_ws(c)
    replaced = F.regexp_replace(s, f"[{_UNUSUAL_SPACE}][ {_UNUSUAL_SPACE}]*+| [ {_UNUSUAL_SPACE}]++", " ")
    return F.when(s.rlike(r"^[!-~]*+(?: [!-~]++)*+$"), s).otherwise(replaced)


def merchant_name(c: Column | str) -> Column:
    """The merchant in a raw descriptor: upper case, up to the first later word
    that is MEMO or holds ``#`` or a digit.  ``Strmflix 800-555-0199`` gives
    ``STRMFLIX``; null and blank text give null."""
    words = F.upper(single_spaced(c))
    return F.nullif(F.regexp_replace(words, r" (MEMO(?= |$)|[^ #0-9]*+[#0-9]).*$", ""), F.lit(""))


def has_merchant(c: Column | str) -> Column:
    """Whether :func:`merchant_name` gives a name, without working it out: a
    filter on the name itself would do that a second time for every row."""
    return strip_ws(c) != ""
