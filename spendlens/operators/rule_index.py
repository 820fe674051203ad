"""Lookup of merchant rules by the fixed text inside their patterns.

Most patterns can only match where some plain text occurs: ``uber\\s?eats`` needs
``uber``, and ``shell|exxon`` one of the two.  One three-character piece of each
such text leads from a description to the few rules that may match it.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[int, str, str, str]
PIECE = 3


def folded(text: str) -> str:
    """Upper, then lower case, as case-insensitive matching compares letters."""
    return "".join(c.upper().lower() for c in text)


def _needed(parts) -> set[str] | None:
    """Texts of which one is in every match of a parsed pattern, or None.

    Runs of plain characters end at anything optional or variable; marks
    without a width of their own, like a word boundary, don't end them.
    """
    found: list[set[str]] = []
    run = ""
    for kind, value in [*parts, (None, None)]:
        name = str(kind)
        if name == "LITERAL":
            run += chr(value)
            continue
        if name in ("AT", "ASSERT", "ASSERT_NOT"):
            continue
        found.append({folded(run)})
        run = ""
        if name == "SUBPATTERN":
            found.append(_needed(value[3]) or {""})
        elif name == "BRANCH":
            found.append(set().union(*(_needed(branch) or {""} for branch in value[1])))
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT") and value[0] > 0:
            found.append(_needed(value[2]) or {""})
    best = max(found, key=lambda texts: min(map(len, texts)))
    return best if min(map(len, best)) >= PIECE else None


def fixed_texts(pattern: str) -> set[str] | None:
    """Texts of which one must occur, in any case, where ``pattern`` matches;
    None if there are none of three characters or the pattern is unusual."""
    try:
        return _needed(re._parser.parse(pattern, re.IGNORECASE))
    except (re.error, OverflowError):
        return None


def split_rules(rules: list[Rule]) -> tuple[list[tuple[str, Rule]], list[Rule]]:
    """(piece, rule) pairs of the rules with fixed text, and the other rules.

    Of each text's pieces the one that the fewest rules have is taken.
    """
    texts = [(rule, fixed_texts(rule[1])) for rule in rules]
    pieces = {text: [text[i : i + PIECE] for i in range(len(text) - PIECE + 1)] for _, found in texts for text in found or ()}
    common = Counter(piece for own in pieces.values() for piece in set(own))
    indexed = {(min(pieces[text], key=lambda p: (common[p], p)), rule) for rule, found in texts for text in found or ()}
    return sorted(indexed), [rule for rule, found in texts if not found]


def pieces_of(text: Column) -> Column:
    """The distinct three-character pieces of a column, case folded."""
    plain = F.lower(F.upper(text))
    places = F.sequence(F.lit(1), F.greatest(F.length(plain) - PIECE + 1, F.lit(1)))
    return F.array_distinct(F.transform(places, lambda at: F.substring(plain, at, F.lit(PIECE))))


def first_matches(described: DataFrame, indexed: list[tuple[str, Rule]], flags: str) -> DataFrame:
    """(description, _found) of the distinct ``described`` rows that an indexed
    rule matches, with the first such rule's priority, category and type."""
    rows = [(piece, flags + pattern, priority, category, spend_type) for piece, (priority, pattern, category, spend_type) in indexed]
    schema = "piece string, pattern string, priority int, category string, spend_type string"
    rules = described.sparkSession.createDataFrame(rows, schema)
    tried = described.select("description", F.explode(pieces_of(F.col("description"))).alias("piece")).join(rules, "piece")
    matched = tried.where(F.regexp_like("description", F.col("pattern")))
    return matched.groupBy("description").agg(F.min(F.struct("priority", "category", "spend_type")).alias("_found"))
