"""Card statements: stacking issuers and first-match merchant classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.functions.numeric import rnd
from spendlens.operators import rule_index

STATEMENT_COLUMNS = ("ledger_id", "date", "description", "amount", "account", "memo")
UNCLASSIFIED = "Unclassified"
UNCATEGORIZED = "Uncategorized"
# Regex flags: case-insensitive with Unicode case folding and Unicode \w, \b,
# \d and \s, like Python's re on str patterns.
RULE_FLAGS = "(?iU)"
# Rules that every line may try in turn; longer rule tables are looked up by
# the fixed text in their patterns (see :mod:`spendlens.operators.rule_index`).
RULES_IN_TURN = 200


def union_statements(*statements: DataFrame) -> DataFrame:
    """Stack statements by column name, keeping every line; a column one
    layout lacks is null on its rows."""
    first, *rest = statements
    out = first
    for other in rest:
        out = out.unionByName(other, allowMissingColumns=True)
    for c in STATEMENT_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out.select(*STATEMENT_COLUMNS, *[c for c in out.columns if c not in STATEMENT_COLUMNS])


def collect_rules(rules: DataFrame) -> list[tuple[int, str, str, str]]:
    """The rule table in priority order.  Rules are configuration and are
    compiled into the query."""
    rows = rules.select("priority", "pattern", "category", "spend_type").orderBy("priority").collect()
    return [(r["priority"], r["pattern"], r["category"], r["spend_type"]) for r in rows]


def rule_match(description: Column, rules: list[tuple[int, str, str, str]]) -> Column:
    """Struct(priority, category, spend_type) of the first rule whose pattern
    occurs in ``description``; (null, Unclassified, Uncategorized) for no
    match or a null description.  CASE WHEN chains keep rule order and stop
    at the first match; literal patterns are compiled once per task."""
    chains = [_rule_chain(description, rules[i : i + RULES_IN_TURN]) for i in range(0, len(rules), RULES_IN_TURN)]
    miss = F.struct(
        F.lit(None).cast("int").alias("priority"),
        F.lit(UNCLASSIFIED).alias("category"),
        F.lit(UNCATEGORIZED).alias("spend_type"),
    )
    return F.coalesce(*chains, miss)


def _rule_chain(description: Column, rules: list[tuple[int, str, str, str]]) -> Column:
    expr = None
    for priority, pattern, category, spend_type in rules:
        hit = F.struct(
            F.lit(priority).cast("int").alias("priority"),
            F.lit(category).alias("category"),
            F.lit(spend_type).alias("spend_type"),
        )
        cond = description.rlike(RULE_FLAGS + pattern)
        expr = F.when(cond, hit) if expr is None else expr.when(cond, hit)
    return expr


def with_rule_match(statements: DataFrame, rules: DataFrame | list) -> DataFrame:
    """Statements with a ``_rule`` struct column (see :func:`rule_match`)."""
    rule_list = rules if isinstance(rules, list) else collect_rules(rules)
    if len(rule_list) > RULES_IN_TURN:
        return _with_indexed_match(statements, rule_list)
    return statements.withColumn("_rule", rule_match(F.col("description"), rule_list))


def _with_indexed_match(statements: DataFrame, rules: list[tuple[int, str, str, str]]) -> DataFrame:
    """The same for long rule tables.  Each distinct description is held only
    against the rules whose fixed text it contains; rules without such text
    are tried in turn as ever."""
    indexed, others = rule_index.split_rules(rules)
    described = statements.select("description").where(F.col("description").isNotNull()).distinct()
    found = rule_index.first_matches(described, indexed, RULE_FLAGS)
    in_turn = rule_match(F.col("description"), others)
    joined = statements.join(found.withColumnRenamed("description", "_description"), F.col("description") == F.col("_description"), "left")
    both = joined.withColumn("_other", in_turn)
    first = F.col("_found").isNotNull() & (F.col("_other.priority").isNull() | (F.col("_found.priority") < F.col("_other.priority")))
    return both.withColumn("_rule", F.when(first, F.col("_found")).otherwise(F.col("_other"))).drop("_description", "_found", "_other")


def categorize_merchants(statements: DataFrame, rules: DataFrame | list) -> DataFrame:
    """Append ``category`` and ``spend_type`` from the first matching rule.

    An existing category or spend_type column is replaced.  No shuffle: the
    classification is a projection.
    """
    base = statements.drop("category", "spend_type")
    matched = with_rule_match(base, rules)
    return matched.select(*base.columns, "_rule.category", "_rule.spend_type")


def classification_breakdown(categorized: DataFrame) -> DataFrame:
    """Total and count of non-null amounts per category and spend type,
    largest total first; repeated lines count each time."""
    g = categorized.groupBy("category", "spend_type").agg(
        F.coalesce(F.sum(F.col("amount").cast("decimal(18,2)")), F.lit(0)).cast("double").alias("total_amount"),
        F.count("amount").alias("txn_count"),
    )
    return g.orderBy(F.col("total_amount").desc(), "category", "spend_type")


def unclassified_rows(categorized: DataFrame) -> DataFrame:
    """Lines no rule matched."""
    return categorized.where(F.col("category") == UNCLASSIFIED).select("ledger_id", "date", "description", "amount", "account")


def manual_review_rows(categorized: DataFrame) -> DataFrame:
    """Lines whose spend type is Uncategorized, for manual review."""
    return categorized.where(F.col("spend_type") == UNCATEGORIZED).select(
        "ledger_id", "date", "description", "amount", "category", "account"
    )


def rule_hits(statements: DataFrame, rules: DataFrame) -> DataFrame:
    """How many lines each rule wins, 0 for shadowed rules, plus one row
    (null priority) for unmatched lines.  Hits sum to the line count.

    Lines are counted per description first, so the patterns run once on each
    distinct description; the counts per rule are then joined to the rules.
    """
    lines = statements.groupBy("description").agg(F.count(F.lit(1)).alias("_lines"))
    wins = with_rule_match(lines, collect_rules(rules)).groupBy(F.col("_rule.priority").alias("priority")).agg(
        F.sum("_lines").alias("hits")
    )
    table = rules.select("priority", "pattern", "category").unionByName(
        statements.sparkSession.createDataFrame([(None, None, UNCLASSIFIED)], "priority int, pattern string, category string")
    )
    joined = table.join(wins, table["priority"].eqNullSafe(wins["priority"]), "left")
    return joined.select(
        table["priority"], "pattern", "category", F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits")
    ).orderBy(F.col("priority").asc_nulls_last())


def rule_coverage(categorized: DataFrame) -> DataFrame:
    """Per ledger: statement lines, unclassified lines, their share, and the
    amount left unclassified (non-null amounts, exact at cents), to show
    where the rule table needs new merchants.  One map-side-combined
    aggregation."""
    unmatched = F.col("category") == UNCLASSIFIED
    cents = F.col("amount").cast("decimal(18,2)")
    g = categorized.groupBy("ledger_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(unmatched).alias("unclassified_lines"),
        F.coalesce(F.sum(cents), F.lit(0)).cast("double").alias("total_amount"),
        F.coalesce(F.sum(F.when(unmatched, cents)), F.lit(0)).cast("double").alias("unclassified_amount"),
    )
    return g.withColumn(
        "unclassified_share", rnd(F.col("unclassified_lines") / F.col("lines") * F.lit(100.0), 2)
    ).select("ledger_id", "lines", "unclassified_lines", "unclassified_share", "total_amount", "unclassified_amount")
