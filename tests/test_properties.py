"""Text and parsing expressions against plain-Python statements of the rules,
on random input (hypothesis), plus laws of the approximate quartiles and the
statement job."""

from __future__ import annotations

import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendlens.functions.parsing import parse_amount
from spendlens.functions.text import WHITE_SPACE, strip_ws, title_case

ALPHABET = st.sampled_from(list("aZéÉßǆ1 -/'.\t\xa0　x") + list(WHITE_SPACE[:6]))
TEXT = st.text(alphabet=ALPHABET, max_size=12)


def python_title(s: str) -> str:
    """First letter of every run of letters upper-cased, the rest lower-cased."""
    out, prev_letter = [], False
    for ch in s:
        if ch.isalpha():
            out.append(ch.lower() if prev_letter else ch.upper())
            prev_letter = True
        else:
            out.append(ch)
            prev_letter = False
    return "".join(out)


def python_amount(s: str):
    t = s.strip(WHITE_SPACE)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t, flags=re.ASCII):
        return None
    try:
        v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** 16 else None


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_strip_and_title_case(spark, values):
    stripped = _eval(spark, values, strip_ws)
    assert stripped == [v.strip(WHITE_SPACE) for v in values]
    titled = _eval(spark, values, lambda c: title_case(strip_ws(c)))
    expected = [python_title(v.strip(WHITE_SPACE)) for v in values]
    for got, want, v in zip(titled, expected, values):
        if "ß" in v or "ǆ" in v or "Ǆ" in v:
            continue  # letters whose title form is not one character
        assert got == want, repr(v)
    assert _eval(spark, titled, title_case) == titled


AMOUNT_TEXT = st.one_of(
    st.from_regex(r"\A[ \t]?[+-]?\d{1,6}(\.\d{0,4})?([eE][+-]?\d{1,2})?[ \t]?\Z"),
    st.text(alphabet=st.sampled_from(list("0123456789.,$-+eE ()USDinfaN")), max_size=10),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(AMOUNT_TEXT, min_size=1, max_size=40))
def test_parse_amount(spark, values):
    assert _eval(spark, values, parse_amount) == [python_amount(v) for v in values]


def test_approximate_quartiles_rank_bound(spark, data_root):
    from spendlens.plans import ledger

    d = os.path.join(data_root, "sf0.01")
    approx = {r["ledger_id"]: r for r in ledger.describe_amounts_approx(spark, d).collect()}
    exact = {r["ledger_id"]: r for r in ledger.describe_amounts(spark, d).collect()}
    amounts = ledger.enriched_transactions(spark, d).groupBy("ledger_id").agg(
        F.sort_array(F.collect_list(F.col("amount").cast("double"))).alias("xs")
    )
    for row in amounts.collect():
        xs, n = row["xs"], len(row["xs"])
        a = approx[row["ledger_id"]]
        assert a["count"] == n and a["min"] == xs[0] and a["max"] == xs[-1]
        assert abs(a["mean"] - exact[row["ledger_id"]]["mean"]) <= 1e-9 * max(1.0, abs(a["mean"]))
        for p, q in ((0.25, a["q25"]), (0.5, a["q50"]), (0.75, a["q75"])):
            assert q in xs
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            assert min(abs(r - p * n) for r in ranks) <= 0.001 * n + 1


def test_statement_job_outputs(spark, data_root, scratch):
    from spendlens.operators import classify
    from spendlens.plans.statements import run_statement_job
    from spendlens.sources.csv import read_csv_text
    from spendlens.sources.tables import read_table

    d = os.path.join(data_root, "sf0.001")
    north, coast, rules = (read_table(spark, d, t) for t in ("card_stmt_north", "card_stmt_coast", "merchant_rules"))
    out = run_statement_job(north, coast, rules, scratch)
    cat = out["categorized"]
    assert cat.count() == north.count() + coast.count()
    assert read_csv_text(spark, os.path.join(scratch, "categorized_csv"), columns=cat.columns).count() == cat.count()
    for name, fn in (
        ("classification_breakdown", classify.classification_breakdown),
        ("unclassified_rows", classify.unclassified_rows),
        ("manual_review_rows", classify.manual_review_rows),
    ):
        direct = fn(cat)
        assert out[name].exceptAll(direct).count() == 0 and direct.exceptAll(out[name]).count() == 0


def python_date(s: str):
    import datetime

    t = s.strip(WHITE_SPACE)
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})", t, flags=re.ASCII)
    if not m:
        return None
    try:
        return datetime.date(*(int(g) for g in m.groups()))
    except ValueError:
        return None


DATE_TEXT = st.one_of(
    st.builds(
        lambda y, mo, d, pad: f"{pad}{y:04d}-{mo}-{d}{pad}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["", " ", "\t", "\xa0"]),
    ),
    st.builds(lambda y, mo, d: f"{y:04d}-{mo:02d}-{d:02d}", st.integers(1900, 2100), st.integers(1, 12), st.integers(1, 31)),
    st.text(alphabet=st.sampled_from(list("0123456789-/ ")), max_size=12),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(DATE_TEXT, min_size=1, max_size=40))
def test_parse_date(spark, values):
    from spendlens.functions.parsing import parse_date

    assert _eval(spark, values, parse_date) == [python_date(v) for v in values]


def test_rule_table_examples(spark, data_root):
    from spendlens.operators import classify
    from spendlens.sources.tables import read_table

    rules = read_table(spark, os.path.join(data_root, "sf0.001"), "merchant_rules")
    lines = spark.createDataFrame(
        [(1, "d", s, 1.0, "a", None) for s in ("FRESHWAY FUEL #0012", "shopnest.com", "STRMFLIXGAMES", "freshway mkt #1")],
        "ledger_id bigint, date string, description string, amount double, account string, memo string",
    )
    got = {r["description"]: (r["category"], r["_rule"]["priority"]) for r in classify.with_rule_match(lines, rules).select(
        "description", "_rule", F.col("_rule.category").alias("category")).collect()}
    priority = {r["priority"]: r["pattern"] for r in rules.collect()}
    assert got["FRESHWAY FUEL #0012"][0] == "Gas" and "FRESHWAY FUEL" in priority[got["FRESHWAY FUEL #0012"][1]]
    assert got["shopnest.com"][0] == "Shopping" and priority[got["shopnest.com"][1]] == "SHOPNEST"
    assert got["STRMFLIXGAMES"] == ("Unclassified", None)
    assert got["freshway mkt #1"][0] == "Groceries"
    hits = {r["priority"]: r["hits"] for r in classify.rule_hits(lines, rules).collect()}
    assert sum(hits.values()) == 4
