"""Summaries, scores, statistics and anomalies on hand-computed cases."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendlens.operators import summaries
from spendlens.operators.enrich import backfill_spend_type, date_features

# Made-up transactions: day of May 2026 (the 2nd is a Saturday), amount, category.
SAMPLE = [
    (2, "120.00", "Food"), (4, "80.00", "Food"), (6, "40.00", "Food"), (7, "300.00", "Housing"),
    (9, "60.00", "Travel"), (12, "150.00", "Travel"), (15, "30.00", "Subscriptions"), (17, "20.00", "Subscriptions"),
]


def enriched_rows(spark, rows, ledger=1):
    data = [
        (ledger, datetime.date(2026, 5, d), f"item {i}", Decimal(a), c, None, "card-1")
        for i, (d, a, c) in enumerate(rows)
    ]
    df = spark.createDataFrame(
        data,
        "ledger_id bigint, date date, description string, amount decimal(18,2), category string, spend_type string, account string",
    )
    return df.transform(date_features).transform(backfill_spend_type)


@pytest.fixture()
def sample(spark):
    return enriched_rows(spark, SAMPLE)


def test_category_summary(sample):
    rows = [tuple(r[c] for c in ("category", "total_spend", "num_transactions", "pct_of_total", "avg_spend")) for r in summaries.category_summary(sample).collect()]
    assert rows == [
        ("Housing", 300.0, 1, 37.5, 300.0),
        ("Food", 240.0, 3, 30.0, 80.0),
        ("Travel", 210.0, 2, 26.25, 105.0),
        ("Subscriptions", 50.0, 2, 6.25, 25.0),
    ]


def test_weekend_and_score(sample):
    wk = {(r["is_weekend"], r["spend_type"]): (r["total_spend"], r["num_transactions"]) for r in summaries.weekend_summary(sample).collect()}
    assert wk == {
        (True, "Necessary"): (120.0, 1), (True, "Avoidable"): (80.0, 2),
        (False, "Necessary"): (420.0, 3), (False, "Avoidable"): (180.0, 2),
    }
    score = summaries.inefficiency_score(sample).first()
    assert (score["total_spend"], score["necessary_spend"], score["avoidable_spend"]) == (800.0, 540.0, 260.0)
    assert score["inefficiency_pct"] == 32.5 and score["verdict"] == "MODERATE"


def test_describe_amounts(sample):
    for approx in (False, True):
        d = summaries.describe_amounts(sample, approx=approx).first()
        assert (d["count"], d["min"], d["max"], d["mean"]) == (8, 20.0, 300.0, 100.0)
        assert d["std"] == pytest.approx((59800 / 7) ** 0.5)
    exact = summaries.describe_amounts(sample).first()
    assert (exact["q25"], exact["q50"], exact["q75"]) == (37.5, 70.0, 127.5)


def test_filters_and_top(sample):
    assert sorted(float(r["amount"]) for r in summaries.filter_amount(sample).collect()) == [120.0, 150.0, 300.0]
    assert [float(r["amount"]) for r in summaries.flag_large(sample).collect()] == [300.0]
    assert float(summaries.largest_transaction(sample).first()["amount"]) == 300.0
    top = summaries.top_transactions(sample, 3).collect()
    assert [(r["rank"], float(r["amount"])) for r in top] == [(1, 300.0), (2, 150.0), (3, 120.0)]


def test_verdict_boundaries(spark):
    cases = {"20": "LOW", "40": "MODERATE", "40.004": "MODERATE", "40.006": "HIGH", "0": "LOW"}
    for avoidable, expected in cases.items():
        rest = str(Decimal("100") - Decimal(avoidable))
        df = enriched_rows(spark, [(1, avoidable, "Travel"), (2, rest, "Food")])
        assert summaries.inefficiency_score(df).first()["verdict"] == expected, avoidable


def test_non_positive_total(spark):
    df = enriched_rows(spark, [(1, "-5", "Travel"), (2, "5", "Food")])
    assert summaries.inefficiency_score(df).first()["inefficiency_pct"] is None
    with pytest.raises(Exception, match="total spend must be positive"):
        summaries.inefficiency_score(df, by=(), fail_on_nonpositive=True).collect()


def test_top_k_plans_limit_before_the_shuffle(sample):
    plan = summaries.top_transactions(sample)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(3)
    values = np.round(rng.lognormal(3, 1.2, size=997), 2).tolist() + [5.0] * 40 + [-3.0]
    ledgers = [i % 3 for i in range(len(values))]
    df = spark.createDataFrame(list(zip(ledgers, values)), "ledger_id int, v double")
    got = {r["ledger_id"]: (r["q0"], r["q1"], r["q2"]) for r in summaries.exact_quantiles(df, ["ledger_id"], "v", [0.1, 0.5, 0.9]).collect()}
    for ledger in range(3):
        xs = np.array([v for v, l in zip(values, ledgers) if l == ledger])
        assert got[ledger] == pytest.approx(tuple(np.quantile(xs, [0.1, 0.5, 0.9])), rel=1e-12)
    pooled = summaries.exact_quantiles(df, [], "v", [0.25]).first()
    assert pooled["q0"] == pytest.approx(float(np.quantile(np.array(values), 0.25)))
    one = spark.createDataFrame([(1, 4.0)], "ledger_id int, v double")
    assert summaries.exact_quantiles(one, ["ledger_id"], "v", [0.25, 0.75]).first()["q1"] == 4.0


def test_exact_quantiles_wide_range_and_hot_group(spark):
    import numpy as np

    rng = np.random.default_rng(11)
    hot = np.round(np.concatenate([rng.lognormal(2, 3, 3000), -rng.lognormal(1, 2, 500), [0.0] * 200, [12.34] * 700]), 2)
    cold = np.round(rng.normal(50, 20, 40), 2)
    rows = [(1, float(v)) for v in hot] + [(2, float(v)) for v in cold] + [(3, 7.0), (3, 9.0)]
    df = spark.createDataFrame(rows, "ledger_id int, v double")
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r["ledger_id"]: [r[f"q{i}"] for i in range(len(probs))] for r in summaries.exact_quantiles(df, ["ledger_id"], "v", probs).collect()}
    for ledger, xs in ((1, hot), (2, cold), (3, np.array([7.0, 9.0]))):
        assert got[ledger] == pytest.approx(list(np.quantile(xs, probs)), rel=1e-12, abs=1e-9)
    assert summaries.value_bucket(F.lit(-5.0)) is not None


def test_pooled_score_fails_whatever_is_selected(spark):
    df = enriched_rows(spark, [(1, "-5", "Travel")])
    with pytest.raises(Exception, match="must be positive"):
        summaries.inefficiency_score(df, by=(), fail_on_nonpositive=True).count()
