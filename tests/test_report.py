"""Report rows and briefs agree with the sections they summarise."""

from __future__ import annotations

import os

from spendlens.plans import ledger, report


def test_report_and_brief(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    card = {r["ledger_id"]: r for r in ledger.ledger_scorecard(spark, d).collect()}
    rows = report.spending_report(spark, d).collect()
    assert sorted(r["ledger_id"] for r in rows) == sorted(card)
    for r in rows:
        assert r["total_spend"] == card[r["ledger_id"]]["total_spend"]
        assert r["anomaly_count"] == card[r["ledger_id"]]["anomaly_count"]
        if r["predicted"] is not None:
            assert abs((r["high"] - r["low"]) - 2 * (r["high"] - r["predicted"])) < 0.02
    briefs = {r["ledger_id"]: r["brief"] for r in report.insight_brief(spark, d).collect()}
    assert set(briefs) == set(card)
    for ledger_id, text in briefs.items():
        c = card[ledger_id]
        assert f"${c['total_spend']:,.2f}" in text
        if c["verdict"] is not None:
            assert c["verdict"] in text
    sections = report.report_sections(spark, d)
    assert set(sections) == {"category_summary", "inefficiency_score", "monthly_trends", "anomalies", "top_avoidable", "forecast"}
    assert sections["monthly_trends"].count() == len(card)


def test_one_hot_columns(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    df = ledger.one_hot_encode(spark, d)
    cats = [c for c in df.columns if c.startswith("cat_")]
    dows = [c for c in df.columns if c.startswith("dow_")]
    assert len(dows) == 7 and len(cats) >= 2
    total = df.selectExpr(" + ".join(f"`{c}`" for c in cats) + " AS s").agg({"s": "min"}).first()[0]
    assert total == 1


def test_brief_without_a_share(spark):
    from spendlens.operators.report import insight_brief

    summary = spark.createDataFrame(
        [(1, "Food", "Necessary", 0.0, None)], "ledger_id long, category string, spend_type string, total_spend double, pct_of_total double"
    )
    score = spark.createDataFrame(
        [(1, 0.0, 0.0, 0.0, None, None)],
        "ledger_id long, total_spend double, necessary_spend double, avoidable_spend double, inefficiency_pct double, verdict string",
    )
    forecast = spark.createDataFrame([], "ledger_id long, forecast_month date, predicted double, low double, high double")
    assert "Food (Necessary) $0.00, n/a." in insight_brief(summary, score, forecast).first()["brief"]
