"""Results that outlive their run: versions, and stores shared by applications."""

from __future__ import annotations

import os
import subprocess
import sys

from spendlens.operators import cleaning
from spendlens.plans.ledger import raw_transactions
from spendlens.sources.versions import address_tag, current_version

TWICE = """
import sys
from pyspark.sql import functions as F
from spendlens.plans import forecasting, ledger
from spendlens.session import build_session, store_dir
data, store = sys.argv[1:]
spark = build_session("local[2]", **{"spark.checkpoint.dir": store, "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4"})
print("model", forecasting.load_or_train(spark, data).first()[0])
rows = ledger.merge_statement_batches(spark, data).count()
merged = spark.read.parquet(store_dir(spark, "merged", "*", "*", "table", "_merges"))
print("merges", rows, merged.select("merge").distinct().count())
"""


def test_a_second_application_finds_the_model_and_the_table(data_root, scratch):
    said = []
    for _ in range(2):
        command = [sys.executable, "-c", TWICE, os.path.join(data_root, "sf0.001"), scratch]
        result = subprocess.run(command, capture_output=True, text=True, timeout=300, env={**os.environ, "PYTHONPATH": os.getcwd()})
        assert result.returncode == 0, result.stderr[-2000:]
        said.append([line.split() for line in result.stdout.splitlines() if line.startswith(("model", "merges"))])
    assert [run[0][1] for run in said] == ["trained", "loaded"]
    assert said[0][1] == said[1][1] and said[1][1][2] == "1"


def test_an_earlier_result_stays_readable(spark, data_root, scratch):
    raw = raw_transactions(spark, os.path.join(data_root, "sf0.001"))
    first = cleaning.run_cleaning(raw, scratch)["clean"]
    rows = first.count()
    assert cleaning.run_cleaning(raw.limit(10), scratch, "few")["clean"].count() <= 10
    assert first.count() == rows
    assert current_version(spark, scratch) == current_version(spark, scratch, "few") != current_version(spark, scratch, "")
    assert current_version(spark, scratch, "unknown") is None and current_version(spark, f"{scratch}/none") is None


def test_addresses_have_one_name(spark, monkeypatch, scratch):
    names = {address_tag(spark, a) for a in (scratch, f"file:{scratch}", f"file://{scratch}/")}
    monkeypatch.chdir("/")
    assert names == {address_tag(spark, scratch)} != {address_tag(spark, "/elsewhere")}
