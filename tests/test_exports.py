"""Plain exports: own headers, extra columns, broken and multi-line fields."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import pytest

from spendlens.functions.parsing import MONTH_FIRST, YEAR_FIRST
from spendlens.operators import exports
from spendlens.sources.csv import read_csv_text


def write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


def test_exports_with_other_columns_become_one_table(spark, scratch):
    # Made-up exports of two banks.
    a = write(scratch, "a.csv", 'date,description,amount,category\n2025-01-03, Shop ,5.00,food\n2025-01-03,Shop,5.00,Food\n2025-01-04,"two\nlines",1,Food\nlost,x,1,Food\n')
    b = write(scratch, "b.csv", "reference,category,amount,description,date\n7,Food,5.00,Shop,01/03/2025\n8,Food,5.00,Shop,01/03/2025\n9,too,short\n")
    clean = exports.run_import(spark, [(a, (YEAR_FIRST,)), (b, (YEAR_FIRST, MONTH_FIRST))], f"{scratch}/out")
    day, five = datetime.date(2025, 1, 3), Decimal("5.00")
    assert clean.columns == ["date", "description", "amount", "category", "spend_type", "reference"]
    assert {(r[0], r[1], r[2], r[5]) for r in clean.collect()} == {
        (day, "Shop", five, None), (day, "Shop", five, "7"), (day, "Shop", five, "8"), (datetime.date(2025, 1, 4), "two\nlines", Decimal("1.00"), None)
    }
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert sorted(r[exports.BROKEN] or r["date"] for r in quarantine) == ["9,too,short", "lost"]
    with pytest.raises(ValueError, match="category"):
        exports.read_export(spark, write(scratch, "c.csv", "date,amount,description\n"))


def test_one_large_file_is_read_by_many_tasks(spark, scratch):
    lines = "".join(f'2025-01-03,"Shop, {i}",5.00\n' for i in range(20_000))
    path = write(scratch, "large.csv", "date,description,amount\n" + lines)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        table = read_csv_text(spark, path, ["date", "description", "amount"])
        assert table.rdd.getNumPartitions() > 4
        assert table.select("description").distinct().count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
