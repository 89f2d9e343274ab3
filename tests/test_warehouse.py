"""Flat files for bulk loaders and flat rows for JDBC."""

from datetime import datetime

import pytest

from strata.sources import warehouse

# Texts made up to break careless file formats.
TEXTS = [None, "", " padded\t", 'a "quote", a comma; a \\ backslash', "line\nbreak\r\nand\rmore", "null", "ÅŁ東京 🙂", " \u0000\u0007"]


def test_exported_runs_come_back_exactly_and_only_once(spark, scratch):
    rows = [(i, run, text, datetime(2025, 3, 30, 1, 2, 3, 4 + i)) for run in ("1", "a b:+%/é") for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "id long, run_id string, text string, at timestamp")
    warehouse.export_files(df, f"{scratch}/out")
    warehouse.export_files(df.where("run_id = '1'"), f"{scratch}/out")
    back = warehouse.read_exported(spark, f"{scratch}/out", df.schema)
    key = lambda r: (r.run_id, r.id)
    assert sorted(map(tuple, back.select(df.columns).collect()), key=lambda r: (r[1], r[0])) == [tuple(r) for r in sorted(df.collect(), key=key)]


def test_nested_columns_are_refused_by_files_and_become_json_for_jdbc(spark, scratch):
    df = spark.sql("SELECT 1 AS id, array(named_struct('a', 'x')) AS list, CAST(NULL AS map<string, int>) AS m")
    with pytest.raises(ValueError, match="list"):
        warehouse.export_files(df, f"{scratch}/out")
    assert tuple(warehouse.flat_for_jdbc(df).first()) == (1, '[{"a":"x"}]', None)
