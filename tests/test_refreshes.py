"""Merging late rows equals building from all rows.  The rows are made up for the tests."""

import os
import random
from datetime import datetime, timedelta

import pytest

from strata.operators import history

ROWS = "k long, a string, b string, _extracted_at timestamp, _loaded_at timestamp, _row_id string"
START = datetime(2025, 1, 1)


def made_up_rows(seed, keys=12, times=14):
    """Snapshots with few distinct values, NULLs and equal times."""
    pick = random.Random(seed)
    return [(k, pick.choice(["x", "y", None]), pick.choice(["1", None]), START + timedelta(minutes=40 * pick.randrange(times)), START, f"{k}-{n}")
            for k in range(keys) for n in range(pick.randrange(1, times))]


def versions(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_late_rows_merge_into_the_dimension_of_all_rows(spark, seed):
    pick, rows = random.Random(seed), made_up_rows(seed)
    whole = versions(history.scd2(spark.createDataFrame(rows, ROWS), ["k"], ["a", "b"], keep_order=True))
    late = [r for r in rows if r[0] % 3 and (pick.random() < 0.4 if seed == 1 else START + timedelta(hours=3) <= r[3] < START + timedelta(hours=6))]
    early = spark.createDataFrame([r for r in rows if r not in late], ROWS)
    late = spark.createDataFrame(late, ROWS)
    stored = history.scd2(early, ["k"], ["a", "b"], keep_order=True)
    merged = history.merge_scd2(stored, early, late, ["k"], ["a", "b"])
    assert versions(merged) == whole
    again = history.merge_scd2(merged, early.unionByName(late), late, ["k"], ["a", "b"])
    assert versions(again) == whole
    assert versions(history.merge_scd2(stored, early, late.where("false"), ["k"], ["a", "b"])) == versions(stored)
