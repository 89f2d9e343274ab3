"""Archive, Bronze and lineage: round trips, refusals, resumption, evolution."""

import hashlib
import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from strata.operators import lineage
from strata.operators.models import materialize_view
from strata.plans import github, loads
from strata.sources import archive


def _payload_rows(df):
    from compare import _norm

    return Counter(_norm(tuple(r)) for r in df.select(*github.ISSUE_PAYLOAD, "run_id", "_extracted_at").collect())


def test_archive_refuses_existing_run(spark, small, scratch):
    src = github.issues(spark, small).limit(20).select(*github.ISSUE_PAYLOAD, "run_id", "_extracted_at")
    archive.write_archive(src, scratch, "github", "issues", github.ISSUE_PAYLOAD)
    before = sorted(os.walk(scratch))
    with pytest.raises(archive.ArchiveExists):
        archive.write_archive(src, scratch, "github", "issues", github.ISSUE_PAYLOAD)
    assert sorted(os.walk(scratch)) == before
    for _, d in archive.run_dirs(spark, f"{scratch}/github/issues").items():
        assert os.path.exists(f"{d}/_SUCCESS")


def test_archive_keeps_nulls_and_micros(spark, scratch):
    # Made-up records: a NULL field, a nested value and a microsecond time.
    df = spark.createDataFrame(
        [(1, None, [("a", None)], datetime(2025, 1, 2, 3, 4, 5, 678901), "r1", datetime(2025, 1, 2))],
        "id bigint, title string, labels array<struct<name string, color string>>, updated_at timestamp, run_id string, _extracted_at timestamp",
    )
    payload = ["id", "title", "labels", "updated_at"]
    archive.write_archive(df, scratch, "s", "e", payload)
    line = archive.read_archive_files(spark, scratch, "s", "e").first().line
    assert '"title":null' in line and '"updated_at":"2025-01-02T03:04:05.678901Z"' in line
    assert '"_extracted_at":"2025-01-02T00:00:00.000000Z"' in line
    back = loads.archived_records(archive.read_archive_files(spark, scratch, "s", "e"), loads.payload_schema(df, payload)).first()
    assert back.updated_at == datetime(2025, 1, 2, 3, 4, 5, 678901) and back.labels[0].color is None


def _tree_digest(path):
    h = {}
    for root, _, files in os.walk(path):
        for f in files:
            p = os.path.join(root, f)
            h[p] = hashlib.sha256(open(p, "rb").read()).hexdigest()
    return h


def test_stamp_lineage_unique_and_repeatable(spark):
    # Made-up extraction with three identical rows and one other.
    df = spark.createDataFrame([("x",), ("x",), ("x",), ("y",)], "v string")
    run = lineage.Run("r1", datetime(2025, 1, 1), datetime(2025, 1, 1, 0, 5))
    a = lineage.stamp_lineage(df, run, "src", "res")
    b = lineage.stamp_lineage(df.repartition(3), run, "src", "res")
    ids_a = sorted(r._row_id for r in a.collect())
    assert len(set(ids_a)) == 4 and ids_a == sorted(r._row_id for r in b.collect())
    assert a.select("_load_id").distinct().count() == 1
    other = lineage.stamp_lineage(df, run, "src", "other").select("_load_id").first()[0]
    assert other != a.select("_load_id").first()[0]


def test_stamp_lineage_query_unique(spark, small):
    out = loads.stamped_archive_lines(spark, small)
    assert out.where("_row_id IS NULL").count() == 0
    assert out.select("_row_id").distinct().count() == out.count()
    again = loads.stamped_archive_lines(spark, small)
    assert Counter(tuple(r) for r in out.collect()) == Counter(tuple(r) for r in again.collect())


def test_replayed_run_comes_from_the_archive(spark, small):
    raw = github.issues(spark, small)
    run = raw.first().run_id
    again = loads.replay_run(raw, run, "again", "2025-12-31T00:00:00Z")
    kept = [c for c in raw.columns if c not in loads.LINEAGE_COLUMNS] + ["_extracted_at"]
    want = raw.where(F.col("run_id") == run)
    assert Counter(map(str, again.select(*kept).collect())) == Counter(map(str, want.select(*kept).collect()))
    assert not {r._row_id for r in again.collect()} & {r._row_id for r in want.collect()}


def test_pokemon_weight_is_text_as_written(spark, small):
    rows = loads.pokemon_records(spark, small)
    types = dict(rows.dtypes)
    assert types["weight"] == "string" and types["id"] == "bigint" and types["is_default"] == "boolean"
    weights = {r.weight for r in rows.select("weight").collect()}
    assert any(w and w.isdigit() for w in weights)
    assert rows.where("types LIKE '[%'").count() > 0


def test_evolving_append_keeps_first_type(spark, small):
    out = loads.pokemon_evolving_bronze(spark, small)
    assert dict(out.dtypes)["weight"] == "bigint"
    raw = out.where("weight__raw IS NOT NULL").collect()
    assert all(r.weight is None for r in raw)
    assert out.count() == loads._valid_lines(spark, small, "pokeapi", "pokemon").count()


def _archive_lines(spark, path, records):
    rows = [(f"pokeapi/pokemon/dt=2025-01-01/run_id=r1/part-0.jsonl.gz", n, r) for n, r in enumerate(records)]
    spark.createDataFrame(rows, "path string, line_no long, line string").write.parquet(f"{path}/archive_lines.parquet")
    return path


@pytest.mark.parametrize("records", [[], ['{"id": 1, "weight": 69, "run_id": "r1", "_extracted_at": "2025-01-01T00:00:00Z"}']])
def test_pokemon_columns_have_declared_types_whatever_the_data(spark, scratch, records):
    root = _archive_lines(spark, scratch, records)
    loaded = loads.pokemon_records(spark, root)
    assert dict(loaded.dtypes) == {"path": "string", "line_no": "bigint", **loads.POKEMON_COLUMNS}
    assert [(r.id, r.weight, r.name) for r in loaded.collect()] == [(1, "69", None)] * len(records)
    grown = loads.pokemon_evolving_bronze(spark, root)
    assert dict(grown.dtypes) == {"path": "string", "line_no": "bigint", **loads.EVOLVE_COLUMNS}
    assert [(r.run_id, r.weight, r.weight__raw) for r in grown.collect()] == [("r1", 69, None)] * len(records)


def test_a_view_follows_rows_appended_to_its_table(spark, scratch):
    spark.range(3).write.option("path", f"{scratch}/t").saveAsTable("followed_table")
    view = materialize_view(spark, "followed_view", "SELECT id + 1 AS next FROM followed_table")
    assert view.count() == 3
    spark.range(3, 5).write.mode("append").saveAsTable("followed_table")
    assert sorted(r.next for r in spark.table("followed_view").collect()) == [1, 2, 3, 4, 5]
