"""Archive-line queries against plain-Python readings of the same lines."""

import json
import re
from datetime import date, datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.plans import github, loads
from strata.sources import archive


def _lines(root, prefix):
    rows = duckdb.sql(f"SELECT path, line_no, line FROM read_parquet('{root}/archive_lines.parquet')").fetchall()
    once = {}
    for path, no, line in rows:
        if path.startswith(prefix):
            once[(path, no)] = min(once.get((path, no), line), line)
    return once


def _obj(line):
    try:
        v = json.loads(line)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def _ts(text):
    if not isinstance(text, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})", text):
        return None
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)


def _run(path):
    return re.search(r"/run_id=([^/]+)/", path).group(1)


def test_archive_prefix(spark, small):
    want = {}
    for (path, no), line in _lines(small, "pokeapi/pokemon/").items():
        dt = date.fromisoformat(re.search(r"/dt=([^/]+)/", path).group(1))
        if date(2025, 3, 1) <= dt <= date(2025, 4, 30):
            ok = _obj(line) is not None
            want[(path, no)] = (dt, _run(path), ok, line if ok else None)
    got = {(r.path, r.line_no): (r.dt, r.run_id, r.is_valid, r.record) for r in loads.archive_prefix(spark, small).collect()}
    assert got == want


def test_pokemon_records(spark, small):
    recs = {k: _obj(v) for k, v in _lines(small, "pokeapi/pokemon/").items()}
    recs = {k: v for k, v in recs.items() if v is not None}
    got = {(r.path, r.line_no): r for r in loads.pokemon_records(spark, small).collect()}
    assert got.keys() == recs.keys()
    for k, rec in recs.items():
        row = got[k]
        assert row.id == rec.get("id") and row.name == rec.get("name")
        w = rec.get("weight")
        assert row.weight == (None if w is None else str(w))
        assert row.types == (None if rec.get("types") is None else json.dumps(rec["types"], separators=(",", ":"), ensure_ascii=False))
        assert row._extracted_at == _ts(rec.get("_extracted_at"))
        assert row.is_default == rec.get("is_default")


def test_evolving_bronze(spark, small):
    recs = {k: _obj(v) for k, v in _lines(small, "pokeapi/pokemon/").items()}
    recs = {k: v for k, v in recs.items() if v is not None}
    got = {(r.path, r.line_no): r for r in loads.pokemon_evolving_bronze(spark, small).collect()}
    assert got.keys() == recs.keys()
    for k, rec in recs.items():
        w = rec.get("weight")
        lossless = isinstance(w, int) and not isinstance(w, bool)
        assert got[k].weight == (w if lossless else None)
        assert got[k].weight__raw == (None if w is None or lossless else str(w))
        assert got[k].base_xp == rec.get("base_xp") and got[k].base_experience == rec.get("base_experience")


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def test_archive_replay(spark, small):
    want = {}
    for (path, no), line in _lines(small, "github/issues/").items():
        rec = _obj(line)
        if rec is None:
            continue
        run = _run(path)
        want[(path, no)] = (run, "replay-" + run, rec.get("id"), _ts(rec.get("updated_at")), _ts(rec.get("_extracted_at")))
    got = {(r.path, r.line_no): (r.source_run_id, r.new_run_id, r.id, r.updated_at, r._extracted_at) for r in loads.archive_replay(spark, small).collect()}
    assert got == want


def test_body_stats(spark, small):
    raw = duckdb.sql(f"""SELECT id, body FROM read_parquet('{small}/raw_issues.parquet')
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY _extracted_at DESC, _loaded_at DESC, _row_id DESC) = 1""").fetchall()
    want = {i: (len(b.split()), len(b), b.count("\n") + 1) for i, b in raw if b is not None}
    got = {r.id: (r.words, r.chars, r.lines) for r in github.issue_body_stats(spark, small).collect()}
    assert got == want


def test_repo_scd1_keys(spark, small):
    a = {r.repo_id: r.repo_key for r in github.repo_dim_scd1(spark, small).collect()}
    b = {r.repo_id: r.repo_key for r in github.repo_dim_scd1(spark, small).collect()}
    assert a == b and len(set(a.values())) == len(a)
    from compare import diff

    cols = github.repo_dim_scd1(spark, small).drop("repo_key")
    assert diff(cols, small, github.REPO_DIM_SCD1_COLUMNS_SQL) is None


@pytest.mark.parametrize("run_twice", [False])
def test_issue_archive_counts(spark, small, run_twice):
    raw = duckdb.sql(f"SELECT run_id, count(*) FROM read_parquet('{small}/raw_issues.parquet') GROUP BY 1").fetchall()
    got = {r.run_id: r.lines for r in loads.issue_archive_runs(spark, small).collect()}
    assert got == dict(raw)


def test_only_one_whole_object_is_a_record(spark):
    # Made-up lines, most of them broken.
    good = ['{}', ' {"a": [1, {"b": "]}"}]} ', '{"a": null}']
    bad = ["", "7", "[{}]", "null", "{", '{"a": 1} {"a": 2}', '{"a": 1},{"a": 2}', "{}]", "{}}", "{}} {", "{}] []", '{}, "x": {}', None]
    rows = spark.createDataFrame([(line,) for line in good + bad], "line string")
    assert [r.line for r in rows.where(archive.is_json_object(F.col("line"))).collect()] == good
