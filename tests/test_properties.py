"""Property tests on generated histories: newest-row, incremental refresh and
SCD2 rules against plain-Python versions; results do not depend on how the
input is partitioned."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators import history
from strata.plans import github

T0 = datetime(2025, 1, 1)
SCHEMA = "id bigint, _row_id string, _extracted_at timestamp, _loaded_at timestamp, state string"

rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 4), st.integers(0, 4), st.sampled_from(["a", "b", None])),
    min_size=1,
    max_size=25,
)


def _df(spark, rows):
    data = [(k, f"r{i:03d}", T0 + timedelta(days=e), T0 + timedelta(days=l), s) for i, (k, e, l, s) in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA), data


def _newest(data):
    best = {}
    for r in data:
        if r[0] not in best or (r[2], r[3], r[1]) > (best[r[0]][2], best[r[0]][3], best[r[0]][1]):
            best[r[0]] = r
    return best


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, cut=st.integers(0, 5))
def test_refresh_equals_rebuild(spark, rows, cut):
    df, data = _df(spark, rows)
    want = {k: r[1] for k, r in _newest(data).items()}
    cols = ["_row_id", "_extracted_at", "_loaded_at", "state"]
    at = T0 + timedelta(days=cut)
    old = history.current_rows(df.where(df._loaded_at < at), ["id"], cols)
    merged = history.refresh_incremental(old, df.where(df._loaded_at >= at), ["id"], cols)
    assert {r.id: r._row_id for r in merged.collect()} == want
    assert {r.id: r._row_id for r in history.current_rows(df.repartition(3), ["id"], cols).collect()} == want


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy)
def test_scd2_matches_python(spark, rows):
    df, data = _df(spark, rows)
    want = []
    for k in sorted({r[0] for r in data}):
        seq = sorted((r for r in data if r[0] == k), key=lambda r: (r[2], r[3], r[1]))
        versions = [r for i, r in enumerate(seq) if i == 0 or seq[i - 1][4] != r[4]]
        for i, r in enumerate(versions):
            nxt = versions[i + 1][2] if i + 1 < len(versions) else None
            want.append((k, r[4], r[2], nxt, nxt is None))
    got = [tuple(r) for r in history.scd2(df, ["id"], ["state"]).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_partition_count_does_not_matter(spark, small):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    a = sorted(github.labels_per_repo(spark, small).collect())
    b = sorted(github.repo_dim_scd2(spark, small).collect(), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    assert sorted(github.labels_per_repo(spark, small).collect()) == a
    assert sorted(github.repo_dim_scd2(spark, small).collect(), key=str) == b
    spark.conf.set("spark.sql.shuffle.partitions", "4")


def _scd2_python(data):
    """Versions per key, ordered by recency with NULL times first."""
    def rank(r):
        return (r[2] is not None, r[2] or T0, r[3], r[1])

    want = []
    for k in {r[0] for r in data}:
        seq = sorted((r for r in data if r[0] == k), key=rank)
        versions = [r for i, r in enumerate(seq) if i == 0 or seq[i - 1][4] != r[4]]
        for i, r in enumerate(versions):
            nxt = versions[i + 1][2] if i + 1 < len(versions) else None
            want.append((k, r[4], r[2], nxt, i + 1 == len(versions)))
    return sorted(want, key=str)


# Minutes apart over three hours: several rows of a key share an hour and
# versions cross hour edges; key 0 is hot, and keys and times may be NULL.
dense_rows = st.lists(
    st.tuples(
        st.one_of(st.just(0), st.just(0), st.integers(1, 2), st.none()),
        st.one_of(st.integers(0, 180), st.none()),
        st.integers(0, 3),
        st.sampled_from(["a", "b", None]),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=dense_rows)
def test_scd2_split_by_hour_matches_python(spark, rows):
    data = [
        (k, f"r{i:03d}", None if e is None else T0 + timedelta(minutes=e), T0 + timedelta(days=l), s)
        for i, (k, e, l, s) in enumerate(rows)
    ]
    df = spark.createDataFrame(data, SCHEMA)
    want = _scd2_python(data)
    split = [tuple(r) for r in history.scd2(df, ["id"], ["state"]).collect()]
    whole = [tuple(r) for r in history.scd2(df, ["id"], ["state"], bucket=None).collect()]
    assert sorted(split, key=str) == want
    assert sorted(whole, key=str) == want
