"""Published versions of tables, and the nightly refresh built on them.  The rows are made up for the tests."""

from strata.operators.versions import newest_version, publish_version


def test_a_faulty_version_stays_unpublished_and_is_caught_up(spark, scratch):
    rows = lambda *ids: lambda before: spark.createDataFrame([(i,) for i in ids], "id long")
    ids = lambda: sorted(r.id for r in newest_version(spark, scratch).read(spark).collect())
    assert newest_version(spark, scratch) is None
    assert publish_version(spark, scratch, 1, rows(1, 1), ["id"]) is None
    assert publish_version(spark, scratch, 1, rows(1, 2), ["id"]).number == 1
    assert publish_version(spark, scratch, 2, rows(2), ["id"], append=True).number == 1  # 2 is there already
    assert publish_version(spark, scratch, 2, rows(None), ["id"], append=True).number == 1
    assert ids() == [1, 2]
    assert publish_version(spark, scratch, 2, rows(3), ["id"], append=True).number == 2
    assert publish_version(spark, scratch, 2, rows(9), ["id"]).number == 2  # published versions stay as they are
    assert ids() == [1, 2, 3]
    assert newest_version(spark, scratch, 1).number == 1
