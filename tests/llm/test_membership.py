"""The fixed-size filter keeps every row that has a partner and drops nearly all others."""

from solargrid.llm.membership import likely_members


def test_members_pass_and_few_others_do(spark):
    rows = spark.range(20_000).selectExpr("id AS k", "id AS other")
    members = spark.range(0, 20_000, 7).selectExpr("id AS k", "1 AS other").unionByName(spark.range(3).selectExpr("0L AS k", "2 AS other"))
    kept = {r.k for r in likely_members(rows, members, "k").collect()}
    wanted = set(range(0, 20_000, 7))
    assert wanted <= kept
    assert len(kept - wanted) < 50


def test_no_members_and_null_keys(spark):
    rows = spark.createDataFrame([(None,), (-5,), (2**62,)], "k BIGINT")
    assert likely_members(rows, rows.limit(0), "k").count() == 0
    assert likely_members(rows, rows, "k").count() == 3
