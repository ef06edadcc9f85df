"""The parallel exact ranks equal Spark's single-partition window functions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadlens.operators.ranking import assign_deciles, percentile_rank
from leadlens.plans.scoring import rank_stored


def _scores(spark, n, ties, groups=1, seed=7):
    rnd = random.Random(seed)
    rows = [
        (f"g{rnd.randrange(groups)}", f"id{i:05d}", float(rnd.randrange(ties)) if ties else rnd.random())
        for i in range(n)
    ]
    return spark.createDataFrame(rows, "g string, fullVisitorId string, raw_score double")


@pytest.mark.parametrize("n", [0, 1, 2, 9, 10, 11, 25, 257])
@pytest.mark.parametrize("ties", [0, 1, 3])
def test_deciles_equal_window_ntile(spark, n, ties):
    df = _scores(spark, n, ties)
    want = df.withColumn("d", F.ntile(10).over(Window.orderBy("raw_score", "fullVisitorId")))
    got = assign_deciles(df, ranges=5)
    want_map = {r.fullVisitorId: r.d for r in want.collect()}
    got_map = {r.fullVisitorId: r.score_decile for r in got.collect()}
    assert got_map == want_map


def test_grouped_deciles_equal_partitioned_ntile(spark):
    df = _scores(spark, 500, 4, groups=6)
    w = Window.partitionBy("g").orderBy("raw_score", "fullVisitorId")
    want = {(r.g, r.fullVisitorId): r.d for r in df.withColumn("d", F.ntile(10).over(w)).collect()}
    got = {(r.g, r.fullVisitorId): r.score_decile for r in assign_deciles(df, by=["g"], ranges=7).collect()}
    assert got == want


def test_result_does_not_depend_on_range_count(spark):
    df = _scores(spark, 300, 2)
    a = {r.fullVisitorId: r.score_decile for r in assign_deciles(df, ranges=1).collect()}
    b = {r.fullVisitorId: r.score_decile for r in assign_deciles(df, ranges=13).collect()}
    assert a == b


def test_bucket_sizes_differ_by_at_most_one(spark):
    got = assign_deciles(_scores(spark, 1234, 1), ranges=9).groupBy("score_decile").count().collect()
    sizes = [r["count"] for r in got]
    assert len(sizes) == 10 and max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("n,ties,ranges", [(200, 5, 4), (300, 1, 7), (1, 0, 3), (57, 0, 5), (120, 2, 16)])
def test_percentile_rank_matches_window(spark, n, ties, ranges):
    df = _scores(spark, n, ties)
    want = {r.fullVisitorId: r.p for r in df.withColumn("p", F.percent_rank().over(Window.orderBy("raw_score"))).collect()}
    got = {r.fullVisitorId: r.percentile_rank for r in percentile_rank(df, ranges=ranges).collect()}
    assert got == pytest.approx(want)


def test_grouped_percentile_rank_matches_window(spark):
    df = _scores(spark, 400, 3, groups=5)
    w = Window.partitionBy("g").orderBy("raw_score")
    want = {(r.g, r.fullVisitorId): r.p for r in df.withColumn("p", F.percent_rank().over(w)).collect()}
    got = {(r.g, r.fullVisitorId): r.percentile_rank for r in percentile_rank(df, by=["g"], ranges=6).collect()}
    assert got == pytest.approx(want)



@pytest.mark.parametrize("adaptive,shuffle", [("true", "64"), ("false", "5")])
def test_adaptive_range_sizes_keep_exact_deciles(spark, adaptive, shuffle):
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    spark.conf.set("spark.sql.shuffle.partitions", shuffle)
    try:
        df = _scores(spark, 777, 3)
        want = {r.fullVisitorId: r.d for r in df.withColumn(
            "d", F.ntile(10).over(Window.orderBy("raw_score", "fullVisitorId"))).collect()}
        got = {r.fullVisitorId: r.score_decile for r in assign_deciles(df).collect()}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert got == want


def test_recommended_settings_scale_with_input():
    from leadlens.session import recommended_settings

    small = recommended_settings(1 << 30, cores=8)
    big = recommended_settings(100 << 40, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


@pytest.mark.parametrize("ties", [0, 1, 3])
def test_stored_rows_are_ranked_without_moving_them(spark, scratch, ties):
    _scores(spark, 700, ties, groups=5).write.parquet(f"{scratch}/scores")
    stored = spark.read.parquet(f"{scratch}/scores")
    ranked = rank_stored(stored, by=["g"])
    ntile = F.ntile(10).over(Window.partitionBy("g").orderBy("raw_score", "fullVisitorId"))
    want = {(r.g, r.fullVisitorId): r.d for r in stored.withColumn("d", ntile).collect()}
    assert {(r.g, r.fullVisitorId): r.score_decile for r in ranked.collect()} == want
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan


def test_stored_groups_of_few_rows_fill_the_first_buckets(spark, scratch):
    _scores(spark, 7, 2, groups=3).write.parquet(f"{scratch}/few")
    stored = spark.read.parquet(f"{scratch}/few")
    ntile = F.ntile(10).over(Window.partitionBy("g").orderBy("raw_score", "fullVisitorId"))
    want = {(r.g, r.fullVisitorId): r.d for r in stored.withColumn("d", ntile).collect()}
    assert {(r.g, r.fullVisitorId): r.score_decile for r in rank_stored(stored, by=["g"]).collect()} == want
    assert rank_stored(stored.where("false"), by=["g"]).count() == 0
