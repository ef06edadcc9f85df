"""Merging into a table kept by key."""

from __future__ import annotations

import itertools
import os

from leadlens.sources import keyed


def _files(path):
    return {os.path.join(folder, f) for folder, _, files in os.walk(f"{path}/runs") for f in files if f.endswith(".parquet")}


def test_any_order_gives_the_same_table(spark, scratch):
    columns = "k string, day int, v string"
    parts = [
        [("a", 1, "x"), ("b", 1, "y"), ("a", 1, "w"), (None, 1, "n")],
        [("a", 3, "p"), ("c", 3, None)],
        [("b", 2, "q"), ("a", 2, "r"), ("c", 3, "s"), (None, 2, "m")],
    ]
    wanted = {("a", 3, "p"), ("b", 2, "q"), ("c", 3, "s"), (None, 2, "m")}
    for i, order in enumerate(itertools.permutations(parts)):
        for part in order:
            keyed.merge(spark.createDataFrame(part, columns), f"{scratch}/{i}", "k", "day", buckets=3)
        found = keyed.read_current(f"{scratch}/{i}", spark.createDataFrame([], columns)).collect()
        assert len(found) == len(wanted) and {tuple(r) for r in found} == wanted


def test_a_merge_rewrites_only_buckets_with_newer_rows(spark, scratch):
    table = spark.range(200).selectExpr("id AS k", "1 AS day", "'first' AS v")
    assert keyed.read_current(scratch, table).count() == 0
    assert len(keyed.merge(table, scratch, "k", "day", buckets=8)) == 8
    before, earlier = _files(scratch), keyed.read_current(scratch, table)
    touched = keyed.merge(spark.createDataFrame([(7, 2, "new"), (8, 0, "old")], table.schema), scratch, "k", "day")
    assert len(touched) == 1
    added = _files(scratch) - before
    assert before <= _files(scratch) and {f.split("_bucket=")[1].split("/")[0] for f in added} == {str(touched[0])}
    current = {r.k: r.v for r in keyed.read_current(scratch, table).collect()}
    assert len(current) == 200 and current.pop(7) == "new" and set(current.values()) == {"first"}
    assert earlier.where("v <> 'first'").count() == 0  # a table read before the merge keeps its rows
    assert keyed.merge(table, scratch, "k", "day") == []
