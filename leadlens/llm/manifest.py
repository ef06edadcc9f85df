"""Merkle manifests: one hash that vouches for a whole table, and a short proof for each row.

Each row is a leaf. Per group, the leaves in order of their key form a tree whose nodes hash
two children each (the last one only one, if the number is odd) until a single hash is left,
the group's subroot. The subroots, in order of their groups, form a tree of their own with the
root on top. A row's proof lists the sibling hashes from its leaf up to the root. Whoever holds
the row and its proof can compute the root again; it differs as soon as a byte of the row does.

Trees grow on windows over runs of ``RUN`` consecutive nodes. At level ``l`` a node is held by the
first leaf row under it, so its siblings lie exactly ``2**l`` rows before or after: ``lag`` and
``lead`` columns fetch them, masked by the node's slot under its parent and by the length of the
run. The row in the first slot then holds the parent. Each finished run is one node of the next,
much smaller table, so a group with most of the rows is spread over all tasks.

Odd input: null values are hashed as such, null groups and keys come first. Rows with equal keys
are ordered by their hashes; repeated rows are leaves of their own. An empty table has no rows.
Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlens.operators.ranking import with_positions
from leadlens.session import run_path
from leadlens.sources.tables import store

LEVELS = 10
RUN = 1 << LEVELS


def row_hash(columns: Sequence[str]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    values = [F.col(c).cast("string") for c in columns]
    marked = [F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values]
    return F.sha2(F.concat(*[F.coalesce(m, F.lit("-")) for m in marked]), 256)


def _grow_runs(nodes: DataFrame, levels: int) -> DataFrame:
    """Add ``siblings``, from each node to the top of its run, and on the run's first row its ``top``.

    ``nodes`` has ``tree``, ``at`` (place in the tree), ``size`` (nodes of the tree) and ``hash``. A node
    without a sibling gets an empty text; levels above the top of the tree get no entry.
    """
    # A stored column, not an expression: so all windows share one shuffle and one sort.
    grown = nodes.withColumns({"run": F.shiftright("at", LEVELS), "top": F.col("hash")})
    run = Window.partitionBy("tree", "run").orderBy("at")
    for level in range(levels):
        step = 1 << level
        holds_node = F.col("at").bitwiseAND(F.lit(step - 1)) == 0
        first_slot = F.col("at").bitwiseAND(F.lit(2 * step - 1)) == 0
        unfinished = F.col("size") > step
        after, before = F.lead("top", step).over(run), F.lag("top", step).over(run)
        grown = grown.withColumns({"_after": F.coalesce(after, F.lit("")), "_before": before})
        sibling = F.when(first_slot, F.col("_after")).otherwise(F.col("_before"))
        parent = F.when(first_slot, F.sha2(F.concat("top", "_after"), 256))
        grown = grown.withColumns(
            {
                f"_sibling_{level}": F.when(unfinished & holds_node, sibling),
                "top": F.when(unfinished, parent).otherwise(F.col("top")),
            }
        )
    # The first row under a node holds its sibling: the latest value is that of a row's own node.
    so_far = run.rowsBetween(Window.unboundedPreceding, 0)
    siblings = [F.last(f"_sibling_{level}", ignorenulls=True).over(so_far) for level in range(levels)]
    return grown.select(*nodes.columns, "top", F.array_compact(F.array(*siblings).cast("array<string>")).alias("siblings"))


def _grow_trees(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with their ``siblings`` up to the top of the tree, and what ``finish`` adds to each tree.

    ``finish`` takes one row for each tree, with its top as ``hash``.
    """
    spark = nodes.sparkSession
    largest = nodes.agg(F.max("size")).first()[0] or 0
    levels = min(LEVELS, max(0, largest - 1).bit_length())
    grown = store(_grow_runs(nodes, levels), run_path(spark, "manifest_runs"))
    runs = grown.where(F.col("at").bitwiseAND(F.lit(RUN - 1)) == 0).select(
        "tree",
        F.shiftright("at", LEVELS).alias("at"),
        F.ceil(F.col("size") / RUN).cast("long").alias("size"),
        F.col("top").alias("hash"),
    )
    if largest <= RUN:
        above = finish(runs).withColumn("siblings", F.array().cast("array<string>"))
    else:
        above = _grow_trees(runs, finish)
    above = above.drop("size", "hash").withColumnsRenamed({"at": "_run", "siblings": "_above"})
    joined = grown.drop("top").withColumn("_run", F.shiftright("at", LEVELS)).join(above, ["tree", "_run"])
    return joined.withColumn("siblings", F.concat("siblings", "_above")).drop("_run", "_above")


def _join_subroots(subroots: DataFrame) -> DataFrame:
    """Add ``subroot`` to each group's top, its place ``group_at``, ``group_siblings`` and the ``root``."""
    placed = with_positions(subroots.select("tree", F.col("hash").alias("subroot")), ["tree"])
    nodes = placed.select(
        F.lit(0).cast("long").alias("tree"),
        F.col("row_position").alias("at"),
        F.col("group_rows").alias("size"),
        F.col("subroot").alias("hash"),
        F.col("tree").alias("group"),
    )
    grown = _grow_trees(nodes, lambda tops: tops.withColumn("root", F.col("hash")))
    return grown.select(
        F.col("group").alias("tree"),
        F.lit(0).cast("long").alias("at"),
        F.lit(1).cast("long").alias("size"),
        "hash",
        F.col("hash").alias("subroot"),
        F.col("at").alias("group_at"),
        F.col("siblings").alias("group_siblings"),
        "root",
    )


def _placed(leaves: DataFrame) -> DataFrame:
    """Add ``tree`` (a number that ascends with ``g``), ``at`` and ``size`` to ``leaves(g, k, hash)``."""
    ordered = with_positions(leaves, ["g", "k", "hash"], keep_range=True)
    # One row for each group and stored range, so that no join key is shared by more rows than a range has.
    parts = ordered.groupBy("_range", "g").agg(F.min("row_position").alias("first"), F.count("*").alias("n"))
    group = Window.partitionBy("g")
    groups = parts.select(
        F.col("_range").alias("_part"),
        F.col("g").alias("_g"),
        F.min("first").over(group).alias("tree"),
        F.sum("n").over(group).alias("size"),
    )
    same = (F.col("_range") == F.col("_part")) & F.col("g").eqNullSafe(F.col("_g"))
    return ordered.join(groups, same).select(*leaves.columns, "tree", (F.col("row_position") - F.col("tree")).alias("at"), "size")


def fold(leaf: Column, siblings: Column, at: Column) -> Column:
    """The top that ``leaf`` leads to from place ``at``, with these siblings on its way."""
    steps = F.transform(siblings, lambda s, i: F.struct(s.alias("s"), F.getbit(at, i).alias("slot")))

    def parent(node: Column, step: Column) -> Column:
        pair = F.when(step["slot"] == 0, F.concat(node, step["s"])).otherwise(F.concat(step["s"], node))
        return F.sha2(pair, 256)

    return F.aggregate(steps, leaf, parent)


def manifest(
    rows: DataFrame,
    columns: Sequence[str],
    key: str = "doc_id",
    group: str = "lang",
    received: Sequence[str] | None = None,
) -> DataFrame:
    """``(key, leaf, subroot, root, proof, folded_root, verified)`` for each row.

    ``columns`` are hashed into the leaves. ``received`` names the columns, in the same order, that hold
    the row as another copy of the table has it: ``folded_root`` is the root that this copy and the
    proof lead to, and ``verified`` says whether it is the true one. By default a row is checked
    against itself.
    """
    leaves = rows.select(
        F.col(group).alias("g"),
        F.col(key).alias("k"),
        row_hash(columns).alias("hash"),
        row_hash(received or columns).alias("received"),
    )
    placed = _placed(store(leaves, run_path(rows.sparkSession, "manifest_leaves")))
    grown = _grow_trees(placed, _join_subroots)
    folded = fold(fold(F.col("received"), F.col("siblings"), F.col("at")), F.col("group_siblings"), F.col("group_at"))
    return grown.select(
        F.col("k").alias(key),
        F.col("hash").alias("leaf"),
        "subroot",
        "root",
        F.concat("siblings", "group_siblings").alias("proof"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
