"""Exact ranks, deciles, tiers and percentiles, computed in parallel.

A global ``NTILE`` or ``row_number`` window moves every row into a single
task. Here the rows are range-partitioned on the full ordering key, sorted
within each range and checkpointed, which fixes the ranges once. A row's
position is then its index inside its range plus the number of rows of its
group in earlier ranges; those offsets come from a table with one row per
(range, group) pair, at most ``ranges + groups`` rows, which is broadcast.
Because the ordering key ends in a unique id, ties are broken
deterministically and heavy ties (many equal scores) still spread evenly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.config import TIERS, Tier
from leadlens.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_positions(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    stats_of: str | None = None,
    ranges: int | None = None,
    keep_range: bool = False,
) -> DataFrame:
    """Add ``row_position`` (0-based, ascending by ``order`` within each ``by`` group)
    and ``group_rows``; with ``stats_of``, also that column's ``group_min`` and ``group_max``.

    ``by + order`` must identify a row uniquely for the positions to be a
    total order. ``keep_range`` keeps ``_range`` and ``_local``: the stored
    range of each row and its index inside it.
    """
    by, order = list(by), list(order)
    keys = by + order
    checkpoint_root(df.sparkSession)
    # Without an explicit count, adaptive execution sizes the ranges and may merge
    # neighbouring ones, which keeps them ordered.
    ranged = df.repartitionByRange(ranges, *keys) if ranges else df.repartitionByRange(*keys)
    fixed = ranged.sortWithinPartitions(*keys).checkpoint(eager=True)

    mid = F.monotonically_increasing_id()
    tagged = (
        fixed.withColumn("_mid", mid)
        .withColumn("_range", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .drop("_mid")
    )
    aggs = [F.count(F.lit(1)).alias("_n")]
    if stats_of is not None:
        aggs += [F.min(stats_of).alias("_min"), F.max(stats_of).alias("_max")]
    pieces = tagged.groupBy("_range", *by).agg(*aggs)

    in_range = Window.partitionBy("_range").orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = pieces.select(
        "_range",
        *by,
        F.coalesce(F.sum("_n").over(in_range), F.lit(0)).alias("_before_in_range"),
        F.coalesce(F.sum("_n").over(across), F.lit(0)).alias("_before_group"),
        F.sum("_n").over(whole).alias("group_rows"),
        *(
            [F.min("_min").over(whole).alias("group_min"), F.max("_max").over(whole).alias("group_max")]
            if stats_of is not None
            else []
        ),
    )
    joined = tagged.join(F.broadcast(offsets), ["_range", *by])
    position = F.col("_before_group") + F.col("_local") - F.col("_before_in_range")
    dropped = ["_before_in_range", "_before_group"] + ([] if keep_range else ["_range", "_local"])
    return joined.withColumn("row_position", position).drop(*dropped)


def ntile_of(position: Column, rows: Column, n: int) -> Column:
    """The 1-based ``NTILE(n)`` bucket of a 0-based position; earlier buckets hold one extra row."""
    q = F.floor(rows / F.lit(n)).cast("long")
    r = (rows - q * F.lit(n)).cast("long")
    big = q + F.lit(1)
    cut = r * big
    first = F.floor(position / big).cast("long") + F.lit(1)
    rest = r + F.floor((position - cut) / F.greatest(q, F.lit(1))).cast("long") + F.lit(1)
    return F.when(position < cut, first).otherwise(rest).cast("long")


def assign_deciles(
    scored: DataFrame,
    score_col: str = "raw_score",
    id_col: str = "fullVisitorId",
    by: Sequence[str] = (),
    n: int = 10,
    out: str = "score_decile",
    ranges: int | None = None,
) -> DataFrame:
    """Exact ``NTILE(n) OVER (PARTITION BY by ORDER BY score, id)``, computed in parallel.

    Adds ``out`` plus ``row_position``, ``group_rows``, ``group_min`` and
    ``group_max`` (the score bounds of the group).
    """
    positioned = with_positions(scored, [score_col, id_col], by, stats_of=score_col, ranges=ranges)
    return positioned.withColumn(out, ntile_of(F.col("row_position"), F.col("group_rows"), n))


def tile_starts(
    stored: DataFrame,
    score_col: str = "raw_score",
    id_col: str = "fullVisitorId",
    by: Sequence[str] = ("as_of",),
    n: int = 10,
) -> DataFrame:
    """One row per ``by`` group: its score bounds, and the score and id of the first row of each ``NTILE(n)`` bucket.

    For a stored table with few groups and very many rows. No row is moved or sorted: the first rows are found
    by counting, first whole scores, then exact ones, then beginnings of ids and ids, each time only among rows
    that agree with one of the first rows so far. :func:`tile_at` then gives each row's bucket.
    """
    by, spark = list(by), stored.sparkSession
    groups = stored.groupBy(*by).agg(
        F.count("*").alias("rows"), F.min(score_col).alias("group_min"), F.max(score_col).alias("group_max")
    )
    bounds = groups.collect()  # one row per group, as in all tables below times n
    sought = []
    for group in bounds:
        size, longer = divmod(group.rows, n)
        firsts = {tile: (tile - 1) * size + min(tile - 1, longer) for tile in range(2, n + 1)}
        sought += [(*group[: len(by)], tile, first) for tile, first in firsts.items() if first < group.rows]
    beginning = F.left(F.coalesce(id_col, F.lit("")), F.lit(4))
    levels = {"_whole": F.floor(score_col), "_score": F.col(score_col), "_beginning": beginning, "_id": F.col(id_col)}
    rows = stored.select(*by, *[value.alias(name) for name, value in levels.items()])
    known = list(by)
    for level in levels:
        schema = T.StructType([*rows.select(known).schema.fields, T.StructField("_tile", T.IntegerType()), T.StructField("_skip", T.LongType())])
        places = F.broadcast(spark.createDataFrame(sought, schema))
        among = rows if known == by else rows.join(F.broadcast(places.select(known)), known, "left_semi")
        counts = among.groupBy(*known, level).agg(F.count("*").alias("_n"))
        upto = F.sum("_n").over(Window.partitionBy(*known).orderBy(level).rowsBetween(Window.unboundedPreceding, 0))
        found = counts.withColumn("_upto", upto).join(places, known).where("_skip < _upto and _skip >= _upto - _n")
        sought = [tuple(row) for row in found.select(*known, level, "_tile", F.expr("_skip - _upto + _n")).collect()]
        known.append(level)
    starts: dict[tuple, list] = {tuple(group[: len(by)]): [] for group in bounds}
    for row in sorted(sought, key=lambda row: row[-2]):
        starts[row[: len(by)]].append((row[len(by) + 1], row[len(by) + 3]))
    pair = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("id", T.StringType())])
    fields = [f for f in groups.schema.fields if f.name != "rows"]
    schema = T.StructType([*fields, T.StructField("tile_starts", T.ArrayType(pair))])
    return spark.createDataFrame(
        [(*g[: len(by)], g.group_min, g.group_max, starts[tuple(g[: len(by)])]) for g in bounds], schema
    )


def tile_at(score: Column, id: Column, starts: Column, n: int = 10) -> Column:
    """The bucket of a row, given the first rows of buckets 2 to ``n`` that :func:`tile_starts` found."""
    tile = F.lit(1).cast("long")
    for place in range(n - 1):
        start = F.get(starts, F.lit(place))
        reached = (score > start["score"]) | ((score == start["score"]) & (start["id"].isNull() | (id >= start["id"])))
        tile = tile + F.coalesce(reached.cast("long"), F.lit(0))
    return tile


def tier_of(decile: Column, tiers: Sequence[Tier] = TIERS) -> Column:
    """Tier label of a decile; deciles outside every band give NULL."""
    expr = None
    for tier in tiers:
        cond = decile.between(tier.min_decile, tier.max_decile)
        expr = F.when(cond, F.lit(tier.name)) if expr is None else expr.when(cond, F.lit(tier.name))
    return expr


def assign_tiers(ranked: DataFrame, decile_col: str = "score_decile", tiers: Sequence[Tier] = TIERS,
                 out: str = "activation_tier") -> DataFrame:
    return ranked.withColumn(out, tier_of(F.col(decile_col), tiers))


def with_previous(positioned: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``_prev_<c>`` for each column: its value on the previous row of the total order,
    and ``_has_prev``, false only on the first row.

    Needs the ``_range`` and ``_local`` kept by :func:`with_positions`. Inside
    a range the previous row is a ``lag``; the first row of a range takes the
    last row of the nearest earlier non-empty range from a table with one row
    per range.
    """
    lasts = positioned.groupBy("_range").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("_local")).alias("_last")
    )
    carried = lasts.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_carried"))
    in_range = Window.partitionBy("_range").orderBy("_local")
    joined = positioned.join(F.broadcast(carried), "_range")
    prev = [F.coalesce(F.lag(c).over(in_range), F.col(f"_carried.{c}")).alias(f"_prev_{c}") for c in cols]
    has_prev = F.lag(F.lit(True)).over(in_range).isNotNull() | F.col("_carried").isNotNull()
    return joined.select(*positioned.columns, *prev, has_prev.alias("_has_prev"))


def with_run_starts(flagged: DataFrame, flag_col: str, carry: str, out: str) -> DataFrame:
    """Add ``out``: the value of ``carry`` on the latest row at or before this one whose
    ``flag_col`` is true, in the total order of :func:`with_positions`.

    A running maximum inside each range, plus a carry from earlier ranges
    taken from a table with one row per range. ``carry`` must not decrease
    along the order (a position does not).
    """
    marked = flagged.withColumn("_mark", F.when(F.col(flag_col), F.col(carry)))
    per_range = marked.groupBy("_range").agg(F.max("_mark").alias("_range_max"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carries = per_range.select("_range", F.max("_range_max").over(earlier).alias("_carry"))
    running = Window.partitionBy("_range").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    return (
        marked.join(F.broadcast(carries), "_range")
        .withColumn(out, F.coalesce(F.max("_mark").over(running), F.col("_carry")))
        .drop("_mark", "_carry")
    )


def percentile_rank(
    scored: DataFrame,
    score_col: str = "raw_score",
    id_col: str = "fullVisitorId",
    by: Sequence[str] = (),
    out: str = "percentile_rank",
    ranges: int | None = None,
) -> DataFrame:
    """``(rows with a strictly lower score) / (N - 1)`` per group, 0.0 for a single row.

    Rows are put in (group, score, id) order by :func:`with_positions`. A tie
    run starts where the group or the score differs from the previous row;
    the number of lower scores is the position of the run's first row. No
    join on the score is needed, so a score shared by a third of all rows is
    still spread over the ranges.
    """
    by = list(by)
    positioned = with_positions(scored, [score_col, id_col], by, ranges=ranges, keep_range=True)
    keys = [*by, score_col]
    with_prev = with_previous(positioned, keys)
    differs = F.lit(False)
    for k in keys:
        differs = differs | ~F.col(f"_prev_{k}").eqNullSafe(F.col(k))
    starts = with_prev.withColumn("_first", ~F.col("_has_prev") | differs)
    # A global, non-decreasing order value: range first, then the index inside it.
    starts = starts.withColumn("_order", F.struct("_range", "_local", "row_position"))
    runs = with_run_starts(starts, "_first", "_order", "_run")
    value = F.when(F.col("group_rows") <= 1, F.lit(0.0)).otherwise(
        F.col("_run.row_position").cast("double") / (F.col("group_rows") - F.lit(1)).cast("double")
    )
    helper = ["_range", "_local", "_first", "_order", "_run", "_has_prev"] + [f"_prev_{k}" for k in keys]
    return runs.withColumn(out, value).drop(*helper)


def select_top_deciles(ranked: DataFrame, minimum: int = 9, decile_col: str = "score_decile",
                       label: str = TIERS[0].name) -> DataFrame:
    """Keep deciles ``minimum`` and up, labelled with the top tier."""
    return ranked.where(F.col(decile_col) >= minimum).withColumn("activation_tier", F.lit(label))


def score_bounds(scored: DataFrame, score_col: str = "raw_score", by: Sequence[str] = ()) -> DataFrame:
    """Minimum and maximum score per group (one row without groups); a partial aggregation."""
    grouped = scored.groupBy(*by) if by else scored.groupBy()
    return grouped.agg(F.min(score_col).alias("group_min"), F.max(score_col).alias("group_max"))


def tier_distribution(tiered: DataFrame, tier_col: str = "activation_tier") -> DataFrame:
    """Users per tier and their share of all rows, rounded to two places half away from zero."""
    from leadlens.functions import ratio, round_half_away

    counts = tiered.groupBy(tier_col).agg(F.count(F.lit(1)).alias("user_count"))
    total = tiered.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        tier_col, "user_count", round_half_away(F.lit(100.0) * ratio("user_count", total), 2).alias("share_pct")
    )


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a parallel take-ordered."""
    return df.orderBy(*order).limit(k)


def with_running_totals(positioned: DataFrame, by: str, totals: dict[str, str]) -> DataFrame:
    """Add running sums, this row included, within each ``by`` group: ``totals`` maps new names to the summed columns.

    The rows must come from :func:`with_positions` with ``by`` as the first column of one total order, and keep
    ``_range`` and ``_local``. Only the first group of a range can have rows in earlier ones, so a large group is
    summed range by range and its carries come from a table of one row per range.
    """
    first = positioned.groupBy("_range").agg(F.min(by).alias("_first"), F.max(by).alias("_last"))
    # Each range reports what its last group adds, and whether that group fills the whole range.
    tails = positioned.join(F.broadcast(first), "_range").where(F.col(by) == F.col("_last")).groupBy("_range", by).agg(
        *[F.sum(c).alias(name) for name, c in totals.items()]
    )
    earlier = Window.partitionBy(by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    heads = first.select("_range", F.col("_first").alias(by)).join(
        tails.select("_range", by, *totals), ["_range", by], "full"
    )
    carried = heads.select("_range", by, *[F.sum(name).over(earlier).alias(f"_carry_{name}") for name in totals])
    running = Window.partitionBy("_range", by).orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    joined = positioned.join(F.broadcast(carried), ["_range", by], "left")
    zero = F.lit(0)
    return joined.select(
        *positioned.columns,
        *[
            (F.coalesce(F.sum(c).over(running), zero) + F.coalesce(f"_carry_{name}", zero)).alias(name)
            for name, c in totals.items()
        ],
    )
