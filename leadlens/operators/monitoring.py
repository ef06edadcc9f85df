"""Feed-health monitors, score-distribution summaries and alerts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadlens.config import TIER_1, TIER_3, TIERS, DateRange, Tier
from leadlens.functions import nz, ratio, round_half_away

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def row_fingerprint(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """SHA-256 of a row's JSON form; equal rows give equal fingerprints.

    Distinct-row counts compare 32-byte fingerprints instead of shuffling
    whole nested rows.
    """
    cols = [F.col(c) for c in df.columns if c not in exclude]
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return F.sha2(F.to_json(F.struct(*cols), exact), 256)


def tier_profile(audience: DataFrame, tiers: Sequence[Tier] = TIERS) -> DataFrame:
    """Per tier: users, share of all scored visitors, and propensity minimum, mean, maximum."""
    total = audience.agg(F.count(F.lit(1))).scalar()
    grouped = audience.groupBy("activation_tier").agg(
        F.count(F.lit(1)).alias("users"),
        F.min("propensity_score").alias("min_propensity"),
        F.avg("propensity_score").alias("_mean"),
        F.max("propensity_score").alias("max_propensity"),
    )
    return grouped.select(
        "activation_tier",
        "users",
        round_half_away(F.lit(100.0) * ratio("users", total), 2).alias("share_pct"),
        "min_propensity",
        round_half_away("_mean", 2).alias("mean_propensity"),
        "max_propensity",
    )


def score_cutpoints(scores: DataFrame, column: str, quantiles: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``column``: each is a stored value whose rank is within
    ``N / accuracy`` of ``q * N``. One pass, one small sketch per task."""
    qs = [float(q) for q in quantiles]
    sketch = scores.agg(F.percentile_approx(column, qs, accuracy).alias("_cuts"))
    return sketch.select(
        F.posexplode("_cuts").alias("_i", "cut_score")
    ).select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "cut_score")


def late_arrivals(sessions: DataFrame, run_hour_utc: int = 6) -> DataFrame:
    """Dates whose rows landed after that date's daily run (the next day at ``run_hour_utc``)."""
    run_at = (F.unix_date("session_date").cast("long") + F.lit(1)) * F.lit(MICROS_PER_DAY) + F.lit(
        run_hour_utc * 3_600_000_000
    )
    late = F.unix_micros("exported_at") > run_at
    per_day = sessions.groupBy("session_date").agg(
        F.count_if(late).alias("late_rows"),
        F.count(F.lit(1)).alias("total_rows"),
        F.max(F.when(late, F.col("exported_at"))).alias("latest_export"),
    )
    return per_day.where(F.col("late_rows") > 0)


def session_quality(sessions: DataFrame) -> DataFrame:
    """Per date: rows, repeated rows, rows without a start time, hit-less rows, rows without visits."""
    keyed = sessions.select(
        "session_date",
        row_fingerprint(sessions).alias("_fp"),
        F.col("visitStartTime").isNull().alias("_no_start"),
        (F.coalesce(F.size("hits"), F.lit(0)) == 0).alias("_no_hits"),
        F.col("totals.visits").isNull().alias("_no_visits"),
    )
    # Collapse copies first: one row per (date, fingerprint) with its multiplicity.
    distinct = keyed.groupBy("session_date", "_fp").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("_no_start").alias("_no_start"),
        F.first("_no_hits").alias("_no_hits"),
        F.first("_no_visits").alias("_no_visits"),
    )
    per_day = distinct.groupBy("session_date").agg(
        F.sum("_copies").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("_no_start"), F.col("_copies")).otherwise(0)).alias("null_start_rows"),
        F.sum(F.when(F.col("_no_hits"), F.col("_copies")).otherwise(0)).alias("no_hit_rows"),
        F.sum(F.when(F.col("_no_visits"), F.col("_copies")).otherwise(0)).alias("null_visitor_totals"),
    )
    return per_day.select(
        "session_date",
        "rows",
        (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
        "null_start_rows",
        "no_hit_rows",
        "null_visitor_totals",
    )


def unscorable_sessions(sessions: DataFrame) -> DataFrame:
    """Rows that cannot be scored because their start time is missing."""
    return sessions.where(F.col("visitStartTime").isNull())


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per date of an inclusive range."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("session_date")
    )


def day_coverage(sessions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Session rows per date of the range, flagging dates without data."""
    counts = sessions.where(F.col("session_date").between(F.lit(start), F.lit(end))).groupBy(
        "session_date"
    ).agg(F.count(F.lit(1)).alias("_n"))
    # The spine has one row per calendar date of the range.
    spine = F.broadcast(date_spine(sessions.sparkSession, start, end))
    joined = spine.join(counts, "session_date", "left")
    sessions_col = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return joined.select("session_date", sessions_col.alias("sessions"), (sessions_col == 0).alias("empty"))


def approx_daily_visitors(sessions: DataFrame, registers_log2: int = 14) -> DataFrame:
    """Exact sessions and estimated distinct visitors per (date, traffic source), in one scan.

    The sketch keeps few visitors as they are and turns to registers only for larger groups,
    so small groups are counted almost exactly and large ones within about one percent.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("fullVisitorId", registers_log2))
    return sessions.groupBy("session_date", F.col("trafficSource.source").alias("source")).agg(
        F.count(F.lit(1)).alias("sessions"), estimate.cast("double").alias("approx_visitors")
    )


def signal_density(conversions: DataFrame, clicks: DataFrame, threshold: int = 30) -> DataFrame:
    """Distinct conversions per (keyword, UTC month) of clicks matched on gclid.

    Copies of a click share its gclid and keyword, so they cannot change a
    distinct count of conversions; the click table is joined as it is rather
    than shuffled once more to remove them.
    """
    matched = conversions.where(F.col("gclid").isNotNull()).select(
        "conversion_id", "gclid", "conversion_time"
    ).join(clicks.select("gclid", "keyword"), "gclid")
    per_month = matched.groupBy(
        "keyword", F.trunc(utc_date(F.col("conversion_time")), "month").alias("month")
    ).agg(F.count_distinct("conversion_id").alias("conversions"))
    return per_month.withColumn("below_threshold", F.col("conversions") < F.lit(threshold))


def signal_multiplier(sessions: DataFrame, audience: DataFrame, days: int = 30) -> DataFrame:
    """Conversions, Tier 1 size, the densifying multiplier and pageviews per session."""
    tier1 = audience.where(F.col("activation_tier") == TIER_1).agg(F.count(F.lit(1))).scalar()
    agg = sessions.agg(
        F.sum(nz("totals.transactions")).alias("_conv"),
        F.sum(nz("totals.pageviews")).alias("_pv"),
        F.count(F.lit(1)).alias("_rows"),
    )
    conv = F.coalesce(F.col("_conv"), F.lit(0)).cast("long")
    return agg.select(
        conv.alias("conversions"),
        tier1.alias("tier1_visitors"),
        round_half_away(ratio(conv + tier1, F.nullif(conv, F.lit(0))), 2).alias("multiplier"),
        round_half_away(conv / F.lit(float(days)), 2).alias("conversions_per_day"),
        round_half_away(ratio("_pv", "_rows"), 2).alias("pageviews_per_session"),
    )


def volume_anomalies(daily: DataFrame, count_col: str = "tier1_users", days: int = 7,
                     tolerance: float = 0.3) -> DataFrame:
    """Flag dates whose count strays over ``tolerance`` from the median of the preceding ``days``.

    ``daily`` has one row per date, so the ordered window runs over a table
    whose size is the number of dates.
    """
    trailing = Window.orderBy("as_of").rowsBetween(-days, -1)
    med = F.percentile(F.col(count_col), F.lit(0.5)).over(trailing)
    with_median = daily.withColumn("trailing_median", med)
    anomaly = F.col("trailing_median").isNotNull() & (
        F.abs(F.col(count_col) - F.col("trailing_median")) > F.lit(tolerance) * F.col("trailing_median")
    )
    return with_median.select("as_of", count_col, "trailing_median", F.coalesce(anomaly, F.lit(False)).alias("anomaly"))


def tier_drift(previous: DataFrame, current: DataFrame, tiers: Sequence[Tier] = TIERS,
               tier1_band: tuple[float, float] = (15.0, 25.0), tier3_drop: float = 0.15) -> DataFrame:
    """Tier shares now versus the previous run, with the current run tiered by the
    previous run's raw-score cut points.

    ``previous`` holds ``raw_score`` and ``score_decile``; ``current`` holds
    ``raw_score``. The cut point of decile d is the smallest previous score in
    it; a current visitor takes the largest d whose cut point it reaches.
    """
    from leadlens.operators.ranking import tier_of

    cuts = previous.where(F.col("score_decile") >= 2).groupBy("score_decile").agg(
        F.min("raw_score").alias("c")
    )
    # At most nine cut points, gathered into one decile -> score map.
    cut_map = cuts.agg(F.map_from_entries(F.collect_list(F.struct("score_decile", "c"))).alias("m")).scalar()
    # Cut points rise with the decile, so the largest decile reached is one
    # plus the number of cut points at or below the score.
    reached = [
        F.coalesce((F.col("raw_score") >= F.try_element_at(cut_map, F.lit(d).cast("long"))).cast("int"), F.lit(0))
        for d in range(2, 11)
    ]
    decile = F.lit(1)
    for r in reached:
        decile = decile + r
    cur_tiers = current.select(tier_of(decile, tiers).alias("activation_tier"))
    prev_tiers = previous.select(tier_of(F.col("score_decile"), tiers).alias("activation_tier"))

    def shares(df, name):
        total = df.agg(F.count(F.lit(1))).scalar()
        return df.groupBy("activation_tier").agg(
            (F.lit(100.0) * F.try_divide(F.count(F.lit(1)).cast("double"), total.cast("double"))).alias(name)
        )

    spark = previous.sparkSession
    names = spark.createDataFrame([(t.name,) for t in tiers], "activation_tier string")
    joined = (
        F.broadcast(names)
        .join(shares(prev_tiers, "_prev"), "activation_tier", "left")
        .join(shares(cur_tiers, "_cur"), "activation_tier", "left")
    )
    prev = F.coalesce(F.col("_prev"), F.lit(0.0))
    cur = F.coalesce(F.col("_cur"), F.lit(0.0))
    alert = (
        F.when(F.col("activation_tier") == TIER_1, (cur < F.lit(tier1_band[0])) | (cur > F.lit(tier1_band[1])))
        .when(F.col("activation_tier") == TIER_3, cur < F.lit(1.0 - tier3_drop) * prev)
        .otherwise(F.lit(False))
    )
    return joined.select(
        "activation_tier",
        round_half_away(prev, 2).alias("previous_share_pct"),
        round_half_away(cur, 2).alias("current_share_pct"),
        alert.alias("alert"),
    )


def score_stability(history: DataFrame, tiers: Sequence[Tier] = TIERS) -> DataFrame:
    """Tier churn between consecutive activation dates of a score history.

    Each visitor's rows are summed up to one row with its tier on every date, so that a history
    with a visitor's dates next to each other shuffles one row per visitor.
    Per date after the first: visitors scored on both days, how many changed
    tier and their share, and how many entered or left the scored population.
    """
    first, last = history.agg(F.min("as_of"), F.max("as_of")).first()
    dates = DateRange(first, last).dates() if first else [dt.date(1970, 1, 1)]
    # Numbers instead of names keep the sums in a hash aggregation, without sorting the history.
    number = F.array_position(F.array(*[F.lit(t.name) for t in tiers]), F.col("activation_tier"))
    numbered = history.select("fullVisitorId", "as_of", number.alias("_tier"))
    paths = numbered.groupBy("fullVisitorId").agg(
        *[F.max(F.when(F.col("as_of") == F.lit(date), F.col("_tier"))).alias(f"_{date}") for date in dates]
    )
    steps = [
        F.struct(F.lit(date).alias("as_of"), F.col(f"`_{before}`").alias("_before"), F.col(f"`_{date}`").alias("_now"))
        for before, date in zip([dates[0], *dates], dates)
    ]
    paired = paths.select("fullVisitorId", F.inline(F.array(*steps))).where(
        (F.col("as_of") > F.lit(dates[0])) & F.coalesce("_before", "_now").isNotNull()
    )
    # Rows without a visitor id are nobody's next day.
    both = F.col("_now").isNotNull() & F.col("_before").isNotNull() & F.col("fullVisitorId").isNotNull()
    per_day = paired.groupBy("as_of").agg(
        F.count_if(both).alias("carried_over"),
        F.count_if(both & (F.col("_now") != F.col("_before"))).alias("tier_changes"),
        F.count_if(F.col("_now").isNotNull() & ~both).alias("entered"),
        F.count_if(F.col("_before").isNotNull() & ~both).alias("left"),
    )
    return per_day.select(
        "as_of",
        "carried_over",
        "tier_changes",
        round_half_away(F.lit(100.0) * ratio("tier_changes", "carried_over"), 2).alias("change_pct"),
        "entered",
        "left",
    )
