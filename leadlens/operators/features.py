"""Per-visit and per-visitor features from nested session rows.

The plan is fused: each session row is reduced once to a narrow record (its
totals, its funnel counts and the SKUs of its qualifying hits), read through
field paths so that the scan prunes the nested hits to the action type and
the products. Visit-level pooling and the visitor roll-up then run as two
hash aggregations with map-side partial aggregation: the first shuffles on
(visitor, visit) - or (visitor, SKU) for breadth - so a crawler with a third
of all rows is spread over many tasks, and the second moves at most one
partial row per visitor and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.config import ACTION_PURCHASE, BREADTH_ACTIONS, FUNNEL_ACTIONS
from leadlens.functions import nz, ratio

FUNNEL_COLUMNS = tuple(FUNNEL_ACTIONS)
VISITOR = "fullVisitorId"
VISIT = "visitId"


def _action_count(code: str) -> Column:
    # size(a) - size(array_remove(a, code)) counts the hits with that code using
    # built-ins that stay in generated code; NULL elements cancel out.
    actions = F.col("hits.eCommerceAction.action_type")
    count = F.size(actions) - F.size(F.array_remove(actions, F.lit(code)))
    return F.coalesce(count, F.lit(0)).cast("long")


def _breadth_skus() -> Column:
    # Both inputs are field paths, so the scan reads only the action type and the
    # product structs of each hit; a lambda over whole hits would read every leaf.
    actions = F.col("hits.eCommerceAction.action_type")
    products = F.col("hits.product")
    empty = F.array().cast("array<string>")
    per_hit = F.zip_with(
        actions,
        products,
        lambda a, p: F.when(a.isin(*BREADTH_ACTIONS), F.coalesce(p["productSKU"], empty)).otherwise(empty),
    )
    return F.filter(F.flatten(per_hit), lambda s: s.isNotNull())


def session_signals(
    sessions: DataFrame, with_skus: bool = True, carry: tuple[str, ...] = ()
) -> DataFrame:
    """One narrow row per session row: ids, totals with NULL as 0, hit and funnel counts.

    ``skus`` holds the non-NULL product SKUs of hits with a detail-view, cart
    or checkout action, exactly as stored (case and spaces kept). ``carry``
    names further columns to pass through.
    """
    cols = [F.col(c) for c in carry] + [
        F.col(VISITOR),
        F.col(VISIT),
        F.col("session_date"),
        F.col("visitStartTime"),
        nz("totals.pageviews").cast("long").alias("pageviews"),
        nz("totals.timeOnSite").cast("long").alias("time_on_site_sec"),
        nz("totals.transactions").cast("long").alias("transactions"),
        nz("totals.bounces").cast("long").alias("bounces"),
        nz("totals.transactionRevenue").cast("long").alias("revenue_micros"),
        F.coalesce(F.size("hits"), F.lit(0)).cast("long").alias("hit_count"),
    ]
    cols += [_action_count(code).alias(name) for name, code in FUNNEL_ACTIONS.items()]
    if with_skus:
        cols.append(_breadth_skus().alias("skus"))
    return sessions.select(*cols)


def flatten_sessions(sessions: DataFrame) -> DataFrame:
    """Session rows with nested totals lifted (NULL as 0), plus device, source, medium and revenue."""
    return sessions.select(
        VISITOR,
        VISIT,
        "session_date",
        "visitStartTime",
        nz("totals.pageviews").cast("long").alias("pageviews"),
        nz("totals.timeOnSite").cast("long").alias("time_on_site_sec"),
        nz("totals.transactions").cast("long").alias("transactions"),
        nz("totals.bounces").cast("long").alias("bounces"),
        nz("totals.transactionRevenue").cast("long").alias("revenue_micros"),
        F.col("device.deviceCategory").alias("device_category"),
        F.col("trafficSource.source").alias("source"),
        F.col("trafficSource.medium").alias("medium"),
    )


def explode_hits(sessions: DataFrame, products: bool = False) -> DataFrame:
    """One row per hit (action type), or per hit and product (with SKU).

    Inner semantics: a session with an empty or NULL ``hits`` array, or a hit
    without products, yields no rows. The jobs count hits with array
    expressions instead; this form serves ad-hoc hit-level analysis.
    """
    hits = sessions.select(
        VISITOR, VISIT, "session_date", "totals", F.explode("hits").alias("hit")
    )
    flat = hits.select(
        VISITOR, VISIT, "session_date", "totals", F.col("hit.eCommerceAction.action_type").alias("action_type"),
        F.col("hit.product").alias("_products"),
    )
    if not products:
        return flat.drop("_products")
    return flat.select(
        VISITOR, VISIT, "session_date", "totals", "action_type",
        F.explode("_products.productSKU").alias("productSKU"),
    )


def visit_rollup(signals: DataFrame) -> DataFrame:
    """Pool the rows of each (visitor, visit): row count, summed totals and funnel counts."""
    return signals.groupBy(VISITOR, VISIT).agg(
        F.count(F.lit(1)).alias("visit_rows"),
        F.sum("pageviews").alias("pageviews"),
        F.sum("time_on_site_sec").alias("time_on_site_sec"),
        F.sum("transactions").alias("transactions"),
        F.sum("bounces").alias("bounces"),
        F.max("visitStartTime").alias("visitStartTime"),
        F.sum("hit_count").alias("hit_count"),
        *[F.sum(c).alias(c) for c in FUNNEL_COLUMNS],
    )


def visit_funnel_counts(sessions: DataFrame) -> DataFrame:
    """Funnel step counts per (visitor, visit) over all its rows, for visits with any hit."""
    visits = visit_rollup(session_signals(sessions, with_skus=False))
    return visits.where(F.col("hit_count") > 0).select(VISITOR, VISIT, *FUNNEL_COLUMNS)


def product_breadth(signals: DataFrame) -> DataFrame:
    """Exact count of distinct qualifying SKUs per visitor (text compared exactly)."""
    # explode_outer keeps Catalyst from re-evaluating the SKU expression in an inferred filter.
    pairs = signals.select(VISITOR, F.explode_outer("skus").alias("sku")).where(F.col("sku").isNotNull()).distinct()
    return pairs.groupBy(VISITOR).agg(F.count(F.lit(1)).alias("unique_products_viewed"))


def _visitor_rollup(visits: DataFrame, pooled: bool) -> DataFrame:
    if pooled:
        # Each row of a visit adds the visit's pooled count.
        funnel = [F.sum(F.col("visit_rows") * F.col(c)).alias(c) for c in FUNNEL_COLUMNS]
    else:
        funnel = [F.sum(c).alias(c) for c in FUNNEL_COLUMNS]
    return visits.groupBy(VISITOR).agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum("pageviews").alias("total_pageviews"),
        F.sum("time_on_site_sec").alias("total_time_on_site_sec"),
        F.sum("transactions").alias("total_transactions"),
        *funnel,
        F.sum("bounces").alias("_bounces"),
        F.sum("visit_rows").alias("_rows"),
        F.max("visitStartTime").alias("last_visit_unixts"),
    )


FEATURE_COLUMNS = (
    VISITOR,
    "session_count",
    "total_pageviews",
    "total_time_on_site_sec",
    "total_transactions",
    "product_detail_views",
    "add_to_cart_events",
    "checkout_initiations",
    "completed_purchases",
    "unique_products_viewed",
    "bounce_rate",
    "last_visit_unixts",
)


METRICS = ("pageviews", "time_on_site_sec", "transactions", "bounces", *FUNNEL_COLUMNS)


def tagged_records(signals: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One visit record per session row plus one record per qualifying SKU, in one stream.

    Both kinds come from a single scan; an aggregation on (visitor, visit,
    SKU, ``keys``) then groups visit records by visit and SKU records by SKU.
    """
    extra = [F.col(k).alias(k) for k in keys]
    visit = F.struct(
        *extra,
        F.col(VISIT).alias("visit"),
        F.lit(None).cast("string").alias("sku"),
        F.col("visitStartTime").alias("start"),
        *[F.col(m).alias(m) for m in METRICS],
    )
    blank = [F.lit(None).cast("long").alias(m) for m in METRICS]
    skus = F.transform(
        F.coalesce(F.col("skus"), F.array().cast("array<string>")),
        lambda s: F.struct(
            *extra,
            F.lit(None).cast("long").alias("visit"),
            s.alias("sku"),
            F.lit(None).cast("long").alias("start"),
            *blank,
        ),
    )
    # explode_outer: the array is never empty, and it keeps Catalyst from
    # re-evaluating the array expression in an inferred filter.
    return signals.select(VISITOR, F.explode_outer(F.concat(F.array(visit), skus)).alias("e"))


def visitor_features(sessions: DataFrame, count_once: bool = False) -> DataFrame:
    """One feature row per visitor.

    By default every row counts, and rows that share a visitor and visit id
    pool their hits, each row adding the pooled funnel count (the historical
    definition the score weights were set against). ``count_once=True`` first
    collapses rows that are equal in every column but ``exported_at`` and then
    counts each hit once, so exact copies and re-exports change nothing.

    The plan scans the sessions once: visit records and SKU records share
    one stream and two aggregations, the first on (visitor, visit or SKU) and
    the second on the visitor, with map-side partial aggregation at both.
    """
    if count_once:
        content = [c for c in sessions.columns if c != "exported_at"]
        fingerprint = F.sha2(F.to_json(F.struct(*[F.col(c) for c in content])), 256)
        keyed = sessions.withColumn("_row_key", fingerprint)
        signals = session_signals(keyed, carry=("_row_key",))
        # Equal rows have equal fingerprints and equal derived values; keeping one
        # per (visitor, visit, fingerprint) shuffles only the narrow records.
        signals = signals.dropDuplicates([VISITOR, VISIT, "_row_key"])
    else:
        signals = session_signals(sessions)
    return features_of_records(record_totals(signals), pooled=not count_once)


def record_totals(signals: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sums per (visitor, ``keys``, visit or SKU): visit records have a ``visit``, SKU records a ``sku``."""
    return tagged_records(signals, keys).groupBy(
        VISITOR, *[F.col(f"e.{k}").alias(k) for k in keys], F.col("e.visit").alias("visit"), F.col("e.sku").alias("sku")
    ).agg(
        F.count(F.lit(1)).alias("visit_rows"),
        F.max("e.start").alias("start"),
        *[F.sum(f"e.{m}").alias(m) for m in METRICS],
    )


def features_of_records(records: DataFrame, pooled: bool = True, by: tuple[str, ...] = ()) -> DataFrame:
    """One feature row per visitor (and ``by``) from :func:`record_totals`, one row per visit and per SKU."""
    is_visit = F.col("visit").isNotNull()
    if pooled:
        # Each row of a visit adds the visit's pooled count.
        funnel = [F.sum(F.col("visit_rows") * F.col(c)).alias(c) for c in FUNNEL_COLUMNS]
    else:
        funnel = [F.sum(c).alias(c) for c in FUNNEL_COLUMNS]
    visitors = records.groupBy(*by, VISITOR).agg(
        F.count_if(is_visit).alias("session_count"),
        F.sum("pageviews").alias("total_pageviews"),
        F.sum("time_on_site_sec").alias("total_time_on_site_sec"),
        F.sum("transactions").alias("total_transactions"),
        *funnel,
        F.sum("bounces").alias("_bounces"),
        F.sum(F.when(is_visit, F.col("visit_rows"))).alias("_rows"),
        F.max("start").alias("last_visit_unixts"),
        F.count_if(F.col("sku").isNotNull()).alias("unique_products_viewed"),
    )
    return visitors.select(
        *by,
        VISITOR,
        "session_count",
        "total_pageviews",
        "total_time_on_site_sec",
        "total_transactions",
        *FUNNEL_COLUMNS,
        "unique_products_viewed",
        ratio("_bounces", "_rows").alias("bounce_rate"),
        "last_visit_unixts",
    )


def visitor_engagement(sessions: DataFrame) -> DataFrame:
    """A roll-up that reads no hits: distinct visits and summed pageviews, seconds, transactions."""
    narrow = sessions.select(
        VISITOR,
        VISIT,
        nz("totals.pageviews").cast("long").alias("pageviews"),
        nz("totals.timeOnSite").cast("long").alias("time_on_site_sec"),
        nz("totals.transactions").cast("long").alias("transactions"),
    )
    visits = narrow.groupBy(VISITOR, VISIT).agg(
        F.sum("pageviews").alias("pageviews"),
        F.sum("time_on_site_sec").alias("time_on_site_sec"),
        F.sum("transactions").alias("transactions"),
    )
    return visits.groupBy(VISITOR).agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum("pageviews").alias("total_pageviews"),
        F.sum("time_on_site_sec").alias("total_time_on_site_sec"),
        F.sum("transactions").alias("purchases"),
    )


def hit_totals(sessions: DataFrame) -> DataFrame:
    """Per visitor over every hit of every row: funnel counts, hit count, and transactions
    summed once per hit (a row's transactions repeat for each of its hits).

    Visitors whose rows carry no hits are absent.
    """
    signals = session_signals(sessions, with_skus=False)
    return (
        signals.groupBy(VISITOR)
        .agg(
            F.sum("hit_count").alias("hit_count"),
            *[F.sum(c).alias(c) for c in FUNNEL_COLUMNS],
            F.sum(F.col("hit_count") * F.col("transactions")).alias("hit_transactions"),
        )
        .where(F.col("hit_count") > 0)
    )


def buyer_test_disagreement(sessions: DataFrame) -> DataFrame:
    """Visitors with purchase hits but no transactions, or transactions but no purchase hits."""
    signals = session_signals(sessions, with_skus=False)
    per_visitor = signals.groupBy(VISITOR).agg(
        F.sum(ACTION_PURCHASE_COLUMN).alias("purchase_hits"),
        F.sum("transactions").alias("transactions"),
    )
    return per_visitor.where((F.col("purchase_hits") > 0) != (F.col("transactions") > 0))


ACTION_PURCHASE_COLUMN = next(k for k, v in FUNNEL_ACTIONS.items() if v == ACTION_PURCHASE)


def extra_features(sessions: DataFrame, as_of) -> DataFrame:
    """Recency, device consistency and referrer loyalty per visitor.

    One grouping-sets aggregation counts rows per (visitor, device) and per
    (visitor, source) and takes each visitor's latest date; a second
    aggregation turns the counts into the share of the most frequent value.
    """
    narrow = sessions.select(
        VISITOR,
        "session_date",
        F.col("device.deviceCategory").alias("device_category"),
        F.col("trafficSource.source").alias("source"),
    )
    counted = narrow.groupingSets(
        [[VISITOR, "device_category"], [VISITOR, "source"], [VISITOR]],
        VISITOR,
        "device_category",
        "source",
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("session_date").alias("last_date"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id bits: device_category is bit 1, source is bit 0 (1 = aggregated away).
    device_set = (F.col("gid") == 1) & F.col("device_category").isNotNull()
    source_set = (F.col("gid") == 2) & F.col("source").isNotNull()
    visitor_set = F.col("gid") == 3
    return counted.groupBy(VISITOR).agg(
        F.datediff(F.lit(as_of), F.max(F.when(visitor_set, F.col("last_date")))).cast("long").alias(
            "days_since_last_visit"
        ),
        ratio(F.max(F.when(device_set, F.col("rows"))), F.sum(F.when(device_set, F.col("rows")))).alias(
            "device_consistency"
        ),
        ratio(F.max(F.when(source_set, F.col("rows"))), F.sum(F.when(source_set, F.col("rows")))).alias(
            "source_loyalty"
        ),
    )
