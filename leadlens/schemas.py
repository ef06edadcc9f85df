"""Declared schemas of every input table; readers never infer one."""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STRING = T.StringType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
DATE = T.DateType()
TIMESTAMP = T.TimestampType()
TIMESTAMP_NTZ = T.TimestampNTZType()
BOOLEAN = T.BooleanType()

PRODUCT = _struct(
    ("productSKU", STRING),
    ("v2ProductName", STRING),
    ("productPrice", LONG),
    ("productQuantity", LONG),
)
HIT = _struct(
    ("hitNumber", LONG),
    ("time", LONG),
    ("type", STRING),
    ("page", _struct(("pagePath", STRING))),
    ("eCommerceAction", _struct(("action_type", STRING), ("step", LONG))),
    ("product", T.ArrayType(PRODUCT, True)),
)
TOTALS = _struct(
    ("visits", LONG),
    ("hits", LONG),
    ("pageviews", LONG),
    ("timeOnSite", LONG),
    ("bounces", LONG),
    ("transactions", LONG),
    ("transactionRevenue", LONG),
    ("newVisits", LONG),
)

# One row per exported visit; hits and products are nested arrays.
SESSIONS = _struct(
    ("session_date", DATE),
    ("fullVisitorId", STRING),
    ("visitId", LONG),
    ("visitNumber", LONG),
    ("visitStartTime", LONG),
    ("totals", TOTALS),
    ("device", _struct(("deviceCategory", STRING), ("browser", STRING), ("operatingSystem", STRING))),
    ("trafficSource", _struct(("source", STRING), ("medium", STRING), ("campaign", STRING))),
    ("hits", T.ArrayType(HIT, True)),
    ("exported_at", TIMESTAMP),
)

# The subset of the session schema that scoring reads; also what sessionizing
# a flat event log produces.
SCORING_SESSIONS = _struct(
    ("session_date", DATE),
    ("fullVisitorId", STRING),
    ("visitId", LONG),
    ("visitStartTime", LONG),
    (
        "totals",
        _struct(
            ("pageviews", LONG),
            ("timeOnSite", LONG),
            ("transactions", LONG),
            ("bounces", LONG),
            ("transactionRevenue", LONG),
        ),
    ),
    ("device", _struct(("deviceCategory", STRING))),
    ("trafficSource", _struct(("source", STRING), ("medium", STRING))),
    (
        "hits",
        T.ArrayType(
            _struct(
                ("eCommerceAction", _struct(("action_type", STRING))),
                ("product", T.ArrayType(_struct(("productSKU", STRING)), True)),
            ),
            True,
        ),
    ),
)

# The same, with the time at which each row landed.
LANDED_SESSIONS = T.StructType([*SCORING_SESSIONS.fields, T.StructField("exported_at", TIMESTAMP)])

# What following a visitor's cart reads: positions, actions, products and prices of hits.
CART_SESSIONS = _struct(
    ("session_date", DATE),
    ("fullVisitorId", STRING),
    ("visitId", LONG),
    ("visitStartTime", LONG),
    ("totals", _struct(("transactions", LONG))),
    (
        "hits",
        T.ArrayType(
            _struct(
                ("hitNumber", LONG),
                ("eCommerceAction", _struct(("action_type", STRING))),
                ("product", T.ArrayType(_struct(("productSKU", STRING), ("productPrice", LONG)))),
            )
        ),
    ),
)

# The scored-visitor batch handed to activation.
SCORED_VISITORS = _struct(
    ("fullVisitorId", STRING),
    ("session_count", LONG),
    ("total_pageviews", LONG),
    ("total_minutes_on_site", DOUBLE),
    ("unique_products_viewed", LONG),
    ("product_detail_views", LONG),
    ("add_to_cart_events", LONG),
    ("checkout_initiations", LONG),
    ("raw_score", DOUBLE),
    ("propensity_score", DOUBLE),
    ("score_decile", LONG),
    ("activation_tier", STRING),
    ("last_visit_unixts", LONG),
)

# One row per activation date and scored visitor.
SCORE_HISTORY = _struct(
    ("as_of", DATE),
    ("fullVisitorId", STRING),
    ("raw_score", DOUBLE),
    ("propensity_score", DOUBLE),
    ("score_decile", LONG),
    ("activation_tier", STRING),
    ("last_visit_unixts", LONG),
)

# Visitors whose tier of a date changed when late rows landed.
TIER_CORRECTIONS = _struct(
    ("as_of", DATE),
    ("fullVisitorId", STRING),
    ("first_tier", STRING),
    ("final_tier", STRING),
    ("final_propensity_score", DOUBLE),
)

# A summary of each run's scores, and the ranks taken from it.
SCORE_SUMMARIES = _struct(("as_of", DATE), ("sketch", T.BinaryType()))
RANK_HISTORY = _struct(
    ("as_of", DATE), ("fullVisitorId", STRING), ("raw_score", DOUBLE), ("rank_in_run", DOUBLE), ("rank_in_past", DOUBLE)
)

# A moving window of visitor activity: sums per visit or SKU, for one day and for a whole window.
_RECORD_KEYS = (("fullVisitorId", STRING), ("visit", LONG), ("sku", STRING))
_RECORD_SUMS = tuple(
    (name, LONG)
    for name in (
        "visit_rows",
        "pageviews",
        "time_on_site_sec",
        "transactions",
        "bounces",
        "product_detail_views",
        "add_to_cart_events",
        "checkout_initiations",
        "completed_purchases",
    )
)
DAY_RECORDS = _struct(("as_of", DATE), *_RECORD_KEYS, ("start", LONG), *_RECORD_SUMS)
WINDOW_RECORDS = _struct(*_RECORD_KEYS, *_RECORD_SUMS, ("starts", T.ArrayType(_struct(("day", DATE), ("start", LONG)))))
# Which stored run of which day a stored window holds; and how a day looked when it was stored.
WINDOW_CONTENTS = _struct(("as_of", DATE), ("window", STRING), ("day", DATE), ("run", STRING), ("written_at", TIMESTAMP))
DAYS_SEEN = _struct(("as_of", DATE), ("rows", LONG), ("latest", TIMESTAMP), ("written_at", TIMESTAMP))

# Which run holds each bucket of a table that is merged by key.
BUCKET_LOG = _struct(("bucket", T.IntegerType()), ("run", STRING), ("buckets", T.IntegerType()), ("written_at", TIMESTAMP))

AD_CLICKS = _struct(
    ("gclid", STRING),
    ("fullVisitorId", STRING),
    ("click_time", TIMESTAMP),
    ("campaign_id", LONG),
    ("ad_group_id", LONG),
    ("keyword", STRING),
    ("match_type", STRING),
    ("device", STRING),
    ("cost_micros", LONG),
)

VISITOR_IDENTITIES = _struct(
    ("fullVisitorId", STRING),
    ("customer_id", LONG),
    ("email", STRING),
    ("phone", STRING),
    ("linked_at", TIMESTAMP),
    ("consent", BOOLEAN),
)

AD_CONVERSIONS = _struct(
    ("conversion_id", LONG),
    ("gclid", STRING),
    ("fullVisitorId", STRING),
    ("campaign_id", LONG),
    ("conversion_name", STRING),
    ("conversion_time", TIMESTAMP),
    ("conversion_value", DOUBLE),
    ("currency", STRING),
    ("recorded_at", TIMESTAMP),
)

UPLOAD_LEDGER = _struct(
    ("batch_id", LONG),
    ("click_id", STRING),
    ("conversion_name", STRING),
    ("conversion_time", STRING),
    ("conversion_value", STRING),
    ("conversion_currency", STRING),
    ("uploaded_at", TIMESTAMP),
    ("status", STRING),
    ("attempts", LONG),
)

SCORING_MODELS = _struct(
    ("model_name", STRING),
    ("term_order", LONG),
    ("term", STRING),
    ("cap", DOUBLE),
    ("weight", DOUBLE),
    ("buyer_test", STRING),
)

TIER_ACTIONS = _struct(
    ("activation_tier", STRING),
    ("tier_rank", LONG),
    ("min_decile", LONG),
    ("max_decile", LONG),
    ("conversion_name", STRING),
    ("conversion_currency", STRING),
    ("value_multiplier", DOUBLE),
)

EXCHANGE_RATES = _struct(
    ("rate_date", DATE),
    ("currency", STRING),
    ("usd_per_unit", DOUBLE),
)

EVENTS = _struct(
    ("event_id", LONG),
    ("ts", TIMESTAMP_NTZ),
    ("user_id", LONG),
    ("event_type", STRING),
    ("value", DOUBLE),
    ("props", STRING),
)

# The offline-conversion feed: five text columns in upload order, and the
# header labels the ad platform expects for them.
FEED_COLUMNS = (
    "google_click_id",
    "conversion_name",
    "conversion_time",
    "conversion_value",
    "conversion_currency",
)
FEED_HEADERS = (
    "Google Click ID",
    "Conversion Name",
    "Conversion Time",
    "Conversion Value",
    "Conversion Currency",
)
FEED = _struct(*[(name, STRING) for name in FEED_COLUMNS])

# Corrections of uploaded leads, as sent.
ADJUSTMENT_COLUMNS = ("click_id", "conversion_name", "conversion_time", "adjustment", "conversion_value")
