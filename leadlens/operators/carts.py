"""What visitors left in their carts.

A product is still in the cart if it was added after it was last taken out and after the visitor's
last purchase. So only latest positions matter: each is a maximum with partial aggregation, and no
visitor's hits are ever put in order in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlens.config import ACTION_ADD_TO_CART, ACTION_PURCHASE, ACTION_REMOVE_FROM_CART
from leadlens.functions import nz
from leadlens.operators.features import VISIT, VISITOR

_END_OF_VISIT = (1 << 63) - 1


def abandoned_carts(sessions: DataFrame) -> DataFrame:
    """Per visitor and product left in the cart: the visit of its last add and its price in that add.

    Hits are ordered by visit start, visit id and hit number; an add comes before anything else at the
    same position. A purchase empties the cart, and so does the end of a visit that has transactions
    but no purchase hit. SKUs are compared without case and outer white space; rows of one visit count
    together, and visits without a start and hits without a number are left out.
    """
    numbered = F.filter("hits", lambda h: h["hitNumber"].isNotNull())
    purchases = F.filter(numbered, lambda h: h["eCommerceAction"]["action_type"] == ACTION_PURCHASE)
    visits = sessions.groupBy(VISITOR, VISIT).agg(
        F.min("visitStartTime").alias("start"),
        F.max(F.array_max(F.transform(purchases, lambda h: h["hitNumber"]))).alias("purchase_hit"),
        F.max(nz("totals.transactions") > 0).alias("bought"),
    ).where("start is not null")
    emptied = F.coalesce("purchase_hit", F.when(F.col("bought"), F.lit(_END_OF_VISIT)))
    last_emptied = visits.where(emptied.isNotNull()).groupBy(VISITOR).agg(
        F.max(F.struct("start", VISIT, emptied.alias("hit"))).alias("emptied")
    )

    hits = sessions.select(VISITOR, VISIT, F.explode(numbered).alias("h"))
    moves = hits.select(
        VISITOR,
        VISIT,
        F.col("h.eCommerceAction.action_type").alias("action"),
        F.col("h.hitNumber").alias("hit"),
        F.explode("h.product").alias("p"),
    ).where(F.col("action").isin(ACTION_ADD_TO_CART, ACTION_REMOVE_FROM_CART))
    product = F.upper(F.regexp_replace("p.productSKU", r"(?U)^\s+|\s+$", ""))
    added, removed = F.col("action") == ACTION_ADD_TO_CART, F.col("action") == ACTION_REMOVE_FROM_CART
    # A NULL price is the smallest, so the greatest struct has the greatest price of the last add.
    in_visit = moves.groupBy(VISITOR, VISIT, product.alias("product")).agg(
        F.max(F.when(added, F.struct("hit", F.col("p.productPrice").alias("price")))).alias("add"),
        F.max(F.when(removed, F.col("hit"))).alias("removal"),
    ).where("product <> ''")
    placed = in_visit.join(visits.select(VISITOR, VISIT, "start"), [VISITOR, VISIT])
    latest = placed.groupBy(VISITOR, "product").agg(
        F.max(F.when(F.col("add").isNotNull(), F.struct("start", VISIT, "add.hit", "add.price"))).alias("added"),
        F.max(F.when(F.col("removal").isNotNull(), F.struct("start", VISIT, F.col("removal").alias("hit")))).alias("removed"),
    ).where("added is not null")
    position = F.struct("added.start", f"added.{VISIT}", "added.hit")
    kept = latest.join(last_emptied, VISITOR, "left").where(
        (F.col("removed").isNull() | (position > F.col("removed")))
        & (F.col("emptied").isNull() | (position > F.col("emptied")))
    )
    return kept.select(
        VISITOR, "product", F.col(f"added.{VISIT}").alias("added_in_visit"), (F.col("added.price") / F.lit(1e6)).alias("price_usd")
    )
