"""Format reply trees as conversations for training.

Every message but the first of a tree answers another one. Each path from a root to a leaf is a
possible conversation; the best ``branches`` of a tree, by the mean score of their messages,
become one text each.

Paths are found by self-joins that double their reach: after ``n`` joins each message knows its
ancestor ``2**n`` steps up, and the number and total score of the messages in between. The chosen
leaves then collect their ancestors through the same tables, from the longest step to the
shortest, so a path of a thousand messages takes ten joins each way and no row ever holds a path.

A text marks each turn with control strings. Where a message holds such a string itself, a
backslash before it shows that it is text; reading the turns back takes it away again. ``loss``
lists the characters to train on: those of the assistant's messages, without any mark.

Odd input: null roles and texts are empty. A message whose parent is missing starts a tree; those
in a circle, or below one, have no root and are in no conversation. Null scores count as 0.
Message ids must be unique. An empty table has no conversations. Extra columns are ignored.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.operators.ranking import with_positions, with_previous
from leadlens.session import run_path
from leadlens.sources.tables import store

OPEN, CLOSE = "<turn ", "</turn>"
TURN_END = f"\n{CLOSE}\n"
CONTROL = r"(\\*+)(<turn |</turn>)"  # one of the strings, and the backslashes before it
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<!\\)" + CONTROL, r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?<!\\)\\" + CONTROL, "$1$2")


def _steps(messages: DataFrame) -> list[DataFrame]:
    """Tables ``(id, up, top, total, length)``; in table ``n``, ``up`` lies ``2**n`` messages above ``id``.

    ``top`` is the highest message below ``up``; ``total`` and ``length`` are the score and number of
    the messages from ``id`` to ``top``.
    """
    spark = messages.sparkSession
    rows = messages.select("id", "parent", F.coalesce("score", F.lit(0.0)).alias("total"), F.lit(1).cast("long").alias("length"))
    # Rows without a key stay out of the joins, where they would all meet in one task.
    present = messages.select(F.col("id").alias("parent"), F.col("id").alias("up"))
    answers = rows.where("parent is not null").join(present, "parent", "left")
    starts = rows.where("parent is null").withColumn("up", F.col("parent"))
    columns = ["id", "up", F.col("id").alias("top"), "total", "length"]
    tables = [store(answers.select(columns).unionByName(starts.select(columns)), run_path(spark, "reply_steps"))]
    longest = tables[0].count().bit_length()
    while len(tables) <= longest and not tables[-1].where("up is not null").isEmpty():
        low = tables[-1]
        high = low.select(*[F.col(c).alias(f"_{c}") for c in low.columns])
        further = low.where("up is not null").join(high, F.col("up") == F.col("_id")).select(
            "id",
            F.col("_up").alias("up"),
            F.col("_top").alias("top"),
            (F.col("total") + F.col("_total")).alias("total"),
            (F.col("length") + F.col("_length")).alias("length"),
        )
        tables.append(store(further.unionByName(low.where("up is null")), run_path(spark, "reply_steps")))
    return tables


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``(root, leaf, branch, id, place)``: each message of the best paths, the root at ``place`` 0.

    ``messages`` has ``id``, ``parent`` and ``score``. Branches of equal score rank by their leaf's id.
    """
    steps = _steps(messages)
    parents = steps[0].select(F.col("up").alias("id")).where("id is not null").distinct()
    paths = steps[-1].where("up is null").join(parents, "id", "left_anti")
    order = Window.partitionBy("top").orderBy(F.desc(F.col("total") / F.col("length")), "id")
    found = (
        paths.withColumn("branch", F.row_number().over(order))
        .where(F.col("branch") <= branches)
        .select(F.col("top").alias("root"), F.col("id").alias("leaf"), "branch", "id", (F.col("length") - 1).alias("place"))
    )
    for n in reversed(range(len(steps) - 1)):
        known = store(found, run_path(messages.sparkSession, "reply_paths"))
        above = known.join(steps[n].where("up is not null").select("id", "up"), "id")
        found = known.unionByName(above.select("root", "leaf", "branch", F.col("up").alias("id"), (F.col("place") - 2**n).alias("place")))
    return found


def format_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """``(root, leaf, branch, formatted, loss)`` for each path; ``messages`` has ``id``, ``role`` and ``text``."""
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(OPEN), F.url_encode(role), F.lit(">\n"))
    turns = messages.select(
        "id",
        F.concat(head, text, F.lit(TURN_END)).alias("turn"),
        F.length(head).alias("head"),
        F.length(text).alias("length"),
        (role == TRAINED_ROLE).alias("trained"),
    )
    before = Window.partitionBy("leaf").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(before), F.lit(0)) + F.col("head")
    placed = paths.join(turns, "id").withColumn("span", F.struct(start.alias("start"), F.col("length").cast("long").alias("length")))
    ordered = F.array_sort(F.collect_list(F.struct("place", "turn")))["turn"]
    return placed.groupBy("root", "leaf", "branch").agg(
        F.array_join(ordered, "").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("trained"), F.col("span")))).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` of each turn of a formatted conversation."""

    def turn(marked: Column) -> Column:
        head = F.substring_index(marked, ">\n", 1)
        role = F.url_decode(F.substring(head, F.lit(len(OPEN) + 1), F.length(head)))
        text = F.substring(marked, F.length(head) + len(">\n") + 1, F.length(marked))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), turn)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _cut(formatted: pd.Series, starts: pd.Series, lengths: pd.Series) -> pd.Series:
    spans = zip(formatted, starts, lengths, strict=True)
    return pd.Series([[text[s : s + n] for s, n in zip(a, b, strict=True)] for text, a, b in spans])


def trained_texts(formatted: Column, loss: Column) -> Column:
    """The messages under the loss mask, as they were before formatting."""
    return F.transform(_cut(formatted, loss["start"], loss["length"]), unescape)


def threads(conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Messages ``(conversation, id, parent, role, text, score)`` of linear conversations.

    Each row answers the one before it. Rows without a turn come first; equal turns are ordered by role
    and text. A conversation may have any share of the rows.
    """
    rows = conversations.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), "role", "text")
    placed = with_positions(rows, ["conversation", "turn", "role", "text"], keep_range=True)
    linked = with_previous(placed, ["conversation"])
    answers = F.col("_has_prev") & F.col("_prev_conversation").eqNullSafe(F.col("conversation"))
    return linked.select(
        "conversation",
        F.col("row_position").alias("id"),
        F.when(answers, F.col("row_position") - 1).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )
