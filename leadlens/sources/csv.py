"""Upload-ready CSV for the offline-conversion feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens.schemas import FEED, FEED_COLUMNS, FEED_HEADERS

# Writer options that give minimal quoting: a cell is quoted only when it holds
# a comma, a quote, CR or LF; quotes are doubled; nothing is trimmed; an empty
# cell is written as nothing; lines end with LF.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "lineSep": "\n",
}


def write_conversions_csv(feed: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write the feed as CSV files under ``path``, each with the platform's header line.

    ``partition_by`` names feed columns that split the output into one folder
    per value (they are not written into the files).
    """
    labelled = feed.select(
        *[F.col(c).alias(h) for c, h in zip(FEED_COLUMNS, FEED_HEADERS)], *[F.col(c) for c in partition_by]
    )
    writer = labelled.write.mode("errorifexists").options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def encode_cell(c: Column) -> Column:
    """One cell under the minimal quoting rule."""
    text = F.coalesce(c, F.lit(""))
    needs = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs, quoted).otherwise(text)


def encode_line(*cells: Column) -> Column:
    return F.concat_ws(",", *[encode_cell(c) for c in cells])


def read_conversions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Parse written feed files back into the five feed columns."""
    return (
        spark.read.options(header="true", multiLine="true", quote='"', escape='"')
        .schema(FEED)
        .csv(path)
    )


def csv_lines(spark: SparkSession, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """The data lines of the written files (headers excluded), as text without the LF.

    With ``partition_by``, the folder values come back as leading columns.
    """
    reader = spark.read.options(header="true", multiLine="true", quote='"', escape='"')
    if partition_by:
        schema = T.StructType(FEED.fields + [T.StructField(c, T.StringType(), True) for c in partition_by])
        rows = reader.schema(schema).csv(path)
    else:
        rows = reader.schema(FEED).csv(path)
    return rows.select(*partition_by, encode_line(*[F.col(c) for c in FEED_COLUMNS]).alias("line"))
