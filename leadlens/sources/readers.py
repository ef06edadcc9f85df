"""Table readers.

Each reader applies a declared schema. Before any row is read the file's
own column list is checked, so a missing declared column is an error instead
of a silent column of NULLs; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadlens import schemas
from leadlens.config import DateRange


class MissingColumnsError(ValueError):
    """A declared column is absent from the stored table."""


def read_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    required: tuple[str, ...] | None = None,
    **options: str,
) -> DataFrame:
    """Read ``path`` with ``schema``; fail when a required column is missing.

    ``required`` defaults to every top-level declared column. Only the file
    footers are consulted for the check.
    """
    reader = spark.read.format(fmt).options(**options)
    if fmt == "parquet":
        actual = reader.load(path).schema
        names = {f.name for f in actual.fields}
        want = required if required is not None else tuple(f.name for f in schema.fields)
        missing = [c for c in want if c not in names]
        if missing:
            raise MissingColumnsError(f"{path} lacks declared columns: {', '.join(missing)}")
    return reader.schema(schema).load(path)


def read_sessions(
    spark: SparkSession,
    path: str,
    window: DateRange | None = None,
    schema: T.StructType = schemas.SESSIONS,
) -> DataFrame:
    """Session rows, optionally restricted to an inclusive ``session_date`` range.

    The range filter reaches the scan, so a table partitioned by
    ``session_date`` is pruned to the range and a flat file skips row groups
    by their statistics.
    """
    df = read_declared(spark, path, schema)
    if window is not None:
        df = df.where(F.col("session_date").between(F.lit(window.start), F.lit(window.end)))
    return df


class NotAJsonArrayError(ValueError):
    """A multi-line JSON batch whose document is not an array of rows."""


def require_json_arrays(spark: SparkSession, path: str) -> None:
    """Fail unless every file under ``path`` holds one JSON array.

    A multi-line JSON file is read by a single task anyway; this reads each
    file once more as whole text and checks its first character.
    """
    docs = spark.read.text(path, wholetext=True)
    bad = docs.where(~F.ltrim(F.col("value")).startswith("[")).limit(1).count()
    if bad:
        raise NotAJsonArrayError(f"{path}: a scored batch must be a JSON array of rows")


def read_scored(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """A scored-visitor batch with its 13 declared columns, every row as given.

    JSON input is read as an array document (``multiLine``, anything but an
    array is an error) or as JSON Lines, failing on malformed records.
    """
    if fmt == "json":
        options = {"mode": "FAILFAST", **options}
        if str(options.get("multiLine", "false")).lower() == "true":
            require_json_arrays(spark, path)
    df = read_declared(spark, path, schemas.SCORED_VISITORS, fmt=fmt, **options)
    return df.select(*[f.name for f in schemas.SCORED_VISITORS.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the named input tables of ``data_dir`` with its declared schema."""
    schema = {
        "ga_sessions": schemas.SESSIONS,
        "scored_visitors": schemas.SCORED_VISITORS,
        "ad_clicks": schemas.AD_CLICKS,
        "visitor_identities": schemas.VISITOR_IDENTITIES,
        "ad_conversions": schemas.AD_CONVERSIONS,
        "upload_ledger": schemas.UPLOAD_LEDGER,
        "scoring_models": schemas.SCORING_MODELS,
        "tier_actions": schemas.TIER_ACTIONS,
        "exchange_rates": schemas.EXCHANGE_RATES,
        "events": schemas.EVENTS,
    }[name]
    return read_declared(spark, f"{data_dir.rstrip('/')}/{name}.parquet", schema)
