"""Declared schemas of the raw tables and the reader that applies them.

Every job reads its input with a declared schema instead of trusting file
footers or inferring types, so a producer that changes a column type fails the
read loudly instead of silently changing results. Each table is one Parquet
file or folder named ``<table>.parquet`` under a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LONG = T.LongType()
_STR = T.StringType()
_TS = T.TimestampType()
_DBL = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "card_txns": _schema(
        ("txn_id", _LONG),
        ("user_id", _LONG),
        ("merchant_id", _LONG),
        ("channel", _STR),
        ("event_time", _TS),
        ("total_amount", T.DecimalType(18, 2)),
        ("ingest_time", _TS),
    ),
    "sale_records": _schema(
        ("sale_id", _LONG),
        ("sold_at", _TS),
        ("region_id", _LONG),
        ("store_id", _LONG),
        ("status", _STR),
        ("transaction_value", _DBL),
        ("payment_method", _STR),
    ),
    "user_sessions": _schema(
        ("session_id", _LONG),
        ("user_id", _LONG),
        ("started_at", _TS),
        ("session_metrics", _STR),
    ),
    "user_tiers": _schema(
        ("user_id", _LONG),
        ("subscription_tier", _STR),
        ("updated_at", _TS),
    ),
    "employees": _schema(
        ("employee_id", _LONG),
        ("name", _STR),
        ("department", _STR),
        ("salary", _DBL),
        ("hired_on", T.DateType()),
    ),
    "graph_nodes": _schema(("node_id", _LONG), ("region", _STR)),
    "graph_adjacency": _schema(("node_id", _LONG), ("neighbors", T.ArrayType(_LONG, True))),
    "raw_files": _schema(
        ("path", _STR),
        ("modification_time", _TS),
        ("length", _LONG),
        ("content", T.BinaryType()),
    ),
    "rpc_payloads": _schema(
        ("request_id", _STR),
        ("received_at", _TS),
        ("route", _STR),
        ("payload", T.BinaryType()),
    ),
    "video_shots": _schema(
        ("shot_id", _LONG),
        ("title_id", _LONG),
        ("input", _STR),
        ("start", _STR),
        ("duration", _STR),
        ("requested_at", _TS),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (any Hadoop-compatible URI)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema.

    Column pruning and filter pushdown still apply: a later ``select``/``where``
    reaches the Parquet scan as ``ReadSchema``/``PushedFilters``.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The same table as a stream: what is stored now, then files as they land in its folder."""
    # In braces the name is a pattern, which Spark allows to match a single file as well.
    pattern = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    return spark.readStream.schema(SCHEMAS[name]).parquet(pattern)
