"""Tables that are replaced together, as one version that readers see whole or not at all.

A folder holds two slots. A new version is written to the slot that isn't current, and only
then marked as the latest. A reader follows the mark, so it never meets a missing table or
tables of different runs, also after a run that stopped between two writes. The version
before the current one stays until the next run, for readers that have started on it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_MARK = "version long"


def _marked(spark: SparkSession, folder: str, slot: int) -> int:
    try:
        row = spark.read.schema(_MARK).parquet(f"{folder}/marks/{slot}").first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0
    return row["version"] if row else 0


def current_version(spark: SparkSession, folder: str) -> int:
    """Number of the latest complete version in ``folder``; 0 if there is none."""
    return max(_marked(spark, folder, slot) for slot in (0, 1))


def read_version(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of the latest complete version in ``folder``."""
    version = current_version(spark, folder)
    if not version:
        raise FileNotFoundError(f"no complete version in {folder}")
    return spark.read.parquet(f"{folder}/tables/{version % 2}/{name}")


def replace_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write ``tables`` as the next version of ``folder`` and read them back. One writer at a time."""
    version = current_version(spark, folder) + 1
    slot = version % 2
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{folder}/tables/{slot}/{name}")
    spark.createDataFrame([(version,)], _MARK).coalesce(1).write.mode("overwrite").parquet(f"{folder}/marks/{slot}")
    return {
        name: spark.read.schema(table.schema).parquet(f"{folder}/tables/{slot}/{name}")
        for name, table in tables.items()
    }
