"""Encode-segment jobs over ``video_shots``: typed manifest, per-shot outcomes, title totals.

A shot list gives each segment's source file, start and duration as
``H:MM:SS[.ffffff]`` text. The manifest turns these into seconds (null when the
text does not parse) and names each shot's output and quality-log files. The
per-shot job runs on every manifest row across the executors. A shot that
cannot be prepared becomes a ``failed`` row; it does not stop the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import id_file_name
from tessera.functions.timecode import hms_seconds
from tessera.operators.coverage import uncovered
from tessera.operators.jobs import FAILED, SUCCESS, RowJobError, fault_isolated_map, split_outcomes
from tessera.operators.running import equal_shares
from tessera.sources.storage import materialize
from tessera.sources.tables import read_table

# Output names per shot: encoded segment and its quality log.
OUTPUT_PATTERN = "output_shot_%d.mp4"
LOG_PATTERN = "vmaf_log_%d.json"
ENCODE_WORKERS = 64

FILE_NAMES = T.StructType(
    [T.StructField("output_file", T.StringType(), True), T.StructField("log_file", T.StringType(), True)]
)


class ShotJobError(RowJobError):
    """A shot whose encode cannot be prepared."""


def manifest(shots: DataFrame) -> DataFrame:
    """Typed time ranges in seconds with output and quality-log file names."""
    # Parse each time code once; the end is computed from the parsed columns.
    parsed = shots.select(
        "shot_id",
        "title_id",
        "input",
        hms_seconds("start").alias("start_seconds"),
        hms_seconds("duration").alias("duration_seconds"),
    )
    return parsed.select(
        "shot_id",
        "title_id",
        "input",
        "start_seconds",
        "duration_seconds",
        (F.col("start_seconds") + F.col("duration_seconds")).alias("end_seconds"),
        id_file_name("shot_id", OUTPUT_PATTERN).alias("output_file"),
        id_file_name("shot_id", LOG_PATTERN).alias("log_file"),
    )


def prepare_encode(shot: dict) -> dict:
    """Check that a manifest row can be encoded and return its output file names."""
    if shot.get("input") is None:
        raise ShotJobError(f"shot {shot['shot_id']}: no source file")
    if shot.get("start_seconds") is None or shot.get("duration_seconds") is None:
        raise ShotJobError(f"shot {shot['shot_id']}: start or duration does not parse")
    if shot["duration_seconds"] == 0:
        raise ShotJobError(f"shot {shot['shot_id']}: zero duration")
    return {"output_file": shot["output_file"], "log_file": shot["log_file"]}


def segment_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shot row as a typed time range with its output and log file names."""
    return manifest(read_table(spark, data_dir, "video_shots"))


def shot_job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-shot preparation job on every manifest row; failures become rows."""
    rows = segment_manifest(spark, data_dir)
    return fault_isolated_map(rows, prepare_encode, FILE_NAMES, keep=["shot_id"])


def shot_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct shots per outcome, from the separate success and failure sets."""
    outcomes = materialize(shot_job_outcomes(spark, data_dir))
    succeeded, failed = split_outcomes(outcomes)

    def count(rows: DataFrame, status: str) -> DataFrame:
        # Grouping on a literal gives no row at all when the set is empty.
        return rows.groupBy(F.lit(status).alias("status")).agg(
            F.count(F.lit(1)).alias("shot_count"), F.countDistinct("shot_id").alias("distinct_shots")
        )

    return count(succeeded, SUCCESS).unionByName(count(failed, FAILED))


def segment_duration_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: valid and invalid shots, summed duration and spanned time of the valid ones."""
    rows = segment_manifest(spark, data_dir)
    valid = F.col("start_seconds").isNotNull() & F.col("duration_seconds").isNotNull()
    return rows.groupBy("title_id").agg(
        F.count(F.when(valid, 1)).alias("valid_shots"),
        F.count(F.when(~valid, 1)).alias("invalid_shots"),
        F.sum(F.when(valid, F.col("duration_seconds"))).alias("total_seconds"),
        (F.max(F.when(valid, F.col("end_seconds"))) - F.min(F.when(valid, F.col("start_seconds"))))
        .alias("span_seconds"),
    )


def title_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of each title, up to its last shot's end, that no valid shot covers."""
    def exact(seconds: str):
        return F.expr(f"try_cast({seconds} AS decimal(18, 6))")

    shots = segment_manifest(spark, data_dir).where("duration_seconds > 0").select(
        "title_id", exact("start_seconds").alias("start"), exact("duration_seconds").alias("duration")
    ).where("start IS NOT NULL AND duration IS NOT NULL")
    ranges = shots.select(
        "title_id", "start", F.expr("CAST(start + duration AS decimal(18, 6))").alias("end")
    )
    return uncovered(ranges, "title_id", "start", "end").withColumn(
        "gap_seconds", F.expr("CAST(gap_end - gap_start AS decimal(18, 6))")
    )


def encode_worker_plan(spark: SparkSession, data_dir: str, workers: int = ENCODE_WORKERS) -> DataFrame:
    """Each shot that can be encoded with the worker, 0 to ``workers`` - 1, that is to encode it.

    The workers' total durations differ from their mean by at most the longest shot.
    """
    rows = segment_manifest(spark, data_dir).dropDuplicates(["shot_id"])
    kept = ["shot_id", "input", "start_seconds", "duration_seconds"]
    ready, _ = split_outcomes(fault_isolated_map(rows, prepare_encode, FILE_NAMES, keep=kept))
    # Exact sums: time codes have at most six decimals.
    exact = materialize(ready.withColumn("exact", F.col("duration_seconds").cast("decimal(28, 6)")))
    return equal_shares(exact, "shot_id", "exact", workers, "worker").select(
        "shot_id", "worker", "input", "start_seconds", "duration_seconds", "output_file"
    )


# Reference SQL (DuckDB) over the raw tables registered as views, used by tests.
_HMS = r"^([0-9]+):([0-5][0-9]):([0-5][0-9](\.[0-9]{1,6})?)$"


def _seconds_sql(col: str) -> str:
    text = f"trim({col})"
    return (
        f"CASE WHEN regexp_full_match({text}, '{_HMS}') THEN "
        f"CAST(regexp_extract({text}, '{_HMS}', 1) AS DOUBLE) * 3600.0 + "
        f"CAST(regexp_extract({text}, '{_HMS}', 2) AS DOUBLE) * 60.0 + "
        f"CAST(regexp_extract({text}, '{_HMS}', 3) AS DOUBLE) END"
    )


SEGMENT_MANIFEST_SQL = f"""
SELECT shot_id, title_id, input, s AS start_seconds, d AS duration_seconds, s + d AS end_seconds,
       'output_shot_' || CAST(shot_id AS VARCHAR) || '.mp4' AS output_file,
       'vmaf_log_' || CAST(shot_id AS VARCHAR) || '.json' AS log_file
FROM (SELECT *, {_seconds_sql('start')} AS s, {_seconds_sql('duration')} AS d FROM video_shots)
"""

# Outcome per shot with the error reduced to whether there is one (its wording is open).
SHOT_JOB_STATUS_SQL = f"""
SELECT shot_id, CASE WHEN ok THEN 'success' ELSE 'failed' END AS status,
       CASE WHEN ok THEN output_file END AS output_file, CASE WHEN ok THEN log_file END AS log_file,
       NOT ok AS has_error
FROM (
  SELECT *, coalesce(input IS NOT NULL AND start_seconds IS NOT NULL
                     AND duration_seconds IS NOT NULL AND duration_seconds <> 0, false) AS ok
  FROM ({SEGMENT_MANIFEST_SQL})
)
"""

SHOT_OUTCOME_REPORT_SQL = f"""
SELECT status, count(*) AS shot_count, count(DISTINCT shot_id) AS distinct_shots
FROM ({SHOT_JOB_STATUS_SQL}) GROUP BY status
"""

SEGMENT_DURATION_BY_TITLE_SQL = f"""
SELECT title_id,
       count(*) FILTER (WHERE start_seconds IS NOT NULL AND duration_seconds IS NOT NULL) AS valid_shots,
       count(*) FILTER (WHERE start_seconds IS NULL OR duration_seconds IS NULL) AS invalid_shots,
       sum(duration_seconds) FILTER (WHERE start_seconds IS NOT NULL AND duration_seconds IS NOT NULL)
         AS total_seconds,
       max(end_seconds) FILTER (WHERE start_seconds IS NOT NULL AND duration_seconds IS NOT NULL)
       - min(start_seconds) FILTER (WHERE start_seconds IS NOT NULL AND duration_seconds IS NOT NULL)
         AS span_seconds
FROM ({SEGMENT_MANIFEST_SQL}) GROUP BY title_id
"""

TITLE_COVERAGE_GAPS_SQL = f"""
WITH ranges AS (
  SELECT title_id, CAST(start_seconds AS DECIMAL(18, 6)) AS s,
         CAST(start_seconds AS DECIMAL(18, 6)) + CAST(duration_seconds AS DECIMAL(18, 6)) AS e
  FROM ({SEGMENT_MANIFEST_SQL}) WHERE start_seconds IS NOT NULL AND duration_seconds > 0
), reached AS (
  SELECT title_id, s, greatest(0, coalesce(max(e) OVER (
    PARTITION BY title_id ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS covered
  FROM ranges
)
SELECT title_id, covered AS gap_start, s AS gap_end, s - covered AS gap_seconds FROM reached WHERE s > covered
"""
