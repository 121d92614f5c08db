"""Session-to-tier joins and the generated-key sources around them.

``user_sessions`` is the large side, skewed toward one hot user; ``user_tiers``
is a dimension with about one row per user. The broadcast variant never
shuffles sessions. The sort-merge variant shuffles both sides by ``user_id``;
adaptive execution splits the hot user's partition. The stand-in variants
build generated log and tier rows from the tables' own user ids, so their size
grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.records import json_object, text_member, whole_number
from tessera.functions.text import remainder_label, wrap_label
from tessera.operators.asof import as_of_join
from tessera.operators.joins import broadcast_join, sort_merge_join
from tessera.operators.overlap import covering_ranges
from tessera.operators.windows import WINDOW_MICROS
from tessera.plans.payments import VELOCITY_ALERTS_SQL, velocity_alerts_batch
from tessera.sources.storage import materialize
from tessera.sources.tables import read_table

LOG_PREFIX, LOG_SUFFIX = "Client_", "_log"
TIER_PREFIX = "Tier_"
ROUND_ROBIN_PARTITIONS = 200

JOIN_COLUMNS = [
    "user_id", "session_id", "started_at", "session_metrics", "subscription_tier", "updated_at",
]


def _sessions(spark, data_dir):
    return read_table(spark, data_dir, "user_sessions")


def _tiers(spark, data_dir):
    return read_table(spark, data_dir, "user_tiers")


def session_tier_join_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with their users' tier rows; the measured tier table is broadcast."""
    joined = broadcast_join(_sessions(spark, data_dir), _tiers(spark, data_dir), "user_id")
    return joined.select(*JOIN_COLUMNS)


def session_tier_join_sort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same inner join with both sides shuffled by ``user_id`` and sorted."""
    joined = sort_merge_join(_sessions(spark, data_dir), _tiers(spark, data_dir), "user_id")
    return joined.select(*JOIN_COLUMNS)


def _session_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same join with the strategy left to Spark."""
    joined = _sessions(spark, data_dir).join(_tiers(spark, data_dir), "user_id")
    return joined.select(*JOIN_COLUMNS)


def preview_limit(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the session-to-tier join (a preview, not a chosen subset)."""
    return _session_tiers(spark, data_dir).limit(n)


def sessions_per_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined sessions and distinct users per exact tier text (null its own row)."""
    joined = _session_tiers(spark, data_dir)
    return joined.groupBy("subscription_tier").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.countDistinct("user_id").alias("user_count"),
    )


def repartition_round_robin(
    spark: SparkSession, data_dir: str, n: int = ROUND_ROBIN_PARTITIONS
) -> DataFrame:
    """Session logs dealt round-robin over ``n`` partitions, contents unchanged."""
    return _sessions(spark, data_dir).repartition(n)


def session_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session labelled ``Client_<user_id>_log``."""
    return _sessions(spark, data_dir).select(
        "session_id", "user_id", wrap_label("user_id", LOG_PREFIX, LOG_SUFFIX).alias("label")
    )


def modulo_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's ``Tier_<user_id % 3>`` label (remainder takes the dividend's sign)."""
    return _sessions(spark, data_dir).select(
        "session_id", "user_id", remainder_label("user_id", TIER_PREFIX).alias("tier_label")
    )


def range_source(
    spark: SparkSession, data_dir: str, start: int = 1, end: int | None = None
) -> DataFrame:
    """Consecutive keys ``start <= id < end`` generated on the executors.

    ``end`` defaults to ``start`` plus the row count of ``user_sessions`` (one
    aggregate over the table's metadata-light count), so stand-in data can be
    built at the table's size.
    """
    if end is None:
        end = start + _sessions(spark, data_dir).count()
    return spark.range(start, max(start, end))


def _stand_ins(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    logs = (
        _sessions(spark, data_dir)
        .where(F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
        .withColumn("session_metrics", wrap_label("user_id", LOG_PREFIX, LOG_SUFFIX))
        .repartition(ROUND_ROBIN_PARTITIONS)
    )
    tiers = (
        _tiers(spark, data_dir)
        .select("user_id")
        .distinct()
        .withColumn("subscription_tier", remainder_label("user_id", TIER_PREFIX))
    )
    return logs, tiers


def _show(df: DataFrame, show: bool) -> DataFrame:
    if show:
        df.show(5, truncate=False)
        df.explain()
    return df


def synthetic_join_broadcast(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Stand-in logs (round-robin over 200 partitions) joined to broadcast stand-in tiers.

    Prints a 5-row preview and the physical plan when ``show`` is true.
    """
    logs, tiers = _stand_ins(spark, data_dir)
    return _show(broadcast_join(logs, tiers, "user_id"), show)


def synthetic_join_sort_merge(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """The stand-in join with both sides shuffled by ``user_id`` and sorted."""
    logs, tiers = _stand_ins(spark, data_dir)
    return _show(sort_merge_join(logs, tiers, "user_id"), show)


def tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose latest tier row differs in exact text from the row before it.

    ``(user_id, previous_tier, current_tier, changed_at)``: one row per such user,
    ``changed_at`` being the latest row's ``updated_at``. A change to or from a
    null tier counts, and so does a change of spelling only. Built from two
    aggregations and one join, so a user with many rows is never gathered into
    one task.
    """
    tiers = _tiers(spark, data_dir)
    latest = tiers.groupBy("user_id").agg(
        F.max("updated_at").alias("changed_at"),
        F.max_by("subscription_tier", "updated_at").alias("current_tier"),
    )
    earlier = (
        tiers.join(latest, "user_id")
        .where(F.col("updated_at") < F.col("changed_at"))
        .groupBy("user_id")
        .agg(F.max_by("subscription_tier", "updated_at").alias("previous_tier"))
    )
    changed = latest.join(earlier, "user_id").where(
        ~F.col("previous_tier").eqNullSafe(F.col("current_tier"))
    )
    return changed.select("user_id", "previous_tier", "current_tier", "changed_at")


def tier_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, page views, seconds and sessions with errors per tier and device.

    A session's tier is the one in force when it began. Repeated session rows count once, and
    metrics of another type than expected count as missing.
    """
    # Counted per copy-free session; a partial aggregate drops copies before the shuffle.
    sessions = _sessions(spark, data_dir).dropDuplicates(["session_id"])
    metrics = sessions.select("user_id", "started_at", json_object("session_metrics").alias("m")).select(
        "user_id", "started_at", text_member("m", "device").alias("device"),
        whole_number("m", "pages", 9).alias("pages"), whole_number("m", "dur_s", 9).alias("seconds"),
        whole_number("m", "errors", 9).alias("errors"),
    )
    tiered = as_of_join(
        metrics, _tiers(spark, data_dir), "user_id", "started_at", "updated_at", "subscription_tier"
    )
    return tiered.groupBy("subscription_tier", "device").agg(
        F.count("*").alias("session_count"), F.sum("pages").alias("total_pages"),
        F.sum("seconds").alias("total_seconds"), F.count_if(F.col("errors") > 0).alias("error_sessions"),
    )


def alert_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each velocity alert with the sessions its user had open during its window.

    An alert without any gives one row with null session columns: the card was used while its
    holder was not signed in. A session without a length above 0 is never open.
    """
    alerts = materialize(
        velocity_alerts_batch(spark, data_dir).select("user_id", "window_start", "total_amount")
    )
    # Only alerted users' sessions are parsed and cut into pieces.
    sessions = (
        _sessions(spark, data_dir).join(alerts.select("user_id").distinct(), "user_id", "left_semi")
        .dropDuplicates(["session_id"])
        .select("user_id", "session_id", "started_at", json_object("session_metrics").alias("m"))
        .select("user_id", "session_id", "started_at", text_member("m", "device").alias("device"),
                whole_number("m", "dur_s", 9).alias("seconds"))
        .where("seconds > 0")
    )
    start = F.unix_micros("started_at")
    end = start + F.col("seconds") * 1_000_000
    # Alerts fill whole windows, so a session overlaps one if it touches the window's cell.
    spans = sessions.select(
        "user_id", "session_id", "started_at", "device", F.floor(start / WINDOW_MICROS).alias("first"),
        F.ceil(end / WINDOW_MICROS).alias("end"),
    )
    cells = alerts.select("user_id", "window_start", F.floor(F.unix_micros("window_start") / WINDOW_MICROS).alias("cell"))
    found = covering_ranges(cells, spans, "user_id", "cell", "first", "end")
    return alerts.join(found, ["user_id", "window_start"], "left").select(
        "user_id", "window_start", "total_amount", "session_id", "started_at", "device"
    )


# Reference SQL (DuckDB) over the raw tables registered as views, used by tests.
SESSION_TIER_JOIN_SQL = """
SELECT s.user_id, s.session_id, s.started_at, s.session_metrics, t.subscription_tier, t.updated_at
FROM user_sessions s JOIN user_tiers t ON s.user_id = t.user_id
"""

SESSIONS_PER_TIER_SQL = """
SELECT t.subscription_tier, count(*) AS session_count, count(DISTINCT s.user_id) AS user_count
FROM user_sessions s JOIN user_tiers t ON s.user_id = t.user_id GROUP BY t.subscription_tier
"""

SESSION_ROWS_SQL = "SELECT session_id, user_id, started_at, session_metrics FROM user_sessions"

SESSION_LABEL_SQL = """
SELECT session_id, user_id, 'Client_' || CAST(user_id AS VARCHAR) || '_log' AS label FROM user_sessions
"""

MODULO_TIER_SQL = """
SELECT session_id, user_id, 'Tier_' || CAST(user_id % 3 AS VARCHAR) AS tier_label FROM user_sessions
"""

RANGE_SOURCE_SQL = """
SELECT CAST(i AS BIGINT) AS id FROM range(1, 1 + (SELECT count(*) FROM user_sessions)) r(i)
"""

STAND_IN_JOIN_SQL = """
SELECT l.user_id, 'Client_' || CAST(l.user_id AS VARCHAR) || '_log' AS session_metrics,
       'Tier_' || CAST(l.user_id % 3 AS VARCHAR) AS subscription_tier
FROM (SELECT DISTINCT user_id FROM user_sessions WHERE user_id IS NOT NULL) l
JOIN (SELECT DISTINCT user_id FROM user_tiers) t ON l.user_id = t.user_id
"""

TIER_CHANGES_SQL = """
WITH ranked AS (
  SELECT user_id, subscription_tier, updated_at,
         row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn
  FROM user_tiers
)
SELECT c.user_id, p.subscription_tier AS previous_tier, c.subscription_tier AS current_tier,
       c.updated_at AS changed_at
FROM ranked c JOIN ranked p ON c.user_id = p.user_id AND c.rn = 1 AND p.rn = 2
WHERE c.subscription_tier IS DISTINCT FROM p.subscription_tier
"""

TIER_ENGAGEMENT_SQL = """
WITH parsed AS (
  SELECT DISTINCT session_id, user_id, started_at,
         CASE WHEN json_valid(session_metrics) THEN CAST(session_metrics AS JSON) END AS m
  FROM user_sessions
), metrics AS (
  SELECT user_id, started_at,
         CASE WHEN json_type(m, '$.device') = 'VARCHAR' THEN m->>'$.device' END AS device,
         CASE WHEN json_type(m, '$.pages') = 'UBIGINT' AND len(m->>'$.pages') <= 9
              THEN CAST(m->>'$.pages' AS BIGINT) END AS pages,
         CASE WHEN json_type(m, '$.dur_s') = 'UBIGINT' AND len(m->>'$.dur_s') <= 9
              THEN CAST(m->>'$.dur_s' AS BIGINT) END AS seconds,
         CASE WHEN json_type(m, '$.errors') = 'UBIGINT' AND len(m->>'$.errors') <= 9
              THEN CAST(m->>'$.errors' AS BIGINT) END AS errors
  FROM parsed
)
SELECT t.subscription_tier, s.device, count(*) AS session_count, CAST(sum(pages) AS BIGINT) AS total_pages,
       CAST(sum(seconds) AS BIGINT) AS total_seconds, count(*) FILTER (WHERE errors > 0) AS error_sessions
FROM metrics s ASOF LEFT JOIN user_tiers t ON s.user_id = t.user_id AND s.started_at >= t.updated_at
GROUP BY ALL
"""

ALERT_SESSIONS_SQL = f"""
WITH parsed AS (
  SELECT DISTINCT session_id, user_id, started_at,
         CASE WHEN json_valid(session_metrics) THEN CAST(session_metrics AS JSON) END AS m
  FROM user_sessions
), spans AS (
  SELECT session_id, user_id, started_at,
         CASE WHEN json_type(m, '$.device') = 'VARCHAR' THEN m->>'$.device' END AS device,
         CASE WHEN json_type(m, '$.dur_s') = 'UBIGINT' AND len(m->>'$.dur_s') <= 9
              THEN CAST(m->>'$.dur_s' AS BIGINT) END AS seconds
  FROM parsed
)
SELECT a.user_id, a.window_start, a.total_amount, s.session_id, s.started_at, s.device
FROM ({VELOCITY_ALERTS_SQL}) a LEFT JOIN spans s
  ON a.user_id = s.user_id AND s.seconds > 0 AND s.started_at < a.window_end
 AND s.started_at + to_seconds(s.seconds) > a.window_start
"""
