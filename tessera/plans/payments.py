"""Card-payment jobs over ``card_txns``: windows, totals, velocity alerts and lateness.

The velocity rule flags a user whose payments in one 5-minute event-time window
(epoch-aligned, half-open) sum to strictly more than 10,000.00. Amounts are
``decimal(18,2)`` and sum exactly to ``decimal(28,2)``, so results do not depend
on the order rows are added in. One load-test user holds about a tenth of all
rows. Every aggregate here is partial-then-final, so that user's rows are
combined on the map side before any shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.timecode import utc_date
from tessera.operators.windows import above, late_rows, windowed_totals, with_window
from tessera.sources.tables import read_table

ALERT_LIMIT = Decimal("10000.00")
LATE_DELAY_SECONDS = 10 * 60


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")


def velocity_alerts_of(txns: DataFrame, limit: Decimal = ALERT_LIMIT) -> DataFrame:
    """Alerts: (user, window) pairs whose summed amount is strictly above ``limit``."""
    totals = windowed_totals(txns, "user_id", "event_time", "total_amount", count_col=None)
    return above(totals, "total_amount", limit)


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each timed payment with its 5-minute window bounds."""
    return with_window(_txns(spark, data_dir), "event_time").select(
        "txn_id", "user_id", "event_time", "window_start", "window_end"
    )


def windowed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed amount and payment count for every user and 5-minute window."""
    return windowed_totals(_txns(spark, data_dir), "user_id", "event_time", "total_amount")


def velocity_alerts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The velocity rule over the whole table: windows summing above 10,000.00."""
    return velocity_alerts_of(_txns(spark, data_dir))


def spend_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total amount (nulls skipped, refunds subtract) and payment count per user."""
    return (
        _txns(spark, data_dir)
        .groupBy("user_id")
        .agg(F.sum("total_amount").alias("total_amount"), F.count(F.lit(1)).alias("txn_count"))
    )


def alert_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts, distinct alerted users and the largest alert total per UTC day."""
    alerts = velocity_alerts_of(_txns(spark, data_dir))
    return alerts.groupBy(utc_date("window_start").alias("alert_date")).agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.countDistinct("user_id").alias("user_count"),
        F.max("total_amount").alias("max_total"),
    )


def current_tiers(tiers: DataFrame) -> DataFrame:
    """Each user's tier from their latest ``updated_at`` row (null when that row's tier is)."""
    return tiers.groupBy("user_id").agg(
        F.max_by("subscription_tier", "updated_at").alias("subscription_tier")
    )


def alerts_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and alerted users per current subscription tier (exact text, null its own row)."""
    alerts = velocity_alerts_of(_txns(spark, data_dir))
    tiers = current_tiers(read_table(spark, data_dir, "user_tiers"))
    return (
        alerts.join(tiers, "user_id", "left")
        .groupBy("subscription_tier")
        .agg(F.count(F.lit(1)).alias("alert_count"), F.countDistinct("user_id").alias("user_count"))
    )


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: payers, those who paid there before their first alert, and the lift over all payers.

    Payments shrink to one row per merchant and payer before anything is joined, so a merchant or
    user with very many payments costs no more than another.
    """
    txns = _txns(spark, data_dir)
    alerts = velocity_alerts_of(txns).groupBy("user_id").agg(F.min("window_start").alias("first_alert"))
    payers = (
        txns.where("merchant_id IS NOT NULL AND event_time IS NOT NULL")
        .groupBy("merchant_id", "user_id").agg(F.min("event_time").alias("first_paid"))
        .join(alerts, "user_id", "left")
    )
    everyone = payers.groupBy("user_id").agg(F.max(F.col("first_alert").isNotNull()).alias("alerted"))
    base = everyone.select(F.avg(F.col("alerted").cast("double"))).scalar()
    merchants = payers.groupBy("merchant_id").agg(
        F.count("*").alias("payer_count"),
        F.count_if(F.col("first_paid") < F.col("first_alert")).alias("later_alerted"),
    )
    shares = merchants.withColumn("alert_share", F.col("later_alerted") / F.col("payer_count"))
    return shares.withColumn("lift", F.try_divide("alert_share", base))


def late_txns(
    spark: SparkSession, data_dir: str, delay_seconds: int = LATE_DELAY_SECONDS
) -> DataFrame:
    """Payments whose window had closed, under a watermark delay, when they arrived."""
    late = late_rows(_txns(spark, data_dir), "event_time", "ingest_time", delay_seconds)
    return late.select(
        "txn_id", "user_id", "event_time", "ingest_time", "total_amount", "watermark"
    )


def late_txns_by_channel(
    spark: SparkSession, data_dir: str, delay_seconds: int = LATE_DELAY_SECONDS
) -> DataFrame:
    """Per ingestion channel: timed payments, how many arrived after their window closed, and the share.

    Shows which channels need a longer watermark delay.
    """
    txns = _txns(spark, data_dir)
    timed = txns.where(F.col("event_time").isNotNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("timed_count")
    )
    late = late_rows(txns, "event_time", "ingest_time", delay_seconds).groupBy("channel").agg(
        F.count(F.lit(1)).alias("late_count")
    )
    joined = timed.join(late, "channel", "left")
    late_count = F.coalesce(F.col("late_count"), F.lit(0)).cast("long")
    return joined.select(
        "channel",
        "timed_count",
        late_count.alias("late_count"),
        F.bround(late_count / F.col("timed_count"), 6).alias("late_share"),
    )


# Reference SQL (DuckDB) over the raw tables registered as views, used by tests.
_WINDOW_START = "to_timestamp(floor(epoch(event_time) / 300) * 300)"

TUMBLING_WINDOW_SQL = f"""
SELECT txn_id, user_id, event_time, {_WINDOW_START} AS window_start,
       {_WINDOW_START} + INTERVAL 5 MINUTE AS window_end
FROM card_txns WHERE event_time IS NOT NULL
"""

WINDOWED_SUM_SQL = f"""
SELECT user_id, {_WINDOW_START} AS window_start, {_WINDOW_START} + INTERVAL 5 MINUTE AS window_end,
       sum(total_amount) AS total_amount, count(*) AS txn_count
FROM card_txns WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""

VELOCITY_ALERTS_SQL = f"""
SELECT user_id, {_WINDOW_START} AS window_start, {_WINDOW_START} + INTERVAL 5 MINUTE AS window_end,
       sum(total_amount) AS total_amount
FROM card_txns WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
HAVING sum(total_amount) > 10000.00
"""

SPEND_BY_USER_SQL = """
SELECT user_id, sum(total_amount) AS total_amount, count(*) AS txn_count FROM card_txns GROUP BY user_id
"""

ALERT_COUNTS_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', window_start) AS DATE) AS alert_date, count(*) AS alert_count,
       count(DISTINCT user_id) AS user_count, max(total_amount) AS max_total
FROM ({VELOCITY_ALERTS_SQL}) GROUP BY 1
"""

ALERTS_BY_TIER_SQL = f"""
WITH cur AS (
  SELECT user_id, arg_max_null(subscription_tier, updated_at) AS subscription_tier
  FROM user_tiers GROUP BY user_id
)
SELECT cur.subscription_tier, count(*) AS alert_count, count(DISTINCT a.user_id) AS user_count
FROM ({VELOCITY_ALERTS_SQL}) a LEFT JOIN cur ON a.user_id = cur.user_id
GROUP BY cur.subscription_tier
"""

LATE_TXNS_SQL = """
WITH timed AS (SELECT * FROM card_txns WHERE event_time IS NOT NULL),
arrivals AS (SELECT ingest_time, max(event_time) AS m FROM timed GROUP BY ingest_time),
seen AS (
  SELECT ingest_time,
         max(m) OVER (ORDER BY ingest_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_max
  FROM arrivals
)
SELECT t.txn_id, t.user_id, t.event_time, t.ingest_time, t.total_amount,
       s.seen_max - INTERVAL 10 MINUTE AS watermark
FROM timed t JOIN seen s USING (ingest_time)
WHERE s.seen_max IS NOT NULL
  AND to_timestamp(floor(epoch(t.event_time) / 300) * 300 + 300) <= s.seen_max - INTERVAL 10 MINUTE
"""

LATE_TXNS_BY_CHANNEL_SQL = f"""
WITH late AS ({LATE_TXNS_SQL.replace("SELECT t.txn_id,", "SELECT t.channel, t.txn_id,")}),
timed AS (SELECT channel, count(*) AS timed_count FROM card_txns WHERE event_time IS NOT NULL GROUP BY 1),
lc AS (SELECT channel, count(*) AS late_count FROM late GROUP BY 1)
SELECT timed.channel, timed.timed_count, CAST(coalesce(lc.late_count, 0) AS BIGINT) AS late_count,
       round_even(coalesce(lc.late_count, 0) / timed.timed_count, 6) AS late_share
FROM timed LEFT JOIN lc USING (channel)
"""

COMPROMISED_MERCHANTS_SQL = f"""
WITH alerted AS (SELECT user_id, min(window_start) AS first_alert FROM ({VELOCITY_ALERTS_SQL}) GROUP BY user_id),
payers AS (
  SELECT merchant_id, p.user_id, min(event_time) AS first_paid, any_value(first_alert) AS first_alert
  FROM card_txns p LEFT JOIN alerted a ON p.user_id = a.user_id
  WHERE merchant_id IS NOT NULL AND event_time IS NOT NULL GROUP BY merchant_id, p.user_id
), base AS (
  SELECT count(DISTINCT user_id) FILTER (WHERE first_alert IS NOT NULL) / count(DISTINCT user_id) AS b FROM payers
)
SELECT merchant_id, payer_count, later_alerted, later_alerted / payer_count AS alert_share,
       later_alerted / payer_count / nullif(b, 0) AS lift
FROM (SELECT merchant_id, count(*) AS payer_count, count(*) FILTER (WHERE first_paid < first_alert) AS later_alerted
      FROM payers GROUP BY merchant_id), base
"""
