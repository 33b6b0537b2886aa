"""Jobs over the card transaction stream ``(txn_id, account_id, ts, amount)``.

Every delivered row counts, redelivered copies included.  Amounts are summed
as whole cents.  Rows with a NULL time take no part in time-based jobs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators.scan import previous, running
from keyfold.operators.windows import cents, session_totals, window_apply as apply_per_window, windowed_totals
from keyfold.session import fresh_dir
from keyfold.sinks.callbacks import deliver_to_table
from keyfold.sources.tables import read_table

TXNS = "transactions"
SMALL = 1.00
LARGE = 500.00
WITHIN_SECONDS = 60


def transactions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TXNS)


def alerts_for_every_transaction(txns: DataFrame) -> DataFrame:
    return txns.select(F.col("account_id").alias("id"))


def transaction_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The live fraud job: one alert per transaction carrying its account id."""
    alerts = alerts_for_every_transaction(transactions(spark, folder))
    return deliver_to_table(alerts, fresh_dir(spark, "transaction_alerts"))


def small_then_large(
    txns: DataFrame, small: float = SMALL, large: float = LARGE, within_seconds: float = WITHIN_SECONDS
) -> DataFrame:
    """Alerts ``(id, txn_id)`` for a transaction above ``large`` directly after one below
    ``small`` of the same account, less than ``within_seconds`` earlier.

    Rows are ordered per account by time, then txn id; rows with NULL amount
    break adjacency.  Thresholds are strict.
    """
    timed = txns.where(F.col("ts").isNotNull())
    prev = previous(timed, ["account_id"], ["ts", "txn_id"], {"_p_amount": "amount", "_p_ts": "ts"})
    gap = F.unix_micros(F.col("ts")) - F.unix_micros(F.col("_p_ts"))
    hit = (
        F.col("has_prev")
        & (F.col("amount") > F.lit(large))
        & (F.col("_p_amount") < F.lit(small))
        & (gap < F.lit(int(within_seconds * 1_000_000)))
    )
    return prev.where(hit).select(F.col("account_id").alias("id"), "txn_id").dropDuplicates(["id", "txn_id"])


def small_then_large_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Small-then-large fraud alerts, delivered to the alert table."""
    alerts = small_then_large(transactions(spark, folder))
    return deliver_to_table(alerts, fresh_dir(spark, "small_then_large_alerts"))


def tumbling_window(spark: SparkSession, folder: str) -> DataFrame:
    """Count and cents per account in disjoint 10-second windows."""
    return windowed_totals(transactions(spark, folder), ["account_id"], "ts", "amount", "10 seconds")


def tumbling_offset_window(spark: SparkSession, folder: str) -> DataFrame:
    """Count and cents per account in 10-second windows starting 2 s past each multiple of 10 s."""
    return windowed_totals(
        transactions(spark, folder), ["account_id"], "ts", "amount", "10 seconds", "10 seconds", "2 seconds"
    )


def sliding_window(spark: SparkSession, folder: str) -> DataFrame:
    """Count and cents per account in 10-second windows sliding by 5 seconds."""
    return windowed_totals(transactions(spark, folder), ["account_id"], "ts", "amount", "10 seconds", "5 seconds")


def session_window(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per account closed by more than 5 quiet seconds, with count and cents."""
    return session_totals(transactions(spark, folder), ["account_id"], "ts", ["txn_id"], "amount", 5.0)


WINDOW_APPLY_SCHEMA = (
    "account_id bigint, window_start timestamp, window_end timestamp, amount_cents bigint, txn_ids array<bigint>"
)


def window_summary(key: tuple, start, end, rows: pd.DataFrame) -> list[tuple]:
    """User function for one account window: whole-cent total and txn ids in time order.

    Cents round half away from zero, as Spark's ``round`` does.
    """
    amounts = rows["amount"].to_numpy(dtype="float64", na_value=np.nan)
    present = amounts[~np.isnan(amounts)] * 100
    total = int(np.sum(np.sign(present) * np.floor(np.abs(present) + 0.5))) if present.size else None
    ids = rows["txn_id"].to_numpy(dtype="int64")
    order = np.lexsort((ids, rows["ts"].to_numpy(dtype="datetime64[us]")))
    return [(key[0], start, end, total, ids[order].tolist())]


def window_apply(spark: SparkSession, folder: str) -> DataFrame:
    """User function over each account's rows in 10-second windows offset by 2 seconds."""
    txns = transactions(spark, folder).select("account_id", "txn_id", "ts", "amount")
    return apply_per_window(
        txns, ["account_id"], "ts", window_summary, WINDOW_APPLY_SCHEMA, "10 seconds", "10 seconds", "2 seconds"
    )


def account_rolling_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Running net whole-cent amount per account in event-time order, per transaction."""
    timed = transactions(spark, folder).where(F.col("ts").isNotNull())
    out = running(timed, ["account_id"], ["ts", "txn_id"], {"spend_cents": ("sum", cents(F.col("amount")))})
    return out.select("txn_id", "account_id", "ts", "spend_cents")


def account_session_spend(spark: SparkSession, folder: str, gap_seconds: float = 5.0) -> DataFrame:
    """Running net whole-cent spend within each account's event-time session, per transaction.

    Sessions close after more than ``gap_seconds`` without a transaction; the
    total restarts with every session.  Rows with a NULL time are ignored.
    """
    from keyfold.operators.windows import sessions

    timed = transactions(spark, folder)
    gap = int(round(gap_seconds * 1_000_000))
    s = sessions(timed, ["account_id"], "ts", ["txn_id"], gap)
    out = running(s, ["account_id", "session_start"], ["ts", "txn_id"],
                  {"spend_cents": ("sum", cents(F.col("amount")))})
    return out.select("txn_id", "account_id", "session_start", "ts", "spend_cents")


def spend_within(txns: DataFrame, seconds: int = WITHIN_SECONDS, block_seconds: int = 3600) -> DataFrame:
    """``account_id, txn_id, spend_cents``: what the account spent in the ``seconds`` up to each transaction.

    Redelivered transactions count once.  Time is cut into blocks, so a busy
    account is spread over tasks; the end of a block is copied to the next one,
    where it only adds to the sums.
    """
    once = txns.where(F.col("ts").isNotNull()).groupBy("txn_id").agg(F.min(F.struct("ts", "account_id", "amount")).alias("t"))
    span, block = seconds * 1_000_000, block_seconds * 1_000_000
    timed = once.select(
        "txn_id", "t.account_id", F.unix_micros("t.ts").alias("at"), F.coalesce(cents(F.col("t.amount")), F.lit(0)).alias("cents")
    )
    start = F.col("at") - F.pmod(F.col("at"), F.lit(block))
    own = F.struct(start.alias("block"), F.lit(True).alias("own"))
    copy = F.struct((start + block).alias("block"), F.lit(False).alias("own"))
    near_end = F.pmod(F.col("at"), F.lit(block)) > block - span
    placed = timed.select("*", F.inline(F.when(near_end, F.array(own, copy)).otherwise(F.array(own))))
    recent = Window.partitionBy("account_id", "block").orderBy("at").rangeBetween(1 - span, 0)
    return placed.withColumn("spend_cents", F.sum("cents").over(recent)).where("own").select("account_id", "txn_id", "spend_cents")


def minute_spend_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for accounts that spend more than 500.00 within a minute, in however many transactions."""
    spent = spend_within(transactions(spark, folder)).where(F.col("spend_cents") > int(LARGE * 100))
    return deliver_to_table(spent.select(F.col("account_id").alias("id"), "txn_id", "spend_cents"), fresh_dir(spark, "minute_spend_alerts"))


# Reference SQL (DuckDB) for the transaction queries; times in epoch microseconds.
ALERT_IDS_SQL = """
SELECT account_id AS id FROM transactions
"""

SMALL_THEN_LARGE_SQL = """
WITH o AS (
  SELECT account_id, txn_id, ts, amount,
         lag(amount) OVER w AS p_amount, lag(ts) OVER w AS p_ts,
         row_number() OVER w AS rn
  FROM transactions WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id)
)
SELECT DISTINCT account_id AS id, txn_id FROM o
WHERE rn > 1 AND amount > 500.0 AND p_amount < 1.0 AND epoch_us(ts) - epoch_us(p_ts) < 60000000
"""

_WINDOWS_SQL = """
WITH t AS (SELECT account_id, epoch_us(ts) AS us, amount FROM transactions WHERE ts IS NOT NULL),
w AS (SELECT account_id, ((us - {offset}) // {slide}) * {slide} + {offset} - k * {slide} AS s, amount
      FROM t, range(0, {per}) AS r(k))
SELECT account_id, make_timestamp(s) AS window_start, make_timestamp(s + {size}) AS window_end,
       count(*)::BIGINT AS cnt, sum(round(amount * 100))::BIGINT AS amount_cents
FROM w GROUP BY ALL
"""

TUMBLING_TOTALS_SQL = _WINDOWS_SQL.format(offset=0, slide=10_000_000, size=10_000_000, per=1)
OFFSET_TUMBLING_TOTALS_SQL = _WINDOWS_SQL.format(offset=2_000_000, slide=10_000_000, size=10_000_000, per=1)
SLIDING_TOTALS_SQL = _WINDOWS_SQL.format(offset=0, slide=5_000_000, size=10_000_000, per=2)

SESSION_TOTALS_SQL = """
WITH t AS (
  SELECT account_id, txn_id, epoch_us(ts) AS us, amount,
         CASE WHEN lag(epoch_us(ts)) OVER w IS NULL OR epoch_us(ts) - lag(epoch_us(ts)) OVER w > 5000000
              THEN 1 ELSE 0 END AS brk
  FROM transactions WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id)
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY account_id ORDER BY us, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM t
)
SELECT account_id, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 5000000) AS session_end,
       count(*)::BIGINT AS cnt, sum(round(amount * 100))::BIGINT AS amount_cents
FROM s GROUP BY account_id, sid
"""

WINDOW_TXN_LISTS_SQL = """
WITH t AS (SELECT account_id, txn_id, ts, epoch_us(ts) AS us, amount FROM transactions WHERE ts IS NOT NULL),
w AS (SELECT *, ((us - 2000000) // 10000000) * 10000000 + 2000000 AS s FROM t)
SELECT account_id, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       sum(round(amount * 100))::BIGINT AS amount_cents, list(txn_id ORDER BY ts, txn_id) AS txn_ids
FROM w GROUP BY account_id, s
"""

RUNNING_SPEND_SQL = """
SELECT txn_id, account_id, make_timestamp(epoch_us(ts)) AS ts,
       sum(round(amount * 100)::BIGINT) OVER (PARTITION BY account_id ORDER BY ts, txn_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS spend_cents
FROM transactions WHERE ts IS NOT NULL
"""

SESSION_SPEND_SQL = """
WITH t AS (
  SELECT account_id, txn_id, ts, epoch_us(ts) AS us, amount,
         CASE WHEN lag(epoch_us(ts)) OVER w IS NULL OR epoch_us(ts) - lag(epoch_us(ts)) OVER w > 5000000
              THEN 1 ELSE 0 END AS brk
  FROM transactions WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY ts, txn_id)
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY account_id ORDER BY us, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM t
), b AS (
  SELECT *, make_timestamp(min(us) OVER (PARTITION BY account_id, sid)) AS session_start FROM s
)
SELECT txn_id, account_id, session_start, make_timestamp(us) AS ts,
       sum(round(amount * 100)::BIGINT) OVER (PARTITION BY account_id, sid ORDER BY ts, txn_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS spend_cents
FROM b
"""

MINUTE_SPEND_SQL = """
WITH t AS (
  SELECT txn_id, min(account_id) AS account_id, min(epoch_us(ts)) AS us, coalesce(round(min(amount) * 100)::BIGINT, 0) AS cents
  FROM transactions WHERE ts IS NOT NULL GROUP BY txn_id
), s AS (
  SELECT account_id AS id, txn_id,
         sum(cents) OVER (PARTITION BY account_id ORDER BY us RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW)::BIGINT AS spend_cents
  FROM t
)
SELECT id, txn_id, spend_cents FROM s WHERE spend_cents > 50000
"""
