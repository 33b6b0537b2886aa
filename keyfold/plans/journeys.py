"""What users do around a purchase: abandoned carts, purchase journeys and the busiest users.

All jobs read the valid messages of the behaviour topic by event time, so the order
of arrival doesn't matter.  For carts and purchases, messages with the same user,
behaviour and time are one event; a redelivered message changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators.scan import previous, running
from keyfold.plans.behavior import TOPIC, VALID_BEHAVIOR_SQL
from keyfold.plans.usage import period_start
from keyfold.session import fresh_dir, materialize
from keyfold.sources.topic import events_with_quarantine, read_topic

CART, BUY = "cart", "buy"
CART_WAIT_MS = 30 * 60_000
ACTIVITY_WINDOW_MS, ACTIVITY_SLIDE_MS, TOP_USERS = 3_600_000, 300_000, 10


def _from_latest(ts: Column) -> Column:
    """Sorts by falling time.  Unlike ``-ts`` it has a value for every 64-bit number."""
    return F.bitwise_not(ts)


def abandoned(events: DataFrame, wait_ms: int = CART_WAIT_MS) -> DataFrame:
    """``id, cart_ts`` of each cart event after which the user neither buys nor fills the cart again in time.

    A purchase at the same time counts as a follow-up.  Only the next moment at
    which the user touches the cart or buys decides, so one look ahead is enough.
    """
    is_buy = F.col("behavior") == BUY
    moments = events.where(F.col("behavior").isin(CART, BUY)).groupBy("id", "ts").agg(F.bool_or(is_buy).alias("bought"))
    moments = materialize(moments.withColumn("back", _from_latest(F.col("ts"))), "cart_moments")
    following = previous(moments, ["id"], ["back"], {"next_ts": "ts"})
    # A distance beyond 64 bits is NULL.
    in_time = F.coalesce(F.try_subtract(F.col("next_ts"), F.col("ts")) <= wait_ms, F.lit(False))
    return following.where(~F.col("bought") & ~in_time).select("id", F.col("ts").alias("cart_ts"))


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Users who put something in the cart and did not buy within 30 minutes."""
    return abandoned(events_with_quarantine(read_topic(spark, folder, TOPIC), fresh_dir(spark, "abandoned_carts")))


def journeys(events: DataFrame) -> DataFrame:
    """``id, buy_ts, first_ts, steps, counts``: what each user did since the purchase before, for each purchase.

    Every event belongs to the user's next purchase, which is the least purchase
    time seen so far when time runs backwards.  Counts come from one aggregate per
    behaviour, so a long journey is never gathered row by row.
    """
    once = events.select("id", "behavior", "ts").distinct()
    once = materialize(once.withColumns({"back": _from_latest(F.col("ts")), "other": F.col("behavior") != BUY}), "journey_events")
    purchase = F.when(~F.col("other"), F.col("ts"))
    led = running(once, ["id"], ["back", "other", "behavior"], {"buy_ts": ("min", purchase)}).where("buy_ts IS NOT NULL")
    per_behavior = led.groupBy("id", "buy_ts", "behavior").agg(F.count("*").alias("events"), F.min("ts").alias("first_ts"))
    step = F.col("behavior") != BUY
    return per_behavior.groupBy("id", "buy_ts").agg(
        F.min(F.when(step, F.col("first_ts"))).alias("first_ts"),
        F.coalesce(F.sum(F.when(step, F.col("events"))), F.lit(0)).cast("long").alias("steps"),
        F.array_sort(F.collect_list(F.when(step, F.struct("behavior", "events")))).alias("counts"),
    )


def purchase_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """What led to each purchase: everything the user did since the previous one, and since when."""
    return journeys(events_with_quarantine(read_topic(spark, folder, TOPIC), fresh_dir(spark, "purchase_journeys")))


def contenders(counts: DataFrame, top: int) -> DataFrame:
    """The rows of ``counts`` (``window, id, events``) that can be among the ``top`` users of their window.

    The number of users with each count tells the least count that gets a place.
    Only ties for the last place are left over.
    """
    users = counts.groupBy("window", "events").agg(F.count("*").alias("users"))
    reached = F.sum("users").over(Window.partitionBy("window").orderBy(F.desc("events")))
    placed = F.max(F.when(F.col("reached") >= top, F.col("events")))
    least = users.withColumn("reached", reached).groupBy("window").agg(F.coalesce(placed, F.lit(0)).alias("least"))
    # As a table it has a known size, by which Spark chooses the join; mostly it is small enough to broadcast.
    return counts.join(materialize(least, "least_counts"), "window").where("events >= least").drop("least")


def most_active(events: DataFrame, top: int = TOP_USERS, window_ms: int = ACTIVITY_WINDOW_MS, slide_ms: int = ACTIVITY_SLIDE_MS) -> DataFrame:
    """``window_start, window_end, rank, id, events`` of the ``top`` users of each sliding window.

    Events are counted per user and slide first, so a busy user weighs one row a
    slide.  Each slide then gives the counts of those windows in which it is the
    user's first one.  These rows are many times as many as the slides, so they are
    never grouped by user, and only contenders are sorted.  Windows whose bounds
    exceed 64 bits have no row.
    """
    slides = events.groupBy("id", period_start(F.col("ts"), slide_ms).alias("start")).agg(F.count("*").alias("n"))
    slides = slides.where("start IS NOT NULL").selectExpr("id", f"start div {slide_ms} AS slide", "n")
    last = window_ms // slide_ms - 1
    in_order = Window.partitionBy("id").orderBy("slide")
    sums = F.array(*[F.sum("n").over(in_order.rangeBetween(0, k)) for k in range(last + 1)])
    slides = materialize(slides.select("id", "slide", F.lag("slide").over(in_order).alias("earlier"), sums.alias("sums")), "active_slides")
    counts = slides.select("id", "slide", "earlier", F.posexplode("sums").alias("k", "events")).withColumn("window", F.col("slide") - last + F.col("k"))
    counts = counts.where("earlier IS NULL OR window > earlier").select("window", "id", "events")
    # Many users can tie for the last place, so their rows are dealt out before they are sorted.
    leading = contenders(counts, top).repartition("window", "id")
    leading = leading.withColumn("window_start", F.try_multiply("window", F.lit(slide_ms)))
    leading = leading.withColumn("window_end", F.try_add("window_start", F.lit(window_ms))).where("window_end IS NOT NULL")
    place = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("events"), "id"))
    return leading.withColumn("rank", place).where(F.col("rank") <= top).select("window_start", "window_end", "rank", "id", "events")


def most_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most active users of the last hour, every five minutes."""
    return most_active(events_with_quarantine(read_topic(spark, folder, TOPIC), fresh_dir(spark, "most_active_users")))


# Reference SQL (DuckDB).
ABANDONED_CARTS_SQL = VALID_BEHAVIOR_SQL + """
, e AS (SELECT DISTINCT id, behavior, ts::HUGEINT AS ts FROM events WHERE behavior IN ('cart', 'buy'))
SELECT id, ts::BIGINT AS cart_ts FROM e c WHERE behavior = 'cart' AND NOT EXISTS (
  SELECT 1 FROM e f WHERE f.id = c.id AND f.ts <= c.ts + 1800000
    AND (f.behavior = 'buy' AND f.ts >= c.ts OR f.behavior = 'cart' AND f.ts > c.ts)
)
"""

PURCHASE_JOURNEYS_SQL = VALID_BEHAVIOR_SQL + """
, e AS (SELECT DISTINCT id, behavior, ts FROM events),
b AS (SELECT id, ts AS buy_ts, lag(ts) OVER (PARTITION BY id ORDER BY ts) AS before FROM e WHERE behavior = 'buy'),
c AS (
  SELECT b.id, buy_ts, behavior, count(e.ts)::BIGINT AS events, min(e.ts) AS first_ts
  FROM b LEFT JOIN e ON e.id = b.id AND e.behavior <> 'buy' AND e.ts <= buy_ts AND (before IS NULL OR e.ts > before)
  GROUP BY ALL
)
SELECT id, buy_ts, min(first_ts) AS first_ts, sum(events)::BIGINT AS steps,
       coalesce(list({'behavior': behavior, 'events': events} ORDER BY behavior) FILTER (WHERE behavior IS NOT NULL), []) AS counts
FROM c GROUP BY id, buy_ts
"""

MOST_ACTIVE_USERS_SQL = VALID_BEHAVIOR_SQL + """
, w AS (
  SELECT id, ts::HUGEINT - ((ts % 300000) + 300000) % 300000 - k * 300000 AS s FROM events, range(0, 12) AS r(k)
), n AS (SELECT s, id, count(*)::BIGINT AS events FROM w GROUP BY ALL),
p AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY events DESC, id) AS place FROM n)
SELECT s::BIGINT AS window_start, (s + 3600000)::BIGINT AS window_end, place::INTEGER AS rank, id, events
FROM p WHERE place <= 10 AND s >= -9223372036854775808 AND s + 3600000 <= 9223372036854775807
"""
