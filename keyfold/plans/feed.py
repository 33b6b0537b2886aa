"""Jobs over the line feed ``(line_seq, value)`` of ``key,yyyy-MM-dd HH:mm:ss.SSS`` lines.

Event-time jobs use 10 s windows sliding by 5 s, a watermark delay of 2 s
(plus the 1 ms of a bounded out-of-orderness watermark) and, where named,
2 s of allowed lateness.  Unparsable lines are set aside and never move time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.text import first_field
from keyfold.functions.timeparse import format_utc
from keyfold.operators import event_time as et
from keyfold.operators.scan import running
from keyfold.session import fresh_dir, materialize
from keyfold.sources.tables import read_table

FEED = "feed_lines"
ORDER = ["line_seq"]
SIZE_MS = 10_000
SLIDE_MS = 5_000
DELAY_MS = 2_001
LATENESS_MS = 2_000
MARKER = "tamrel"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED)


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return et.parse_keyed_times(_lines(spark, folder))


def valid_events(spark: SparkSession, folder: str) -> DataFrame:
    return _parsed(spark, folder).where(F.col("reason").isNull()).select("line_seq", "key", "ts")


def assign_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed events with event time; unparsable lines go to the quarantine with line_seq."""
    parsed = _parsed(spark, folder)
    target = fresh_dir(spark, "assign_event_time")
    parsed.where(F.col("reason").isNotNull()).select("line_seq", "value", "reason").write.parquet(
        f"{target}/quarantine"
    )
    return parsed.where(F.col("reason").isNull()).select("line_seq", "key", "ts")


def map_project(spark: SparkSession, folder: str) -> DataFrame:
    """Each line mapped to (key, 1); no line is dropped."""
    return _lines(spark, folder).select(
        "line_seq", first_field(F.col("value")).alias("key"), F.lit(1).alias("one")
    )


def stamp_and_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Adds a replayable pseudo-random weight 0..9 (a hash of line_seq) and the processing time."""
    return _lines(spark, folder).select(
        "line_seq",
        "value",
        F.pmod(F.xxhash64("line_seq"), F.lit(10)).cast("int").alias("weight"),
        F.current_timestamp().alias("stamped_at"),
    )


def _ms(c: str = "ts"):
    return F.unix_millis(F.col(c))


def bounded_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Watermark after each line: greatest time so far minus 2 s and 1 ms."""
    wm = et.watermark(valid_events(spark, folder), ORDER, _ms(), DELAY_MS, inclusive=True)
    return wm.select("line_seq", "ts", F.timestamp_millis("wm_ms").alias("wm"))


def periodic_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Watermark after each line: max(epoch 0, greatest time so far) minus 2000 ms."""
    wm = et.watermark(valid_events(spark, folder), ORDER, _ms(), 2_000, inclusive=True, floor_ms=0)
    return wm.select("line_seq", "ts", F.timestamp_millis("wm_ms").alias("wm"))


def punctuated_watermark(spark: SparkSession, folder: str, marker: str = MARKER) -> DataFrame:
    """Watermark moved only by lines whose key is ``marker``, to their time minus 2 s."""
    events = valid_events(spark, folder)
    marks = F.when(F.col("key") == F.lit(marker), _ms())
    wm = et.watermark(events, ORDER, marks, 2_000, inclusive=True)
    return wm.select("line_seq", "key", "ts", F.timestamp_millis("wm_ms").alias("wm"))


def _pairs(spark: SparkSession, folder: str, lateness_ms: int) -> DataFrame:
    return et.classified_pairs(valid_events(spark, folder), ORDER, _ms(), DELAY_MS, SIZE_MS, SLIDE_MS, lateness_ms)


def allowed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every (line, sliding window) pair with 2 s of allowed lateness."""
    pairs = _pairs(spark, folder, LATENESS_MS)
    return pairs.select("line_seq", "key", F.timestamp_millis("window_start_ms").alias("window_start"), "status")


def late_side_output(spark: SparkSession, folder: str) -> DataFrame:
    """Lines too late for every window they fall in, written as a table apart from the window results."""
    side = et.side_output(_pairs(spark, folder, LATENESS_MS), ["key"], ORDER, LATENESS_MS)
    target = fresh_dir(spark, "late_side_output")
    side.select("line_seq", "key", F.timestamp_millis("_t").alias("ts")).write.parquet(target)
    return spark.read.schema("line_seq bigint, key string, ts timestamp").parquet(target)


def event_time_window(spark: SparkSession, folder: str) -> DataFrame:
    """Final per-key counts of sliding windows; lines late for a window are discarded."""
    counts = et.final_counts(_pairs(spark, folder, 0), ["key"], [et.ON_TIME])
    return counts.select(
        "key",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        "count",
    )


def _firing_rows(firings: DataFrame) -> DataFrame:
    return firings.select(
        "key",
        F.timestamp_millis("window_start_ms").alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        "count",
        F.timestamp_millis("watermark_ms").alias("watermark"),
    )


def window_process(spark: SparkSession, folder: str) -> DataFrame:
    """Each window's single firing with the watermark that triggered it (no lateness)."""
    return _firing_rows(et.window_firings(_pairs(spark, folder, 0), ["key"], ORDER))


def late_tolerant_firings(events: DataFrame, reuse_pairs: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(firings, side_output)`` of the late-tolerant sliding count over keyed events.

    With ``reuse_pairs`` the classified pairs are written once and both outputs
    read them, for jobs that write both.
    """
    pairs = et.classified_pairs(events, ORDER, _ms(), DELAY_MS, SIZE_MS, SLIDE_MS, LATENESS_MS)
    if reuse_pairs:
        pairs = materialize(pairs, "late_tolerant_pairs")
    firings = _firing_rows(et.window_firings(pairs, ["key"], ORDER))
    side = et.side_output(pairs, ["key"], ORDER, LATENESS_MS).select(
        "line_seq", "key", F.timestamp_millis("_t").alias("ts")
    )
    return firings, side


def report_lines(firings: DataFrame) -> DataFrame:
    """One report line per firing with formatted window bounds and watermark."""
    wm_text = F.coalesce(format_utc(F.col("watermark")), F.lit("none"))
    line = F.concat(
        F.lit("window: ("), F.col("key"), F.lit(","), F.col("count").cast("string"),
        F.lit("), windowStart: "), format_utc(F.col("window_start")),
        F.lit(", windowEnd: "), format_utc(F.col("window_end")),
        F.lit(", watermark: "), wm_text,
    )
    return firings.select("key", "window_start", line.alias("line"))


def late_tolerant_counts(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The late-tolerant sliding counts run on the line feed read as a stream.

    Each micro-batch carries the watermark and the open windows over from the
    previous one; when the available feed is consumed the pending windows fire.
    The side output and one report line per firing are written next to the firings.
    """
    from keyfold.sources.tables import stream_table
    from keyfold.streaming.late_windows import LateWindowJob, run_late_window_stream

    root = fresh_dir(spark, "late_tolerant_counts")
    job = LateWindowJob(spark, f"{root}/job", DELAY_MS, SIZE_MS, SLIDE_MS, LATENESS_MS)
    last = run_late_window_stream(stream_table(spark, folder, FEED, max_files_per_trigger), job, f"{root}/checkpoint")
    job.flush(last)
    firings = _firing_rows(job.firings())
    report_lines(firings).select("line").write.text(f"{root}/report")
    return firings


def window_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines of the late-tolerant firings."""
    firings, _ = late_tolerant_firings(valid_events(spark, folder))
    return report_lines(firings)


def feed_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines come how many seconds behind event time, to choose a watermark delay.

    A line's lag is measured from the greatest time of the lines before it.
    ``lines_within`` counts the lines that a delay of ``delay_s`` seconds covers.
    """
    seen = et.watermark(valid_events(spark, folder), ORDER, _ms(), 0)
    lag = F.greatest(F.coalesce(F.col("wm_ms") - _ms(), F.lit(0)), F.lit(0))
    delay = F.ceil(lag / 1000).cast("bigint").alias("delay_s")
    lines = materialize(seen.groupBy(delay).agg(F.count(F.lit(1)).alias("lines")), "feed_delays")
    return running(lines, [], ["delay_s"], {"lines_within": ("sum", "lines")}).select("delay_s", "lines", "lines_within")


# Reference SQL (DuckDB) for the feed queries.  A time field is valid when it
# has the exact layout (one to three fraction digits) and is a real calendar
# time; times are handled in epoch milliseconds.
_FEED_EVENTS_SQL = """
WITH l AS (
  SELECT line_seq, value,
         CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS toks
  FROM feed_lines
), f AS (
  SELECT line_seq, toks[1] AS key, toks[2] AS t FROM l WHERE len(toks) >= 2
), p AS (
  SELECT line_seq, key,
         CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{1,3}')
              THEN try_strptime(split_part(t, '.', 1) || '.' || rpad(split_part(t, '.', 2), 3, '0'),
                                '%Y-%m-%d %H:%M:%S.%g') END AS ts
  FROM f
), events AS (
  SELECT line_seq, key, ts, epoch_ms(ts) AS ms FROM p WHERE ts IS NOT NULL
)
"""

KEYED_EVENTS_SQL = _FEED_EVENTS_SQL + """
SELECT line_seq, key, ts FROM events
"""

FEED_KEYS_SQL = """
SELECT line_seq, split_part(value, ',', 1) AS key, 1 AS one FROM feed_lines
"""

BOUNDED_WATERMARK_SQL = _FEED_EVENTS_SQL + """
SELECT line_seq, ts,
       make_timestamp((max(ms) OVER (ORDER BY line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 2001) * 1000) AS wm
FROM events
"""

PERIODIC_WATERMARK_SQL = _FEED_EVENTS_SQL + """
SELECT line_seq, ts,
       make_timestamp((greatest(0, max(ms) OVER (ORDER BY line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 2000) * 1000) AS wm
FROM events
"""

PUNCTUATED_WATERMARK_SQL = _FEED_EVENTS_SQL + """
SELECT line_seq, key, ts,
       make_timestamp((max(CASE WHEN key = 'tamrel' THEN ms END)
                       OVER (ORDER BY line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 2000) * 1000) AS wm
FROM events
"""

_PAIRS_SQL = _FEED_EVENTS_SQL + """
, w AS (
  SELECT *, max(ms) OVER (ORDER BY line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm
  FROM events
), pairs AS (
  SELECT line_seq, key, ms, wm, greatest(wm, ms - 2001) AS w_after,
         (ms // 5000) * 5000 - k * 5000 AS s, (ms // 5000) * 5000 - k * 5000 + 10000 AS e
  FROM w, range(0, 2) AS r(k)
), st AS (
  SELECT *,
         CASE WHEN wm IS NULL THEN 'on_time'
              WHEN e - 1 + {lateness} <= wm THEN 'dropped'
              WHEN e - 1 <= wm THEN 'late'
              ELSE 'on_time' END AS status
  FROM pairs
)
"""

PAIR_STATUS_SQL = _PAIRS_SQL.replace("{lateness}", "2000") + """
SELECT line_seq, key, make_timestamp(s * 1000) AS window_start, status FROM st
"""

TOO_LATE_LINES_SQL = _PAIRS_SQL.replace("{lateness}", "2000") + """
SELECT line_seq, key, make_timestamp(min(ms) * 1000) AS ts FROM st
GROUP BY line_seq, key
HAVING bool_and(status = 'dropped') AND min(ms) + 2000 <= min(wm)
"""

ON_TIME_COUNTS_SQL = _PAIRS_SQL.replace("{lateness}", "0") + """
SELECT key, make_timestamp(s * 1000) AS window_start, make_timestamp(e * 1000) AS window_end, count(*)::BIGINT AS count
FROM st WHERE status = 'on_time' GROUP BY key, s, e
"""

_FIRINGS_SQL = """
, marks AS (SELECT DISTINCT w_after AS v FROM st WHERE w_after IS NOT NULL),
ends AS (SELECT DISTINCT e FROM st),
fire AS (SELECT e, (SELECT min(v) FROM marks WHERE v >= e - 1) AS fire_wm FROM ends),
on_time AS (SELECT key, s, e, count(*) AS n FROM st WHERE status = 'on_time' GROUP BY key, s, e),
late AS (
  SELECT key, s, e, wm, row_number() OVER (PARTITION BY key, s ORDER BY line_seq) AS rk
  FROM st WHERE status = 'late'
), firings AS (
  SELECT o.key, o.s, o.e, o.n AS count, f.fire_wm AS wm FROM on_time o JOIN fire f ON f.e = o.e
  UNION ALL
  SELECT l.key, l.s, l.e, coalesce(o.n, 0) + l.rk, l.wm FROM late l
  LEFT JOIN on_time o ON o.key = l.key AND o.s = l.s
)
SELECT key, make_timestamp(s * 1000) AS window_start, make_timestamp(e * 1000) AS window_end,
       count::BIGINT AS count, make_timestamp(wm * 1000) AS watermark
FROM firings
"""

WINDOW_FIRINGS_SQL = _PAIRS_SQL.replace("{lateness}", "0") + _FIRINGS_SQL
LATE_TOLERANT_FIRINGS_SQL = _PAIRS_SQL.replace("{lateness}", "2000") + _FIRINGS_SQL

DELAY_PROFILE_SQL = _FEED_EVENTS_SQL + """
, lags AS (
  SELECT greatest(coalesce(max(ms) OVER (ORDER BY line_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ms, 0), 0) AS lag_ms
  FROM events
), d AS (SELECT ((lag_ms + 999) // 1000)::BIGINT AS delay_s, count(*)::BIGINT AS lines FROM lags GROUP BY 1)
SELECT delay_s, lines, sum(lines) OVER (ORDER BY delay_s)::BIGINT AS lines_within FROM d
"""
