"""Incidents per host in a log stream: bursts of errors, and how long hosts take to recover.

All jobs take event times from the lines, wait two hours for late ones and
append every row once, when nothing can change it any more.  Lines without a
readable event time or without a host are left to
:func:`corvina.streaming.logs.unplaced_error_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corvina.streaming.logs import _start, event_time, host, is_error

BURST_SCHEMA = "host string, burst_start timestamp, burst_end timestamp, n bigint"
RECOVERY_SCHEMA = "value string, host string, error_at timestamp, recovered_at timestamp"


def _placed(stream: DataFrame, lateness: str, kind: Column) -> DataFrame:
    """``value, host, event_time`` of the lines of one kind, late ones included.

    Lines of every kind must move the watermark, so none may be filtered out
    before it.  A condition on the event time itself stays behind it.
    """
    lines = stream.select("value", host().alias("host"), event_time().alias("event_time")) \
        .withWatermark("event_time", lateness)
    return lines.where(F.when(F.col("event_time").isNotNull() & (F.col("host") != ""), kind).otherwise(False))


def _append(rows: DataFrame, sink: str, checkpoint: str, trigger_seconds: float, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    return _start(writer, trigger_seconds, available_now)


def error_bursts(stream: DataFrame, sink: str, checkpoint: str, quiet_seconds: int = 300, lateness: str = "2 hours",
                 trigger_seconds: float = 1.0, available_now: bool = False) -> StreamingQuery:
    """Group each host's error lines into bursts that end after ``quiet_seconds`` without one.

    A late line can close the gap between two bursts and make them one.  The
    state holds a row for each open burst, and the lines of a batch are
    combined before they are shuffled, so a busy host costs no more than another.
    """
    # Sessions that only touch would be merged too, so the gap is a microsecond short.
    gap = F.session_window("event_time", f"{quiet_seconds * 10 ** 6 - 1} microseconds")
    bursts = _placed(stream, lateness, is_error()).groupBy("host", gap).agg(
        F.min("event_time").alias("burst_start"), F.max("event_time").alias("burst_end"), F.count("*").alias("n"))
    return _append(bursts.select("host", "burst_start", "burst_end", "n"), sink, checkpoint, trigger_seconds, available_now)


def error_recoveries(errors: DataFrame, lines: DataFrame, sink: str, checkpoint: str, within: str = "10 minutes",
                     lateness: str = "2 hours", trigger_seconds: float = 1.0,
                     available_now: bool = False) -> StreamingQuery:
    """For each different error line, when its host next logged a line without an error, if ``within`` that time.

    ``errors`` and ``lines`` are two readers of the same stream.  Both are first combined to one row for each minute of a
    host.  An error looks for its recovery among the times of its own minute; of every later minute, it only needs the
    first one.  So no error is joined with lines, however busy its host is, and the state of a minute is dropped once the
    watermark has passed.
    """
    failed = _placed(errors, lateness, is_error()) \
        .select("host", "event_time", F.struct("value", F.col("event_time").alias("error_at")).alias("error"))
    healthy = _placed(lines, lateness, ~F.lower("value").contains("error")) \
        .select("host", "event_time", F.lit(None).cast("struct<value:string,error_at:timestamp>").alias("error"))
    minutes = failed.union(healthy).groupBy("host", F.window("event_time", "1 minute")).agg(
        F.collect_set("error").alias("errors"),
        F.collect_set(F.when(F.col("error").isNull(), F.col("event_time"))).alias("times"))
    same_minute = F.transform("errors", lambda e: F.struct(
        e["value"].alias("value"), e["error_at"].alias("error_at"),
        F.array_min(F.filter("times", lambda t: t > e["error_at"])).alias("recovered_at")))
    # Every minute is in the spans that begin with it or with an earlier one from which it can be reached.
    spans = minutes.select(
        "host", F.col("window.start").alias("minute"), same_minute.alias("errors"), F.array_min("times").alias("first"),
        F.window(F.window_time("window"), f"{within} 120 seconds", "1 minute").alias("span"))
    own = F.col("minute") == F.col("span.start")
    recovered = spans.groupBy("host", "span").agg(
        F.flatten(F.collect_list(F.when(own, F.col("errors")))).alias("errors"),
        F.min(F.when(~own, F.col("first"))).alias("later")) \
        .select("host", "later", F.explode("errors").alias("e"))
    found = F.coalesce("e.recovered_at", "later")
    in_time = found <= F.col("e.error_at") + F.expr(f"interval {within}")
    return _append(recovered.select("e.value", "host", "e.error_at", F.when(in_time, found).alias("recovered_at")),
                   sink, checkpoint, trigger_seconds, available_now)
