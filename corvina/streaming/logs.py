"""Structured Streaming jobs over log lines.

A log line reads ``<event time ISO-8601 Z> <host> <service>[<pid>]: <message>``.
An *error line* contains ``error`` as a case-sensitive substring.  Every job
takes a streaming DataFrame with ``received_at`` and ``value``, writes to a
durable sink and keeps its progress (and state) in a checkpoint folder, so a
stopped job resumes where it left off without losing or repeating output.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

LOG_SCHEMA = "received_at timestamp, value string"
ERROR_NEEDLE = "error"


def is_error(value: str | Column = "value", needle: str = ERROR_NEEDLE) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.contains(needle)


def event_time(value: str | Column = "value") -> Column:
    """The line's first space-separated field as a timestamp (NULL when it is not one)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.try_to_timestamp(F.split(v, " ").getItem(0), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX"))


def host(value: str | Column = "value") -> Column:
    """The line's second space-separated field (NULL when there is none)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.get(F.split(v, " "), F.lit(1))


def read_log_files(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """A replayable stream of log files (parquet with ``received_at, value``), oldest first."""
    return (spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def read_socket(spark: SparkSession, hostname: str, port: int) -> DataFrame:
    """Lines from a TCP socket, stamped with their arrival time."""
    return (spark.readStream.format("socket").option("host", hostname).option("port", port).load()
            .select(F.current_timestamp().alias("received_at"), "value"))


def _start(writer, trigger_seconds: float | None, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def run_for(query: StreamingQuery, seconds: float) -> None:
    """Let ``query`` run for the given time, then stop it; its checkpoint lets it resume."""
    query.awaitTermination(seconds)
    query.stop()


def error_lines(stream: DataFrame, sink: str, checkpoint: str, trigger_seconds: float = 1.0,
                available_now: bool = False) -> StreamingQuery:
    """Keep the error lines and append them, unchanged, to a parquet sink."""
    out = stream.where(is_error()).select("received_at", "value")
    w = out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    return _start(w, trigger_seconds, available_now)


def error_counts_by_minute(stream: DataFrame, sink: str, checkpoint: str, lateness: str = "60 minutes",
                           trigger_seconds: float = 1.0, available_now: bool = False) -> StreamingQuery:
    """Error lines per event-time minute, each window emitted once when final.

    The watermark trails the latest event time by ``lateness`` (at least an
    hour for this log), so late lines still land in their minute; a window
    is appended to the sink once the watermark passes its end.
    """
    # Every line, not only error lines, moves the watermark: counting with
    # ``count_if`` instead of filtering first keeps the filter from being
    # pushed below the watermark.  Windows without errors are dropped on output.
    lines = stream.select(event_time().alias("event_time"), "value") \
        .where(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
    counts = (lines.groupBy(F.window("event_time", "1 minute"))
              .agg(F.count_if(is_error()).alias("n"))
              .where(F.col("n") > 0)
              .select(F.col("window.start").alias("minute_start"), "n"))
    w = counts.writeStream.format("parquet").option("path", sink) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    return _start(w, trigger_seconds, available_now)


def unplaced_error_lines(stream: DataFrame, sink: str, checkpoint: str, trigger_seconds: float = 1.0,
                         available_now: bool = False) -> StreamingQuery:
    """Set aside the error lines without a readable event time or without a host.

    The counts by minute cannot place them; they are appended, unchanged, to
    a sink of their own.
    """
    unplaced = event_time().isNull() | (F.coalesce(host(), F.lit("")) == "")
    w = stream.where(is_error() & unplaced).select("received_at", "value").writeStream.format("parquet") \
        .option("path", sink).option("checkpointLocation", checkpoint).outputMode("append")
    return _start(w, trigger_seconds, available_now)


def error_counts_by_host_minute(stream: DataFrame, sink: str, checkpoint: str, lateness: str = "2 hours",
                                trigger_seconds: float = 1.0, available_now: bool = False) -> StreamingQuery:
    """Error lines per host and event-time minute, each count emitted once when final.

    Lines up to ``lateness`` late are counted.  Lines without event time or
    host are left to :func:`unplaced_error_lines`.
    """
    lines = stream.select(event_time().alias("event_time"), host().alias("host"), "value") \
        .where(F.col("event_time").isNotNull() & (F.col("host") != "")).withWatermark("event_time", lateness)
    # Lines without errors move the watermark too, so they are not filtered out before.
    counts = lines.groupBy("host", F.window("event_time", "1 minute")).agg(F.count_if(is_error()).alias("n")) \
        .where("n > 0").select("host", F.col("window.start").alias("minute_start"), "n")
    w = counts.writeStream.format("parquet").option("path", sink) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    return _start(w, trigger_seconds, available_now)


def host_error_counts(stream: DataFrame, sink: str, checkpoint: str, trigger_seconds: float = 1.0,
                      available_now: bool = False) -> StreamingQuery:
    """Running error count and latest arrival per host.

    The per-host state lives in the aggregation's state store; each batch
    appends the hosts it changed to a change log partitioned by batch id
    (rewriting that batch on a retry), and :func:`current_host_counts`
    reads the newest row per host.  A hot host is pre-aggregated on the
    map side of each batch like any other.
    """
    counts = (stream.where(is_error()).select(host().alias("host"), "received_at")
              .groupBy("host").agg(F.count(F.lit(1)).alias("n"),
                                   F.max("received_at").alias("last_received_at")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .parquet(os.path.join(sink, f"batch_id={batch_id}")))

    w = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(write_batch)
    return _start(w, trigger_seconds, available_now)


def current_host_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest row per host from the change log of :func:`host_error_counts`."""
    latest = F.max(F.struct("batch_id", "n", "last_received_at")).alias("latest")
    return spark.read.parquet(sink).groupBy("host").agg(latest).select("host", "latest.n", "latest.last_received_at")


NEW_MESSAGE_SCHEMA = "value string, first_received_at timestamp"
#: The lines seen and when each may be forgotten, in milliseconds.
SEEN_STATE_SCHEMA = "lines array<string>, expiries array<bigint>"
#: Distinct lines share this many states at most, so that a batch costs few calls however many lines it brings.
SEEN_GROUPS = 2048


def new_error_messages(stream: DataFrame, sink: str, checkpoint: str, retention_hours: float,
                       trigger_seconds: float = 1.0, available_now: bool = False) -> StreamingQuery:
    """Pass each distinct error line on once, at its earliest arrival.

    State remembers every distinct line that was seen, together with others
    of the same hash; a line expires
    ``retention_hours`` after the watermark of its first arrival, which
    must cover the stream's span for repeats never to pass twice.  Within
    one batch the earliest arrival of a line wins.
    """
    errors = stream.where(is_error()).select("value", "received_at") \
        .withWatermark("received_at", "1 minute") \
        .withColumn("seen_group", F.pmod(F.xxhash64("value"), F.lit(SEEN_GROUPS)))
    out = errors.groupBy("seen_group").applyInPandasWithState(
        _first_arrivals_with(int(retention_hours * 3600 * 1000)), NEW_MESSAGE_SCHEMA, SEEN_STATE_SCHEMA,
        "append", GroupStateTimeout.EventTimeTimeout)
    w = out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    return _start(w, trigger_seconds, available_now)


def _first_arrivals_with(retention_ms: int):
    """State function: emit the lines of a group that are seen for the first time, then remember them."""

    def fn(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = dict(zip(*state.get)) if state.exists else {}
        first: dict[str, pd.Timestamp] = {}
        if not state.hasTimedOut:
            for batch in batches:
                for line, received_at in zip(batch["value"], batch["received_at"]):
                    if line not in seen and (line not in first or received_at < first[line]):
                        first[line] = received_at
        seen |= {line: int(t.timestamp() * 1000) + retention_ms for line, t in first.items()}
        now = state.getCurrentWatermarkMs()
        seen = {line: expiry for line, expiry in seen.items() if expiry > now}
        if seen:
            state.update((list(seen), list(seen.values())))
            state.setTimeoutTimestamp(min(seen.values()))
        elif state.exists:
            state.remove()
        if first:
            yield pd.DataFrame({"value": list(first), "first_received_at": list(first.values())})
    return fn


def socket_console(spark: SparkSession, hostname: str, port: int, run_seconds: float = 100,
                   rows: int = 10) -> None:
    """The original form: error lines from a socket, up to ``rows`` printed per 1-second batch."""
    lines = read_socket(spark, hostname, port).where(is_error())
    q = (lines.select("value").writeStream.format("console").option("numRows", rows)
         .option("truncate", False).trigger(processingTime="1 second").start())
    q.awaitTermination(run_seconds)
    q.stop()
