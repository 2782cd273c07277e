"""Log stream jobs: equal to the batch answer, also across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from corvina.streaming import logs


def _write(spark, folder, rows):
    spark.createDataFrame(rows, logs.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _ts(minute, second=0):
    return dt.datetime(2026, 3, 2, 0, minute, second)


def _line(minute, host, msg):
    return f"2026-03-02T00:{minute:02d}:00.000Z {host} svc[1]: {msg}"


def test_error_lines_survive_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, sink, ckpt = (os.path.join(base, x) for x in ("src", "sink", "ckpt"))
    # Made-up log lines: matching and non-matching severities, a repeat.
    first = [(_ts(1), _line(1, "h1", "error: disk")), (_ts(2), _line(2, "h1", "ERROR net")),
             (_ts(3), _line(3, "h2", "no errors"))]
    second = [(_ts(4), ""), (_ts(5), _line(5, "h2", "error: disk")), (_ts(6), _line(5, "h2", "error: disk"))]
    _write(spark, src, first)
    q = logs.error_lines(logs.read_log_files(spark, src), sink, ckpt, available_now=True)
    q.awaitTermination()
    _write(spark, src, second)
    q = logs.error_lines(logs.read_log_files(spark, src), sink, ckpt, available_now=True)
    q.awaitTermination()
    got = sorted(r["value"] for r in spark.read.parquet(sink).collect())
    expected = sorted(v for _, v in first + second if "error" in v)
    assert got == expected


def test_host_counts_and_new_messages(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(base, "src")
    # Made-up lines from a hot gateway host and a quiet one, with a re-delivery.
    rows = [(_ts(i), _line(i, "gw", f"error: e{i % 3}")) for i in range(1, 10)]
    rows += [(_ts(10), _line(10, "db", "error: slow")), (_ts(11), _line(10, "db", "error: slow"))]
    for i in range(0, len(rows), 4):
        _write(spark, src, rows[i:i + 4])
    sink, ckpt = os.path.join(base, "hosts"), os.path.join(base, "hosts-ckpt")
    logs.host_error_counts(logs.read_log_files(spark, src), sink, ckpt, available_now=True).awaitTermination()
    got = {r["host"]: (r["n"], r["last_received_at"]) for r in logs.current_host_counts(spark, sink).collect()}
    assert got == {"gw": (9, _ts(9)), "db": (2, _ts(11))}
    sink2, ckpt2 = os.path.join(base, "new"), os.path.join(base, "new-ckpt")
    logs.new_error_messages(logs.read_log_files(spark, src), sink2, ckpt2, retention_hours=24, available_now=True).awaitTermination()
    firsts = {r["value"]: r["first_received_at"] for r in spark.read.parquet(sink2).collect()}
    expected = {}
    for t, v in rows:
        expected.setdefault(v, t)
    assert firsts == expected


def test_new_messages_share_states(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, sink, ckpt = (os.path.join(base, x) for x in ("src", "sink", "ckpt"))
    monkeypatch.setattr(logs, "SEEN_GROUPS", 1)
    # Made-up lines: each batch repeats some of the one before, and has its own lines twice.
    batches = [[(_ts(10 * b + s), _line(1, "h", f"error {b + i}")) for s in (2, 1) for i in range(3)] for b in range(3)]
    for rows in batches:
        _write(spark, src, rows)
        logs.new_error_messages(logs.read_log_files(spark, src), sink, ckpt, 24, available_now=True).awaitTermination()
    got = sorted((r["value"], r["first_received_at"]) for r in spark.read.parquet(sink).collect())
    assert got == [(_line(1, "h", f"error {i}"), _ts(10 * max(0, i - 2) + 1)) for i in range(5)]


def test_minute_counts_with_late_line(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(base, "src")
    # Made-up lines: one arrives 30 minutes after its event time; the last line is a heartbeat.
    _write(spark, src, [(_ts(1), _line(1, "h", "error a")), (_ts(40), _line(40, "h", "error b"))])
    _write(spark, src, [(_ts(41), _line(10, "h", "error late"))])
    _write(spark, src, [(_ts(42), "2026-03-02T03:00:00.000Z h svc[1]: heartbeat")])
    sink, ckpt = os.path.join(base, "m"), os.path.join(base, "m-ckpt")
    q = logs.error_counts_by_minute(logs.read_log_files(spark, src), sink, ckpt, trigger_seconds=0.5)
    q.processAllAvailable()
    import time
    time.sleep(2)
    q.processAllAvailable()
    q.stop()
    got = sorted((r["minute_start"], r["n"]) for r in spark.read.parquet(sink).collect())
    assert got == [(_ts(1), 1), (_ts(10), 1), (_ts(40), 1)]


def test_stream_that_runs_for_a_set_time(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, sink, ckpt = (os.path.join(base, x) for x in ("src", "sink", "ckpt"))
    # Made-up lines, one a file.
    lines = [_line(i, "h", f"error {i}") for i in range(6)]
    for i, line in enumerate(lines):
        _write(spark, src, [(_ts(i), line)])
    query = logs.error_lines(logs.read_log_files(spark, src), sink, ckpt, trigger_seconds=2)
    logs.run_for(query, 3)
    assert not query.isActive and query.exception() is None
    logs.error_lines(logs.read_log_files(spark, src), sink, ckpt, available_now=True).awaitTermination()
    assert sorted(r["value"] for r in spark.read.parquet(sink).collect()) == lines
