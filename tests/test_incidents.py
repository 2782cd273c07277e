"""Bursts of errors and recoveries per host, with late lines, repeats and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from corvina.streaming import incidents, logs

START = dt.datetime(2026, 3, 2)


def _at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def _line(minutes: float, host: str, message: str) -> str:
    return f"{_at(minutes).isoformat(timespec='milliseconds')}Z {host} svc[1]: {message}"


@pytest.fixture
def replay(spark):
    """Feeds lists of made-up lines to a stream, one file each; every call resumes the job from its checkpoint."""
    base = tempfile.mkdtemp(prefix="incidents-test-")
    source, sink, checkpoint = (os.path.join(base, x) for x in ("source", "sink", "checkpoint"))
    arrived = iter(range(10_000))

    def run(start, schema, *files):
        for lines in files:
            spark.createDataFrame([(_at(next(arrived)), line) for line in lines], logs.LOG_SCHEMA) \
                .coalesce(1).write.mode("append").parquet(source)
        start(lambda: logs.read_log_files(spark, source), sink, checkpoint).awaitTermination()
        return sorted(map(tuple, spark.read.schema(schema).parquet(sink).collect()), key=repr)

    return run


END = [_line(600, "other", "end of the made-up log")]


def _bursts(read, sink, checkpoint):
    return incidents.error_bursts(read(), sink, checkpoint, available_now=True)


def _recoveries(read, sink, checkpoint):
    return incidents.error_recoveries(read(), read(), sink, checkpoint, available_now=True)


def test_late_line_joins_two_bursts(replay):
    first = [_line(0, "a", "error 1"), _line(8, "a", "error 2"), _line(0, "b", "error"), _line(5, "b", "error")]
    assert replay(_bursts, incidents.BURST_SCHEMA, first) == []
    # After a restart, a line that is 96 minutes late closes the gap of host a; host b's lines are exactly 5 minutes apart.
    late = [_line(100, "a", "fine"), _line(4, "a", "error late"), _line(4, "a", "error late"), "error without a time"]
    rows = replay(_bursts, incidents.BURST_SCHEMA, late, END)
    assert rows == sorted([("a", _at(0), _at(8), 4), ("b", _at(0), _at(0), 1), ("b", _at(5), _at(5), 1)], key=repr)


def test_recoveries_survive_a_restart(replay):
    errors = [_line(1, "a", "error x"), _line(1, "a", "error x"), _line(2, "a", "no ERROR here"), _line(1, "b", "error y"),
              _line(30, "c", "error z"), _line(30, "c", "fine")]
    assert replay(_recoveries, incidents.RECOVERY_SCHEMA, errors, [_line(11, "a", "fine"), _line(12, "b", "fine")]) == []
    # A late line is an earlier recovery; that of host b comes after 11 minutes, that of c at the error's own time.
    later = [_line(90, "d", "fine"), _line(9.5, "a", "fine"), errors[0]]
    rows = replay(_recoveries, incidents.RECOVERY_SCHEMA, later, END)
    assert rows == sorted([(errors[0], "a", _at(1), _at(9.5)), (errors[3], "b", _at(1), None),
                           (errors[4], "c", _at(30), None)], key=repr)


def test_recoveries_at_the_ends_of_the_time_span(replay):
    errors = [_line(0.999, "a", "error x"), _line(20, "b", "error y")]
    healthy = [_line(10.999, "a", "fine"), _line(30.001, "b", "fine")]
    rows = replay(_recoveries, incidents.RECOVERY_SCHEMA, errors + healthy, END)
    assert [r[3] for r in rows] == [_at(10.999), None]


def test_recoveries_in_a_crowded_minute_are_not_joined(spark, replay, monkeypatch):
    """A host's errors and its other lines meet in one row for each minute, not pair by pair."""
    errors = [_line(3 + i / 1000, "a", f"error {i}") for i in range(50)]
    healthy = [_line(3 + i / 1000, "a", "fine") for i in range(0, 50, 7)] + [_line(12, "a", "fine"), _line(13.01, "a", "fine")]
    joins = []
    join = type(spark.range(1)).join
    monkeypatch.setattr(type(spark.range(1)), "join", lambda *args, **kwargs: joins.append(1) or join(*args, **kwargs))
    rows = replay(_recoveries, incidents.RECOVERY_SCHEMA, errors + healthy, END)
    expected = {line: _at(min((i + 7 - i % 7) / 1000 + 3, 3.049) if i < 49 else 12) for i, line in enumerate(errors)}
    assert not joins and {r[0]: r[3] for r in rows} == expected
