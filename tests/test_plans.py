"""Physical plans: filters reach the scan, columns are pruned, hot keys aggregate in two levels."""

from __future__ import annotations

from corvina.plans import newsgroups


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_group_filter_and_projection_reach_the_scan(spark, sf001):
    plan = _plan(newsgroups.word_counts(spark, sf001, group="rec.sport.curling"))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and all("StartsWith(path" in s for s in scans)
    assert all("ReadSchema: struct<path:string,content:string>" in s for s in scans)
