"""Parsers, quarantine and neighbour search on small made-up rows, odd ones included."""

from __future__ import annotations

from corvina.operators import records as R


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_play_lines(spark):
    # Made-up play-count lines with the usual defects.
    lines = _lines(spark, ["1001 7 55", "1002 42 3 ", "1003  4 1", "1004\t5 1", "", "1005 6 NaN",
                           "1006 7", "1001 7 55", "99999999999999999999 1 1"])
    valid, rejected = R.parse_play_lines(lines)
    assert sorted(tuple(r) for r in valid.collect()) == [(1001, 7, 55), (1001, 7, 55), (1002, 42, 3)]
    assert valid.count() + rejected.count() == lines.count()
    totals = {r["artist_id"]: tuple(r)[1:] for r in R.artist_play_totals(valid).collect()}
    assert totals == {7: (110, 1, 2), 42: (3, 1, 1)}


def test_purchases_and_report(spark):
    # Made-up purchase lines: spaces around fields, extra fields, n/a, refunds, short lines.
    lines = _lines(spark, ["u1,pen,2.5,x,x", " u2 , pen , 2.5 , x , x ", "u1,ink,4,x,x,extra", "u3,ink,n/a,x,x",
                           "u4,ink,-1.00,x,x", "u5,pen,1", "", "u6,ink,3,x,,,"])
    valid, rejected = R.parse_purchases(lines)
    got = sorted(tuple(r) for r in valid.collect())
    assert got == [("u1", "ink", 4.0), ("u1", "pen", 2.5), ("u2", "pen", 2.5), ("u4", "ink", -1.0)]
    report = R.purchase_report(valid, rejected).first()
    assert (report["purchases"], report["buyers"], report["revenue"]) == (4, 3, 8.0)
    assert (report["top_product"], report["top_n"], report["rejected"]) == ("ink", 2, 4)


def test_people(spark):
    # Made-up people lines with varying separators and bad ages.
    lines = _lines(spark, ["Ana, 12", "Bo, 13", "Cy,19", "Di,\t20", "Eve,", "Fay, unknown", "", "Gus, 15 "])
    valid, rejected = R.parse_people(lines)
    assert sorted(tuple(r) for r in valid.collect()) == [("Ana", 12), ("Bo", 13), ("Cy", 19), ("Di", 20), ("Gus", 15)]
    assert rejected.count() == 3
