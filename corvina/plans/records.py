"""Jobs over raw line tables: play counts, purchases and people.

Parsing jobs write the typed records and the quarantined lines as tables, by
default to the shared scratch folder, and return the typed records as written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.operators import lines as L
from corvina.operators import listeners as LI
from corvina.operators import records as R
from corvina.operators.baskets import bought_together
from corvina.operators.samples import sample_per_group
from corvina.session import scratch_path
from corvina.sources.tables import read_table

log = logging.getLogger(__name__)


def play_token_lengths(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """All single-space tokens of the play lines, and those exactly ``n`` characters long."""
    return L.token_length_counts(read_table(spark, data_dir, "play_lines"), n)


def play_tokens_by_length(spark: SparkSession, data_dir: str, m: int = 100) -> DataFrame:
    """The play lines' tokens grouped by length, with the ``m`` smallest distinct tokens."""
    return L.tokens_by_length(read_table(spark, data_dir, "play_lines"), m)


def write_parsed(valid: DataFrame, rejected: DataFrame, output: str | None,
                 quarantine: str | None) -> DataFrame:
    """Write the typed rows and the rejected lines, log how many there are, return the typed rows."""
    spark = valid.sparkSession
    output = output or scratch_path(spark, "parsed-lines")
    quarantine = quarantine or scratch_path(spark, "rejected-lines")
    rejected.write.mode("overwrite").parquet(quarantine)
    valid.write.mode("overwrite").parquet(output)
    written = spark.read.schema(valid.schema).parquet(output)
    log.info("%d valid lines in %s, %d rejected in %s", written.count(), output,
             spark.read.schema(rejected.schema).parquet(quarantine).count(), quarantine)
    return written


def parse_play_lines(spark: SparkSession, data_dir: str, output: str | None = None,
                     quarantine: str | None = None) -> DataFrame:
    """Typed ``user_id, artist_id, plays`` records from the raw play lines; bad lines set aside."""
    valid, rejected = R.parse_play_lines(read_table(spark, data_dir, "play_lines"))
    return write_parsed(valid, rejected, output, quarantine)


def artist_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total plays, distinct listeners and valid lines per artist."""
    valid, _ = R.parse_play_lines(read_table(spark, data_dir, "play_lines"))
    return R.artist_play_totals(valid)


def parse_purchases(spark: SparkSession, data_dir: str, output: str | None = None,
                    quarantine: str | None = None) -> DataFrame:
    """Typed ``buyer, product, amount`` records from the raw purchase lines."""
    valid, rejected = R.parse_purchases(read_table(spark, data_dir, "purchase_lines"))
    return write_parsed(valid, rejected, output, quarantine)


def purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, distinct buyers, revenue, top product and rejected lines, in one row."""
    valid, rejected = R.parse_purchases(read_table(spark, data_dir, "purchase_lines"))
    return R.purchase_report(valid, rejected)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that buyers of certain others also buy, as rules for offers and shelf planning."""
    valid, _ = R.parse_purchases(read_table(spark, data_dir, "purchase_lines"))
    return bought_together(valid)


def parse_people(spark: SparkSession, data_dir: str, output: str | None = None,
                 quarantine: str | None = None) -> DataFrame:
    """Typed ``name, age`` records from the raw people lines."""
    valid, rejected = R.parse_people(read_table(spark, data_dir, "people_lines"))
    return write_parsed(valid, rejected, output, quarantine)


PEOPLE_IN_AGE_RANGE = "SELECT concat('Name: ', name) AS line FROM {table} WHERE age BETWEEN :lo AND :hi"


def people_age_range(spark: SparkSession, data_dir: str, lo: int = 13, hi: int = 19,
                     table: str = "people") -> DataFrame:
    """Register the people records as a table and select names aged ``lo`` to ``hi`` with SQL."""
    valid, _ = R.parse_people(read_table(spark, data_dir, "people_lines"))
    valid.createOrReplaceTempView(table)
    return spark.sql(PEOPLE_IN_AGE_RANGE.format(table=table), args={"lo": lo, "hi": hi})


def shared_listeners(spark: SparkSession, data_dir: str, artist: int = 1, summaries: str | None = None) -> DataFrame:
    """Estimated listeners of every other artist, and how many of them ``artist`` has too.

    Without ``summaries``, the play lines are summed up first, in the shared
    scratch folder; other artists are then answered from the logged path, and new lines can be added to it.
    """
    if summaries is None:
        summaries = scratch_path(spark, "listener-summaries")
        LI.add_listeners(R.parse_play_lines(read_table(spark, data_dir, "play_lines"))[0], summaries)
        log.info("listener summaries written to %s", summaries)
    return LI.shared_listeners(spark, summaries, artist)


def artist_play_sample(spark: SparkSession, data_dir: str, k: int = 100, seed: int = 42) -> DataFrame:
    """A fair sample of up to ``k`` play records of each artist."""
    return sample_per_group(R.parse_play_lines(read_table(spark, data_dir, "play_lines"))[0], "artist_id", k, seed)


# ------------------------------------------------------- equivalent SQL
# Plain SQL statements of what the jobs return, over the raw line tables.

_PLAY_TOKENS = """t AS (SELECT unnest(CASE WHEN value <> '' AND st = '' THEN []::VARCHAR[]
                               ELSE string_split(st, ' ') END) AS token
       FROM (SELECT value, regexp_replace(value, ' +$', '') AS st FROM play_lines))"""

PLAY_TOKEN_LENGTHS_SQL = f"""WITH {_PLAY_TOKENS}
SELECT count(*) AS total, count(*) FILTER (WHERE length(token) = 2) AS matching FROM t"""

PLAY_TOKENS_BY_LENGTH_SQL = f"""WITH {_PLAY_TOKENS}
SELECT CAST(length(token) AS INTEGER) AS len, count(*) AS n_tokens, count(DISTINCT token) AS n_distinct,
       list_sort(list(DISTINCT token))[1:100] AS tokens
FROM t GROUP BY length(token)"""

_PLAYS = """v AS (SELECT TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS artist_id,
              TRY_CAST(f[3] AS BIGINT) AS plays
       FROM (SELECT string_split(b, ' ') AS f FROM
             (SELECT regexp_replace(value, ' +$', '') AS b FROM play_lines)
             WHERE regexp_full_match(b, '[0-9]+ [0-9]+ [0-9]+'))
       WHERE TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
         AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL)"""

PARSE_PLAY_LINES_SQL = f"WITH {_PLAYS} SELECT user_id, artist_id, plays FROM v"

ARTIST_PLAY_TOTALS_SQL = f"""WITH {_PLAYS}
SELECT artist_id, sum(plays) AS plays, count(DISTINCT user_id) AS listeners, count(*) AS lines
FROM v GROUP BY artist_id"""

_PURCHASES = """f AS (SELECT value, list_transform(CASE WHEN value <> '' AND st = '' THEN []::VARCHAR[]
                     ELSE string_split(st, ',') END, lambda x: trim(x, ' ' || chr(9))) AS f
       FROM (SELECT value, regexp_replace(value, ',+$', '') AS st FROM purchase_lines)),
ok AS (SELECT value, len(f) >= 5 AND regexp_full_match(f[3], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
              AND TRY_CAST(f[3] AS DOUBLE) IS NOT NULL AS valid,
              f[1] AS buyer, f[2] AS product, TRY_CAST(f[3] AS DOUBLE) AS amount FROM f)"""

PARSE_PURCHASES_SQL = f"WITH {_PURCHASES} SELECT buyer, product, amount FROM ok WHERE valid"

PURCHASE_REPORT_SQL = f"""WITH {_PURCHASES},
v AS (SELECT * FROM ok WHERE valid),
top AS (SELECT product, count(*) AS n FROM v GROUP BY product ORDER BY n DESC, product LIMIT 1)
SELECT (SELECT count(*) FROM v) AS purchases, (SELECT count(DISTINCT buyer) FROM v) AS buyers,
       (SELECT sum(amount) FROM v) AS revenue, (SELECT product FROM top) AS top_product,
       (SELECT n FROM top) AS top_n, (SELECT count(*) FROM ok WHERE NOT valid) AS rejected"""

_PEOPLE = """f AS (SELECT CASE WHEN value <> '' AND st = '' THEN []::VARCHAR[] ELSE string_split(st, ',') END AS f
       FROM (SELECT value, regexp_replace(value, ',+$', '') AS st FROM people_lines)),
a AS (SELECT f[1] AS name, regexp_replace(f[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS age_text
      FROM f WHERE len(f) >= 2),
v AS (SELECT name, TRY_CAST(age_text AS INTEGER) AS age FROM a
      WHERE regexp_full_match(age_text, '[+-]?[0-9]+') AND TRY_CAST(age_text AS INTEGER) IS NOT NULL)"""

PARSE_PEOPLE_SQL = f"WITH {_PEOPLE} SELECT name, age FROM v"

PEOPLE_AGE_RANGE_SQL = f"WITH {_PEOPLE} SELECT 'Name: ' || name AS line FROM v WHERE age BETWEEN 13 AND 19"
