"""Batch jobs over raw social-feed deliveries (table ``posts``: seq, arrived_at, body).

``body`` is normally a JSON object with ``text`` and ``lang``; it may also be
truncated, blank, ``keep-alive``, ``null``, ``[]`` or ``{}``.  A record counts
only when the body is a JSON object and the member has the expected JSON type;
everything else is dropped without failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import string_member, with_document
from ..functions.parse import utc_date
from ..operators import relational, text
from ..session import materialize, scratch_path
from ..sources import text as text_io
from ..sources.tables import read_table
from ..streaming.tags import decode, written_posts


def posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


DECODED_POSTS_SQL = """
WITH d AS (
  SELECT seq, arrived_at,
         CASE WHEN json_valid(body) AND json_type(body, '$.text') = 'VARCHAR' THEN body->>'$.text' END AS text,
         CASE WHEN json_valid(body) AND json_type(body, '$.lang') = 'VARCHAR' THEN body->>'$.lang' END AS lang
  FROM posts WHERE json_valid(body) AND json_type(body) = 'OBJECT')
"""

JSON_FIELD_SQL = DECODED_POSTS_SQL + "SELECT seq, lang FROM d WHERE lang IS NOT NULL"


def json_field(spark: SparkSession, root: str, field: str = "lang") -> DataFrame:
    """``seq`` and the string member ``field`` of each well-formed record that has it."""
    value = string_member(F.col("doc"), field)
    return with_document(posts(spark, root)).select("seq", value.alias(field)).where(F.col(field).isNotNull())


HASHTAG_COUNT_SQL = DECODED_POSTS_SQL + r"""
SELECT tag, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_split_to_array(text, '[ \n]')) AS tag FROM d WHERE text IS NOT NULL)
WHERE regexp_full_match(tag, '#[a-z]*')
GROUP BY tag
"""


def hashtag_counts(df: DataFrame) -> DataFrame:
    """Whole-token lowercase hashtags counted over decoded texts."""
    return text.hashtag_count(decode(df).where(F.col("text").isNotNull()), F.col("text"))


def hashtag_count(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count whole-token hashtags and write ``(tag,count)`` lines sorted by tag."""
    counts = hashtag_counts(posts(spark, root))
    out = out or scratch_path(spark, "hashtag-count")
    text_io.write_text(counts, text_io.format_tuple("tag", "n"), out, sort_by=[F.col("tag")])
    raw = spark.read.text(out)
    inner = F.expr("substring(value, 2, length(value) - 2)")
    return raw.select(F.substring_index(inner, ",", 1).alias("tag"),
                      F.substring_index(inner, ",", -1).cast("bigint").alias("n"))


WRITTEN_POSTS_SQL = r"""
WITH j AS (SELECT seq, arrived_at, body FROM posts WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
w AS (SELECT seq, arrived_at, TRY_CAST(body->>'$.id' AS BIGINT) AS id,
             CASE WHEN regexp_full_match(body->>'$.created_at', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                  THEN try_strptime(body->>'$.created_at', '%Y-%m-%dT%H:%M:%SZ') END AS created_at,
             CASE WHEN json_type(body, '$.text') = 'VARCHAR' THEN body->>'$.text' END AS text
      FROM j WHERE json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') AND json_type(body, '$.created_at') = 'VARCHAR'),
written AS (SELECT * FROM w WHERE id IS NOT NULL AND created_at IS NOT NULL)
"""

FEED_DELAY_SQL = WRITTEN_POSTS_SQL + r"""
, d AS (SELECT CAST(created_at AS DATE) AS day, epoch_us(min(arrived_at)) - epoch_us(created_at) AS delay
        FROM written GROUP BY id, created_at),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY delay) AS place, count(*) OVER (PARTITION BY day) AS n FROM d)
SELECT day, any_value(n) AS posts, min(delay) FILTER (WHERE place * 100 >= n * 50) AS delay_p50,
       min(delay) FILTER (WHERE place * 100 >= n * 95) AS delay_p95, min(delay) FILTER (WHERE place * 100 >= n * 99) AS delay_p99
FROM r GROUP BY day
"""


def feed_delay(spark: SparkSession, root: str, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Per day of writing: posts, and percentiles of the microseconds until a post first arrived."""
    written = written_posts(posts(spark, root))
    delays = written.groupBy("id", "created_at").agg(
        (F.min(F.unix_micros("arrived_at")) - F.unix_micros("created_at")).alias("delay"))
    stored = materialize(delays.select(utc_date("created_at").alias("day"), "delay"), "feed-delays")
    found = relational.exact_percentiles(stored, "day", "delay", percents)
    return found.groupBy("day").agg(F.max("n").alias("posts"), *[
        F.max(F.when(F.col("percent") == p, F.col("delay"))).alias(f"delay_p{p}") for p in percents])
