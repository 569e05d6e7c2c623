"""Jobs over landed text files (table ``log_lines``: file_name, line_no, landed_at, line).

A file may land twice unchanged, so every job that counts lines first keeps one
row per (file_name, line_no).
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numbers import is_prime
from ..functions.parse import utc_instant
from ..functions.tokens import whitespace_words
from ..operators import relational, text
from ..session import materialize, scratch_path
from ..sources import text as text_io
from ..sources.tables import read_table

SOURCE_LINE_KEY = ["file_name", "line_no"]
# Integer words: an optional minus sign, then ASCII digits only.
SIGNED_DIGITS = r"\A-?[0-9]+\z"


def source_lines(spark: SparkSession, root: str, cols: tuple[str, ...] = ("line",)) -> DataFrame:
    """Distinct source lines: one row per (file_name, line_no)."""
    lines = read_table(spark, root, "log_lines")
    return lines.dropDuplicates(SOURCE_LINE_KEY).select(*cols)


# --- word counts -----------------------------------------------------------

def word_counts(lines: DataFrame) -> DataFrame:
    return text.word_count(lines, "line")


TEXT_WORD_COUNT_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM log_lines)
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines)
GROUP BY word
"""


def text_word_count_job(spark: SparkSession, folder: str, out: str, replace: bool = False) -> DataFrame:
    """Count every word in a folder of text files; write ``word<TAB>count`` lines.

    With ``replace`` old output at ``out`` is replaced; otherwise an existing
    ``out`` is an error.  Returns the counts read back from the written files,
    so the result is exactly what was published.
    """
    lines = text_io.read_lines(spark, folder).withColumnRenamed("value", "line")
    counts = word_counts(lines)
    text_io.write_text(counts, text_io.format_tab("word", "n"), out,
                       mode="overwrite" if replace else "errorifexists")
    return read_tab_counts(spark, out, "word")


def read_tab_counts(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Parse ``key<TAB>count`` lines back into (key, n)."""
    raw = spark.read.text(path)
    cut = F.length("value") - F.locate("\t", F.reverse("value"))
    return raw.select(F.substring("value", F.lit(1), cut).alias(key),
                      F.substring_index("value", "\t", -1).cast("bigint").alias("n"))


TOP_WORDS_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM log_lines),
counts AS (
  SELECT word, count(*)::BIGINT AS n
  FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines)
  GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM counts ORDER BY n DESC, word LIMIT 10
"""


def top_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent whitespace-separated words over distinct source lines."""
    counts = word_counts(source_lines(spark, root))
    ranked = relational.top_k(counts, [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("rank", "word", "n")


PREFIX_WORD_COUNT_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM log_lines)
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines)
WHERE left(word, 1) IN ('a', 'A')
GROUP BY word
"""


def prefix_word_count(spark: SparkSession, root: str, prefix: str = "a", out: str | None = None) -> DataFrame:
    """Words starting with ``prefix`` in either case, each spelling counted apart.

    Writes ``word<TAB>count`` lines to ``out`` (a fresh folder under the
    checkpoint root when not given) and returns the counts read back.
    """
    # Repeated lines are told apart by their keys, so only matching words move.
    found = read_table(spark, root, "log_lines").select(*SOURCE_LINE_KEY, text.prefix_words("line", prefix).alias("words"))
    once = found.where(F.size("words") > 0).dropDuplicates(SOURCE_LINE_KEY)
    counts = text.count_tokens(text.explode_tokens(once, F.col("words")))
    out = out or scratch_path(spark, "prefix-word-count")
    text_io.write_text(counts, text_io.format_tab("word", "n"), out)
    return read_tab_counts(spark, out, "word")


# --- integers and primes ---------------------------------------------------

PRIME_FLAGS_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, line FROM log_lines),
words AS (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS w FROM lines),
vals AS (SELECT DISTINCT TRY_CAST(w AS INTEGER) AS value FROM words
         WHERE regexp_full_match(w, '-?[0-9]+') AND TRY_CAST(w AS INTEGER) IS NOT NULL)
SELECT value,
       value >= 2 AND NOT EXISTS (
         SELECT 1 FROM range(2, CAST(floor(sqrt(value)) AS BIGINT) + 1) t(d) WHERE value % d = 0
       ) AS is_prime
FROM vals
"""


def prime_flags(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct 32-bit integer word in the files, flagged prime or not.

    Only values are made distinct, so files that landed twice need no earlier
    step and the trial division runs once per value however often it occurs.
    """
    words = read_table(spark, root, "log_lines").select(F.explode(whitespace_words("line")).alias("w"))
    ints = words.where(F.col("w").rlike(SIGNED_DIGITS)).select(F.col("w").try_cast("int").alias("value"))
    values = ints.where(F.col("value").isNotNull()).distinct()
    return values.select("value", is_prime("value").alias("is_prime"))


# --- index, merge, head/tail, append ---------------------------------------

INVERTED_INDEX_SQL = r"""
WITH pairs AS (
  SELECT DISTINCT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word, file_name FROM log_lines)
SELECT word, list_sort(list(file_name)) AS files FROM pairs GROUP BY word
"""


def inverted_index(spark: SparkSession, root: str) -> DataFrame:
    """For each word, the sorted distinct file names whose lines contain it."""
    lines = read_table(spark, root, "log_lines").select("file_name", "line")
    return text.inverted_index(lines, "line", "file_name")


CONSOLIDATE_LOG_FILES_SQL = """
SELECT line FROM (SELECT DISTINCT file_name, line_no, line FROM log_lines)
"""


def consolidate_log_files(spark: SparkSession, root: str, num_files: int = 4,
                          out: str | None = None) -> DataFrame:
    """Merge every landed file into one folder of exactly ``num_files`` text files."""
    out = out or scratch_path(spark, "consolidated-logs")
    text_io.consolidate(source_lines(spark, root), out, num_files)
    return spark.read.text(out).select(F.col("value").alias("line"))


LOG_HEAD_TAIL_SQL = """
WITH lines AS (SELECT DISTINCT file_name, line_no, landed_at, line FROM log_lines),
head AS (SELECT 'head' AS part, CAST(row_number() OVER (ORDER BY landed_at, file_name, line_no) AS INTEGER) AS rank,
                file_name, line_no, line FROM lines ORDER BY landed_at, file_name, line_no LIMIT 5),
tail AS (SELECT 'tail' AS part, CAST(6 - row_number() OVER (ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS INTEGER) AS rank,
                file_name, line_no, line FROM lines ORDER BY landed_at DESC, file_name DESC, line_no DESC LIMIT 5)
SELECT * FROM head UNION ALL SELECT * FROM tail
"""


def log_head_tail(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """First and last ``n`` lines under (landed_at, file_name, line_no).

    Both ends are top-k selections (no full sort).  Tail ranks count up to the
    very last line, which gets rank ``n``.
    """
    lines = source_lines(spark, root, ("file_name", "line_no", "landed_at", "line"))
    ends = relational.head_tail(lines, ["landed_at", "file_name", "line_no"], n)
    return ends.select("part", "rank", "file_name", "line_no", "line")


APPEND_ROWS_SQL = """
SELECT file_name, line_no, landed_at, line FROM log_lines
UNION ALL
SELECT file_name, line_no, landed_at, line FROM log_lines WHERE landed_at < TIMESTAMPTZ '2026-03-08 00:00:00+00'
"""


def append_rows(spark: SparkSession, root: str, cutoff: str = "2026-03-08 00:00:00",
                path: str | None = None) -> DataFrame:
    """Build a dataset of lines landed before ``cutoff`` (UTC), append every row, read back."""
    lines = read_table(spark, root, "log_lines")
    path = path or scratch_path(spark, "appended-lines")
    before = lines.where(F.col("landed_at") < utc_instant(cutoff))
    before.write.mode("errorifexists").parquet(path)
    text_io.append_to(lines, path)
    return spark.read.parquet(path).select("file_name", "line_no", "landed_at", "line")


# --- ranked search -----------------------------------------------------------

SEARCHES = ("the café", "all or nothing", "déjà vu 🔥")

LOG_SEARCH_SQL = r"""
WITH q AS (SELECT unnest(['the café', 'all or nothing', 'déjà vu 🔥']) AS query),
terms AS (SELECT DISTINCT query, unnest(string_split(query, ' ')) AS word FROM q),
l AS (SELECT file_name, line_no, regexp_extract_all(lower(any_value(line)), '[^ \t\n\r\f]+') AS words
      FROM log_lines GROUP BY file_name, line_no),
totals AS (SELECT count(*) AS n, avg(len(words)) AS m FROM l),
f AS (SELECT file_name, line_no, len(words) AS w, word, count(*) AS f
      FROM (SELECT *, unnest(words) AS word FROM l) WHERE word IN (SELECT word FROM terms) GROUP BY ALL),
d AS (SELECT word, count(*) AS d FROM f GROUP BY word),
s AS (SELECT query, file_name, line_no, round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * w / m)), 6) AS score
      FROM terms JOIN f USING (word) JOIN d USING (word), totals GROUP BY ALL)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, file_name, line_no) AS INTEGER) AS rank,
       file_name, line_no, score FROM s QUALIFY rank <= 10
"""


def log_search(spark: SparkSession, root: str, queries: tuple[str, ...] = SEARCHES, k: int = 10) -> DataFrame:
    """For each query, the ``k`` lines that match its words best (BM25 with k1 = 1.2 and b = 0.75).

    A line is read once and leaves the scan as its length and a count per query
    word; the words' weights are a one-row aggregate of those.
    """
    searched = {q: list(dict.fromkeys(re.findall(r"[^ \t\n\r\f]+", q.lower()))) for q in dict.fromkeys(queries)}
    terms = sorted({word for words in searched.values() for word in words})
    if not terms:
        return spark.createDataFrame([], "query string, rank int, file_name string, line_no int, score double")
    split = read_table(spark, root, "log_lines").select(
        *SOURCE_LINE_KEY, whitespace_words(F.lower("line")).alias("words"))

    def occurrences(term: str) -> Column:
        return F.size(F.filter("words", lambda word: word == term))

    held = [occurrences(term).alias(f"f{i}") for i, term in enumerate(terms)]
    lines = materialize(split.select(*SOURCE_LINE_KEY, F.size("words").alias("w"), *held).dropDuplicates(SOURCE_LINE_KEY),
                        "searched-lines")
    totals = lines.agg(F.count(F.lit(1)).alias("n"), F.avg("w").alias("m"),
                       *[F.count_if(F.col(f"f{i}") > 0).alias(f"d{i}") for i in range(len(terms))]).first()
    places = {term: i for i, term in enumerate(terms)}
    scores = []
    for query, words in searched.items():
        score = F.lit(0.0)
        for i in map(places.get, words):
            f, weight = F.col(f"f{i}"), math.log(1 + (totals.n - totals[f"d{i}"] + 0.5) / (totals[f"d{i}"] + 0.5))
            score += F.lit(weight * 2.2) * f / (f + 0.3 + 0.9 * F.col("w") / F.lit(totals.m or 1.0))
        scores.append(F.struct(F.lit(query).alias("query"), F.round(score, 6).alias("score"),
                               F.greatest(F.lit(0), *[F.col(f"f{places[w]}") for w in words]).alias("found")))
    matches = lines.select(*SOURCE_LINE_KEY, F.explode(F.array(*scores)).alias("s")).where("s.found > 0").select(
        "s.query", *SOURCE_LINE_KEY, "s.score")
    best = Window.partitionBy("query").orderBy(F.desc("score"), *SOURCE_LINE_KEY)
    return (matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query", F.col("rank").cast("int").alias("rank"), *SOURCE_LINE_KEY, "score"))
