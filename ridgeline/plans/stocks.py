"""Jobs over daily stock quotes (table ``stock_days``).

Columns: ticker, trade_date (text, ``yyyy-MM-dd`` or ``M/d/yyyy``), open, high,
low, close, volume, adj_close (single precision).  Arithmetic is done in
double from the stored values; rows are never deduplicated unless a job says so.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parse import flexible_date
from ..operators import relational
from ..sources import catalog, jdbc
from ..session import work_database
from ..sources.tables import read_table

PRICE_COLUMNS = ["open", "high", "low", "close", "volume", "adj_close"]
KEY = ["ticker", "trade_date"]


def quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stock_days")


def dated(df: DataFrame) -> DataFrame:
    """Add the parsed trade date as ``d``; rows in neither layout are dropped."""
    return df.withColumn("d", flexible_date("trade_date")).where(F.col("d").isNotNull())


def _d(c: str):
    return F.col(c).cast("double")


def daily_closes(df: DataFrame) -> DataFrame:
    """``ticker, d, close``: the greatest finite close of each ticker's day, since nothing marks a corrected one."""
    real = F.col("close").isNotNull() & ~F.isnan("close") & (F.abs("close") < float("inf"))
    return dated(df).where(real).groupBy("ticker", "d").agg(F.max("close").alias("close"))


# --- row filters -----------------------------------------------------------

WIDE_RANGE_DAYS_SQL = """
SELECT ticker, trade_date, high::DOUBLE - low::DOUBLE AS spread FROM stock_days
WHERE high::DOUBLE - low::DOUBLE > 2.0
"""


def wide_range_days(spark: SparkSession, root: str, threshold: float = 2.0) -> DataFrame:
    spread = _d("high") - _d("low")
    return quotes(spark, root).where(spread > threshold).select("ticker", "trade_date", spread.alias("spread"))


FLAT_DAYS_SQL = """
SELECT ticker, trade_date, open FROM stock_days WHERE open IS NOT NULL AND close IS NOT NULL AND open = close
"""


def flat_days(spark: SparkSession, root: str) -> DataFrame:
    df = quotes(spark, root)
    return df.where(F.col("open") == F.col("close")).select("ticker", "trade_date", "open")


STOCK_ROWS_IN_YEARS_SQL = """
WITH d AS (SELECT *, coalesce(try_strptime(trade_date, '%Y-%m-%d'), try_strptime(trade_date, '%m/%d/%Y')) AS d
           FROM stock_days)
SELECT ticker, trade_date, close FROM d WHERE year(d) IN (2010, 2014)
"""


def stock_rows_in_years(spark: SparkSession, root: str, years: tuple[int, ...] = (2010, 2014)) -> DataFrame:
    return dated(quotes(spark, root)).where(F.year("d").isin(*years)).select("ticker", "trade_date", "close")


CLOSE_BETWEEN_SQL = """
SELECT ticker, trade_date, close FROM stock_days WHERE close BETWEEN 10 AND 20
"""


def close_between(spark: SparkSession, root: str, lo: float = 10, hi: float = 20) -> DataFrame:
    return quotes(spark, root).where(F.col("close").between(lo, hi)).select("ticker", "trade_date", "close")


STOCK_ARITHMETIC_SQL = """
SELECT ticker, trade_date,
       close::DOUBLE * close::DOUBLE AS close_squared,
       high::DOUBLE - low::DOUBLE AS spread,
       2 * open::DOUBLE + 1 AS scaled_open,
       volume::DOUBLE / 1000 AS volume_k,
       fmod(volume::DOUBLE, 7) AS volume_mod_7
FROM stock_days
"""


def stock_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Square, difference, multiply-add, division and remainder per row."""
    return quotes(spark, root).select(
        "ticker", "trade_date",
        (_d("close") * _d("close")).alias("close_squared"),
        (_d("high") - _d("low")).alias("spread"),
        (F.lit(2.0) * _d("open") + 1).alias("scaled_open"),
        F.try_divide(_d("volume"), F.lit(1000.0)).alias("volume_k"),
        (_d("volume") % 7).alias("volume_mod_7"))


# --- grouped statistics ----------------------------------------------------

_DATED_SQL = """WITH d AS (SELECT *, coalesce(try_strptime(trade_date, '%Y-%m-%d'),
                                      try_strptime(trade_date, '%m/%d/%Y'))::DATE AS d
           FROM stock_days WHERE d IS NOT NULL)"""

STOCK_STABLE_MONTHS_SQL = _DATED_SQL + """
SELECT ticker, strftime(d, '%Y-%m') AS month, stddev_pop(volume::DOUBLE) AS stddev
FROM d GROUP BY ticker, month
HAVING stddev_pop(volume::DOUBLE) IS NOT NULL AND stddev_pop(volume::DOUBLE) < 1500000
"""


def stock_stable_months(spark: SparkSession, root: str, max_stddev: float = 1_500_000) -> DataFrame:
    """Ticker-months whose daily volume has a population deviation under a limit."""
    df = dated(quotes(spark, root)).withColumn("month", F.date_format("d", "yyyy-MM"))
    stats = df.groupBy("ticker", "month").agg(F.stddev_pop(_d("volume")).alias("stddev"))
    return stats.where(F.col("stddev") < max_stddev)


STOCK_SPARSE_MONTHS_SQL = _DATED_SQL + """
SELECT ticker, strftime(d, '%Y-%m') AS month, count(volume)::BIGINT AS n
FROM d WHERE year(d) BETWEEN 1984 AND 1986
GROUP BY ticker, month, day(last_day(d))
HAVING (day(last_day(d)) = 31 AND count(volume) < 20) OR (day(last_day(d)) <> 31 AND count(volume) < 30)
"""


def stock_sparse_months(spark: SparkSession, root: str, first_year: int = 1984, last_year: int = 1986,
                        long_min: int = 20, short_min: int = 30) -> DataFrame:
    """Ticker-months with too few volume values: under ``long_min`` in 31-day months,
    under ``short_min`` otherwise (February included)."""
    df = dated(quotes(spark, root)).where(F.year("d").between(first_year, last_year))
    df = df.withColumn("month", F.date_format("d", "yyyy-MM")) \
           .withColumn("long_month", F.dayofmonth(F.last_day("d")) == 31)
    counts = df.groupBy("ticker", "month", "long_month").agg(F.count("volume").alias("n"))
    sparse = F.when(F.col("long_month"), F.col("n") < long_min).otherwise(F.col("n") < short_min)
    return counts.where(sparse).select("ticker", "month", "n")


STOCK_YEARLY_VOLUME_BAND_SQL = _DATED_SQL + """
SELECT ticker, year(d)::INTEGER AS year, avg(volume::DOUBLE) AS average
FROM d WHERE year(d) BETWEEN 2000 AND 2099
GROUP BY ticker, year(d)
HAVING avg(volume::DOUBLE) >= 10000000 AND avg(volume::DOUBLE) < 11000000
"""


def stock_yearly_volume_band(spark: SparkSession, root: str, lo: float = 10_000_000,
                             hi: float = 11_000_000) -> DataFrame:
    """Ticker-years from 2000 on whose mean volume lies in [lo, hi)."""
    df = dated(quotes(spark, root)).withColumn("year", F.year("d").cast("int"))
    df = df.where(F.col("year").between(2000, 2099))
    stats = df.groupBy("ticker", "year").agg(F.avg(_d("volume")).alias("average"))
    return stats.where((F.col("average") >= lo) & (F.col("average") < hi))


TICKER_MONTHLY_CROSSTAB_SQL = _DATED_SQL + """
, t AS (SELECT DISTINCT ticker FROM d), m AS (SELECT DISTINCT month(d)::INTEGER AS month_of_year FROM d)
SELECT t.ticker, m.month_of_year,
       (SELECT count(*) FROM d x WHERE x.ticker = t.ticker AND month(x.d) = m.month_of_year)::BIGINT AS n
FROM t, m
"""


def ticker_monthly_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled number of dated rows per ticker and calendar month present in the data."""
    df = dated(quotes(spark, root)).select("ticker", F.month("d").cast("int").alias("month_of_year"))
    return relational.crosstab_zero_filled(df, "ticker", "month_of_year")


TICKER_VOLUME_TOTALS_SQL = """
SELECT ticker, sum(volume::DOUBLE) AS total FROM stock_days GROUP BY ticker
"""


def ticker_volume_totals(spark: SparkSession, root: str) -> DataFrame:
    return quotes(spark, root).groupBy("ticker").agg(F.sum(_d("volume")).alias("total"))


TICKER_MAX_VOLUME_SQL = """
SELECT ticker, max(volume) AS max_volume FROM stock_days GROUP BY ticker HAVING max(volume) IS NOT NULL
"""


def ticker_max_volume(spark: SparkSession, root: str) -> DataFrame:
    stats = quotes(spark, root).groupBy("ticker").agg(F.max("volume").alias("max_volume"))
    return stats.dropna(subset=["max_volume"])


DESCRIBE_STOCK_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c}::DOUBLE) AS min, max({c}::DOUBLE) AS max FROM stock_days"
    for c in PRICE_COLUMNS)


def describe_stock_columns(spark: SparkSession, root: str) -> DataFrame:
    return relational.describe_columns(quotes(spark, root), PRICE_COLUMNS)


# --- rankings --------------------------------------------------------------

_TIE_BREAK = ["ticker", "trade_date", "open", "high", "low", "close", "adj_close"]

TOP_VOLUME_ROWS_SQL = """
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, ticker, trade_date, volume FROM stock_days
WHERE volume IS NOT NULL
WINDOW w AS (ORDER BY volume DESC, ticker NULLS FIRST, trade_date NULLS FIRST, open NULLS FIRST,
             high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, adj_close NULLS FIRST)
QUALIFY row_number() OVER w <= 10
"""


def top_volume_rows(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    df = quotes(spark, root).where(F.col("volume").isNotNull())
    order = [F.col("volume").desc()] + [F.col(c).asc_nulls_first() for c in _TIE_BREAK]
    return relational.top_k(df, order, k).select("rank", "ticker", "trade_date", "volume")


BOTTOM_VOLUME_ROWS_SQL = """
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, ticker, trade_date, volume FROM stock_days
WINDOW w AS (ORDER BY volume NULLS FIRST, ticker NULLS FIRST, trade_date NULLS FIRST, open NULLS FIRST,
             high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, adj_close NULLS FIRST)
QUALIFY row_number() OVER w <= 10
"""


def bottom_volume_rows(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in ["volume"] + _TIE_BREAK]
    return relational.top_k(quotes(spark, root), order, k).select("rank", "ticker", "trade_date", "volume")


TOP_VOLUME_DAYS_SQL = """
SELECT ticker, trade_date, volume FROM stock_days WHERE volume = (SELECT max(volume) FROM stock_days)
"""


def top_volume_days(spark: SparkSession, root: str) -> DataFrame:
    return relational.rows_at_max(quotes(spark, root), "volume").select("ticker", "trade_date", "volume")


STOCK_MONTHLY_RETURNS_SQL = _DATED_SQL + """
, c AS (SELECT ticker, strftime(d, '%Y-%m') AS month, d, max(close) AS close FROM d
        WHERE close IS NOT NULL AND NOT isnan(close) GROUP BY ALL),
m AS (SELECT ticker, month, arg_min(close, d) AS first_close, arg_max(close, d) AS last_close FROM c GROUP BY ALL)
SELECT *, CASE WHEN first_close <> 0 THEN (last_close::DOUBLE - first_close) / first_close::DOUBLE END AS monthly_return
FROM m
"""


def stock_monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """First and last close of every ticker's month and the return between them.

    Of several closes on one day the greatest counts.  Both ends come from one
    partially aggregated pass; the return is NULL where the first close is 0.
    """
    closes = (dated(quotes(spark, root)).where(F.col("close").isNotNull() & ~F.isnan("close"))
              .select("ticker", F.date_format("d", "yyyy-MM").alias("month"), "d", "close"))
    ends = closes.groupBy("ticker", "month").agg(F.min(F.struct("d", (-F.col("close")).alias("negated"))).alias("a"),
                                                 F.max(F.struct("d", "close")).alias("b"))
    return (ends.select("ticker", "month", (-F.col("a.negated")).alias("first_close"),
                        F.col("b.close").alias("last_close"))
            .withColumn("monthly_return", F.try_divide(_d("last_close") - _d("first_close"), _d("first_close"))))


# --- key checks and export -------------------------------------------------

STOCK_KEY_VIOLATIONS_SQL = """
WITH k AS (
  SELECT ticker, trade_date, count(*) AS rows_n,
         count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                           OR volume IS NULL OR adj_close IS NULL) AS null_n
  FROM stock_days GROUP BY ticker, trade_date)
SELECT ticker, trade_date, 'duplicate_key' AS problem, rows_n::BIGINT AS n FROM k WHERE rows_n > 1
UNION ALL
SELECT ticker, trade_date, 'null_value' AS problem, null_n::BIGINT AS n FROM k WHERE null_n > 0
"""


def stock_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return relational.key_violations(quotes(spark, root), KEY, PRICE_COLUMNS)


STOCK_EXPORT_SQL = """
SELECT * FROM stock_days s
WHERE (SELECT count(*) FROM stock_days t WHERE t.ticker = s.ticker AND t.trade_date = s.trade_date) = 1
  AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND volume IS NOT NULL AND adj_close IS NOT NULL
"""

DAILY_CLOSES_SQL = """
WITH q AS (SELECT ticker, close, CAST(coalesce(try_strptime(trade_date, '%Y-%m-%d'), try_strptime(trade_date, '%m/%d/%Y'))
                                      AS DATE) AS d FROM stock_days),
c AS (SELECT ticker, d, max(close) AS close FROM q WHERE d IS NOT NULL AND isfinite(close) GROUP BY ALL)
"""

TICKER_WORST_FALLS_SQL = DAILY_CLOSES_SQL + """
, p AS (SELECT x.ticker, x.d AS peak_date, y.d AS low_date, x.close AS peak_close, y.close AS low_close,
               (x.close::DOUBLE - y.close::DOUBLE) / x.close::DOUBLE AS fall
        FROM c x JOIN c y ON x.ticker = y.ticker AND x.d <= y.d WHERE x.close > 0 AND y.close > 0)
SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fall DESC, low_date, peak_close DESC, peak_date) = 1
"""


def ticker_worst_falls(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Each ticker's greatest relative loss between a day and a later one."""
    closes = daily_closes(quotes(spark, root)).where("close > 0")
    peak = F.struct("close", (-F.unix_date("d")).alias("day"))
    seen = relational.running_values(closes, ["ticker"], [F.col("d")], {"peak": ("max", peak)}, partitions)
    fall = (_d("peak.close") - _d("close")) / _d("peak.close")
    worst = F.min(F.struct((-fall).alias("rise"), "d", (-F.col("peak.close")).alias("peak"), (-F.col("peak.day")).alias("day"), "close"))
    return seen.groupBy("ticker").agg(worst.alias("w")).select(
        "ticker", F.date_from_unix_date("w.day").alias("peak_date"), F.col("w.d").alias("low_date"),
        (-F.col("w.peak")).alias("peak_close"), F.col("w.close").alias("low_close"), F.abs("w.rise").alias("fall"))


PORTFOLIO_VALUE_SQL = DAILY_CLOSES_SQL + """
, days AS (SELECT DISTINCT d FROM c), tickers AS (SELECT DISTINCT ticker FROM c),
held AS (SELECT days.d, t.ticker, c.close, c.d AS quoted FROM days CROSS JOIN tickers t
         ASOF JOIN c ON c.ticker = t.ticker AND c.d <= days.d)
SELECT d AS trade_date, count(*) AS tickers, count(*) FILTER (WHERE quoted < d) AS carried, sum(close::DOUBLE) AS total_value
FROM held GROUP BY d
"""


def portfolio_value(spark: SparkSession, root: str) -> DataFrame:
    """Daily value of one share of every ticker, each at its latest close so far.

    A close changes the value by its difference from the ticker's previous one,
    so days are summed up on their own and no ticker is repeated for days without a quote.
    """
    before = F.lag(_d("close")).over(Window.partitionBy("ticker").orderBy("d"))
    changes = daily_closes(quotes(spark, root)).select("d", (_d("close") - F.coalesce(before, F.lit(0.0))).alias("change"),
                                                       before.isNull().cast("long").alias("new"))
    days = changes.groupBy("d").agg(F.sum("change").alias("change"), F.sum("new").alias("new"), F.count(F.lit(1)).alias("quoted"))
    total = relational.running_totals(days, [F.col("d")], ["change", "new"])
    return total.select(F.col("d").alias("trade_date"), F.col("new_upto").alias("tickers"),
                        (F.col("new_upto") - F.col("quoted")).alias("carried"), F.col("change_upto").alias("total_value"))


#: About how many tasks read a database table back.
READ_TASKS = 16

# Column names are quoted: the JDBC writer quotes them too, and OPEN is reserved.
STOCK_TABLE_DDL = """CREATE TABLE {table} (
  "ticker" VARCHAR(256) NOT NULL, "trade_date" VARCHAR(32) NOT NULL,
  "open" REAL NOT NULL, "high" REAL NOT NULL, "low" REAL NOT NULL, "close" REAL NOT NULL,
  "volume" REAL NOT NULL, "adj_close" REAL NOT NULL,
  PRIMARY KEY ("ticker", "trade_date"))"""


def export_quotes(spark: SparkSession, quotes_df: DataFrame, url: str, table: str,
                  properties: dict[str, str] | None = None, warehouse_table: str | None = None,
                  database: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Stage quotes in a warehouse table, report violations, export valid rows.

    Returns (violations, rows read back from the database table).  The violations
    are stored next to the warehouse table, as ``<name>_violations``.  The database
    table is created with the primary key and NOT NULL rules, so an invalid row
    could not enter it; only rows passing both checks are appended.
    """
    database = database or work_database(spark)
    warehouse_table = warehouse_table or f"quotes_{uuid.uuid4().hex[:10]}"
    staged_name = f"`{database}`.`{warehouse_table}`"
    catalog.load_table(quotes_df, staged_name, mode="errorifexists")
    staged = spark.table(staged_name)
    report_name = f"`{database}`.`{warehouse_table}_violations`"
    catalog.load_table(relational.key_violations(staged, KEY, PRICE_COLUMNS), report_name, mode="errorifexists")
    valid = relational.valid_by_key(staged, KEY, PRICE_COLUMNS)
    jdbc.execute_ddl(spark, url, STOCK_TABLE_DDL.format(table=table), properties)
    jdbc.jdbc_export(valid, url, table, properties)
    # One row per year; the text before the day also cuts dates written otherwise.
    years = [r.year for r in staged.select(F.left("trade_date", F.lit(4)).alias("year")).distinct().orderBy("year").collect()]
    cuts = years[1::max(1, len(years) // READ_TASKS)]
    back = jdbc.jdbc_import_text_ranges(spark, url, table, "trade_date", cuts, properties)
    return spark.table(report_name), jdbc.cast_like(back, quotes_df.schema)


DERBY_DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def private_database_url(name: str) -> str:
    """An in-memory embedded database only this process can see (no server)."""
    return f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:12]};create=true"


def stock_export(spark: SparkSession, root: str, url: str | None = None,
                 properties: dict[str, str] | None = None) -> DataFrame:
    """Export valid quotes to a database table and return what the table holds."""
    url = url or private_database_url("quotes")
    props = properties if properties is not None else DERBY_DRIVER
    _, back = export_quotes(spark, quotes(spark, root), url, "STOCK_DAYS", props)
    return back
