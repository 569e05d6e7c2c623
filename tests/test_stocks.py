"""Stock-quote jobs against DuckDB, plus hand-checked statistics."""

from __future__ import annotations

import os

import pytest

from ridgeline.plans import stocks
from tests.conftest import data_dir
from tests.oracle import assert_same, duck_connect, spark_rows

CASES = [
    (stocks.wide_range_days, stocks.WIDE_RANGE_DAYS_SQL),
    (stocks.flat_days, stocks.FLAT_DAYS_SQL),
    (stocks.stock_rows_in_years, stocks.STOCK_ROWS_IN_YEARS_SQL),
    (stocks.close_between, stocks.CLOSE_BETWEEN_SQL),
    (stocks.stock_arithmetic, stocks.STOCK_ARITHMETIC_SQL),
    (stocks.stock_stable_months, stocks.STOCK_STABLE_MONTHS_SQL),
    (stocks.stock_sparse_months, stocks.STOCK_SPARSE_MONTHS_SQL),
    (stocks.stock_yearly_volume_band, stocks.STOCK_YEARLY_VOLUME_BAND_SQL),
    (stocks.ticker_volume_totals, stocks.TICKER_VOLUME_TOTALS_SQL),
    (stocks.ticker_max_volume, stocks.TICKER_MAX_VOLUME_SQL),
    (stocks.ticker_monthly_crosstab, stocks.TICKER_MONTHLY_CROSSTAB_SQL),
    (stocks.describe_stock_columns, stocks.DESCRIBE_STOCK_COLUMNS_SQL),
    (stocks.top_volume_rows, stocks.TOP_VOLUME_ROWS_SQL),
    (stocks.bottom_volume_rows, stocks.BOTTOM_VOLUME_ROWS_SQL),
    (stocks.top_volume_days, stocks.TOP_VOLUME_DAYS_SQL),
    (stocks.stock_key_violations, stocks.STOCK_KEY_VIOLATIONS_SQL),
    (stocks.stock_export, stocks.STOCK_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    root = os.path.join(data_dir(), scale)
    assert_same(job(spark, root), duck_connect(root), sql)


def test_population_vs_sample_deviation(spark):
    from pyspark.sql import functions as F
    from ridgeline.operators.relational import describe_columns
    df = spark.createDataFrame([(1.0,), (3.0,)], "v double")
    assert spark_rows(df.agg(F.stddev_pop("v")))[0][0] == 1.0
    row = spark_rows(describe_columns(df, ["v"]))[0]
    assert row[0] == "v" and row[1] == 2 and abs(row[3] - 1.414214) < 1e-5


def test_sparse_months_rules(spark, tmp_dir):
    # 19 December rows, 20 January rows and 29 April rows: December and April are sparse.
    rows = ([("T", f"1985-12-{d:02d}") for d in range(1, 20)] + [("T", f"1985-01-{d:02d}") for d in range(1, 21)]
            + [("T", f"1985-04-{d:02d}") for d in range(1, 30)])
    df = spark.createDataFrame([(t, d, 1.0, 1.0, 1.0, 1.0, 5.0, 1.0) for t, d in rows],
                               "ticker string, trade_date string, open float, high float, low float, "
                               "close float, volume float, adj_close float")
    df.write.parquet(os.path.join(tmp_dir, "stock_days.parquet"))
    got = sorted(spark_rows(stocks.stock_sparse_months(spark, tmp_dir)))
    assert got == [("T", "1985-04", 29), ("T", "1985-12", 19)]
