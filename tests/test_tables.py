"""Restaurant and census jobs against DuckDB."""

from __future__ import annotations

import os

import pytest

from ridgeline.plans import census, restaurants
from tests.conftest import data_dir
from tests.oracle import assert_same, duck_connect, spark_rows

CASES = [
    (restaurants.restaurant_city_counts, restaurants.RESTAURANT_CITY_COUNTS_SQL),
    (restaurants.city_restaurants, restaurants.CITY_RESTAURANTS_SQL),
    (restaurants.cuisine_count_histogram, restaurants.CUISINE_COUNT_HISTOGRAM_SQL),
    (restaurants.restaurant_labels, restaurants.RESTAURANT_LABELS_SQL),
    (restaurants.restaurant_rating_bands, restaurants.RESTAURANT_RATING_BANDS_SQL),
    (restaurants.pricey_poor_restaurants, restaurants.PRICEY_POOR_RESTAURANTS_SQL),
    (restaurants.dollar_currency_count, restaurants.DOLLAR_CURRENCY_COUNT_SQL),
    (restaurants.restaurant_chains, restaurants.RESTAURANT_CHAINS_SQL),
    (restaurants.full_service_excellent, restaurants.FULL_SERVICE_EXCELLENT_SQL),
    (restaurants.country_rating_crosstab, restaurants.COUNTRY_RATING_CROSSTAB_SQL),
    (restaurants.excellent_votes_by_country, restaurants.EXCELLENT_VOTES_BY_COUNTRY_SQL),
    (census.census_cast_columns, census.CENSUS_CAST_COLUMNS_SQL),
    (census.census_drop_missing, census.CENSUS_DROP_MISSING_SQL),
    (census.income_binary_label, census.INCOME_BINARY_LABEL_SQL),
    (census.assemble_features, census.ASSEMBLE_FEATURES_SQL),
    (census.prediction_accuracy, census.PREDICTION_ACCURACY_SQL),
    (census.income_roc_auc, census.INCOME_ROC_AUC_SQL),
    (census.survey_cohort_join, census.SURVEY_COHORT_JOIN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    root = os.path.join(data_dir(), scale)
    assert_same(job(spark, root), duck_connect(root), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restaurant_view_reads_back(spark, scale):
    root = os.path.join(data_dir(), scale)
    view = restaurants.restaurant_view(spark, root, name=f"summary_{scale.replace('.', '_')}")
    assert_same(view, duck_connect(root), restaurants.RESTAURANT_VIEW_SQL)


def test_preview_rows_are_table_rows(spark):
    from collections import Counter
    root = os.path.join(data_dir(), "odd")
    got = Counter(spark_rows(restaurants.preview_rows(spark, root)))
    assert sum(got.values()) == 10
    table = Counter(spark_rows(restaurants.restaurants(spark, root).select(
        "restaurant_id", "restaurant_name", "rating_text")))
    assert all(table[r] >= c for r, c in got.items())


def test_rating_bands_examples(spark):
    from ridgeline.functions.strings import bucket_labels
    df = spark.createDataFrame([(4.1,), (4.0,), (3.0,), (2.0,), (0.0,), (None,)], "r float")
    got = [r[0] for r in df.select(bucket_labels("r", restaurants.RATING_BANDS, "N/A")).collect()]
    assert got == ["Good", "Average", "Bad", "Very Bad", "N/A", "N/A"]
