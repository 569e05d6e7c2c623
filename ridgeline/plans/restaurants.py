"""Jobs over the nested restaurant listing (table ``restaurants``).

``restaurant_location`` is a struct (country_code, city, address, locality,
locality_verbose, longitude, latitude) and ``cuisines`` an array of strings.
Nested fields are read by dotted path; Parquet scans then read only the leaf
columns a job touches (nested schema pruning).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.strings import bucket_labels, float_text
from ..operators import relational
from ..sources import catalog
from ..sources.tables import read_table


def restaurants(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "restaurants")


RESTAURANT_CITY_COUNTS_SQL = """
SELECT restaurant_location.city AS city, count(*)::BIGINT AS n FROM restaurants GROUP BY 1
"""


def restaurant_city_counts(spark: SparkSession, root: str) -> DataFrame:
    return relational.group_count(restaurants(spark, root), [F.col("restaurant_location.city").alias("city")])


CITY_RESTAURANTS_SQL = """
SELECT restaurant_id, restaurant_name, restaurant_location.city AS city FROM restaurants
WHERE contains(upper(restaurant_location.city), 'CHENNAI')
"""


def city_restaurants(spark: SparkSession, root: str, name: str = "CHENNAI") -> DataFrame:
    """Rows whose city, upper-cased, contains ``name`` (so case never matters)."""
    city = F.col("restaurant_location.city")
    return (restaurants(spark, root).where(F.upper(city).contains(name.upper()))
            .select("restaurant_id", "restaurant_name", city.alias("city")))


CUISINE_COUNT_HISTOGRAM_SQL = """
SELECT CAST(len(cuisines) AS INTEGER) AS n_cuisines, count(*)::BIGINT AS n FROM restaurants GROUP BY 1
"""


def cuisine_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows per number of listed cuisines; a NULL list forms its own group."""
    size = F.when(F.col("cuisines").isNotNull(), F.size("cuisines")).cast("int")
    return relational.group_count(restaurants(spark, root), [size.alias("n_cuisines")])


def _shortest_float_sql(x: str, max_decimals: int = 12) -> str:
    """DuckDB text of the fewest decimal places that reads back as the same float."""
    cases = []
    for d in range(max_decimals + 1):
        text = f"printf('%.{d}f', {x}::DOUBLE)"
        shown = f"{text} || '.0'" if d == 0 else text
        cases.append(f"WHEN TRY_CAST({text} AS FLOAT) = {x} THEN {shown}")
    return f"(CASE {' '.join(cases)} END)"


RESTAURANT_LABELS_SQL = f"""
SELECT restaurant_id,
       restaurant_name || '   -    ' || restaurant_location.city || ':' || restaurant_location.address || ':'
       || {_shortest_float_sql('restaurant_location.longitude')} || ':'
       || {_shortest_float_sql('restaurant_location.latitude')}
       AS label
FROM restaurants
"""


def restaurant_labels(spark: SparkSession, root: str) -> DataFrame:
    """``name   -    city:address:longitude:latitude``; NULL when any part is NULL."""
    loc = "restaurant_location"
    label = F.concat(F.col("restaurant_name"), F.lit("   -    "), F.col(f"{loc}.city"), F.lit(":"),
                     F.col(f"{loc}.address"), F.lit(":"), float_text(f"{loc}.longitude"), F.lit(":"),
                     float_text(f"{loc}.latitude"))
    return restaurants(spark, root).select("restaurant_id", label.alias("label"))


RESTAURANT_VIEW_SQL = """
SELECT restaurant_id, restaurant_name, price_range, currency, table_booking FROM restaurants
"""


def restaurant_view(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Register a named view of a few columns (if it does not exist) and read it back.

    The default name is made from ``root``, so each data set has a view of its own.
    """
    name = name or f"restaurant_summary_{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    cols = restaurants(spark, root).select("restaurant_id", "restaurant_name", "price_range", "currency",
                                           "table_booking")
    return catalog.create_view(spark, name, cols)


# Rating bands: the first bound strictly exceeded names the band (highest first).
RATING_BANDS = [(4, "Good"), (3, "Average"), (2, "Bad"), (0, "Very Bad")]

RESTAURANT_RATING_BANDS_SQL = """
SELECT restaurant_id, restaurant_name,
  CASE WHEN aggregate_rating > 4 THEN 'Good' WHEN aggregate_rating > 3 THEN 'Average'
       WHEN aggregate_rating > 2 THEN 'Bad' WHEN aggregate_rating > 0 THEN 'Very Bad' ELSE 'N/A' END AS band
FROM restaurants
"""


def restaurant_rating_bands(spark: SparkSession, root: str) -> DataFrame:
    band = bucket_labels("aggregate_rating", RATING_BANDS, "N/A")
    return restaurants(spark, root).select("restaurant_id", "restaurant_name", band.alias("band"))


PRICEY_POOR_RESTAURANTS_SQL = """
SELECT restaurant_id, restaurant_name, price_range, rating_text FROM restaurants
WHERE price_range >= 4 AND rating_text = 'Poor'
"""


def pricey_poor_restaurants(spark: SparkSession, root: str) -> DataFrame:
    df = restaurants(spark, root)
    return (df.where((F.col("price_range") >= 4) & (F.col("rating_text") == "Poor"))
            .select("restaurant_id", "restaurant_name", "price_range", "rating_text"))


DOLLAR_CURRENCY_COUNT_SQL = """
SELECT count(*)::BIGINT AS n FROM restaurants WHERE contains(currency, '$')
"""


def dollar_currency_count(spark: SparkSession, root: str) -> DataFrame:
    df = restaurants(spark, root)
    return df.agg(F.count(F.when(F.col("currency").contains("$"), 1)).alias("n"))


RESTAURANT_CHAINS_SQL = """
SELECT restaurant_name, count(DISTINCT restaurant_id)::BIGINT AS n FROM restaurants
GROUP BY restaurant_name HAVING count(DISTINCT restaurant_id) > 1
"""


def restaurant_chains(spark: SparkSession, root: str) -> DataFrame:
    """Names used by more than one distinct restaurant id (exact text)."""
    pairs = restaurants(spark, root).select("restaurant_name", "restaurant_id").distinct()
    counts = relational.group_count(pairs, ["restaurant_name"])
    return counts.where(F.col("n") > 1)


FULL_SERVICE_EXCELLENT_SQL = """
SELECT restaurant_id, restaurant_name, price_range, rating_text FROM restaurants
WHERE table_booking AND online_delivery AND delivery_now AND rating_text = 'Excellent'
"""


def full_service_excellent(spark: SparkSession, root: str) -> DataFrame:
    def is_true(c: str):
        return F.coalesce(F.col(c), F.lit(False))

    ok = (is_true("table_booking") & is_true("online_delivery") & is_true("delivery_now")
          & (F.col("rating_text") == "Excellent"))
    return restaurants(spark, root).where(ok).select("restaurant_id", "restaurant_name", "price_range",
                                                     "rating_text")


COUNTRY_RATING_CROSSTAB_SQL = """
WITH c AS (SELECT DISTINCT restaurant_location.country_code AS country_code FROM restaurants),
     r AS (SELECT DISTINCT rating_text FROM restaurants)
SELECT c.country_code, r.rating_text,
       (SELECT count(*) FROM restaurants x
        WHERE x.restaurant_location.country_code IS NOT DISTINCT FROM c.country_code
          AND x.rating_text IS NOT DISTINCT FROM r.rating_text)::BIGINT AS n
FROM c, r
"""


def country_rating_crosstab(spark: SparkSession, root: str) -> DataFrame:
    df = restaurants(spark, root).select(F.col("restaurant_location.country_code").alias("country_code"),
                                         "rating_text")
    return relational.crosstab_zero_filled(df, "country_code", "rating_text")


EXCELLENT_VOTES_BY_COUNTRY_SQL = """
SELECT restaurant_location.country_code AS country_code, sum(votes)::BIGINT AS votes FROM restaurants
WHERE rating_text = 'Excellent' GROUP BY 1
"""


def excellent_votes_by_country(spark: SparkSession, root: str) -> DataFrame:
    df = restaurants(spark, root).where(F.col("rating_text") == "Excellent")
    return df.groupBy(F.col("restaurant_location.country_code").alias("country_code")) \
             .agg(F.sum(F.col("votes").cast("bigint")).alias("votes"))


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Any ``n`` rows, for a quick look after a load (no ordering, no full scan)."""
    return restaurants(spark, root).select("restaurant_id", "restaurant_name", "rating_text").limit(n)
