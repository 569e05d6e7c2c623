"""Jobs over the census extract (table ``census_people``).

Every field but ``person_id`` is text with a leading space; ``?`` marks a
missing category and a few numbers are empty, ``NA`` or ``?``.  Numbers are read
with a strict parser (trimmed, optional sign, ASCII digits, 32-bit range), so
bad cells become NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import is_missing, strict_int
from ..operators import ml, relational
from ..session import materialize, scratch_path
from ..sources import delimited
from ..sources.tables import read_table

NUMERIC_COLUMNS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
FEATURES = ["age", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
POSITIVE_INCOME = ">50K"


def people(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "census_people")


def income_label(income: str = "income"):
    """1 when the trimmed income, less one trailing dot, is exactly >50K."""
    stripped = F.regexp_replace(F.trim(F.col(income)), r"\.\z", "")
    return ml.binary_label(stripped, POSITIVE_INCOME)


# --- casting, cleaning, labels ---------------------------------------------

_INT_SQL = ("CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END")

CENSUS_CAST_COLUMNS_SQL = "SELECT person_id, " + ", ".join(
    _INT_SQL.format(c=c) + f" AS {c}" for c in NUMERIC_COLUMNS) + " FROM census_people"


def census_cast_columns(spark: SparkSession, root: str) -> DataFrame:
    df = people(spark, root)
    return df.select("person_id", *[strict_int(c).alias(c) for c in NUMERIC_COLUMNS])


MODEL_COLUMNS = ["age", "workclass", "occupation", "hours_per_week", "native_country", "income"]

CENSUS_DROP_MISSING_SQL = "SELECT person_id, workclass, occupation FROM census_people WHERE " + " AND ".join(
    f"{c} IS NOT NULL AND trim({c}) NOT IN ('', '?')" for c in MODEL_COLUMNS)


def census_drop_missing(spark: SparkSession, root: str) -> DataFrame:
    """Rows with no NULL, empty or ``?`` value among the columns a model needs."""
    df = people(spark, root)
    bad = F.lit(False)
    for c in MODEL_COLUMNS:
        bad = bad | is_missing(c)
    return df.where(~bad).select("person_id", "workclass", "occupation")


_LABEL_SQL = ("CASE WHEN (CASE WHEN suffix(trim(income), '.') THEN left(trim(income), length(trim(income)) - 1) "
              "ELSE trim(income) END) = '>50K' THEN 1 ELSE 0 END")

INCOME_BINARY_LABEL_SQL = f"SELECT person_id, CAST({_LABEL_SQL} AS INTEGER) AS label FROM census_people"


def income_binary_label(spark: SparkSession, root: str) -> DataFrame:
    return people(spark, root).select("person_id", income_label().alias("label"))


# --- features, split, rule accuracy ----------------------------------------

def feature_rows(df: DataFrame, cols=FEATURES, with_label: bool = True) -> DataFrame:
    """Cast ``cols`` strictly, drop rows where any is unreadable, add the vector."""
    typed = df.select("person_id", *[strict_int(c).cast("double").alias(c) for c in cols],
                      *([income_label().alias("label")] if with_label else []))
    return ml.assemble(typed, list(cols))


ASSEMBLE_FEATURES_SQL = "SELECT person_id, [" + ", ".join(
    f"({_INT_SQL.format(c=c)})::DOUBLE" for c in FEATURES) + "] AS features FROM census_people WHERE " + \
    " AND ".join(f"({_INT_SQL.format(c=c)}) IS NOT NULL" for c in FEATURES)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    rows = feature_rows(people(spark, root), with_label=False)
    return rows.select("person_id", ml.features_as_array(rows).alias("features"))


def train_test_split(spark: SparkSession, root: str, weights=(0.6, 0.4), seed: int = 1234) -> DataFrame:
    """60/40 sides from a seeded hash of person_id (repeatable, partition-free)."""
    df = people(spark, root).select("person_id")
    return ml.hash_split(df, "person_id", weights, seed)


PREDICTION_ACCURACY_SQL = f"""
WITH r AS (SELECT {_INT_SQL.format(c='education_num')} AS edu, {_LABEL_SQL} AS label FROM census_people)
SELECT count(*)::BIGINT AS n, avg(CASE WHEN (CASE WHEN edu >= 13 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END)
       AS accuracy
FROM r WHERE edu IS NOT NULL
"""


def prediction_accuracy(spark: SparkSession, root: str, min_education: int = 13) -> DataFrame:
    """Accuracy of the fixed rule 'education_num >= 13 predicts >50K'."""
    df = people(spark, root).select(strict_int("education_num").alias("edu"), income_label().alias("label"))
    df = df.where(F.col("edu").isNotNull())
    scored = df.withColumn("prediction", (F.col("edu") >= min_education).cast("int"))
    return ml.accuracy(scored)


INCOME_ROC_AUC_SQL = f"""
WITH r AS (SELECT {_INT_SQL.format(c='education_num')} AS s, {_LABEL_SQL} AS label FROM census_people),
k AS (SELECT * FROM r WHERE s IS NOT NULL),
p AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM k)
SELECT CASE WHEN P > 0 AND N > 0 THEN
  (SELECT sum(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0 END)
   FROM k a, k b WHERE a.label = 1 AND b.label = 0) / (P * N) END AS auc,
  P::BIGINT AS positives, N::BIGINT AS negatives
FROM p
"""


def _education_scores(spark: SparkSession, root: str) -> DataFrame:
    df = people(spark, root).select(strict_int("education_num").alias("score"), income_label().alias("label"))
    return df.where(F.col("score").isNotNull())


def income_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of education level as a score for the income label."""
    return ml.roc_auc(_education_scores(spark, root), "score", "label")


def income_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """The ROC curve points behind :func:`income_roc_auc`."""
    return ml.roc_points(_education_scores(spark, root), "score", "label")


# --- cohort join -------------------------------------------------------------

SURVEY_COHORT_JOIN_SQL = f"""
WITH p AS (SELECT person_id, sex, trim(native_country) AS country, {_INT_SQL.format(c='age')} AS age
           FROM census_people)
SELECT l.age, l.person_id AS left_person_id, l.sex AS left_sex, r.person_id AS right_person_id, r.sex AS right_sex
FROM p l JOIN p r ON l.age = r.age
WHERE starts_with(l.country, 'United') AND starts_with(r.country, 'Cana')
"""


def survey_cohort_join(spark: SparkSession, root: str, left_prefix: str = "United",
                       right_prefix: str = "Cana") -> DataFrame:
    """Pair every left-group row with every right-group row of the same age.

    The groups are filtered before the join; the join is an ordinary equi-join
    on age, so Spark picks broadcast or sort-merge from the sides' sizes and
    adaptive execution splits a skewed age partition.
    """
    df = people(spark, root).select("person_id", "sex", F.trim("native_country").alias("country"),
                                    strict_int("age").alias("age"))
    df = df.where(F.col("age").isNotNull())
    left = df.where(F.col("country").startswith(left_prefix)).alias("l")
    right = df.where(F.col("country").startswith(right_prefix)).alias("r")
    joined = left.join(right, F.col("l.age") == F.col("r.age"), "inner")
    return joined.select(F.col("l.age").alias("age"), F.col("l.person_id").alias("left_person_id"),
                         F.col("l.sex").alias("left_sex"), F.col("r.person_id").alias("right_person_id"),
                         F.col("r.sex").alias("right_sex"))


# --- models ----------------------------------------------------------------

def split_rows(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows with their label and side; persisted so fits share one scan."""
    rows = feature_rows(people(spark, root))
    return ml.hash_split(rows, "person_id", (0.6, 0.4), 1234)


def _fit_and_score(spark: SparkSession, root: str, kind: str, values, param: str) -> DataFrame:
    """Fit one model per value on the train side (sharing one persisted split), score the test side."""
    rows = split_rows(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.where(F.col("side") == "train")
    test = split_rows(spark, root).where(F.col("side") == "test")
    try:
        models = [(v, ml.classifier(kind, v).fit(train)) for v in values]
    finally:
        rows.unpersist()
    outs = [ml.predict(model, test, ["person_id", "label"])
            .select(F.lit(v).cast("int").alias(param), "person_id", "label", "prediction") for v, model in models]
    result = outs[0]
    for o in outs[1:]:
        result = result.unionByName(o)
    return result


def naive_bayes_income(spark: SparkSession, root: str, smoothing: float = 1.0) -> DataFrame:
    rows = split_rows(spark, root)
    model = ml.classifier("nb", smoothing).fit(rows.where(F.col("side") == "train"))
    return ml.predict(model, rows.where(F.col("side") == "test"), ["person_id", "label"])


def decision_tree_income(spark: SparkSession, root: str, depths=(2, 10, 30)) -> DataFrame:
    return _fit_and_score(spark, root, "dt", depths, "max_depth")


def random_forest_income(spark: SparkSession, root: str, trees=(1, 10, 100)) -> DataFrame:
    return _fit_and_score(spark, root, "rf", trees, "num_trees")


# Configurations compared on one split: naive Bayes smoothing, tree depth, forest size.
CLASSIFIER_GRID = [
    ("nb_smoothing_1", "nb", 1.0), ("nb_smoothing_10", "nb", 10.0), ("nb_smoothing_100", "nb", 100.0),
    ("nb_default", "nb", None),
    ("dt_depth_2", "dt", 2), ("dt_depth_10", "dt", 10), ("dt_depth_30", "dt", 30),
    ("rf_trees_1", "rf", 1), ("rf_trees_10", "rf", 10), ("rf_trees_100", "rf", 100),
]


def census_classifier_comparison(spark: SparkSession, root: str, grid=CLASSIFIER_GRID) -> DataFrame:
    """Test accuracy of each configuration, all fitted on one cached split."""
    rows = split_rows(spark, root)
    train = rows.where(F.col("side") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    test = rows.where(F.col("side") == "test").persist(StorageLevel.MEMORY_AND_DISK)
    results = []
    try:
        for name, kind, value in grid:
            model = ml.classifier(kind, value).fit(train)
            acc = ml.accuracy(model.transform(test)).first()
            results.append((name, float(acc["accuracy"]) if acc["accuracy"] is not None else None))
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame(results, "config string, accuracy double")


def census_kmeans(spark: SparkSession, root: str, k: int = 2, seed: int = 1) -> DataFrame:
    rows = feature_rows(people(spark, root), with_label=False)
    _, assigned = ml.kmeans(rows, k, seed)
    return assigned.select("person_id", F.col("cluster").cast("int"))


def census_kmeans_centres(spark: SparkSession, root: str, k: int = 2, seed: int = 1) -> DataFrame:
    rows = feature_rows(people(spark, root), with_label=False)
    model, _ = ml.kmeans(rows, k, seed)
    return ml.centres(spark, model)


REGRESSION_FEATURES = ["age", "education_num", "capital_gain"]


def _regression_rows(spark: SparkSession, root: str) -> DataFrame:
    df = people(spark, root)
    typed = df.select("person_id", *[strict_int(c).cast("double").alias(c) for c in REGRESSION_FEATURES],
                      strict_int("hours_per_week").cast("double").alias("hours_per_week"))
    typed = typed.dropna(subset=REGRESSION_FEATURES + ["hours_per_week"])
    return ml.assemble(typed, REGRESSION_FEATURES)


def census_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    model = ml.linear_regression(_regression_rows(spark, root), "hours_per_week")
    return ml.coefficient_rows(spark, REGRESSION_FEATURES, model.coefficients, model.intercept)


def regression_summary(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, R squared, iteration count and objective history of the training fit."""
    model = ml.linear_regression(_regression_rows(spark, root), "hours_per_week")
    s = model.summary
    rows = [("rmse", float(s.rootMeanSquaredError)), ("r2", float(s.r2)),
            ("iterations", float(s.totalIterations))]
    rows += [(f"objective_{i}", float(v)) for i, v in enumerate(s.objectiveHistory)]
    return spark.createDataFrame(rows, "metric string, value double")


def regression_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Training residuals (label minus prediction) per row of the fit."""
    rows = _regression_rows(spark, root)
    model = ml.linear_regression(rows, "hours_per_week")
    scored = model.transform(rows)
    return scored.select("person_id", (F.col("hours_per_week") - F.col("prediction")).alias("residual"))


def census_logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    model = ml.logistic_regression(feature_rows(people(spark, root)), "label")
    return ml.coefficient_rows(spark, FEATURES, model.coefficients, model.intercept)


MAX_EDUCATION = 16
MULTINOMIAL_FEATURES = ["age", "capital_gain", "capital_loss", "hours_per_week"]


def census_multinomial_regression(spark: SparkSession, root: str) -> DataFrame:
    """Softmax regression of education level (education_num - 1) on four features; other levels are left out."""
    df = people(spark, root)
    typed = df.select(*[strict_int(c).cast("double").alias(c) for c in MULTINOMIAL_FEATURES],
                      (strict_int("education_num") - 1).alias("class"))
    typed = typed.dropna().where(F.col("class").between(0, MAX_EDUCATION - 1))
    rows = ml.assemble(typed, MULTINOMIAL_FEATURES).withColumn("label", F.col("class").cast("double"))
    model = ml.logistic_regression(rows, "label", family="multinomial")
    coef = ml.coefficient_matrix_rows(spark, MULTINOMIAL_FEATURES, model.coefficientMatrix,
                                      model.interceptVector)
    present = typed.select(F.col("class").cast("int").alias("class")).distinct()
    return coef.join(present, "class", "left_semi")


def describe_census(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the cast numeric columns (count, mean, deviation, range)."""
    return relational.describe_columns(census_cast_columns(spark, root), NUMERIC_COLUMNS)


def profile_census_csv(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Infer the column types of a CSV extract, store its records with them and report on each column."""
    records = delimited.read_csv(spark, source, multi_line=True)
    profile = materialize(relational.profile_text_columns(records), "census-profile")
    # One row per column of the extract.
    types = {row.column_name: row.data_type for row in profile.collect()}
    known = records.select(*[F.when(~is_missing(c), F.trim(c)).alias(c) for c in records.columns])
    relational.cast_columns(known, types).write.parquet(out or scratch_path(spark, "census-typed"))
    return profile
