"""Machine-learning operators on top of ``pyspark.ml``.

Fitting is distributed by MLlib; this module adds what the jobs need around it:
a partition-independent split, fitted models flattened into plain rows, and
exact evaluation metrics written as DataFrame aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression, NaiveBayes,
                                       RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, materialize
from .relational import running_totals, with_positions
from .top_products import top_products

HASH_RESOLUTION = 1_000_000


def assemble(df: DataFrame, cols: Sequence[str], output: str = "features", skip_invalid: bool = True) -> DataFrame:
    """Pack numeric columns into one vector column; rows with a NULL are skipped."""
    assembler = VectorAssembler(inputCols=list(cols), outputCol=output,
                                handleInvalid="skip" if skip_invalid else "error")
    return assembler.transform(df)


def features_as_array(df: DataFrame, col: str = "features") -> Column:
    return vector_to_array(F.col(col), "float64")


def binary_label(value: Column, positive: str) -> Column:
    """1 where ``value`` equals ``positive``, else 0 (NULL included)."""
    return F.when(value == positive, 1).otherwise(0).cast("int")


def hash_split(df: DataFrame, key: str, weights: Sequence[float] = (0.6, 0.4), seed: int = 1234,
               names: Sequence[str] = ("train", "test"), col: str = "side") -> DataFrame:
    """Assign each row a side from a seeded hash of ``key``.

    Unlike ``randomSplit`` the result does not depend on partitioning or row
    order: every row with the same key lands on the same side in every run.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(HASH_RESOLUTION)) / HASH_RESOLUTION
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights:
        acc += w / total
        bounds.append(acc)
    expr = None
    for bound, name in zip(bounds[:-1], names[:-1]):
        expr = F.when(u < bound, name) if expr is None else expr.when(u < bound, name)
    side = expr.otherwise(names[-1]) if expr is not None else F.lit(names[-1])
    return df.withColumn(col, side)


def accuracy(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label, with the row count."""
    hit = (F.col(prediction).cast("double") == F.col(label).cast("double")).cast("double")
    return predictions.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def classifier(kind: str, value, seed: int = 1234):
    """One configured estimator: ``nb`` (smoothing), ``dt`` (max depth), ``rf`` (trees)."""
    if kind == "nb":
        return NaiveBayes(modelType="multinomial") if value is None else \
            NaiveBayes(modelType="multinomial", smoothing=float(value))
    if kind == "dt":
        return DecisionTreeClassifier(maxDepth=int(value), seed=seed)
    if kind == "rf":
        return RandomForestClassifier(numTrees=int(value), seed=seed)
    raise ValueError(f"unknown classifier kind {kind}")


def predict(model, test: DataFrame, keep: Sequence[str]) -> DataFrame:
    scored = model.transform(test)
    return scored.select(*keep, F.col("prediction").cast("int").alias("prediction"))


def kmeans(df: DataFrame, k: int = 2, seed: int = 1, features: str = "features"):
    """Fit k-means (squared Euclidean distance); returns (model, assignments)."""
    model = KMeans(k=k, seed=seed, featuresCol=features, predictionCol="cluster").fit(df)
    return model, model.transform(df)


def centres(spark, model) -> DataFrame:
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster int, centre array<double>")


def linear_regression(df: DataFrame, label: str, max_iter: int = 10, reg: float = 0.3, mix: float = 0.8,
                      features: str = "features"):
    est = LinearRegression(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg,
                           elasticNetParam=mix)
    return est.fit(df)


def logistic_regression(df: DataFrame, label: str, family: str = "binomial", max_iter: int = 10,
                        reg: float = 0.3, mix: float = 0.8, features: str = "features"):
    est = LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=reg,
                             elasticNetParam=mix, family=family)
    return est.fit(df)


def coefficient_rows(spark, names: Sequence[str], coefficients, intercept: float) -> DataFrame:
    """A fitted linear model as (term, coefficient) rows, intercept first."""
    rows = [("intercept", float(intercept))] + [(n, float(c)) for n, c in zip(names, coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def coefficient_matrix_rows(spark, names: Sequence[str], matrix, intercepts) -> DataFrame:
    """A multinomial model as (class, term, coefficient) rows."""
    dense = matrix.toArray()
    rows = []
    for cls in range(dense.shape[0]):
        rows.append((cls, "intercept", float(intercepts[cls])))
        rows += [(cls, n, float(dense[cls][j])) for j, n in enumerate(names)]
    return spark.createDataFrame(rows, "class int, term string, coefficient double")


def _per_score(scored: DataFrame, score: str, label: str, name: str) -> DataFrame:
    return scored.groupBy(F.col(score).alias(name)).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("neg"))


def roc_points(scored: DataFrame, score: str, label: str) -> DataFrame:
    """ROC curve points (threshold, fpr, tpr), one per distinct score, thresholds descending.

    Rows are first reduced to one row per distinct score (a partial aggregate
    before the shuffle); the running totals along descending scores are
    computed range-partitioned (see ``relational.running_totals``), and the
    class totals are a one-row aggregate read as two numbers.
    """
    per_score = _per_score(scored, score, label, "threshold")
    totals = per_score.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    positives, negatives = (totals["P"] or 0), (totals["N"] or 0)
    running = running_totals(per_score, [F.col("threshold").desc()], ["pos", "neg"])
    fpr = F.col("neg_upto") / F.lit(negatives) if negatives else F.lit(None).cast("double")
    tpr = F.col("pos_upto") / F.lit(positives) if positives else F.lit(None).cast("double")
    return running.select("threshold", fpr.alias("fpr"), tpr.alias("tpr"))


def roc_auc(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Exact area under the ROC curve, ties counting one half.

    AUC = sum over scores s of neg(s) * (pos(> s) + pos(= s) / 2) / (P * N),
    the probability that a random positive outranks a random negative.  The
    positives above each score come from distributed running totals.
    """
    per_score = _per_score(scored, score, label, "s")
    running = running_totals(per_score, [F.col("s").desc()], ["pos"])
    terms = running.withColumn("pos_above", F.col("pos_upto") - F.col("pos"))
    agg = terms.agg(
        F.sum(F.col("neg").cast("double") * (F.col("pos_above") + F.col("pos") / 2.0)).alias("u"),
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"))
    positives = F.coalesce(F.col("positives"), F.lit(0)).cast("bigint")
    negatives = F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint")
    auc = F.when((positives > 0) & (negatives > 0), F.col("u") / (positives * negatives))
    return agg.select(auc.alias("auc"), positives.alias("positives"), negatives.alias("negatives"))


def recommend(known: DataFrame, seen: DataFrame, k: int, rank: int = 10, iterations: int = 10,
              penalty: float = 0.05) -> tuple[DataFrame, float]:
    """Per user the ``k`` unseen items with the highest predicted value, and the model's error on ``known``.

    ``known`` has columns (i=user, j=item, v=value), one row per pair, and
    ``seen`` the pairs (i, j) never to suggest.  Alternating least squares
    factorises the values' distance from their mean.
    """
    ensure_checkpoint_dir(known.sparkSession)
    users = with_positions(known.select("i").distinct(), [F.col("i")], "user")
    items = with_positions(known.select("j").distinct(), [F.col("j")], "item")
    numbered = materialize(known.join(users, "i").join(items, "j").select("user", "item", "v"), "known-values")
    mean = numbered.agg(F.avg("v")).first()[0]
    if mean is None:
        return known.select("i", F.lit(0).alias("rank"), "j", F.col("v").alias("predicted")), 0.0
    model = ALS(userCol="user", itemCol="item", ratingCol="centred", rank=rank, maxIter=iterations, regParam=penalty,
                seed=1).fit(numbered.withColumn("centred", F.col("v") - mean))
    miss = F.col("v") - mean - F.col("prediction")
    error = model.transform(numbered).agg(F.sqrt(F.avg(miss * miss))).first()[0]
    hidden = materialize(seen.join(users, "i").join(items, "j").select("user", "item"), "seen-pairs")
    top = top_products(model.userFactors, model.itemFactors, hidden, k)
    return (top.join(users, "user").join(items, "item")
            .select("i", "rank", "j", (F.col("rating") + mean).alias("predicted")), error)
