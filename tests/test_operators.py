"""Operators on small hand-built rows, brute-force checks and model laws."""

from __future__ import annotations

import os
from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F
from ridgeline.operators import graph, ml, relational, text
from ridgeline.plans import census, staff, words
from tests.conftest import data_dir
from tests.oracle import duck_connect, spark_rows


# --- text ---------------------------------------------------------------------

def test_hashtag_rules(spark):
    df = spark.createDataFrame([("#go #Go #go, # x#y #go",)], "t string")
    whole = dict(spark_rows(text.hashtag_count(df, F.col("t"))))
    assert whole == {"#": 1, "#go": 2}
    loose = dict(spark_rows(text.tag_tokens(df, F.col("t")).groupBy("tag").count()))
    assert loose == {"#go": 2, "#Go": 1, "#go,": 1, "#": 1, "x#y": 1}


def test_prefix_words_keep_spelling(spark):
    df = spark.createDataFrame([("And and",), ("a b and",), ("Ápple apple",)], "line string")
    got = dict(spark_rows(text.prefix_word_count(df, "line", "a")))
    assert got == {"And": 1, "and": 2, "a": 1, "apple": 1}


def test_longer_prefix_matches_any_case(spark):
    df = spark.createDataFrame([("Abbey aBle ABLE cab a.b",), (None,)], "line string")
    assert dict(spark_rows(text.prefix_word_count(df, "line", "ab"))) == {"Abbey": 1, "aBle": 1, "ABLE": 1}
    assert dict(spark_rows(text.prefix_word_count(df, "line", "A."))) == {"a.b": 1}


def test_words_by_length_keeps_repeats_and_empty_tokens(spark):
    df = spark.createDataFrame([("b a  b",)], "line string")
    tokens = text.single_space_words(df, "line")
    got = {r[0]: r[1] for r in spark_rows(text.words_by_length(tokens))}
    assert got == {0: ("",), 1: ("a", "b", "b")}


def test_mutual_friends_hand_checked(spark):
    # A ring of six (10 to 60) with the chords 10-30 and 10-40; 70 hangs on 60 alone.
    lines = ["10\t20,60,30,40", "20\t30", "30\t40", "40\t50", "50\t60", "70\t60"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    edges = graph.undirected_edges(graph.parse_adjacency_lines(df, "line"))
    got = {(a, b): m for a, b, m in spark_rows(graph.mutual_neighbors(edges)) if m}
    assert got == {(10, 20): (30,), (10, 30): (20, 40), (10, 40): (30,), (20, 30): (10,), (30, 40): (10,)}


def test_mutual_friends_match_set_intersection_with_hubs(spark):
    rng = np.random.default_rng(7)
    n = 60
    pairs = {(int(a), int(b)) for a, b in rng.integers(0, n, size=(400, 2)) if a != b}
    pairs |= {(0, v) for v in range(1, n)} | {(1, v) for v in range(2, n, 2)}  # two hubs
    df = spark.createDataFrame([(min(p), max(p)) for p in pairs], "a long, b long").distinct()
    got = {(a, b): set(m) for a, b, m in spark_rows(graph.mutual_neighbors(df))}
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    want = {(a, b): adj[a] & adj[b] for a, b in {(min(p), max(p)) for p in pairs}}
    assert got == want


def test_pagerank_one_iteration(spark):
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c"), ("c", "a")], "src string, dst string")
    vertices = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    got = dict(spark_rows(graph.pagerank(vertices, edges, 1)))
    assert got == {"a": 1.0, "b": 0.575, "c": 1.425}
    weights = sorted(r[2] for r in spark_rows(graph.edge_weights(edges)))
    assert weights == [0.5, 0.5, 1.0, 1.0]


def test_pagerank_many_iterations_sum_to_vertex_count(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "b"), ("d", "a")],
                                  "src string, dst string")
    vertices = spark.createDataFrame([(v,) for v in "abcd"], "id string")
    ranks = dict(spark_rows(graph.pagerank(vertices, edges, 12, checkpoint_every=5), digits=12))
    assert abs(sum(ranks.values()) - 4) < 1e-9


def test_reachable_small_graph(spark):
    # Two ways from a to e, a loop back from e, and a part that a never reaches.
    links = ["ab", "bc", "ce", "ad", "de", "eb", "xy", "yx"]
    edges = spark.createDataFrame([tuple(x) for x in links], "src string, dst string")
    starts = spark.createDataFrame([("a",), ("y",), ("q",)], "start string")
    got = sorted(spark_rows(graph.reachable(edges, starts)))
    assert got == [("a", "a", 0), ("a", "b", 1), ("a", "c", 2), ("a", "d", 1), ("a", "e", 2), ("q", "q", 0),
                   ("y", "x", 1), ("y", "y", 0)]


def test_reachable_round_limit(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d")], "src string, dst string")
    starts = spark.createDataFrame([("a",)], "start string")
    with pytest.raises(graph.RoundLimitReached):
        graph.reachable(edges, starts, max_rounds=2).collect()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_reachable_words_brute_force(spark, scale):
    root = os.path.join(data_dir(), scale)
    rows = duck_connect(root).execute(
        "SELECT DISTINCT word1, word2 FROM word_pairs WHERE word2 IS NOT NULL").fetchall()
    adj = defaultdict(set)
    for a, b in rows:
        adj[a].add(b)
    want = set()
    for s in words.REACH_STARTS:
        dist = {s: 0}
        queue = deque([s])
        while queue:
            u = queue.popleft()
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    queue.append(v)
        want |= {(s, v, d) for v, d in dist.items()}
    assert set(spark_rows(words.reachable_words(spark, root))) == want


# --- matrices -------------------------------------------------------------------


# --- keyed loads ----------------------------------------------------------------


# --- models -----------------------------------------------------------------------

def test_hash_split_is_stable_and_near_weights(spark):
    df = spark.range(20000).withColumnRenamed("id", "person_id")
    a = dict(spark_rows(ml.hash_split(df, "person_id")))
    b = dict(spark_rows(ml.hash_split(df.repartition(7), "person_id")))
    assert a == b
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert abs(share - 0.6) < 0.02


def test_train_test_split_sides(spark):
    root = os.path.join(data_dir(), "sf0.1")
    rows = spark_rows(census.train_test_split(spark, root))
    sides = defaultdict(set)
    for pid, side in rows:
        sides[pid].add(side)
    assert all(len(s) == 1 for s in sides.values())
    share = sum(1 for s in sides.values() if "train" in s) / len(sides)
    assert len(sides) < 5000 or abs(share - 0.6) <= 0.02


def test_kmeans_assigns_nearest_centre(spark):
    root = os.path.join(data_dir(), "sf0.01")
    rows = census.feature_rows(census.people(spark, root), with_label=False)
    model, assigned = ml.kmeans(rows, 2, 1)
    centres = [np.array(c) for c in model.clusterCenters()]
    for feats, cluster in assigned.select(ml.features_as_array(assigned), "cluster").collect():
        d = [float(((np.array(feats) - c) ** 2).sum()) for c in centres]
        assert d[cluster] <= min(d) + 1e-6


def test_linear_regression_without_penalty_is_least_squares(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3))
    y = x @ np.array([1.5, -2.0, 0.5]) + 4.0 + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, y double")
    model = ml.linear_regression(ml.assemble(df, ["a", "b", "c"]), "y", max_iter=100, reg=0.0, mix=0.0)
    design = np.hstack([x, np.ones((300, 1))])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert np.allclose(list(model.coefficients) + [model.intercept], coef, atol=1e-6)


def test_regression_summary_agrees_with_residuals(spark):
    root = os.path.join(data_dir(), "sf0.01")
    metrics = dict(spark_rows(census.regression_summary(spark, root), digits=12))
    res = np.array([r[1] for r in spark_rows(census.regression_residuals(spark, root), digits=12)])
    rows = census._regression_rows(spark, root).select("hours_per_week").collect()
    y = np.array([r[0] for r in rows])
    rmse = float(np.sqrt((res ** 2).mean()))
    r2 = 1 - float((res ** 2).sum()) / float(((y - y.mean()) ** 2).sum())
    assert abs(metrics["rmse"] - rmse) <= 1e-6 * max(1.0, rmse)
    assert abs(metrics["r2"] - r2) <= 1e-6
    assert 1 <= metrics["iterations"] <= 10


def test_classifiers_learn_planted_signal(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(400):
        a, b = float(rng.integers(0, 50)), float(rng.integers(0, 50))
        rows.append((i, a, b, 1 if a > 25 else 0))
    df = ml.assemble(spark.createDataFrame(rows, "person_id long, a double, b double, label int"), ["a", "b"])
    train, test = df.where(F.col("person_id") % 4 != 0), df.where(F.col("person_id") % 4 == 0)
    for kind, value in [("dt", 2), ("rf", 10)]:
        model = ml.classifier(kind, value).fit(train)
        acc = ml.accuracy(model.transform(test)).first()["accuracy"]
        assert acc > 0.95, (kind, acc)


def test_classifier_comparison_names(spark):
    root = os.path.join(data_dir(), "sf0.01")
    got = spark_rows(census.census_classifier_comparison(spark, root))
    assert sorted(n for n, _ in got) == sorted(n for n, _, _ in census.CLASSIFIER_GRID)
    assert all(0.0 <= a <= 1.0 for _, a in got)


def test_model_outputs_shape(spark):
    root = os.path.join(data_dir(), "sf0.01")
    nb = spark_rows(census.naive_bayes_income(spark, root))
    assert nb and all(p in (0, 1) for _, _, p in nb)
    terms = [t for t, _ in spark_rows(census.census_logistic_regression(spark, root))]
    assert terms == ["intercept"] + census.FEATURES
    multi = spark_rows(census.census_multinomial_regression(spark, root))
    assert {t for _, t, _ in multi} == {"intercept", *census.MULTINOMIAL_FEATURES}
    auc = spark_rows(census.income_roc_auc(spark, root), digits=12)[0]
    curve = spark_rows(census.income_roc_curve(spark, root), digits=12)
    xs = [0.0] + [r[1] for r in curve]
    ys = [0.0] + [r[2] for r in curve]
    area = sum((xs[i + 1] - xs[i]) * (ys[i + 1] + ys[i]) / 2 for i in range(len(xs) - 1))
    assert abs(area - auc[0]) < 1e-9


# --- small relational helpers ------------------------------------------------------

def test_relational_helpers(spark):
    from ridgeline.operators import relational as r
    df = spark.createDataFrame([("Action|Drama", " ?", "1"), ("Drama", "x", "two"), (None, "y", "3")],
                               "genres string, w string, n string")
    assert r.filter_patterns(df, "genres", ["%Action%", "%Drama%"], "all").count() == 1
    assert r.filter_patterns(df, "genres", ["%Action%", "%Drama%"], "any").count() == 2
    assert r.drop_missing(df, ["genres", "w"]).count() == 1
    assert [x[0] for x in r.cast_columns(df, {"n": "int"}).select("n").collect()] == [1, None, 3]
    renamed = r.rename_columns(spark.createDataFrame([(1,)], "`seats per row` int"))
    assert renamed.columns == ["seats_per_row"]
    lines = spark.createDataFrame([("a\tb\t",), ("a",), ("a\tb\tc\td\te\tf",)], "line string")
    assert r.filter_field_count(lines, "line", "\t", lo=2, hi=5).count() == 1
    ends = r.head_tail(spark.range(12).withColumnRenamed("id", "k"), ["k"], 5)
    got = sorted((p, k, rank) for k, rank, p in ends.select("k", "rank", "part").collect())
    assert got[:5] == [("head", i, i + 1) for i in range(5)]
    assert got[5:] == [("tail", 7 + i, i + 1) for i in range(5)]


def test_pagerank_until_matches_power_iteration(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "b"), ("d", "a"), ("b", "b")]
    names = ["a", "b", "c", "d"]
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(x,) for x in names], "id string")
    ranks, iterations = graph.pagerank_until(v, e, tolerance=1e-10)
    got = dict(spark_rows(ranks, digits=8))
    out = {n: sum(1 for s, _ in edges if s == n) for n in names}
    r = {n: 1.0 for n in names}
    for _ in range(iterations):
        r = {n: 0.15 + 0.85 * sum(r[s] / out[s] for s, d in edges if d == n) for n in names}
    scale = len(names) / sum(r.values())
    assert all(abs(got[n] - r[n] * scale) < 1e-7 for n in names)
    with pytest.raises(graph.NotConverged):
        graph.pagerank_until(v, e, tolerance=1e-12, max_iterations=2)


def test_float_text_and_prime_edges(spark):
    from ridgeline.functions.numbers import is_prime
    from ridgeline.functions.strings import float_text
    df = spark.createDataFrame([(0.0,), (-34.506496,), (3.0e38,), (float("nan"),), (None,), (1e-7,)], "v float")
    got = [r[0] for r in df.select(float_text("v")).collect()]
    assert got[0] == "0.0" and got[1] == "-34.506496" and got[4] is None
    assert got[2] is not None and got[3] == "NaN" and float(got[5]) == np.float32(1e-7)
    small = spark.createDataFrame([(4.9196947e-6,), (1e-4,), (1.4e-45,)], "v float")
    assert [r[0] for r in small.select(float_text("v")).collect()] == ["0.0000049196947", "0.0001", "0." + "0" * 44 + "1"]
    assert spark.range(2_147_483_647, 2_147_483_648).select(is_prime("id")).first()[0] is True
    with pytest.raises(Exception, match="is_prime takes values"):
        spark.range(4_294_967_311, 4_294_967_312).select(is_prime("id")).collect()


def test_csv_and_delimited_readers(spark, tmp_dir):
    from pyspark.sql import functions as F
    from ridgeline.sources import delimited
    path = os.path.join(tmp_dir, "plants.csv")
    with open(path, "w") as f:
        f.write("plant,leaf-count,height\nfern,many,42\nmoss,?,?\n")
    as_text = delimited.read_csv(spark, path)
    assert as_text.schema.simpleString() == "struct<plant:string,leaf-count:string,height:string>"
    inferred = delimited.read_csv_inferred(spark, path, null_value="?")
    assert dict(inferred.dtypes)["height"] == "int"
    assert [r[0] for r in inferred.orderBy("plant").select("height").collect()] == [42, None]
    pipe = os.path.join(tmp_dir, "staff.txt")
    with open(pipe, "w") as f:
        f.write("id|dept|salary\n1|Sales|100\n2|Design|n/a\n3\n")
    rows = delimited.read_delimited(spark, pipe, "id int, dept string, salary int", sep="|", header=True)
    assert sorted(rows.collect(), key=lambda r: r[0]) == [(1, "Sales", 100), (2, "Design", None), (3, None, None)]
    lines = spark.createDataFrame([('"a,b",c,"d"',), ('x,"y",',), ("h1,h2,h3",)], "value string")
    counts = [r[0] for r in lines.select(delimited.quote_aware_field_count(F.col("value"))).collect()]
    assert counts == [3, 3, 3]
    parsed = delimited.parse_csv_lines(lines, "h1,h2,h3", [0, 2], ["first", "third"], min_fields=3)
    assert parsed.collect() == [("a,b", "d"), ("x", None)]


def test_number_patterns_reject_trailing_line_terminators(spark):
    from ridgeline.functions.parse import plain_decimal, strict_int
    df = spark.createDataFrame([("12",), ("12\u2028",), ("4.5",), ("4.5\u0085",), ("-7",)], "v string")
    got = [(r[0], r[1]) for r in df.select(strict_int("v"), plain_decimal("v")).collect()]
    assert got == [(12, 12.0), (None, None), (None, 4.5), (None, None), (-7, -7.0)]


def test_naive_bayes_matches_closed_form(spark):
    from pyspark.sql import functions as F
    root = os.path.join(data_dir(), "sf0.01")
    rows = census.split_rows(spark, root)
    cols = census.FEATURES
    train = rows.where(F.col("side") == "train").select(*cols, "label").collect()
    test_rows = rows.where(F.col("side") == "test").select("person_id", *cols).collect()
    x = np.array([[r[c] for c in cols] for r in train], dtype=float)
    y = np.array([r["label"] for r in train])
    smoothing = 1.0
    labels = np.unique(y)
    log_prior = np.log([(y == c).sum() + smoothing for c in labels]) - np.log(len(y) + len(labels) * smoothing)
    sums = np.array([x[y == c].sum(axis=0) for c in labels])
    log_theta = np.log(sums + smoothing) - np.log(sums.sum(axis=1, keepdims=True) + len(cols) * smoothing)
    xt = np.array([[r[c] for c in cols] for r in test_rows], dtype=float)
    want = dict(zip([r["person_id"] for r in test_rows], labels[np.argmax(log_prior + xt @ log_theta.T, axis=1)]))
    got = {pid: pred for pid, _, pred in census.naive_bayes_income(spark, root).collect()}
    assert got == {pid: int(v) for pid, v in want.items()}


def test_auc_agrees_with_spark_evaluator(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F
    root = os.path.join(data_dir(), "sf0.01")
    scored = census._education_scores(spark, root)
    ours = census.income_roc_auc(spark, root).first()["auc"]
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score_d", labelCol="label_d", numBins=0)
    theirs = evaluator.evaluate(scored.select(F.col("score").cast("double").alias("score_d"),
                                              F.col("label").cast("double").alias("label_d")))
    assert abs(ours - theirs) < 1e-9


def test_positions_hold_beyond_a_sample(spark, tmp_dir):
    rows = spark.range(400_000).select((F.col("id") * 7919 % 400_000).alias("v"), F.lit("x" * 20).alias("text"))
    relational.with_positions(rows, [F.col("v")]).write.parquet(f"{tmp_dir}/positions")
    stored = spark.read.parquet(f"{tmp_dir}/positions")
    assert stored.count() == 400_000 and stored.where("pos <> v + 1").count() == 0


def test_auc_of_many_distinct_scores_is_exact(spark):
    # Scores 0 to n - 1 where every third one is a positive.
    n = 150_000
    scored = spark.range(n).select(F.col("id").alias("s"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    below = sum(2 * (i // 3) for i in range(0, n, 3))
    for _ in range(2):
        row = ml.roc_auc(scored, "s", "label").first()
        assert row.auc == pytest.approx(below / (row.positives * row.negatives), abs=1e-12)


def test_crosstab_of_many_column_values(spark):
    rows = spark.range(20_000).select((F.col("id") % 2).alias("r"), F.when(F.col("id") > 0, F.col("id")).alias("c"))
    got = relational.crosstab_zero_filled(rows, "r", "c")
    assert got.agg(F.count("*"), F.sum("n")).first() == (40_000, 20_000)
    assert got.where("c IS NULL").orderBy("r").select("r", "n").collect() == [(0, 1), (1, 0)]


def test_listing_tables_keeps_managed_ones(spark, sf001):
    from ridgeline.plans import tables
    spark.sql("CREATE DATABASE IF NOT EXISTS kept_tables")
    spark.range(3).write.mode("overwrite").saveAsTable("kept_tables.movies")
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        tables.register_tables(spark, sf001, "kept_tables", ["movies"])
    assert spark.table("kept_tables.movies").count() == 3


def test_connected_components(spark):
    links = [(5, 4), (4, 9), (9, 2), (7, 8), (8, 7), (3, 3), (2, 2), (None, 1), (6, 12), (12, 11), (11, 10), (10, 1)]
    df = spark.createDataFrame(links, "src long, dst long")
    got = {r.id: r.component for r in graph.connected_components(df).collect()}
    assert got == {2: 2, 4: 2, 5: 2, 9: 2, 7: 7, 8: 7, 3: 3, 1: 1, 6: 1, 10: 1, 11: 1, 12: 1}
