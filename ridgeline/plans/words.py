"""Jobs over word-association records (table ``word_pairs``).

Columns: author, word1 (cue), word2 (answer, may be NULL), source (board) and
source_id.  Words are compared exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.strings import string_features as features
from ..operators import graph
from ..session import materialize, scratch_path
from ..sources.tables import read_table

REACH_STARTS = ["and", "the", "of"]


def pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "word_pairs")


def word_graph_parts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return graph.build_graph(pairs(spark, root), "word1", "word2", ("source",))


STRING_FEATURES_SQL = """
SELECT word1 AS word, upper(word1) AS upper_word, lower(word1) AS lower_word,
       CAST(length(word1) AS INTEGER) AS n_chars, starts_with(lower(word1), 'a') AS starts_a,
       contains(lower(word1), 'ou') AS has_ou
FROM word_pairs
"""


def string_features(spark: SparkSession, root: str) -> DataFrame:
    return pairs(spark, root).select(F.col("word1").alias("word"), *features("word1"))


WORD_GRAPH_SQL = """
SELECT DISTINCT 'vertex' AS kind, id, NULL::VARCHAR AS dst, NULL::VARCHAR AS source
FROM (SELECT word1 AS id FROM word_pairs UNION ALL SELECT word2 FROM word_pairs) WHERE id IS NOT NULL
UNION ALL
SELECT DISTINCT 'edge', word1, word2, source FROM word_pairs WHERE word2 IS NOT NULL
"""


def word_graph(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Vertex and edge tables of the association graph, written and read back."""
    vertices, edges = word_graph_parts(spark, root)
    out = out or scratch_path(spark, "word-graph")
    vertices.write.parquet(f"{out}/vertices")
    edges.write.parquet(f"{out}/edges")
    v = spark.read.parquet(f"{out}/vertices")
    e = spark.read.parquet(f"{out}/edges")
    nothing = F.lit(None).cast("string")
    return (v.select(F.lit("vertex").alias("kind"), "id", nothing.alias("dst"), nothing.alias("source"))
            .unionByName(e.select(F.lit("edge").alias("kind"), F.col("src").alias("id"), "dst", "source")))


PAGERANK_EDGE_WEIGHTS_SQL = """
WITH e AS (SELECT DISTINCT word1 AS src, word2 AS dst, source FROM word_pairs WHERE word2 IS NOT NULL)
SELECT src, dst, source, 1.0 / count(*) OVER (PARTITION BY src) AS weight FROM e
"""


def pagerank_edge_weights(spark: SparkSession, root: str) -> DataFrame:
    _, edges = word_graph_parts(spark, root)
    return graph.edge_weights(edges).select("src", "dst", "source", "weight")


WORD_PAGERANK_SQL = """
WITH e AS (SELECT DISTINCT word1 AS src, word2 AS dst, source FROM word_pairs WHERE word2 IS NOT NULL),
v AS (SELECT DISTINCT id FROM (SELECT word1 AS id FROM word_pairs UNION ALL SELECT word2 FROM word_pairs)
      WHERE id IS NOT NULL),
w AS (SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS weight FROM e),
c AS (SELECT dst AS id, sum(weight) AS s FROM w GROUP BY dst),
r AS (SELECT v.id, 0.15 + 0.85 * coalesce(c.s, 0) AS rank FROM v LEFT JOIN c ON v.id = c.id)
SELECT id, rank * (SELECT count(*) FROM r) / (SELECT sum(rank) FROM r) AS rank FROM r
"""


def word_pagerank(spark: SparkSession, root: str, iterations: int = 1, reset: float = 0.15) -> DataFrame:
    vertices, edges = word_graph_parts(spark, root)
    return graph.pagerank(vertices, edges, iterations, reset)


def word_pagerank_converged(spark: SparkSession, root: str, tolerance: float = 1e-6) -> DataFrame:
    """PageRank over the word graph iterated until ranks stop moving, with the iteration count."""
    vertices, edges = word_graph_parts(spark, root)
    ranks, iterations = graph.pagerank_until(vertices, edges, tolerance)
    return ranks.withColumn("iterations", F.lit(iterations))


def reachable_words(spark: SparkSession, root: str, starts=tuple(REACH_STARTS), max_rounds: int = 10_000) -> DataFrame:
    """Every vertex reachable from each start word, with the fewest hops."""
    _, edges = word_graph_parts(spark, root)
    start_df = spark.createDataFrame([(s,) for s in starts], "start string")
    return graph.reachable(edges, start_df, max_rounds=max_rounds)


def word_components(spark: SparkSession, root: str) -> DataFrame:
    """Every word with the smallest word it is linked to through any chain of associations.

    ``size`` is the number of words in the component; a word without links is one of its own.
    """
    vertices, edges = word_graph_parts(spark, root)
    found = graph.connected_components(edges)
    labelled = materialize(vertices.join(found, "id", "left").select(
        F.col("id").alias("word"), F.coalesce("component", "id").alias("component")), "word-components")
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("word", "component", "size")
