"""From raw documents to training tokens, in five stages.

Each stage takes the documents its predecessor kept, works on all of them and
returns a DataFrame; ``run`` stores every stage's result and reads it back for
the next one.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.exact_dedup import equal_texts
from ridgeline.llm.language import UNKNOWN, fit_languages, predicted_language
from ridgeline.llm.mixing import mix_sources, quality_weight
from ridgeline.llm.near_dedup import near_duplicates
from ridgeline.llm.pieces import default_model_path, encode_and_decode
from ridgeline.llm.words import whole_text, word_count
from ridgeline.operators.relational import with_positions
from ridgeline.session import materialize
from ridgeline.sources.tables import read_table


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Documents with a ``__key`` that no two rows share and that follows the order of ``doc_id``.

    This is the id itself, or the place in the order of ids (missing ones last) if an id is missing or repeats.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn("__key", F.col("doc_id"))
    stored = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    keys = with_positions(stored.select("doc_id", "__row"), [F.col("doc_id").asc_nulls_last(), F.col("__row")], "__key")
    return stored.join(keys.select("__row", "__key"), "__row").drop("__row")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter or in no language that the documents themselves teach.

    Documents that state a language with too few examples to judge by are kept.
    A missing ``lang`` becomes the predicted one, and stays missing if no
    document states any.  Rows that repeat an id are judged each by its own text.
    """
    model = fit_languages(docs)
    found = docs.withColumn("__found", predicted_language(F.col("text"), model))
    scarce = F.coalesce(F.col("lang").isin(model.scarce), F.lit(False)) & F.col("text").rlike(r"\p{L}")
    predicted = F.nullif("__found.lang", F.lit(UNKNOWN))
    return (found.where(F.col("__found.learned") | scarce).withColumn("lang", F.coalesce("lang", predicted))
            .select(*docs.columns))


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that differ in white space only, keep the one with the longest original text.

    Exactly one row stays for each text, also if rows repeat an id or have none.
    """
    keyed = with_row_keys(docs)
    kept = equal_texts(keyed, "__key").where("kept").select(F.col("doc_id").alias("__key"))
    return keyed.join(kept, "__key", "left_semi").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word shingles are at least 80 % alike.

    Exactly one row stays for each group, also if rows repeat an id or have none.
    """
    keyed = with_row_keys(docs)
    kept = near_duplicates(keyed, "__key", percent=80).where("kept").select(F.col("doc_id").alias("__key"))
    return keyed.join(kept, "__key", "left_semi").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its share of the words.

    Documents like those that the ``labels`` table calls good tend to be taken
    earlier.  Rows that repeat an id or have none are drawn each on its own.
    """
    keyed, weight = with_row_keys(docs), quality_weight(docs, read_table(spark, sf_dir, "labels"))
    times = (mix_sources(keyed, word_count(whole_text("text")), weight, "__key").where("times > 0")
             .select(F.col("doc_id").alias("__key"), F.col("times").alias("__times")))
    return (keyed.join(times, "__key").withColumn("__time", F.explode(F.sequence(F.lit(1), "__times")))
            .select(*docs.columns))


def training_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, an end id last, and whether they decode to the same text."""
    encoded = encode_and_decode(docs.select("doc_id", "source", "text"), default_model_path())
    return encoded.select("doc_id", "source", F.size("pieces.ids").alias("n_tokens"), F.col("pieces.ids").alias("ids"),
                          (F.col("pieces.decoded") == whole_text("text")).alias("lossless"))


STAGES = [
    ("language", known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("tokens", training_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
