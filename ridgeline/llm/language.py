"""Language identification in two steps: the family first, then the language within it.

Texts become counts of letter trigrams.  A multinomial model picks the family;
inside a family one linear support vector machine per pair of languages votes.
Models are fitted on a bounded sample per language (``PER_LANGUAGE``) and a text
is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import read_table
from .hashing import text_slices
from .samples import fold, sample_by_label
from .words import pass_long_texts, whole_text

PER_LANGUAGE = 500
ITERATIONS = 15
SIZE_BITS = 12
ROWS_AT_ONCE = 200
UNKNOWN = "und"
#: A text is in a learned language if its trigrams take at most so many bits each in the code of one.  Texts of
#: learned languages take 8 to 11, those of others and random letters mostly 11.5 to 14.  Short texts vary more.
MOST_BITS = 11.2
SHORT_TEXT_BITS = 8.0
#: Languages with fewer documents in the sample are too little known to tell what is not written in them.
ENOUGH_DOCUMENTS = 100
#: Families of common languages; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "yi"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl", "oc"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"],
    "baltic": ["lt", "lv"],
    "uralic": ["fi", "et", "hu"],
    "turkic": ["tr", "az", "kk", "uz"],
    "indo-aryan": ["hi", "ur", "bn", "pa", "mr", "gu", "ne"],
}
_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def trigram_features(texts: pa.StringArray) -> Iterator[np.ndarray]:
    """Unit rows of square-rooted trigram counts, some rows at a time.

    A-Z count as a-z and everything else in ASCII as a gap between words.
    """
    for start in range(0, len(texts), ROWS_AT_ONCE):
        for first, end, data, offsets in text_slices(texts.slice(start, ROWS_AT_ONCE)):
            counts = np.zeros((end - first, 1 << SIZE_BITS), np.float32)
            if len(data) > 2:
                letters = _LETTER[data]
                code = (letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(0x9E3779B1) >> np.uint32(
                    32 - SIZE_BITS)
                row = np.repeat(np.arange(end - first), np.diff(offsets))[:-2]
                crossing = row != np.repeat(np.arange(end - first), np.diff(offsets))[2:]
                blank = (letters[1:-1] == 32) & ((letters[:-2] == 32) | (letters[2:] == 32))
                use = ~(crossing | blank)
                counts += np.bincount((row[use] << SIZE_BITS) + code[use], minlength=counts.size).reshape(counts.shape)
            rows = np.sqrt(counts)
            yield rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def trigram_array(texts: pa.Array) -> pa.Array:
    rows = np.concatenate([*trigram_features(texts), np.zeros((0, 1 << SIZE_BITS), np.float32)]).astype(np.float64)
    ends = np.arange(len(rows) + 1, dtype=np.int32) << SIZE_BITS
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


class LanguageModel:
    """Weights of the family model and of every pair of languages within a family."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        families = {code: family for family, codes in FAMILIES.items() for code in codes}
        own = [families.get(language, language) for language in languages]
        self.families = sorted(set(own))
        self.family_of = np.array([self.families.index(f) for f in own], int)
        self.pairs = [p for p in combinations(range(len(languages)), 2) if own[p[0]] == own[p[1]]]
        self.family_weights = np.zeros((1 << SIZE_BITS, len(self.families)))
        self.family_bias = np.zeros(len(self.families))
        self.pair_weights = np.zeros((1 << SIZE_BITS, len(self.pairs)))
        self.pair_bias = np.zeros(len(self.pairs))
        self.trigram_bits = np.zeros((1 << SIZE_BITS, len(languages)))
        self.scarce: list[str] = []

    def learn_trigrams(self, language: str, documents: int, sums: np.ndarray) -> None:
        """Take the code lengths of a language's trigrams from the sums of their shares in its documents."""
        shares = sums + 0.02
        self.trigram_bits[:, self.languages.index(language)] = -np.log2(shares / shares.sum())
        if documents < ENOUGH_DOCUMENTS:
            self.scarce.append(language)

    def is_learned(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether texts of ``sizes`` bytes with these features resemble any learned language."""
        bits = (rows ** 2 @ self.trigram_bits.astype(np.float32)).min(axis=1)
        return bits <= MOST_BITS + SHORT_TEXT_BITS / np.sqrt(np.maximum(sizes, 1))

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language number and score from 0 to 1 for each row of features."""
        level = rows @ self.family_weights + self.family_bias
        chance = np.exp(level - level.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        family = chance.argmax(axis=1)
        votes = np.where(self.family_of == family[:, None], 0.0, -np.inf)
        surest = np.ones(votes.shape)
        for (one, other), margin in zip(self.pairs, (rows @ self.pair_weights + self.pair_bias).T):
            share = 1 / (1 + np.exp(-2 * np.clip(margin, -30, 30)))
            # A whole vote for the winner; its margin only settles ties.
            votes[:, one] += (margin > 0) + share / 1000
            votes[:, other] += (margin <= 0) + (1 - share) / 1000
            surest[:, one] = np.minimum(surest[:, one], share)
            surest[:, other] = np.minimum(surest[:, other], 1 - share)
        best = votes.argmax(axis=1)
        at = np.arange(len(rows))
        return best, chance[at, family] * surest[at, best]


def fit_languages(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit on the ``text`` and non-null ``lang`` of ``docs``, at most ``per_language`` documents of each."""
    pass_long_texts(docs.sparkSession)
    chosen = sample_by_label(docs, "lang", per_language)
    # A few thousand ids at most, so they can go to every task.
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").repartition(tasks)
            .select("lang", array_to_vector(trigram_array(whole_text("text"))).alias("features")).persist())
    model = LanguageModel(sorted(r.lang for r in chosen.select("lang").distinct().collect()))
    # One row per language; the squares of a document's features are the shares of its trigrams.
    for lang, n, norm in rows.groupBy("lang").agg(F.count(F.lit(1)), Summarizer.normL2(F.col("features"))).collect():
        model.learn_trigrams(lang, n, norm.toArray() ** 2)
    number = F.array_position(F.lit(model.languages).cast("array<string>"), F.col("lang")) - 1
    if len(model.families) > 1:
        family = F.get(F.lit(model.family_of.tolist()), number.cast("int")).cast("double")
        fitted = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=ITERATIONS, standardization=False).fit(
            rows.withColumn("label", family))
        model.family_weights = fitted.coefficientMatrix.toArray().T
        model.family_bias = fitted.interceptVector.toArray()
    for i, (one, other) in enumerate(model.pairs):
        pair = rows.where(number.isin(one, other)).withColumn("label", (number == one).cast("double"))
        fitted = LinearSVC(regParam=1e-4, maxIter=ITERATIONS, standardization=False).fit(pair)
        model.pair_weights[:, i], model.pair_bias[i] = fitted.coefficients.toArray(), fitted.intercept
    rows.unpersist()
    return model


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` and ``learned``: whether the text resembles a learned language at all.

    That is ``und``, 0 and false for a text without letters.  A model without
    languages predicts ``und`` with score 0 and counts all texts with letters as learned.
    """
    @F.arrow_udf("struct<lang:string,score:double,learned:boolean>")
    def run(texts: pa.Array) -> pa.Array:
        names = np.array([*model.languages, UNKNOWN], object)
        found, scores, learned = [np.empty(0, int)], [np.empty(0)], [np.empty(0, bool)]
        if model.languages:
            sizes, at = pc.binary_length(texts).to_numpy(zero_copy_only=False), 0
            for rows in trigram_features(texts):
                best, score = model.predict(rows)
                found.append(best)
                scores.append(score)
                learned.append(model.is_learned(rows, sizes[at:at + len(rows)]))
                at += len(rows)
        else:
            found, scores, learned = [np.zeros(len(texts), int)], [np.zeros(len(texts))], [np.ones(len(texts), bool)]
        lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False).astype(bool)
        best = np.where(lettered, np.concatenate(found), len(names) - 1)
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()),
                                           pa.array(np.where(lettered, np.concatenate(scores), 0.0)),
                                           pa.array(lettered & np.concatenate(learned))],
                                          ["lang", "score", "learned"])

    # Spark may run a deterministic function twice, for a filter on its result and for the result itself.
    return run.asNondeterministic()(whole_text(text))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    model = fit_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), predicted_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
