"""Text analytics: word counts, hashtags, inverted index, words by length.

Every count is ``explode`` followed by ``groupBy().count()``: the plan is
scan -> generate -> partial hash aggregate -> exchange -> final aggregate, so
each partition combines its own tokens before the shuffle (the map-side
combine) and a very frequent word costs one row per partition on the wire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.tokens import line_space_tokens, space_tokens, whitespace_words

# A whole-token lowercase hashtag: '#' then ASCII a-z only; \A and \z anchor the
# whole token (Java's '$' would also match before a trailing line terminator).
HASHTAG_PATTERN = r"\A#[a-z]*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def explode_tokens(df: DataFrame, tokens: Column, name: str = "word", keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*keep, F.explode(tokens).alias(name))


def count_tokens(words: DataFrame, key: str = "word", keys: tuple[str, ...] = ()) -> DataFrame:
    return words.groupBy(*keys, key).agg(F.count(F.lit(1)).alias("n"))


def word_count(df: DataFrame, text: str = "line") -> DataFrame:
    """Occurrences of each whitespace-separated word, case and punctuation kept."""
    return count_tokens(explode_tokens(df, whitespace_words(text)))


def prefix_words(text: str, prefix: str) -> Column:
    """Array of a text's words that start with ``prefix``, ASCII letters in any mix of cases."""
    return F.filter(whitespace_words(text), lambda word: word.rlike(rf"(?i)^\Q{prefix}\E"))


def prefix_word_count(df: DataFrame, text: str = "line", prefix: str = "a") -> DataFrame:
    """Word counts restricted to words starting with ``prefix`` in either case.

    The filter runs before the shuffle, so only qualifying words are exchanged.
    """
    return count_tokens(explode_tokens(df, prefix_words(text, prefix)))


def hashtag_tokens(df: DataFrame, text: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Whole-token lowercase hashtags of multi-line texts (split at LF and space)."""
    tokens = explode_tokens(df, line_space_tokens(text), "tag", keep)
    return tokens.where(F.col("tag").rlike(HASHTAG_PATTERN))


def hashtag_count(df: DataFrame, text: Column) -> DataFrame:
    return count_tokens(hashtag_tokens(df, text), "tag")


def tag_tokens(df: DataFrame, text: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tokens containing '#' anywhere, as written (the looser stream rule)."""
    tokens = explode_tokens(df, line_space_tokens(text), "tag", keep)
    return tokens.where(F.col("tag").contains("#"))


def inverted_index(df: DataFrame, text: str = "line", doc: str = "file_name") -> DataFrame:
    """For each word, the sorted distinct documents containing it.

    (word, doc) pairs are made distinct first (a partial aggregate per
    partition, then one shuffle on the pair), and only then collected per word,
    so repeated words in one document never travel twice.  A word's list is
    bounded by the number of documents, which is the result itself.
    """
    pairs = df.select(F.col(doc).alias("doc"), F.explode(whitespace_words(text)).alias("word")).distinct()
    return pairs.groupBy("word").agg(F.array_sort(F.collect_list("doc")).alias("files"))


def words_by_length(tokens: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per key and token length, every token of that length, sorted, repeats kept.

    Tokens are first counted per (key, word) so a frequent word travels once per
    partition; the list is rebuilt from the counts with ``array_repeat``.
    """
    return counted_words_by_length(count_tokens(tokens, keys=keys), keys)


def counted_words_by_length(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """:func:`words_by_length` from the tokens' counts ``n`` per key and ``word``."""
    with_len = counts.withColumn("length", F.char_length("word").cast("int"))
    grouped = with_len.groupBy(*keys, "length").agg(
        F.array_sort(F.collect_list(F.struct("word", "n"))).alias("__wc"))
    return grouped.select(
        *keys, "length",
        F.flatten(F.transform("__wc", lambda s: F.array_repeat(s["word"], s["n"].cast("int")))).alias("words"))


def single_space_words(df: DataFrame, text: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Tokens of single lines cut at every space, empty tokens kept."""
    return explode_tokens(df, space_tokens(text), "word", keep)
