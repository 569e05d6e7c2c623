"""Byte-level BPE: texts to token ids by merge ranks, and back.

A text is first cut by a split pattern.  Within a piece, neighbouring parts are
joined in the order of their ranks, leftmost first.  A segment tree over the
piece's byte positions holds the rank of every pair of neighbours, so its root
names the next merge, and a merge touches three leaves: the pair before it, its
own and the one that is gone.  A piece of n bytes takes O(n log n) steps,
however long it is.  The trees of many pieces are worked on side by side.

No piece reaches over a space from one word into the next.  Each task therefore
encodes a distinct word once and joins the ids of all words by position.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .pieces import slices
from .words import pass_long_texts, whole_text

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How texts are cut before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A task's table is emptied when it holds more words than this (some 150 MB).
MAX_WORDS = 500_000
#: All white space of Unicode, in the notation of Arrow's regular expressions.
_GAP = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from lines of a base64 token, a space and its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Merges:
    """Ids of pieces, by joining pairs of neighbours in the order of their ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.size = max(ranks.values()) + 1
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)])
        pairs = {(ranks[token[:i]] * self.size + ranks[token[i:]]): rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.keys = np.array(sorted(pairs))
        self.joined = np.array([*map(pairs.get, self.keys.tolist()), self.size])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of what two neighbours make together; the number of tokens if it is no token."""
        keys = left * self.size + right
        place = np.searchsorted(self.keys, keys)
        found = self.keys[np.minimum(place, len(self.keys) - 1)] == keys
        return self.joined[np.where(found & (right >= 0), place, len(self.keys))]

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces and where each piece's begin; pieces of about the same length are merged together."""
        whole = np.fromiter((self.ranks.get(piece, -1) for piece in pieces), np.int64, len(pieces))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
        ids, sizes, order = [whole[whole >= 0]], [np.ones((whole >= 0).sum(), np.int64)], [np.flatnonzero(whole >= 0)]
        for width in np.unique(widths[whole < 0]).tolist():
            places = np.flatnonzero((widths == width) & (whole < 0))
            parts = self._merge([pieces[i] for i in places.tolist()], width)
            ids.append(parts[parts >= 0])
            sizes.append((parts >= 0).sum(1))
            order.append(places)
        starts = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.concatenate(sizes))])
        return joined(np.concatenate(ids), starts, np.argsort(np.concatenate(order)))

    def _merge(self, pieces: list[bytes], width: int) -> np.ndarray:
        """A row per piece of at most ``width`` bytes: the ids at the places where its parts begin, -1 elsewhere."""
        rows, places = np.arange(len(pieces))[:, None], np.arange(width)
        parts = np.full((len(pieces), width + 1), -1)
        inside = places < np.array([len(piece) for piece in pieces])[:, None]
        parts[:, :-1][inside] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        following = np.tile(np.minimum(np.arange(1, width + 2), width).astype(np.int32), (len(pieces), 1))
        before = np.tile(np.arange(-1, width, dtype=np.int32), (len(pieces), 1))
        # A node holds the rank of a pair and the place where it begins, as one number.
        none = self.size * width
        tree = np.empty((len(pieces), 2 * width), np.int64)
        tree[:, width:] = np.minimum(self.rank(parts[:, :-1], parts[:, 1:]) * width + places, none)
        for level in range(width.bit_length() - 2, -1, -1):
            children = tree[:, 2 << level:4 << level]
            tree[:, 1 << level:2 << level] = np.minimum(children[:, ::2], children[:, 1::2])
        while len(rows := rows[tree[rows[:, 0], 1] < none]):
            row = rows[:, 0]
            rank, start = np.divmod(tree[row, 1], width)
            middle = following[row, start]
            after, last = following[row, middle], before[row, start]
            parts[row, start], parts[row, middle] = rank, -1
            following[row, start], before[row, after] = after, start
            changed = np.stack([middle, start, np.maximum(last, 0)], 1)
            own = np.minimum(self.rank(rank, parts[row, after]) * width + start, none)
            earlier = np.minimum(self.rank(parts[row, last], rank) * width + last, none)
            nodes = changed + width
            tree[rows, nodes] = np.stack([np.full(len(row), none), own, np.where(last < 0, own, earlier)], 1)
            while nodes[0, 0] > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
        return parts[:, :-1]


def known_pattern(pattern: str) -> str:
    r"""The pattern with ``\p{L}`` and ``\p{N}`` spelled out as tiktoken's version of Unicode has them.

    Other libraries know other versions, and would cut texts with the newest characters elsewhere.
    Version 1 of the pattern language has sets within sets.
    """
    import tiktoken
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    for name in (r"\p{L}", r"\p{N}"):
        one_by_one = tiktoken.Encoding("bytes", pat_str=name, special_tokens={},
                                       mergeable_ranks={bytes([i]): i for i in range(256)})
        codes = np.array([ord(c) for c in bytes(one_by_one.encode_ordinary(every)).decode()])
        last = np.flatnonzero(np.append(np.diff(codes) != 1, True))
        first = np.append(0, last[:-1] + 1)
        ranges = "".join(rf"\U{a:08x}-\U{b:08x}" for a, b in zip(codes[first], codes[last]))
        pattern = pattern.replace(name, f"[{ranges}]")
    return f"(?V1){pattern}"


def words_by_space(texts: pa.StringArray) -> pa.ListArray:
    """Each text cut at spaces, which go with the word they precede and are left out.

    A text in which a space stands amid other white space is only cut where white space begins.
    """
    import regex
    lists = pc.split_pattern(texts, " ")
    rows = np.flatnonzero(pc.match_substring_regex(texts, rf"{_GAP} (?:{_GAP}|\z)").to_numpy(zero_copy_only=False))
    if len(rows):
        gap = regex.compile(r"(?<!\s) ")
        order = np.arange(len(texts))
        order[rows] = len(texts) + np.arange(len(rows))
        again = pa.array([gap.split(text) for text in texts.take(rows).to_pylist()], lists.type)
        lists = pa.concat_arrays([lists, again]).take(pa.array(order))
    return lists


class WordTable:
    """Ids of the words a task has seen so far."""

    def __init__(self, merges: Merges, pattern: str, exact_pattern: str, max_words: int = MAX_WORDS):
        import regex
        # The exact pattern is slow, and every version of Unicode has the same ASCII.
        self.split_ascii, self.split = regex.compile(pattern).findall, regex.compile(exact_pattern).findall
        self.merges, self.max_words = merges, max_words
        ranks = merges.ranks
        tokens = sorted(ranks, key=ranks.get)
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_ends = np.zeros(max(ranks.values()) + 2, np.int64)
        self.token_ends[np.array([ranks[t] for t in tokens]) + 1] = [len(t) for t in tokens]
        self.token_ends = np.cumsum(self.token_ends)
        self._clear()

    def _clear(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = np.empty(0, np.int64)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        pieces = [(self.split_ascii if word.isascii() else self.split)(word) for word in words]
        distinct = {piece: i for i, piece in enumerate(dict.fromkeys(chain.from_iterable(pieces)))}
        merged = self.merges.encode([piece.encode() for piece in distinct])
        by_position = np.fromiter(map(distinct.__getitem__, chain.from_iterable(pieces)), np.int64)
        ids, ends = joined(*merged, by_position)
        starts = ends[np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))]
        self.places.update(zip(words, range(len(self.places), len(self.places) + len(words))))
        self.ids, self.starts = np.concatenate([self.ids, ids]), np.concatenate([self.starts, self.starts[-1] + starts])

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """All ids of each text."""
        lists = words_by_space(texts)
        bounds = np.asarray(lists.offsets) - lists.offsets[0].as_py()
        distinct = lists.flatten().dictionary_encode()
        first = distinct.take(pa.array(bounds[:-1])).dictionary_decode().to_pylist()
        words = [f" {word}" for word in distinct.dictionary.to_pylist()] + first
        by_position = distinct.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        by_position[bounds[:-1]] = len(words) - len(first) + np.arange(len(first))
        if len(self.places) > self.max_words:
            self._clear()
        if new := [word for word in dict.fromkeys(words) if word not in self.places]:
            self._learn(new)
        place = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))[by_position]
        ids, ends = joined(self.ids, self.starts, place)
        return pa.ListArray.from_arrays(pa.array(ends[bounds], pa.int32()), pa.array(ids, pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The bytes that each list of ids stands for."""
        data, ends = joined(self.token_bytes, self.token_ends, np.asarray(ids.values))
        offsets = ends[np.asarray(ids.offsets)].astype(np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def joined(values: np.ndarray, starts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``values[starts[p]:starts[p + 1]]`` of all places, one after the other, and their bounds."""
    sizes = starts[places + 1] - starts[places]
    ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes)])
    return values[np.arange(ends[-1]) + np.repeat(starts[places] - ends[:-1], sizes)], ends


def encode_and_decode(df: DataFrame, ranks_path: str, text: str = "text", name: str = "tokens",
                      pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add a struct column ``name`` with ``ids`` (array<int>) and ``decoded`` (the bytes they stand for).

    A column already called ``name`` is replaced.  NULL and empty texts have no
    ids and decode to no bytes.  Strings that name special tokens are ordinary text.
    """
    merges, exact_pattern = Merges(read_ranks(ranks_path)), known_pattern(pattern)
    pass_long_texts(df.sparkSession)

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(merges, pattern, exact_pattern)
        for texts in batches:
            ids = [table.encode(part) for part in slices(texts)]
            yield pa.concat_arrays([pa.StructArray.from_arrays([i, table.decode(i)], ["ids", "decoded"]) for i in ids])

    return df.withColumn(name, run(whole_text(text)))


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_digest_report(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Every document's number of ids and the digests of its ids (decimal, one space apart) and decoded bytes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    ids = F.col("tokens.ids")
    return encode_and_decode(docs, ranks_path or default_ranks_path()).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded"), 256).alias("decoded_sha256"))
