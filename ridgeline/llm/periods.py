"""Runs of words that repeat with a period, such as looping output or pasted lines.

A run is a stretch of at least ``MIN_WORDS`` words that repeats its first words
at least ``MIN_TIMES`` times, and that can't be extended.  Words are read in
order.  Each brings the distances to its earlier occurrences, the lags: a lag
that the word before brought too matches one word more, any other active lag
has ended, and what it matched is a run if it is long enough.

All earlier occurrences of a frequent word would make this quadratic.  So a lag
only counts where it can be a period: words i to i + k recur at a period of at
most k words, and no nearer.  For k = 16, 32, 64, ... each place therefore
brings its nearest lag between k / 2 and k.  Strings of k words are named by
pairs of shorter ones, and only those that recur in their text are followed, so
ordinary prose is settled after a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .pieces import slices
from .words import pass_long_texts, whole_text

MIN_WORDS = 24
MIN_TIMES = 3
#: Every run matches itself over this many words at least, at the distance of its period.
SHORTEST = 16


def periodic_lags(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags, by place, where strings of words recur at a distance that may be a period.

    ``words`` are numbers of the words of all texts, ``bounds`` where texts begin.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    ends = bounds[1:][text]
    names = words.astype(np.int64)
    n_names = words.max(initial=0) + 1
    at, length, found = np.arange(len(words)), 1, []
    while len(at):
        # Two neighbouring strings of a text make one of twice the length.
        at = at[at + 2 * length <= ends[at]]
        at = at[(names[at] >= 0) & (names[at + length] >= 0)]
        pairs = names[at] * n_names + names[at + length]
        if length == 1:
            pairs += text[at] * n_names ** 2
        order = np.argsort(pairs, kind="stable")
        at = at[order]
        same = np.diff(pairs[order], prepend=-1) == 0
        length *= 2
        if length >= SHORTEST:
            lags = np.diff(at, prepend=0)
            near = same & (lags <= length) & (lags > (length // 2 if length > SHORTEST else 0))
            found.append((at[near], lags[near]))
        recurs = same | np.append(same[1:], False)[:len(at)]
        names = np.full(len(words), -1)
        names[at[recurs]] = np.cumsum(~same)[recurs]
        n_names = len(at) + 1
        at = np.sort(at[recurs])
    places, lags = map(np.concatenate, zip(*found)) if found else (at, at)
    order = np.argsort(places, kind="stable")
    return places[order], lags[order]


def runs(places: np.ndarray, lags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(start, length, period)`` of each run, as soon as it ends."""
    firsts = np.flatnonzero(np.diff(places, prepend=-1))
    lags = lags.tolist()
    # Two places after the last one, nothing is left to match.
    steps = zip([*places[firsts].tolist(), len(places) and int(places[-1]) + 2], [*firsts.tolist(), len(lags)],
                [*firsts[1:].tolist(), len(lags), len(lags)])
    active: dict[int, int] = {}
    last = -1
    for place, first, end in steps:
        before = active if place == last + 1 else {}
        matched = {lag: before.get(lag, 0) + 1 for lag in lags[first:end]}
        for lag, count in active.items():
            if matched.get(lag, 0) <= count:
                # The last string matched reaches on for its own length.
                length = lag + count - 1 + max(SHORTEST, 1 << (lag - 1).bit_length())
                if length >= max(MIN_WORDS, MIN_TIMES * lag):
                    yield last - count + 1 - lag, length, lag
        active, last = matched, place


def find_runs(texts: pa.StringArray) -> pa.StructArray:
    """``runs`` and ``collapsed`` of each text."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    full = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    bounds = np.append(0, np.cumsum(full))[np.asarray(lists.offsets) - lists.offsets[0].as_py()]
    words = words.filter(pa.array(full))
    numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    found = np.array(sorted(runs(*periodic_lags(numbers, bounds))), np.int64).reshape(-1, 3)
    text = np.searchsorted(bounds, found[:, 0], "right") - 1
    # One more for each run that begins to repeat at a word, one less for each that ended before it.
    repeats = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeats, found[:, 0] + found[:, 2], 1)
    np.add.at(repeats, found[:, 0] + found[:, 1], -1)
    kept = np.cumsum(repeats)[:-1] == 0
    kept_bounds = np.append(0, np.cumsum(kept))[bounds]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_bounds, pa.int32()), words.filter(pa.array(kept))), " ")
    columns = [pa.array(c) for c in (found[:, 0] - bounds[text], found[:, 1], found[:, 2])]
    run_bounds = pa.array(np.searchsorted(text, np.arange(len(bounds))), pa.int32())
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(run_bounds, pa.StructArray.from_arrays(columns, ["start", "length", "period"])),
         collapsed], ["runs", "collapsed"])


def periodic_runs(df: DataFrame, text: str = "text", name: str = "periodic") -> DataFrame:
    """Add a struct column ``name`` with a text's ``runs`` and the text ``collapsed`` to what does not repeat.

    ``runs`` is an array of ``start`` (word number from 0), ``length`` (words)
    and smallest ``period`` by start and period.  ``collapsed`` has the words
    that are in no run, or in the first period of all runs they are in, joined by
    one space.  Runs may overlap.  NULL, empty and blank texts have no runs and
    collapse to an empty text.  A column already called ``name`` is replaced.
    """
    pass_long_texts(df.sparkSession)

    @F.arrow_udf("struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([find_runs(part) for part in slices(texts)])

    return df.withColumn(name, find(whole_text(text)))


def most_repeated(runs: Column) -> Column:
    """The run that repeats its period most often, then the first, then the one of the shortest period; or NULL."""
    def compare(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.signum(F.when(more != 0, more).when(a["start"] != b["start"], a["start"] - b["start"])
                        .otherwise(a["period"] - b["period"])).cast("int")

    return F.get(F.array_sort(runs, compare), F.lit(0))


def run_digests(found: DataFrame, name: str = "periodic") -> DataFrame:
    """Per document: how many runs, the most repeated one, and digests of all runs and of the collapsed text."""
    all_runs = F.col(f"{name}.runs")
    lines = F.transform(all_runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("best")
    return (found.withColumn("best", most_repeated(all_runs))
            .select("doc_id", F.size(all_runs).cast("long").alias("n_runs"), best["start"].alias("start"),
                    best["length"].alias("length"), best["period"].alias("period"),
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2(F.col(f"{name}.collapsed"), 256).alias("collapsed_sha256")))
