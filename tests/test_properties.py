"""Property tests: invariants that must hold for any input."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridgeline.functions.parse import strict_int
from ridgeline.operators import graph, text

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
WORDISH = st.text(alphabet=st.sampled_from(list("ab #\t\n é,")), max_size=30)


@SETTINGS
@given(st.lists(WORDISH, max_size=12))
def test_word_counts_sum_to_token_total_and_ignore_partitioning(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    want = Counter(w for x in lines for w in re.findall(r"[^ \t\n\r\f]+", x))
    got = {w: n for w, n in text.word_count(df, "line").collect()}
    assert got == dict(want)
    again = {w: n for w, n in text.word_count(df.repartition(5), "line").collect()}
    assert again == got


@SETTINGS
@given(st.sets(st.tuples(st.integers(0, 12), st.integers(0, 12)), max_size=40))
def test_mutual_lists_exclude_endpoints_and_are_sorted(spark, pairs):
    edges = {(min(a, b), max(a, b)) for a, b in pairs if a != b}
    df = spark.createDataFrame(sorted(edges), "a long, b long")
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    for a, b, mutual in graph.mutual_neighbors(df).collect():
        assert a < b and a not in mutual and b not in mutual
        assert list(mutual) == sorted(adj[a] & adj[b])


@SETTINGS
@given(st.lists(st.one_of(st.text(alphabet="+-0123456789 x", max_size=12),
                          st.integers(-2**40, 2**40).map(str)), max_size=15))
def test_strict_int_matches_python_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strict_int("v")).collect()]

    def rule(v):
        t = v.strip(" ")
        if re.fullmatch(r"[+-]?[0-9]+", t) and -2**31 <= int(t) < 2**31:
            return int(t)
        return None
    assert got == [rule(v) for v in values]


ROWS = st.lists(st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from(["d1", "d2"]),
                          st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 5)), max_size=25)


@SETTINGS
@given(ROWS)
def test_key_violations_match_python(spark, rows):
    from ridgeline.operators.relational import key_violations
    df = spark.createDataFrame(rows, "k1 string, k2 string, v int, w int")
    got = Counter(tuple(r) for r in key_violations(df, ["k1", "k2"], ["v"]).collect())
    groups: dict = {}
    for k1, k2, v, _ in rows:
        total, nulls = groups.get((k1, k2), (0, 0))
        groups[(k1, k2)] = (total + 1, nulls + (v is None))
    want = Counter()
    for (k1, k2), (total, nulls) in groups.items():
        if total > 1:
            want[(k1, k2, "duplicate_key", total)] += 1
        if nulls:
            want[(k1, k2, "null_value", nulls)] += 1
    assert got == want


@SETTINGS
@given(ROWS)
def test_latest_by_key_matches_python(spark, rows):
    from pyspark.sql import functions as F
    from ridgeline.operators.relational import latest_by_key
    df = spark.createDataFrame(rows, "k1 string, k2 string, v int, w int")
    got = {(r[0], r[1]): (r[2], r[3]) for r in latest_by_key(df, ["k1", "k2"], [F.col("w"), F.col("v")]).collect()}

    def order(row):
        return (row[3], -1 if row[2] is None else row[2])
    want = {}
    for row in rows:
        key = (row[0], row[1])
        if key not in want or order(row) > order(want[key]):
            want[key] = row
    assert got == {k: (r[2], r[3]) for k, r in want.items()}


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(-5, 5)), min_size=1, max_size=40))
def test_positions_and_running_totals_follow_the_order(spark, rows):
    from pyspark.sql import functions as F
    from ridgeline.operators.relational import running_totals, with_positions
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "i long, k int, v long")
    order = [F.col("k").desc(), F.col("i").asc()]
    numbered = {r["i"]: r["pos"] for r in with_positions(df, order, partitions=3).collect()}
    expected = sorted(range(len(rows)), key=lambda i: (-rows[i][0], i))
    assert [numbered[i] for i in expected] == list(range(1, len(rows) + 1))
    totals = {r["i"]: r["v_upto"] for r in running_totals(df, order, ["v"], partitions=3).collect()}
    acc = 0
    for i in expected:
        acc += rows[i][1]
        assert totals[i] == acc


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from([1, 2, None]), st.sampled_from(["Good", "Poor", "Very Good"])),
                max_size=30))
def test_crosstab_is_zero_filled_and_sums_to_rows(spark, rows):
    from ridgeline.operators.relational import crosstab_zero_filled
    df = spark.createDataFrame(rows, "country smallint, rating string")
    got = {(c, r): n for c, r, n in crosstab_zero_filled(df, "country", "rating").collect()}
    countries, ratings = {c for c, _ in rows}, {r for _, r in rows}
    assert set(got) == {(c, r) for c in countries for r in ratings}
    assert got == {(c, r): sum(1 for x in rows if x == (c, r)) for c in countries for r in ratings}


@SETTINGS
@given(st.lists(st.text(alphabet="ab é\t", max_size=12), max_size=10))
def test_words_by_length_matches_python(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = {n: list(w) for n, w in text.words_by_length(text.single_space_words(df, "line")).collect()}
    want: dict = {}
    for x in lines:
        for tok in x.split(" "):
            want.setdefault(len(tok), []).append(tok)
    assert got == {n: sorted(ws) for n, ws in want.items()}


@SETTINGS
@given(st.lists(st.text(alphabet="ab\t", max_size=10), max_size=10))
def test_trailing_empty_fields_dropped_like_java_split(spark, lines):
    from ridgeline.functions.tokens import drop_trailing_empty, field_split
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [list(r[0]) for r in df.select(drop_trailing_empty(field_split("line", "\t"))).collect()]

    def java_split(s):
        parts = s.split("\t")
        while parts and parts[-1] == "":
            parts.pop()
        return parts
    assert got == [java_split(x) for x in lines]


@SETTINGS
@given(st.lists(st.text(alphabet="#aZ ,\n\r", max_size=20), max_size=10))
def test_hashtag_rule_matches_python(spark, texts):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    got = {tag: n for tag, n in text.hashtag_count(df, F.col("t")).collect()}
    want = Counter(tok for x in texts for tok in re.split(r"[ \n]", x) if re.fullmatch(r"#[a-z]*", tok))
    assert got == dict(want)


DATES = st.one_of(
    st.dates().map(lambda d: d.isoformat()),
    st.dates().map(lambda d: f"{d.month}/{d.day}/{d.year:04d}"),
    st.text(alphabet="0123456789-/", max_size=10))


@SETTINGS
@given(st.lists(DATES, max_size=12))
def test_flexible_date_matches_python(spark, values):
    import datetime as dt
    from ridgeline.functions.parse import flexible_date
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(flexible_date("v")).collect()]

    def rule(v):
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
            try:
                return dt.date.fromisoformat(v)
            except ValueError:
                return None
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", v)
        if m:
            try:
                return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
            except ValueError:
                return None
        return None
    assert got == [rule(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.integers(-10, 200), st.integers(-2**31, 2**31 - 1)), max_size=20))
def test_is_prime_matches_trial_division(spark, values):
    from ridgeline.functions.numbers import is_prime
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r[0] for r in df.select(is_prime("v")).collect()]

    def prime(n):
        if n < 2:
            return False
        if n % 2 == 0:
            return n == 2
        d = 3
        while d * d <= n:
            if n % d == 0:
                return False
            d += 2
        return True
    assert got == [prime(v) for v in values]


@SETTINGS
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, width=32, allow_nan=False), max_size=15))
def test_float_text_is_shortest_round_trip(spark, values):
    from ridgeline.functions.strings import float_text
    df = spark.createDataFrame([(v,) for v in values], "v float")
    got = [r[0] for r in df.select(float_text("v")).collect()]
    for v, t in zip(values, got):
        assert np.float32(float(t)) == np.float32(v)
        decimals = len(t.split(".")[1])
        if decimals > 1 or t.split(".")[1] != "0":
            shorter = f"{float(np.float32(v)):.{decimals - 1}f}"
            assert np.float32(float(shorter)) != np.float32(v)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["f1.txt", "f2.txt", "a.txt"]), st.text(alphabet="xy z\t", max_size=10)),
                max_size=15))
def test_inverted_index_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "file_name string, line string")
    got = {w: list(files) for w, files in text.inverted_index(df, "line", "file_name").collect()}
    want: dict = {}
    for name, line in rows:
        for w in re.findall(r"[^ \t\n\r\f]+", line):
            want.setdefault(w, set()).add(name)
    assert got == {w: sorted(files) for w, files in want.items()}


@SETTINGS
@given(st.lists(st.text(alphabet="12 \t,x-", max_size=14), max_size=12))
def test_adjacency_parsing_matches_python(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = sorted((r[0], list(r[1])) for r in graph.parse_adjacency_lines(df, "line").collect())

    def as_int(t):
        t = t.strip(" ")
        return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) and -2**63 <= int(t) < 2**63 else None
    want = []
    for x in lines:
        f = x.split("\t")
        while f and f[-1] == "":
            f.pop()
        if len(f) != 2 or as_int(f[0]) is None:
            continue
        want.append((as_int(f[0]), [v for v in (as_int(i) for i in f[1].split(",")) if v is not None]))
    assert got == sorted(want)
