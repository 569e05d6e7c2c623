"""Log-line jobs against DuckDB and hand-checked cases."""

from __future__ import annotations

import pytest

from ridgeline.plans import logs
from tests.oracle import assert_same, duck_connect, spark_rows

ORACLE_CASES = [
    (logs.top_words, logs.TOP_WORDS_SQL),
    (logs.prefix_word_count, logs.PREFIX_WORD_COUNT_SQL),
    (logs.prime_flags, logs.PRIME_FLAGS_SQL),
    (logs.inverted_index, logs.INVERTED_INDEX_SQL),
    (logs.consolidate_log_files, logs.CONSOLIDATE_LOG_FILES_SQL),
    (logs.log_head_tail, logs.LOG_HEAD_TAIL_SQL),
    (logs.append_rows, logs.APPEND_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    from tests.conftest import data_dir
    import os
    root = os.path.join(data_dir(), scale)
    n = assert_same(job(spark, root), duck_connect(root), sql)
    assert n > 0


def test_word_count_keeps_case_and_punctuation(spark):
    df = spark.createDataFrame([("And and",), ("a b and",), ("",), ("  \t",)], "line string")
    got = dict(spark_rows(logs.word_counts(df)))
    assert got == {"And": 1, "and": 2, "a": 1, "b": 1}


def test_prime_flags_small_values(spark):
    from ridgeline.functions.numbers import is_prime
    vals = [0, 1, 2, 3, 4, 7, 9, 25, 49, 97, -7, 2147483647]
    df = spark.createDataFrame([(v,) for v in vals], "value int")
    got = dict(spark_rows(df.select("value", is_prime("value"))))
    assert got == {0: False, 1: False, 2: True, 3: True, 4: False, 7: True, 9: False,
                   25: False, 49: False, 97: True, -7: False, 2147483647: True}


def test_text_word_count_job_round_trip(spark, tmp_dir):
    import os
    folder = os.path.join(tmp_dir, "in")
    os.makedirs(os.path.join(folder, "sub"))
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("And and\nx\ty  x\n\n")
    with open(os.path.join(folder, "sub", "b.txt"), "w") as f:
        f.write("a b and\n")
    got = dict(spark_rows(logs.text_word_count_job(spark, folder, os.path.join(tmp_dir, "out"))))
    assert got == {"And": 1, "and": 2, "a": 1, "b": 1, "x": 2, "y": 1}
    with pytest.raises(Exception):
        logs.text_word_count_job(spark, folder, os.path.join(tmp_dir, "out"))
    # asked to, the job replaces its old output
    with open(os.path.join(folder, "a.txt"), "a") as f:
        f.write("x\n")
    got2 = dict(spark_rows(logs.text_word_count_job(spark, folder, os.path.join(tmp_dir, "out"), replace=True)))
    assert got2 == {**got, "x": 3}
