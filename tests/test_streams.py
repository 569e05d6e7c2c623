"""Streaming jobs: replayed results against DuckDB and brute-force replays."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from ridgeline.plans import posts


def _brute_force_trending(con, k=10):
    rows = con.execute("""
        SELECT epoch(arrived_at) AS t, body->>'$.text' AS text FROM posts
        WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.lang') = 'VARCHAR'
          AND body->>'$.lang' = 'en' AND json_type(body, '$.text') = 'VARCHAR'
        ORDER BY t""").fetchall()
    by_interval = defaultdict(list)
    for t, text in rows:
        by_interval[int(t // 2) * 2].append(text)
    counts: Counter = Counter()
    out = []
    for start in sorted(by_interval):
        for text in by_interval[start]:
            for tok in text.replace("\n", " ").split(" "):
                if "#" in tok:
                    counts[tok] += 1
        top = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:k]
        out += [(start, i + 1, tag, n) for i, (tag, n) in enumerate(top)]
    return out


def test_landed_files_over_several_batches(spark, tmp_dir):
    """Made-up files, two to an interval, read five at a time: an interval's counts add up over its batches."""
    from ridgeline.streaming import files
    os.makedirs(f"{tmp_dir}/landed")
    for i in range(12):
        with open(f"{tmp_dir}/landed/{i}.txt", "w") as out:
            out.write(f"to be  or{i % 2}\nto\n")
        os.utime(f"{tmp_dir}/landed/{i}.txt", (1_770_000_000 + i // 2 * 3 + i % 2,) * 2)
    key = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(key)
    counts, lengths = files.landing_word_counts(spark, f"{tmp_dir}/landed", f"{tmp_dir}/work", with_lengths=True, files_a_batch=5)
    assert len([n for n in os.listdir(f"{tmp_dir}/work/counts") if n.startswith("batch_id=")]) == 3
    assert spark.conf.get(key) == before
    got = Counter((r.word, r.n) for r in counts.collect())
    assert got == {("to", 4): 6, ("be", 2): 6, ("", 2): 6, ("or0", 1): 6, ("or1", 1): 6}
    assert Counter((r.length, tuple(r.words)) for r in lengths.collect()) == {
        (0, ("", "")): 6, (2, ("be", "be", "to", "to", "to", "to")): 6, (3, ("or0", "or1")): 6}


def test_landing_counts_pick_up_new_files_per_interval(spark, tmp_dir):
    from ridgeline.streaming import files
    folder, work = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "work")
    os.makedirs(folder)

    def land(name, text, epoch):
        path = os.path.join(folder, name)
        with open(path, "w") as f:
            f.write(text)
        os.utime(path, (epoch, epoch))

    base = 1_772_323_200  # an epoch second divisible by 3
    land("a.txt", "x y\n x\n", base)            # interval [base, base+3)
    land("b.txt", "y\tz\n", base + 2)           # same interval
    counts_out, ck = os.path.join(work, "counts"), os.path.join(work, "ck")
    files.start_landing_word_counts(spark, folder, ck, counts_out, available_now=True).awaitTermination()
    land("c.txt", "x\n\n", base + 4)            # next interval, lands later
    files.start_landing_word_counts(spark, folder, ck, counts_out, available_now=True).awaitTermination()
    got = {(int(r[0].timestamp()), r[1]): r[2] for r in files.read_word_counts(spark, counts_out).collect()}
    assert got == {(base, "x"): 2, (base, "y"): 1, (base, ""): 1, (base, "y\tz"): 1,
                   (base + 3, "x"): 1, (base + 3, ""): 1}
