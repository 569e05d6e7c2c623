"""Repeated strings against a brute-force search for every string of 200 bytes."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from ridgeline.llm import repeats


def brute_force(rows: list[tuple]) -> set[tuple]:
    size = repeats.LENGTH
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k:k + size] for _, t in texts for k in range(len(t) - size + 1))
    found = set()
    for i, t in texts:
        gone = bytearray(len(t))
        for k in range(len(t) - size + 1):
            if seen[t[k:k + size]] > 1:
                gone[k:k + size] = b"\1" * size
        left = bytes(b for b, g in zip(t, gone) if not g)
        found.add((i, len(t), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), hashlib.sha256(left).hexdigest()))
    return found


def test_repeats_match_brute_force(spark, monkeypatch):
    # Texts made up for the test: shared passages of many lengths at any offset, copies, short periods.
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 6000)
    draw = random.Random(8)
    letters = lambda n: "".join(draw.choices("abcdefghij é", k=n))
    shared = [letters(n) for n in (150, 190, 199, 200, 201, 230, 331, 332, 333, 420, 900)]
    rows = [(0, None), (1, ""), (2, "ab" * 300), (3, "x" * 199), (4, "y" * 200), (5, "z" * 201)]
    for i in range(6, 90):
        text = letters(draw.randrange(300))
        for _ in range(draw.randrange(4)):
            passage = draw.choice(shared)
            cut = draw.choice([0, 0, draw.randrange(60)])
            text += passage[cut:] + letters(draw.randrange(250))
        rows.append((i, text))
    rows += [(100, rows[20][1]), (101, rows[20][1])]
    df = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, block string")
    want = brute_force(rows)
    assert len({r[2] for r in want}) > 20
    assert {tuple(r) for r in repeats.remove_repeats(df.repartition(3)).collect()} == want
    assert repeats.remove_repeats(df.limit(0)).count() == 0
