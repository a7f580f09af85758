"""Long repeated byte strings against a count of every window, on made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import long_repeats
from tests.llm.samples import prose, texts

WINDOW = long_repeats.WINDOW


def brute_force(found):
    raws = [(t or "").encode() for t in found]
    windows = Counter(r[p : p + WINDOW] for r in raws for p in range(len(r) - WINDOW + 1))
    for raw in raws:
        gone = np.zeros(len(raw), bool)
        for p in range(len(raw) - WINDOW + 1):
            if windows[raw[p : p + WINDOW]] > 1:
                gone[p : p + WINDOW] = True
        spans = int(np.sum(np.diff(np.append(False, gone).astype(int)) == 1))
        yield len(raw), int(gone.sum()), spans, np.frombuffer(raw, np.uint8)[~gone].tobytes()


def odd_texts():
    rng = random.Random(2)
    quoted = prose(rng, 90)
    found = [t for t in texts() if len(t or "") < 20_000]
    found += [f"{prose(rng, 60)} {quoted} {prose(rng, 70)}" for _ in range(60)]
    return [*found, quoted, quoted, "ab" * 2000, "é" * 700 + prose(rng, 90), "x" * 399, "y" * 400, "z" * 401]


@pytest.mark.parametrize("limits", [{}, {"sorted_bytes": 20_000, "crowded_bytes": 30_000}])
def test_equals_a_count_of_all_windows(spark, limits):
    found = odd_texts()
    # Ids repeat and may be missing; the other columns have names that the operator uses itself.
    rows = [(None if i % 9 == 0 else i // 2, t, i, "x") for i, t in enumerate(found)]
    df = spark.createDataFrame(rows, "`a.b` long, text string, id int, kept string").repartition(3)
    got = long_repeats.drop_long_repeats(df, "a.b", **limits)
    got = got.select(F.col("`a.b`"), "n_bytes", "n_removed", "n_spans", "kept").collect()
    want = [(row[0], *rest) for row, rest in zip(rows, brute_force(found), strict=True)]
    assert sorted(map(repr, [(*r[:4], bytes(r[4])) for r in got])) == sorted(map(repr, want))
    assert sum(w[2] for w in want) > 50_000


def test_long_text_in_slices(spark, monkeypatch):
    rng = random.Random(5)
    part = prose(rng, 3000)
    pieces = [part, prose(rng, 500), part[100:9000], "no" * 900]
    data = np.frombuffer("".join(pieces).encode(), np.uint8)
    whole = long_repeats.find_passages(data, np.array([0, len(data)]))
    assert whole[2].sum() == len(data) - WINDOW + 1  # every window is in one passage
    df = spark.createDataFrame([(1, "".join(pieces) * 60)], "doc_id long, text string")
    (row,) = long_repeats.drop_long_repeats(df).collect()
    assert row.n_removed == row.n_bytes > 1_000_000 and row.n_spans == 1
    assert long_repeats.drop_long_repeats(df.limit(0)).isEmpty()


def test_windows_sort_alike_in_any_surroundings():
    rng = np.random.default_rng(0)
    assert {(a - b) % long_repeats.PERIOD for a in long_repeats.COVER for b in long_repeats.COVER} == set(range(16))
    for letters in (1, 2, 4):
        base = rng.integers(97, 97 + letters, 1500, dtype=np.uint8)
        parts = [base[a : a + n].copy() for a, n in zip(rng.integers(0, 900, 30), rng.integers(400, 600, 30), strict=True)]
        for part in parts[::2]:
            part[rng.integers(len(part))] ^= 1
        ends = np.cumsum([len(p) for p in parts])
        starts = np.concatenate([np.arange(e - len(p), e - WINDOW + 1) for p, e in zip(parts, ends, strict=True)])
        raw = np.concatenate(parts).tobytes()
        windows = [raw[s : s + WINDOW] for s in starts.tolist()]
        counts = Counter(windows)
        got = long_repeats.repeated_windows(np.frombuffer(raw, np.uint8), starts)
        assert got.tolist() == [counts[w] > 1 for w in windows]
