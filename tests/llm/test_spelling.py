"""Spelling variants against a comparison of all pairs of words, all made up."""

import random
from collections import Counter

from marketlens.llm import spelling


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(words, min_length, times):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if len(w) >= min_length and n >= 2}
    form, near = {}, {}
    for w, n in counts.items():
        near[w] = [v for v in counts if one_letter_apart(v, w)]
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= times * n:
            form[w] = best
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n, len(near[w]), counts[form[w]] if w in form else None


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    stems = ["".join(rng.choices("abé🙂", k=rng.randrange(3, 8))) for _ in range(150)]
    words = [w for w in stems for _ in range(rng.choice([1, 2, 3, 7, 20, 60, 400]))]
    words += ["aaaa"] * 2000 + ["aaaaa"] * 50 + ["aaaaab"] * 2 + [None, "", "a\0aaa", "a\0aaa", "a$aaa", "a$aaa"]
    df = spark.createDataFrame([(w, 1, "x") for w in words], "`a.b` string, n int, form string").repartition(3)
    got = spelling.group_variants(df, "a.b", min_length=4, times=3)
    want = list(brute_force([w for w in words if w and "\0" not in w], 4, 3))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert any(root not in (word, form) for word, form, root, *_ in want)
    assert spelling.group_variants(df.limit(0), "a.b").isEmpty()
