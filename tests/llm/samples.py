"""Invented documents with the oddities that tables have: copies, blanks, very long texts, many scripts."""

import random
import re

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
SCHEMA = "doc_id long, text string, source string, n_chars long, found string, `a.b` int"


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def prose(rng, n, words=4000):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def texts():
    rng = random.Random(5)
    base = [prose(rng, rng.choice([3, 20, 60, 120, 400])) for _ in range(60)]
    shared = prose(rng, 70)
    out = [*base, base[7], base[7], base[8] + " and one more"]
    # Near copies that differ in ever more words, and a passage that many texts share.
    words = base[0].split() + prose(rng, 300).split()
    for k in range(25):
        copy = list(words)
        for at in rng.sample(range(len(copy)), k // 3):
            copy[at] = f"edit{k}"
        out.append(" ".join(copy))
    out += [f"{prose(rng, 100)}\n{shared}\n{prose(rng, 90)}" for _ in range(30)]
    out += [None, None, "", " \t\n ", "One", "one", "É é ÀÉ"]
    out += ["a\x00b \x1c c\x85d 你好 🙂", "the the " * 400, prose(rng, 15_000)]
    return out


def documents(spark):
    """Ids are unlike the row order; the last columns have names that operators use or that need quoting."""
    found = texts()
    rows = [((i * 37) % 1009, t, None if i % 11 == 0 else f"site{i % 13}", None, "x", i) for i, t in enumerate(found)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def same_rows(df, want):
    """The rows of a result, in any order, are those wanted, repeats included."""
    assert sorted(map(repr, map(tuple, df.collect()))) == sorted(map(repr, want))
