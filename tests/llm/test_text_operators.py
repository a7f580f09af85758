"""Operators that judge one document at a time, against plain Python."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from marketlens.llm import decontaminate, labelled, licences, quality_model, quality_rules, textscan, tokens, toxicity
from tests.llm.samples import documents, plain_words, prose, same_rows, spaced_words, texts


def test_words_never_cross_two_texts():
    found = texts()
    data, bounds = textscan.text_bytes(pa.array(found))
    words = textscan.find_words(data, bounds, textscan.SPACED)
    assert words.counts.tolist() == [len(spaced_words(t)) for t in found]
    hashes = textscan.span_hashes(data, words.start, words.end)
    raw = data.tobytes()
    by_word = defaultdict(set)
    for a, b, h in zip(words.start, words.end, hashes, strict=True):
        by_word[raw[a:b]].add(int(h))
    assert all(len(h) == 1 for h in by_word.values())
    assert len({next(iter(h)) for h in by_word.values()}) == len(by_word)


def repetition_by_hand(text):
    words, seen, dup_lines = spaced_words(text), set(), 0
    for line in (text or "").split("\n"):
        if spaced_words(line):
            dup_lines += line in seen
            seen.add(line)
    count = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if count[tuple(words[i : i + 3])] > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, dup_lines, len(repeated), failed


def test_repetition_measures(spark):
    end = F.when(F.col("doc_id") % 5 == 0, "\n# |\n# |\nx").otherwise("")
    docs = documents(spark).withColumn("text", F.concat("text", end))
    found = quality_rules.measure_repetition(docs, ["doc_id", "text"])
    got = found.select("doc_id", *(F.col("repetition")[f.name] for f in quality_rules.FIELDS.fields[:6]))
    same_rows(got, [(r.doc_id, *repetition_by_hand(r.text)) for r in docs.collect()])
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert 0 < kept.count() < docs.count()
    assert not [r for r in kept.collect() if repetition_by_hand(r.text)[5]]
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_contamination_finds_every_window(spark):
    docs = documents(spark)
    known = texts()
    long, short = known[20], "w1 w2 unheard"
    items = [(1, long), (2, long), (None, prose(random.Random(1), 30)), (4, None), (5, "One"), (6, short)]
    items.append((6, " ".join(known[90].split()[95:125])))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = plain_words(text)
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i : i + n])].add("" if item is None else str(item))

    def by_hand(text):
        words, hit, names = plain_words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if (key := tuple(words[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    names |= windows[key]
        return len(words), len(hit), len(names), sorted(names), bool(hit) and 20 * len(hit) >= len(words)

    want = [(r.doc_id, *by_hand(r.text)) for r in docs.collect()]
    assert sum(w[-1] for w in want) > 3
    for block_bytes in (1 << 20, 100):  # all items at once, and one after another
        found = decontaminate.find_contamination(docs, benchmark, ["doc_id"], block_bytes=block_bytes)
        columns = ("n_words", "n_hit", "n_items", "items", "contaminated")
        same_rows(found.select("doc_id", *(F.col("contamination")[c] for c in columns)), want)
    clean = decontaminate.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert clean.count() == sum(not w[-1] for w in want)
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_longest_match_and_its_place(spark):
    words = [f"v{i}" for i in range(60)]
    docs = spark.createDataFrame([(1, "x y " + " ".join(words[5:45]) + " z")], "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id int, text string")
    found = decontaminate.find_contamination(docs, benchmark, [])
    assert found.select("contamination.longest", "contamination.longest_at").collect() == [(40, 2)]


def test_longest_match_among_items_with_one_opening(spark):
    opening = " ".join(f"o{i}" for i in range(20))
    items = [(i, f"{opening} " + " ".join(f"i{i}x{k}" for k in range(10 + i))) for i in range(6)]
    docs = spark.createDataFrame([(i, f"before {text} after") for i, text in items], "doc_id int, text string")
    found = decontaminate.find_contamination(docs, spark.createDataFrame(items, "item_id int, text string"), ["doc_id"])
    columns = (f"contamination.{c}" for c in ("n_hit", "n_items", "longest", "longest_at"))
    same_rows(found.select("doc_id", *columns), [(i, 30 + i, 6, 30 + i, 1) for i in range(6)])


def test_a_document_of_millions_of_words(spark):
    words = "array_join(transform(sequence(1, 2200000), x -> concat('w', x)), ' ')"
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.expr(words).alias("text"))
    item = " ".join(f"w{k}" for k in range(2_100_000, 2_100_020))
    benchmark = spark.createDataFrame([("far", item)], "item_id string, text string")
    found = decontaminate.find_contamination(docs, benchmark, ["doc_id"]).first().contamination
    assert (found.n_words, found.n_hit, found.items) == (2_200_000, 20, ["far"])
    assert (found.longest, found.longest_at) == (20, 2_099_999)


def test_licence_names_and_notices(spark):
    notice = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files"
    )
    found = {
        1: "Under the GNU General Public License, version 3. mit license",
        2: "apache apache License cc by CC-BY-NC 4.0",
        3: notice,
        4: "permission is granted to any person",
        5: None,
        6: "gnu general public",
        7: "Apache\nlicense " * 3,
    }
    docs = spark.createDataFrame(list(found.items()), "doc_id int, text string")
    columns = ("n_base", "first_word", "last_word", "base_labels", "labels")
    got = licences.find_licences(docs, ["doc_id"])
    got = got.select("doc_id", *(F.col("licences")[c] for c in columns), "licences.score")
    rows = {r[0]: tuple(r)[1:] for r in got.collect()}
    assert rows[1][:5] == (2, 2, 8, ["gpl", "mit"], ["gpl", "gpl-3.0", "mit"])
    assert rows[2][:5] == (3, 1, 5, ["apache", "cc-by"], ["apache", "cc-by", "cc-by-nc"])
    assert rows[3][:5] == (0, None, None, [], ["mit"]) and rows[3][5] > 0.99
    assert rows[4] == rows[5] == rows[6] == (0, None, None, [], [], 0.0)
    assert rows[7][:3] == (3, 0, 4)
    assert licences.find_licences(docs.limit(0), ["doc_id"]).count() == 0


def test_ids_equal_the_reference_tokenizer_and_decode(spark):
    docs = documents(spark)
    ranks = tokens.read_ranks()
    plain = tiktoken.Encoding("plain", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    decoded = tokens.decode_ids(tokens.encode_texts(docs, ranks, ["doc_id"], block_bytes=20_000), ranks)
    want = []
    for r in docs.collect():
        ids = plain.encode_ordinary(r.text or "")
        digests = (hashlib.sha256(b).hexdigest() for b in (np.array(ids, "<u4").tobytes(), (r.text or "").encode()))
        want.append((r.doc_id, next(digests), len(ids), next(digests)))
    same_rows(decoded.select("doc_id", F.sha2("ids", 256), "n_tokens", F.sha2("decoded", 256)), want)
    assert tokens.encode_texts(docs.limit(0), ranks, ["doc_id"]).count() == 0


def labelled_docs(spark, mark):
    """Made-up labels: positive documents carry a mark."""
    rng = random.Random(3)
    rows = [(i, prose(rng, 80, 300), int(i % 4 == 0)) for i in range(600)]
    rows = [(i, mark(t, rng) if y else t, y) for i, t, y in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, label int").cache()


def held_out_accuracy(scored, labels):
    rows = scored.where(labelled.held_out("doc_id")).join(labels.select("doc_id", "label"), "doc_id").collect()
    assert len(rows) > 100
    return sum(r.predicted == r.label for r in rows) / len(rows)


def test_toxicity_learns_from_words_and_pairs(spark):
    data = labelled_docs(spark, lambda t, rng: t.replace(" ", f" {rng.choice(['awful', 'rotten'])} ", 2))
    docs, labels = data.select("doc_id", "text"), data.select("doc_id", "label")
    weights = toxicity.fit_toxicity(labelled.training_rows(docs, labels, "label", 1000))
    assert 0 < (weights != 0).sum() < 500
    more = docs.union(spark.createDataFrame([(-1, None), (-2, "")], docs.schema))
    scored = toxicity.score_toxicity(more, weights, ["doc_id"]).select("doc_id", "toxicity.*")
    assert scored.where("score between 0 and 1").count() == 602
    assert held_out_accuracy(scored, labels) > 0.97


def test_quality_model_learns_shares_and_pairs(spark):
    data = labelled_docs(spark, lambda t, rng: t.upper())
    docs, labels = data.select("doc_id", "text"), data.select("doc_id", "label")
    model = quality_model.fit_quality(labelled.training_rows(docs, labels, "label", 1000))
    scored = quality_model.score_quality(docs, model, ["doc_id"]).select("doc_id", "quality.*")
    assert held_out_accuracy(scored, labels) > 0.97
    # Neither feature tells anything alone.
    rng = np.random.default_rng(0)
    features = rng.random((2000, 3))
    label = ((features[:, 0] > 0.5) ^ (features[:, 1] > 0.5)).astype(float)
    model = quality_model.fit_additive(features, label)
    assert ((model.score(features) > 0.5) == label).mean() > 0.9
    assert np.allclose(quality_model.fit_additive(features[:0], label[:0]).score(features), 0.5)


def test_training_sample_is_bounded_and_leaves_out_held_out_rows(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    sample = labelled.training_rows(docs, labels, "label", 500)
    assert 400 < sample.count() < 600
    assert sample.where(F.crc32("text") % 4 == 2).count() == 0


def test_names_with_dots(spark):
    ranks = {bytes([b]): b for b in range(256)}
    df = spark.createDataFrame([(1, "x", "Ab é")], "`a.b` int, ids string, `t.x` string")
    found = tokens.decode_ids(tokens.encode_texts(df, ranks, ["a.b"], "t.x"), ranks)
    assert found.columns == ["a.b", "ids", "n_tokens", "decoded"]
    assert (found.first()[0], bytes(found.first()[3]).decode()) == (1, "Ab é")
