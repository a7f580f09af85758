"""Operators that compare documents or pages with each other, against plain Python."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from marketlens.llm import graph, jaccard_join, line_dedup, main_text, substring_dedup
from marketlens.llm.suffixes import FullTextIndex, sort_suffixes
from marketlens.session import new_run_folder
from tests.llm.samples import LOWER, documents, same_rows, spaced_words


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = graph.components(spark.createDataFrame(links, "a long, b long"), new_run_folder(spark, "graph"))
    groups = defaultdict(set)
    for r in found.collect():
        groups[r.component].add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(41)), list(range(100, 130)), [200, 201]]


def similar_by_hand(rows):
    sets = []
    for _, text in rows:
        words = spaced_words((text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= 75 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in set(group)}
    return [(rows[k][0], len(sets[k]), smallest[group[k]]) for k in range(len(rows))]


def test_near_duplicate_groups(spark):
    docs = documents(spark)
    want = similar_by_hand([(r.doc_id, r.text) for r in docs.collect()])
    for small_group in (2, 16):  # by way of leaders, and all pairs at once
        same_rows(jaccard_join.link_similar(docs, small_group=small_group), want)
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == sum(i == c for i, _, c in want) < len(want)
    assert jaccard_join.link_similar(docs.limit(0)).count() == 0


def test_edited_copies_of_one_text(spark):
    # Two families of made-up copies, most with so many edits that they are similar to some others only.
    rng = random.Random(11)
    rows = []
    for family in range(2):
        words = [f"f{family}w{k}" for k in range(150)]
        for _ in range(110):
            copy = list(words)
            for at in rng.sample(range(150), rng.choice([0, 3, 5, 6, 7, 9, 12])):
                copy[at : at + 1] = [f"edit{rng.randrange(40)}"] * rng.randrange(3)
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows) + k, " ".join([f"own{k}x{j}" for j in range(4 * k)] + words[:90])) for k in range(1, 12)]
    want = similar_by_hand(rows)
    assert 20 < len({c for _, _, c in want}) < 200
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for small_group in (2, 16):
        same_rows(jaccard_join.link_similar(docs, small_group=small_group), want)


def test_copies_far_from_their_leader_are_not_all_compared(spark):
    # Made-up copies, each with edits in other places: similar to the original, but not to each other.
    rng, words, n = random.Random(3), [f"w{k}" for k in range(300)], 150
    texts = [" ".join(words)]
    for copy in range(n):
        edited = {at + rng.randrange(20) for at in range(20, 270, 40)}
        texts.append(" ".join(f"edit{copy}x{k}" if k in edited else w for k, w in enumerate(words[: 299 if copy else 290])))
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    nodes = jaccard_join.shingle_sets(docs.toArrow()["text"].combine_chunks())[2].tolist()
    folder = new_run_folder(spark, "central")
    sets = graph.store(jaccard_join._node_sets(docs, spark.createDataFrame([(k,) for k in nodes], "node long")), f"{folder}/sets")
    led = spark.createDataFrame([(nodes[1], k) for k in nodes if k != nodes[1]], "a long, b long")
    led = graph.store(jaccard_join._similarities(sets, led), f"{folder}/led")
    assert led.where("similar").count() < 10
    pairs, links = jaccard_join._follow_central(sets, led, folder, jaccard_join.SMALL_GROUP)
    assert pairs.count() < 5 * n
    assert {r.a for r in links.collect()} == {nodes[0]} and links.count() > n - 10


def test_one_row_of_each_group_stays_where_ids_repeat(spark):
    a, b, c = (" ".join(f"{name}{k}" for k in range(60)) for name in "abc")
    rows = [(1, a), (1, a), (1, a), (2, a + " more"), (2, b), (3, c), (3, c + " more"), (None, c), (None, "alone")]
    rows += [(4, None), (4, None), (4, " "), (4, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text_key", F.lit("own"))
    kept = jaccard_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    got = sorted((r.doc_id or 0, (r.text or "")[:2]) for r in kept.collect())
    assert got == [(0, "al"), (1, "a0"), (2, "b0"), (3, "c0"), (4, ""), (4, ""), (4, " "), (4, " ")]


def test_suffix_order_and_search():
    rng = np.random.default_rng(4)
    text = np.append(rng.integers(1, 4, 500), 0)
    text[100:140] = text[200:240]
    order = sort_suffixes(text, 30)
    heads = [tuple(text[i : i + 30]) for i in order]
    assert sorted(order) == list(range(501)) and heads == sorted(heads)
    index = FullTextIndex(text, 30)
    for start in range(0, 470, 7):
        low, high = np.array([0]), np.array([501])
        for word in text[start : start + 9][::-1]:
            low, high = index.extend(np.array([word]), low, high)
        places = [i for i in range(501) if np.array_equal(text[i : i + 9], text[start : start + 9])]
        assert sorted(index.order[low[0] : high[0]]) == places


def test_suffix_order_of_millions_of_words():
    text = np.random.default_rng(5).integers(0, 9, 2_200_000)
    text[1_000_000:1_000_500] = text[:500]
    order = sort_suffixes(text, 50)
    assert np.array_equal(np.sort(order), np.arange(len(text)))
    text = np.append(text, np.full(50, -1))
    tied = np.arange(len(order) - 1)
    for k in range(50):
        a, b = text[order[tied] + k], text[order[tied + 1] + k]
        assert (a <= b).all()
        tied = tied[a == b]


def test_passages_of_earlier_documents_go(spark):
    docs = documents(spark)
    rows = [(r.doc_id, spaced_words(r.text)) for r in docs.collect()]
    first = {}
    for i, words in rows:
        for k in range(len(words) - 49):
            key = tuple(words[k : k + 50])
            first[key] = min(i, first.get(key, i))
    want = []
    for i, words in rows:
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for j in range(50)}
        want.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    assert sum(w[2] for w in want) > 3000
    same_rows(substring_dedup.drop_repeated_passages(docs), want)
    for index_words in (150, 0):  # some anchors have more passages than an index holds, then all
        same_rows(substring_dedup.drop_repeated_passages(docs, index_words=index_words), want)
    assert substring_dedup.drop_repeated_passages(docs.limit(0)).count() == 0


def test_a_passage_quoted_in_very_many_documents(spark):
    quote = " ".join(f"q{k}" for k in range(50))
    around = [F.concat_ws(" ", *(F.concat(F.lit(f"{side}{k}x"), "doc_id") for k in range(40))) for side in "ab"]
    docs = spark.range(40_000).toDF("doc_id").withColumn("text", F.concat_ws(" ", around[0], F.lit(quote), around[1]))
    found = substring_dedup.drop_repeated_passages(docs).withColumn("whole", F.col("kept").contains(quote))
    counts = {(r.n_words, r.n_removed, r.whole): r["count"] for r in found.groupBy("n_words", "n_removed", "whole").count().collect()}
    assert counts == {(130, 0, True): 1, (130, 50, False): 39_999}


def test_lines_on_many_sites_go_but_once(spark):
    rows = [(i, f"own {i}\n Accept all \n\nseen on few", f"site{i}") for i in range(12)]
    rows += [(i, f"own {i}\nAccept all", f"site{i}") for i in range(12, 30)]
    rows += [(i, "Only here\nOnly here", "one") for i in range(50, 90)] + [(99, None, "a"), (98, "Accept all", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lines_to_drop", F.lit(1))
    got = {r.doc_id: r for r in line_dedup.drop_boilerplate(docs, min_sites=15, removed_col="gone").collect()}
    assert got[0].text == rows[0][1] and got[0].gone == 0
    assert got[5].text == "own 5\n\nseen on few" and got[5].gone == 1
    assert got[20].text == "own 20" and got[50].text == "Only here\nOnly here"
    assert got[99].text is None and got[98].text == ""
    exact = line_dedup.drop_boilerplate(docs, min_sites=12).where("doc_id = 5").first()  # decided by exact counts
    assert exact.text == "own 5\n"
    assert line_dedup.drop_boilerplate(docs.limit(0)).columns == docs.columns


PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body class="has-sidebar">
<nav><ul><li><a href="/">Home</a><li>News {i}</ul></nav><div class="top">Free shipping</div>
<article><header><h1>Title&nbsp;{i} &amp; more</h1></header><p>First <b>bold</b>
 text {i}<p>Second<br>line &lt;tag&gt;<script>x("</p>")</script>
<div class="comments"><p>Nice post {i}</p></div></article><aside>Ad {i}</aside><footer>&copy; Us {i}</footer>"""


def test_main_text_of_pages(spark):
    rows = [(i, f"https://Shop.example/{i}", PAGE.replace("{i}", str(i))) for i in range(12)]
    rows += [(20, "http://alone.example", PAGE.replace("{i}", "x")), (21, None, "<p>bare &am")]
    rows += [(22, "x", None), (22, "x", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = main_text.extract_main_text(pages, ["page_id"])
    article = "Title {i} & more\nFirst bold text {i}\nSecond line <tag>"
    want = [(i, article.replace("{i}", str(i))) for i in range(12)]  # the line that all pages of the site have is gone
    want += [(20, "Free shipping\n" + article.replace("{i}", "x")), (21, "bare &am"), (22, ""), (22, "")]
    same_rows(got, want)
    assert main_text.extract_main_text(pages.limit(0), ["page_id"]).count() == 0


def test_copies_of_a_page_do_not_empty_its_site(spark):
    rows = [(i, f"http://copies.example/?visit={i}", "<html><body><div>Front page</div></body></html>") for i in range(60)]
    rows += [(i, f"http://copies.example/{i}", f"<html><body><div>Story {i}</div></body></html>") for i in range(60, 72)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    want = [(i, "Front page" if i < 60 else f"Story {i}") for i in range(72)]
    same_rows(main_text.extract_main_text(pages, ["page_id"]), want)


def test_what_holds_an_article_stays(spark):
    page = "<html><body><div id='wrap'><article>{}</article></div><p>Visitor {}</p></body></html>"
    rows = [(i, "http://one.example", page.format("Moved" if i else "The only story", i)) for i in range(30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    want = [(i, f"{'Moved' if i else 'The only story'}\nVisitor {i}") for i in range(30)]
    same_rows(main_text.extract_main_text(pages, ["page_id"]), want)


def test_names_never_remove_an_article(spark):
    # Made-up single pages of two sites, whose class names mention a sidebar and sharing.
    first = '<div class="layout has-sidebar"><div class="sidebar">Menu</div><article><p>One.</p><p class="share-price">12.</p></article></div>'
    second = '<div class="content no-sidebar"><main><p>Two.</p></main><footer>Foot</footer></div>'
    pages = spark.createDataFrame([(1, "http://a.b/", first), (2, "http://c.d/", second)], "`page.id` int, url string, html string")
    found = {r[0]: r[1] for r in main_text.extract_main_text(pages, ["page.id"]).collect()}
    assert found == {1: "One.\n12.", 2: "Two."}
