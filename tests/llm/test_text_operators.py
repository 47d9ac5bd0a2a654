"""The text operators against brute force, exact round trips and held-out labels. All texts are made up."""

from __future__ import annotations

import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from thermospark.llm import contamination, html_text, languages, licenses, near_dups, packing, quality, queries, repeated_text, url_rules, vector_search

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, score string, part string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) + ("." if i % 9 == 8 else "") for i in range(n))


def table(spark, texts, first=0):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "xx", None, None, "k", "s", "p") for i, t in enumerate(texts, first)], SCHEMA)


ODD = [None, "", "  \n ", "!!!", "a", "a", "é" * 5000, "word " * 20000]


def test_odd_and_empty_tables_pass_every_operator(spark):
    tokenizer = queries.tokenizer_file()
    for docs in (table(spark, ODD).unionByName(table(spark, ["a", None], 4)), table(spark, [])):
        n = docs.count()
        labels = docs.select("doc_id", F.lit(1).alias("quality"))
        assert near_dups.near_duplicates(docs).count() <= n
        assert repeated_text.remove_repeats(docs).columns == docs.columns and repeated_text.remove_repeats(docs).count() == n
        assert packing.pack(docs, tokenizer).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
        machine = quality.learn_quality(docs, labels)
        assert docs.select(quality.quality_score(F.col("text"), F.col("n_chars"), machine).alias("s")).where("s between 0 and 1").count() == n
        found = docs.select(languages.language(F.col("text"), languages.learn_profiles(docs)).alias("l"), "text").collect()
        assert all((r.l.lang == "und") == (not any(c.isalpha() for c in r.text or "")) for r in found)
        benchmark = docs.select(F.col("doc_id").alias("item_id"), "text")
        assert contamination.contaminated(docs, benchmark).where("similarity < 0.8").count() == 0
        assert licenses.file_licenses(docs.withColumn("path", F.col("source"))).where("license is not null").count() == 0


def test_near_duplicate_groups_equal_all_pairs(spark):
    texts = [words(s, 120) for s in range(6)]
    rng = random.Random(3)
    for base in texts[:4]:
        for edits in (0, 1, 2, 3, 5, 9):
            copy = base.split()
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy).upper())
    bags = [Counter(tuple(t.lower().replace(".", "").split()[i : i + 5]) for i in range(116)) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = sum((bags[i] & bags[j]).values())
            if common / (sum(bags[i].values()) + sum(bags[j].values()) - common) >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = near_dups.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: r.group_id for r in rows} == dict(enumerate(root))
    assert sum(r.keep for r in rows) == len(set(root))


def test_separately_edited_copies_join_their_original(spark):
    original, rng = words(1, 200).split(), random.Random(5)
    texts = [" ".join(original)]
    for i in range(1000):  # similar to the original (0.81), not to each other
        copy = list(original)
        for j, at in enumerate(rng.sample(range(5, 195, 10), 4)):
            copy[at] = f"new{i}x{j}"
        texts.append(" ".join(copy))
    rows = near_dups.near_duplicates(table(spark, texts)).collect()
    assert len(rows) == 1001 and {r.group_id for r in rows} == {0} and sum(r.keep for r in rows) == 1


def test_packing_is_an_exact_round_trip(spark):
    from tokenizers import Tokenizer

    texts = [words(s, n) for s, n in enumerate([3, 900, 40, 2500, 7, 333, 1200, 60])] + [None, "", "It's <|endoftext|> É, 12!?"]
    plain = Tokenizer.from_file(queries.tokenizer_file())
    places = defaultdict(list)
    for r in packing.pack(table(spark, texts), queries.tokenizer_file()).collect():
        ids = [*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0]
        own = ids[r.start : r.start + r.length]
        assert len(own) == r.length and r.start == 2048 * r.piece and zlib.crc32(np.array(own, "<u4").tobytes()) == r.ids_crc32
        places[r.sequence_id].append((r.offset, r.length))
    for held in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(held)]).tolist()]
        assert [at for at, _ in sorted(held)] == ends[:-1] and ends[-1] <= 2048


def test_packing_fills_sequences():
    rng = np.random.default_rng(1)
    lengths = np.minimum(rng.lognormal(5.5, 1, 20000).astype(int) + 1, 2048)
    places = packing.best_fit(dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True)), strict=True)), 2048)
    assert places.sequences <= 1.01 * lengths.sum() / 2048 + 1


def test_contaminated_documents_are_those_with_an_item(spark):
    items = [words(100 + s, 15 + s) for s in range(12)]
    texts = [words(s, 200) for s in range(24)]
    for i, item in enumerate(items):
        texts[2 * i] = f"{texts[2 * i]} and {item.upper()} {words(50 + i, 30)}"
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for size in (5000, 3):
        found = contamination.contaminated(table(spark, texts), benchmark, items_per_pass=size).collect()
        assert sorted((r.doc_id, r.item_id, r.similarity) for r in found) == [(2 * i, i, 1.0) for i in range(12)]


def test_shortened_items_are_found(spark):
    item = words(1, 30).split()
    texts = [" ".join(item[:n]) for n in (29, 25, 24, 4)] + [" ".join(item[2:]), words(2, 29)]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = contamination.contaminated(table(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(r.doc_id, r.similarity, r.first_word, r.words) for r in found] == [(0, 25 / 26, 0, 29), (1, 21 / 26, 0, 25), (4, 24 / 26, 0, 28)]


def test_short_and_unnamed_items_and_texts_without_spaces(spark):
    rng = random.Random(8)
    han = ["".join(rng.choices("山川日月木火土金水人大小中上下天地", k=60)) for _ in range(3)]
    items = spark.createDataFrame([(None, words(1, 20)), (2, "alpha beta gamma"), (3, "alpha"), (4, han[0])], "item_id long, text string")
    texts = [f"x {words(1, 20)} y", "One Alpha, beta gamma two.", "alpha beta", "alpha", f"月{han[0]}日", han[1], "alpha beta gamma"]
    found = contamination.contaminated(table(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.words) for r in found} == {(0, None, 1, 20), (1, 2, 1, 3), (3, 3, 0, 1), (4, 4, 1, 60), (6, 2, 0, 3)}
    groups = near_dups.near_duplicates(table(spark, [han[0], han[0][:50] + "“大”。" + han[0][51:], han[1], "“it’s”  — a b c d e", "it's a b c d e"])).collect()
    assert {r.doc_id: r.group_id for r in groups} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3}


def test_pipeline_drops_contaminated_rows_by_id_and_text(spark, tmp_path):
    item = words(1, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"a {item} b"), (7, f"c {item} d"), (7, words(2, 40)), (None, words(3, 40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in left) == sorted(text for _, text in rows[2:])


def test_repeated_passages_stay_once(spark):
    passage, line = words(7, 63), "One short line."
    texts = [f"{words(s, 40)}\n{line}\n{passage}\n{words(s + 50, 40)}" for s in range(5)]
    left = {r.doc_id: r.text for r in repeated_text.remove_repeats(table(spark, texts)).collect()}
    assert left[0] == texts[0]
    for i in range(1, 5):
        assert words(i, 36) in left[i] and passage[60:] not in left[i] and words(i + 50, 40) in left[i]


def test_long_sentences_stay_once(spark):
    long = words(7, 90).replace(".", "")
    texts = [f"{words(1, 9)} {long}. {words(2, 9)}", f"{words(3, 9)} {long}! {words(4, 9)}", long.upper(), f"{words(5, 12)[:50]} {long} {words(6, 8)}", "same " * 200]
    left = [r.text for r in repeated_text.remove_repeats(table(spark, texts)).orderBy("doc_id").collect()]
    assert left[0] == texts[0] and left[1] == f"{words(3, 9)} {words(4, 9)}" and left[2] == ""
    assert len(set(left[3].split()) & set(long.split())) < 30 and words(6, 8) in left[3] and left[4].split()[:20] == ["same"] * 20


def test_page_text_leaves_furniture_out():
    page = """<body class=x><div class="menu"><a href=/>Home</a></div><div id="wrap" class="has-sidebar"><div class="post"><h1>A &amp; B</h1>
    <p>First   line<br>goes on with <b>bold</b> words here.<p>Second&nbsp;one is as long as this.</div>
    <div class="comments"><p>A reader wrote this very long remark about the article, much longer than it.</p></div></div>
    <form><p>Search</p></form><script>if (a < b) x("<p>no</p>")</script><footer>End</footer>"""
    assert html_text.page_text(page) == "A & B\nFirst line goes on with bold words here.\nSecond one is as long as this."
    assert [html_text.page_text(x) for x in (None, "", "<div><br></div>", "plain")] == ["", "", "", "plain"]


def test_page_text_keeps_all_blocks_of_an_article():
    part = [f"Part {i} of this invented article has some plain words." for i in range(6)]
    blocks = "".join(f"<div><p>{a}<p>{b}</div>" for a, b in zip(part[::2], part[1::2], strict=True))
    assert html_text.page_text(f"<body>{blocks}</body>") == "\n".join(part)
    articles = f"<article>{part[0]}</article><div class='top-ad'>Buy</div><article>{part[1]}</article><article class=comment>{part[2]}</article>"
    assert html_text.page_text(articles) == "\n".join(part[:2])
    named = f"<article><p>{part[0]} <math><mi>x</mi></math><p class=share-price>{part[1]}<p class='widget-howto'>{part[2]}<p class=share-buttons>Tell all</article>"
    assert html_text.page_text(named) == "\n".join([f"{part[0]} x", *part[1:3]])


def test_malformed_and_deep_pages_are_read():
    assert [html_text.page_text(x) for x in ("<p>a<![foo[x]]>b", "<p>x<![CDATA[y]]>z", "<p>a</p><!-- b")] == ["ab", "xz", "a"]
    assert html_text.page_text("<p>a</p><![ x").startswith("a")
    began = time.process_time()
    assert html_text.page_text("<div>" * 50_000 + "deep") == "deep" and time.process_time() - began < 10


def test_urls_follow_the_longest_rule_then_mined_ones(spark):
    cases = {
        "http://Shop.Example.org/es/1?x": ("shop.example.org", "/es/1", "example.org/es/", "block"), "https://a.org": ("a.org", "", None, "allow"),
        "x://example.org/en/12#y": ("example.org", "/en/12", "example.org/en/1", "block"), "http://notorg/": ("notorg", "/", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "http://bets-win.net/q/7": ("bets-win.net", "/q/7", None, "block"),
    }
    known = spark.createDataFrame([(f"http://{'bets-win' if i % 2 else 'news'}.net/q/{i}", bool(i % 2)) for i in range(80)], "url string, bad boolean")
    mined = url_rules.mine_rules(known, "url", "bad")
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = url_rules.judge_urls(pages, queries.URL_RULES, mined).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(cases.values())


def test_mined_rules_decide_about_pages_without_a_listed_rule(spark, data_dir):
    judged = queries.judge_page_urls(spark, os.path.join(data_dir, "sf0.1")).where("rule is null")
    assert {r.verdict for r in judged.select("verdict").distinct().collect()} == {"allow", "block"}
    none = spark.createDataFrame([("http://a.org/x", True)], "url string, bad boolean")
    assert url_rules.mine_rules(none, "url", "bad").count() == 0 and url_rules.mine_rules(none.limit(0), "url", "bad").count() == 0


def rows_shuffled(node) -> int:
    """Rows that all exchanges of an executed plan have written."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return rows_shuffled(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return rows_shuffled(node.plan())
    written, below = node.metrics().get("shuffleRecordsWritten"), node.children()
    return (written.get().value() if written.isDefined() else 0) + sum(rows_shuffled(below.apply(i)) for i in range(below.size()))


def test_overlapping_mined_rules_do_not_multiply_the_urls(spark):
    tokens = [f"path={c}" for c in "abcdefgh"]
    rules = [([t for i, t in enumerate(tokens) if k >> i & 1], 1.0) for k in range(1, 256) if k.bit_count() > 1]
    mined = spark.createDataFrame(rules, "tokens array<string>, confidence double")
    paths = ["a/b/c/d/e/f/g/h", "h/x/a", "a/x", "x"]
    pages = spark.createDataFrame([(i, f"http://site.net/{i}/{paths[i % 4]}") for i in range(400)], "page_id long, url string")
    judged = url_rules.judge_urls(pages, [], mined)
    assert {(r.page_id % 4, r.verdict) for r in judged.collect()} == {(0, "block"), (1, "block"), (2, "allow"), (3, "allow")}
    assert rows_shuffled(judged._jdf.queryExecution().executedPlan()) < 10_000


def test_licences_are_inherited_from_the_nearest_folder(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.txt", "text"), (3, "a/b/LICENSE.md", "Licensed under CC BY-NC 4.0."),
            (4, "a/y.txt", "x\nLicensed under the Apache License, Version 2.0.\ny"), (5, "z/q.txt", None), (6, "a/d/e.txt", "")]
    got = licenses.file_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).orderBy("doc_id").collect()
    assert [(r.license, r.origin) for r in got] == [
        ("MIT", "own"), ("CC-BY-NC-4.0", "inherited"), ("CC-BY-NC-4.0", "own"), ("Apache-2.0", "own"), (None, None), ("MIT", "inherited")]


def test_wrapped_headers_and_titles_name_their_licence(spark):
    gnu = """{0} Copyright 2020 A. Body
{0}
{0} This program is free software: you can redistribute it and/or modify
{0} it under the terms of the GNU General Public License as published by
{0} the Free Software Foundation, either version {1} of the License, or
{0} (at your option) any later version.
{0}
{0} This program is distributed in the hope that it will be useful.
x = 1
"""
    mozilla = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */
int x;"""
    title = "          GNU GENERAL PUBLIC LICENSE\n             Version 2, June 1991\n\n Copyright (C) 1989, 1991 Free Software Foundation, Inc.\n"
    cases = [("a.py", gnu.format("#", 3), "GPL-3.0"), ("b.c", gnu.format("//", 2), "GPL-2.0"), ("c.c", mozilla, "MPL-2.0"), ("d/COPYING", title, "GPL-2.0"),
             ("d/e.txt", "x", "GPL-2.0"), ("f.py", "# SPDX-License-Identifier: MIT\nx", "MIT"), ("g.c", "/* SPDX-License-Identifier: (ISC OR Apache-2.0) */", "Apache-2.0"),
             ("h.c", "// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"), ("i.c", "// SPDX-License-Identifier: BSD-2-Clause", None)]
    files = spark.createDataFrame([(i, p, t) for i, (p, t, _) in enumerate(cases)], "doc_id long, path string, text string")
    assert [r.license for r in licenses.file_licenses(files).orderBy("doc_id").collect()] == [name for _, _, name in cases]


def test_vector_search_recall_ties_and_unusable_vectors(spark, data_dir):
    rows = queries.read(spark, os.path.join(data_dir, "sf0.1"), "embeddings")
    extra = spark.createDataFrame([(10**6 + i, v) for i, v in enumerate([None, [0.0] * 64, [None] * 64, [float("nan")] * 64, *[[1.0] * 64] * 9])],
                                  "vec_id long, embedding array<float>")
    both = rows.select("vec_id", "embedding").unionByName(extra)
    got = defaultdict(list)
    for r in vector_search.nearest_neighbours(both, both.where("vec_id % 50 = 0 or vec_id = 1000006")).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    assert got[10**6 + 6] == [10**6 + i for i in (4, 5, 7, 8, 9)] and 10**6 not in got
    table_ = rows.toPandas().dropna(subset=["embedding"])
    unit = np.stack(table_["embedding"]).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, hits, asked = table_["vec_id"].to_numpy(), 0, 0
    for i in np.flatnonzero(ids % 50 == 0):
        score = unit @ unit[i]
        score[i] = -2
        hits += len(set(ids[np.argsort(-score)[:5]]) & set(got[ids[i]]))
        asked += 5
    assert hits >= 0.9 * asked


def test_held_out_quality_and_language(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    truth = queries.read(spark, root, "labels")
    scored = queries.score_quality(spark, root).where("held_out").join(truth, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.97
    named = queries.identify_languages(spark, root).where("held_out").join(queries.read(spark, root, "documents"), "doc_id")
    assert named.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_runs_over_whole_tables(spark, data_dir, folder):
    assert corpus_pipeline.run(spark, os.path.join(data_dir, folder)).count() > 0


def copies_without_original() -> list[str]:
    original, rng = words(1, 200).split(), random.Random(6)
    texts = []
    for i in range(400):  # 0.56 alike on average, and the original is missing
        copy = list(original)
        for j, at in enumerate(rng.sample(range(5, 195, 10), 6)):
            copy[at] = f"new{i}x{j}"
        texts.append(" ".join(copy))
    return texts


def test_copies_that_are_not_similar_enough_are_hardly_compared(spark, monkeypatch):
    texts = copies_without_original()
    compared, similar = [], near_dups._similar
    monkeypatch.setattr(near_dups, "_similar", lambda pairs, *more: compared.append(pairs.count()) or similar(pairs, *more))
    rows = near_dups.near_duplicates(table(spark, texts)).collect()
    assert all(r.group_id == r.doc_id for r in rows) and sum(compared) < len(texts) ** 2 / 20


def test_large_buckets_take_few_rounds(spark, monkeypatch):
    names, stored = [], near_dups.stored
    monkeypatch.setattr(near_dups, "stored", lambda frame, name: names.append(name) or stored(frame, name))
    monkeypatch.setattr(near_dups, "_hopeful", lambda left, *more: left)  # so that texts stay until they are compared
    rows = near_dups.near_duplicates(table(spark, copies_without_original())).collect()
    assert all(r.group_id == r.doc_id for r in rows) and 1 < names.count("picked") <= 3
