"""Spelling variants, centroid clusters and line rules against plain Python. All texts and vectors are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from thermospark.llm import centroids, line_rules, spelling


def is_near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter apart."""
    if len(a) < len(b):
        a, b = b, a
    return a != b and any(a[:i] + a[i + 1 :] == (b if len(a) > len(b) else b[:i] + b[i + 1 :]) for i in range(len(a))) and len(a) - len(b) < 2


def test_spelling_forms_equal_comparing_all_words(spark, monkeypatch):
    rng = random.Random(4)
    counts = {"".join(rng.choices("abé𝒳", k=rng.randint(5, 8))): rng.randint(1, 40) for _ in range(700)}
    counts |= {"aaaaa": 50, "aaaaaa": 20, "aaaaaaa": 9, "x" * 3000: 3, "x" * 2999: 7, "abcd": 90}
    original = spelling.with_nodes  # many small parts, so that branches reach over their borders
    monkeypatch.setattr(spelling, "with_nodes", lambda words, column, backwards=False: original(words, column, backwards, words_per_part=40))
    rows = spark.createDataFrame([(w, "n") for w, n in counts.items() for _ in range(n)] + [(None, "n")] * 5, "word string, n string")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_forms(rows).collect()}
    held = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in held if abs(len(v) - len(w)) < 2 and is_near(v, w)] for w in held}
    forms = {w: min(near[w], key=lambda v: (-held[v], v), default=None) for w in held}
    forms = {w: f if f and held[f] >= 2 * held[w] else None for w, f in forms.items()}

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    assert got == {w: (n, len(near[w]), forms[w], held.get(forms[w]), root(w)) for w, n in held.items()}
    assert spelling.spelling_forms(rows.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    texts = spark.createDataFrame([(1, "Élan vital,x2Y ÀB×cĀd"), (2, None), (3, ""), (4, "12 !")], "id long, text string")
    got = [(r.id, r.word) for r in spelling.words_in(texts).collect()]
    assert got == [(1, w) for w in ("Élan", "vital", "x", "y", "Àb×c", "d")]


def test_clusters_equal_plain_arithmetic(spark):
    rng = np.random.default_rng(2)
    data = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 6)) + rng.integers(0, 4, (300, 1)))]
    data += [(i, [1.0, -0.001, 0.0, 2.0, 3.0, 4.0]) for i in range(300, 340)]
    odd = [(900, None), (901, [1.0] * 5), (902, [None] + [1.0] * 5), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [])]
    table = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("c"))
    got = {r.vec_id: r for r in centroids.cluster_vectors(table, clusters=7, dimensions=6, width=4).collect()}
    x = np.floor(256 * np.array([v for _, v in data])).astype(np.int64)
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centres = x[order[:7]]
    for turn in range(6):
        apart = ((x[:, None] - centres) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        if turn < 5:
            centres = np.array([x[own == c].sum(axis=0) // max((own == c).sum(), 1) if (own == c).any() else centres[c] for c in range(7)])
    least = apart.min(axis=1)
    assert sorted(got) == list(range(len(x)))
    for i, r in got.items():
        text = ",".join(map(str, centres[own[i]].tolist()))
        assert (r.cluster, r.distance, r.cluster_inertia, r.inertia) == (own[i], least[i], least[own == own[i]].sum(), least.sum())
        assert r.centroid_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_clusters_of_few_huge_and_no_vectors(spark):
    rows = [(1, [3e38] * 64), (1, [3e38] * 64), (2, [-3e38] * 64), (None, [3e38] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = centroids.cluster_vectors(table).collect()
    assert len(got) == 4 and {r.distance for r in got} == {0}
    assert centroids.cluster_vectors(table.limit(0)).count() == 0


def test_line_counts_equal_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a b c", "a b c a b c", "x " * 60, "é ü |\x0b#\r\n# é ü |", "one\n\none\n one\n"]
    texts += ["".join(rng.choices(["a", "b", "cc", " ", " ", "\n", "|", "\t"], k=rng.randint(1, 400))) for _ in range(120)]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, cleaning string")
    for r in line_rules.clean_lines(table).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(runs)
        repeated = len({i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)})
        lines = [line for line in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        c = r.cleaning
        assert (c.n_words, c.word_chars, c.n_repeat_words) == (len(words), sum(map(len, words)), repeated)
        assert (c.n_symbols, c.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)))
        assert c.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words)) and (not c.kept or not c.base_failed)


def test_failing_lines_go_and_texts_made_of_them_are_rejected(spark):
    prose = [f"The {a} keeper wrote {b} letters to the harbour office about the {a} light last {b}." for a, b in
             (("old", "winter"), ("young", "spring"), ("tall", "summer"), ("shy", "autumn"))]
    menu, notice, title = "Home | News | Sport | Weather", "© 2020 Us. All rights reserved.", "Harbour letters"
    symbols = "### $$$ abc *** &&&"
    pages = ["\n".join([menu, title, *prose, "", notice, symbols]), "\n".join([*prose, *[f"Shop{i} | Blog{i} | Jobs{i}" for i in range(40)]]), None]
    got = [r.cleaning for r in line_rules.clean_lines(spark.createDataFrame(list(enumerate(pages)), "id long, text string")).orderBy("id").collect()]
    assert got[0].text == "\n".join(prose) and got[0].kept and got[0].faults.asDict() == {"symbols": 1, "navigation": 1, "boilerplate": 1, "punctuation": 1}
    assert got[1].text == "\n".join(prose) and not got[1].kept and not got[1].base_failed and got[1].lost > 0.3
    assert got[2].text == "" and got[2].lost == 0 and got[2].base_failed


def test_cleaning_keeps_other_columns_and_empty_tables(spark):
    table = spark.createDataFrame([(1, None, "c")], "id long, text string, cleaning string")
    assert line_rules.clean_lines(table).columns == table.columns and line_rules.clean_lines(table.limit(0)).count() == 0
