"""Whitened vectors, ranked search and toxicity against plain statements of what they compute."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adstash.llm import queries, ranking, toxicity
from adstash.llm.toxicity import LexiconAutomaton, Reader, Term
from adstash.llm.whitening import whiten

# ---- whitening


def check_whitening(result, vectors):
    """``result`` against numpy for ``vectors`` (id to entries)."""
    x = {i: [math.floor(256 * float(v)) for v in vector] for i, vector in vectors.items()}
    fit = np.array(sorted({tuple(v) for v in x.values()}), object)
    n, sums = len(fit), fit.sum(0)
    centred = fit.astype(float) - sums.astype(float) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    rows = {(r["vec_id"], r["component"]): r for r in result.collect()}
    k = max(c for _, c in rows)
    assert set(rows) == {(i, c) for i in x for c in range(1, k + 1)}
    for c in range(1, k + 1):
        value, direction = values[-c], directions[:, -c]
        want = np.array([(np.array(x[i], float) - sums.astype(float) / n) @ direction / math.sqrt(value) for i in x])
        got = np.array([rows[i, c]["whitened"] for i in x])
        assert min(abs(want - got).max(), abs(want + got).max()) < 1e-8
        assert all(rows[i, c]["explained"] == pytest.approx(value / values.sum(), rel=1e-6) for i in x)
    for (i, _), row in rows.items():
        assert (row["n"], int(row["deviation"])) == (n, sum((n * a - s) ** 2 for a, s in zip(x[i], sums)))
        assert row["identity_error"] < 1e-9
    return k


def test_whitened_vectors_equal_numpy(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet").where("embedding IS NOT NULL").collect()
    assert check_whitening(queries.whitened_vectors(spark, odd), {r["vec_id"]: r["embedding"] for r in table}) == 4


def test_whitening_over_many_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = {i: v.tolist() for i, v in enumerate(rng.normal(size=(5000, 3)) * [1, 2, 50_000_000_000])}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").repartition(7)
    check_whitening(whiten(table, components=1), vectors)  # the exact deviations exceed 64 bits


def test_whitening_of_odd_rows(spark):
    nan = float("nan")
    values = [None, [nan, 1.0], [1.0, None], [float("inf"), 0.0], [1.0, 0.0], [1.0, 0.0], [0.5], [-0.0, 3.0], []]
    table = spark.createDataFrame([(i, v, "a", 1) for i, v in enumerate(values)] + [(None, [1.0, 0.0], "a", 1)],
                                  "vec_id long, embedding array<double>, x string, component int")
    rows = whiten(table).collect()
    assert Counter(r["vec_id"] for r in rows) == {i: 2 for i in (4, 5, 6, 7, 8, None)}
    assert {r["n"] for r in rows} == {4}
    for few in (table.limit(0), table.where("vec_id IN (4, 5)"), table.where("vec_id < 4"), table.where("vec_id = 8")):
        assert whiten(few).collect() == []


# ---- ranked search


def brute_ranks(docs, items, most=10):
    """Every document scored for every item.  ``docs`` and ``items`` are ``(id, text)``."""
    terms = lambda text: re.findall(r"[0-9A-Za-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, total = sum(bool(tf) for _, tf in held), sum(sum(tf.values()) for _, tf in held)
    df = Counter(t for _, tf in held for t in tf)
    for item, text in items:
        scores = []
        for i, tf in held:
            length = 100 - 75 + 75 * sum(tf.values()) * n_docs // total if total else 0
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * length))
                for t in terms(text) if t in tf
            )
            scores += [(-score, i is None, i)] if score > 0 else []
        yield from ((item, rank + 1, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:most]))


def by_item(rows):
    return sorted(map(tuple, rows), key=lambda r: (str(r[0]), r[1], str(r)))


def test_ranks_equal_scoring_everything(spark, odd):
    docs, items = (spark.read.parquet(f"{odd}/{name}.parquet") for name in ("documents", "benchmark"))
    want = brute_ranks(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert by_item(queries.ranked_documents(spark, odd).collect()) == by_item(want)


def test_ranks_with_crowded_sketches_and_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK_ITEMS", 4)
    rng = random.Random(1)
    words = [f"{a}{b}" for a in "abcdefghijklmnop" for b in "äöüxyz0123"]
    draw = lambda most: " ".join(rng.choice(words) for _ in range(rng.randrange(most)))
    docs = [(i, draw(60)) for i in range(300)] + [(None, words[0]), (300, None), (301, ""), (302, " -- "), (303, "A" * 50_000), (5, "aä")] + [(400 + i, "bö") for i in range(30)]
    items = [(i, draw(12)) for i in range(10)] + [(11, None), (12, "Aä BÖ bö"), (12, "unheard of"), (None, words[0])]
    tables = [spark.createDataFrame(rows, f"{key} long, text string").repartition(3) for key, rows in (("doc_id", docs), ("item_id", items))]
    assert by_item(ranking.rank_documents(*tables, most=7).collect()) == by_item(brute_ranks(docs, items, 7))
    for few in ((tables[0].limit(0), tables[1]), (tables[0], tables[1].limit(0)), (tables[0].where("doc_id = 302"), tables[1])):
        assert ranking.rank_documents(*few).collect() == []


def test_small_sketches_lose_nothing(monkeypatch):
    monkeypatch.setattr(ranking, "SKETCH", 3)
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choice("abcdefghij") * rng.randrange(1, 4) for _ in range(20))) for i in range(200)]
    items = [(0, "a bb ccc d"), (1, "ee ee f")]
    counts = [Counter(text.split()) for _, text in docs]
    corpus = ranking.Corpus(200, 4000, dict(Counter(t for c in counts for t in c)))
    seen = ranking.Ranking([ranking.Item(i, {t: n * corpus.weight(t) for t, n in Counter(x.split()).items()}) for i, x in items], corpus, 10)
    for start in range(0, 200, 32):
        seen.add([i for i, _ in docs[start : start + 32]], [text for _, text in docs[start : start + 32]])
    got = [(item, rank + 1, i, -s) for item, best in enumerate(seen.best) for rank, (s, _, i) in enumerate(best)]
    assert got == list(brute_ranks(docs, items))


# ---- toxicity (all texts and insults here are made up for the tests)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


TERMS = [Term("abcab", False, 2.0), Term("abbcaa", False, 3.0), Term("cab", False, 1.0), Term("bacca", True, 4.0), Term("bb", True, 1.5)]


@settings(max_examples=2000, deadline=None)
@given(st.text("abc", min_size=1, max_size=9))
def test_automaton_equals_edit_distances(word):
    best = []
    for term in TERMS:
        heads = [word[:n] for n in range(len(word) + 1)] if term.stem else [word]
        apart = min((edits(term.letters, h) for h in heads if h[:1] == term.letters[0]), default=9)
        if apart == 0 or apart == 1 and len(term.letters) >= toxicity.LEAST_MISSPELLED:
            best.append((apart, -term.weight, term))
    assert LexiconAutomaton(TERMS).find(word) == ((min(best)[2], min(best)[0]) if best else None)


def test_quoted_and_misspelled_mentions():
    reader = Reader([Term("plonker", False, 3.0)])
    kinds = lambda text: [(m.misspelled, m.quoted) for m in reader.mentions(text)[1]]
    assert kinds("you are a plonker and a plonkr") == [(False, False), (True, False)]
    assert kinds('the minister called him "a plonker" on air') == [(False, True)]
    assert kinds("Er schrieb „Plonker“ darunter") == [(False, True)]
    assert kinds("nothing of the kind") == kinds("") == []
    assert reader.measure(None) == reader.measure("") == [0.0] * Reader.MEASURES


def made_up_texts(n, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeiourstlnm") for _ in range(rng.randrange(2, 8))) for _ in range(400)]
    insults = ["plonker", "numbskull", "dullhead"]
    for i in range(n):
        text = [rng.choice(words) for _ in range(rng.randrange(20, 120))]
        toxic = i % 5 == 0
        for _ in range(3 * toxic):
            insult = rng.choice(insults) if rng.random() < 0.8 else "grumf" + rng.choice(["a", "ino", "ette", "s"])
            at = rng.randrange(len(text))
            text[at] = insult if rng.random() < 0.8 else insult[:3] + insult[4:]
        yield i, " ".join(text), int(toxic)


def test_unseen_texts_are_told_apart(spark):
    rows = list(made_up_texts(1500, 3))
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows], "doc_id long, text string, toxicity int")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows if i % 3], "doc_id long, toxic int")
    scored = {r["doc_id"]: r["toxicity_"] for r in toxicity.score_toxicity(docs, labels).collect()}
    unseen = [(scored[i] >= 0.7, bool(x)) for i, _, x in rows if i % 3 == 0]
    assert sum(a and b for a, b in unseen) >= 0.95 * sum(b for _, b in unseen)
    assert sum(a and not b for a, b in unseen) <= 0.01 * len(unseen)


def test_held_out_documents(spark, sf001):
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = queries.toxicity_scores(spark, sf001).collect()
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    unseen = [(r["predicted"], labels[r["doc_id"]]) for r in rows if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert sum(p == x for p, x in unseen) >= 0.93 * len(unseen)


def test_toxicity_of_odd_rows(spark):
    rows = list(made_up_texts(60, 4))
    docs = [(i, t) for i, t, _ in rows] + [(None, "plonker"), (70, None), (71, ""), (72, "a" * 300_000), (0, rows[0][1])]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(None, 1), (1, None), (99, 1)], "doc_id long, toxic int")
    for few in (labels, labels.limit(0), labels.where("toxic = 0"), labels.where("toxic = 1")):
        scores = [(r["doc_id"], r["toxicity"]) for r in toxicity.score_toxicity(table, few).collect()]
        assert len(scores) == len(docs) and all(0 <= s <= 1 for _, s in scores)
        assert len({s for i, s in scores if i == 0}) == 1
    assert toxicity.score_toxicity(table.limit(0), labels).collect() == []
