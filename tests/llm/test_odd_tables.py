"""Every corpus operator on nulls, empty and long texts, repeated rows, clashing columns and empty tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from adstash.llm import bpe, lines, mixing, personal_data, quality, secrets, simhash, token_counts, vectors, warc

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    # Names that the operators use themselves.
    "id long, copy int, cdf string, spans string, covered int, kept string, quality string, tokens string, "
    "fingerprint string, root long, label string, mix_order int, source_key string, n_removed string, w int, doc_key int"
)
EXTRA = (7, 7, "x", "x", 7, "x", "x", "x", "x", 7, "x", 7, "x", "x", 7, 7)
PROSE = "the house of the man is on a hill and it was built in the old days by his father"


def rows():
    long_text = "\n".join(f"{PROSE} number {i}" for i in range(4000))
    texts = [None, "", " \n\t ", PROSE, PROSE, "x" * 100_000, long_text, long_text, "\n" * 50, "a\nb\nc\nd", "a\nb\nc\nd"]
    own = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    own += [own[-1], (None, PROSE, None, None, None), (None, None, None, None, None)]
    return [row + EXTRA for row in own] + [(50, PROSE, "en", "s1", 3) + (None,) * len(EXTRA)]


PER_ROW = {
    "encode": lambda d: bpe.encode(d, BYTES),
    "decode": lambda d: bpe.decode(bpe.encode(d, BYTES), BYTES),
    "encode_and_decode": lambda d: bpe.encode_and_decode(d, BYTES),
    "count_tokens": lambda d: token_counts.count_tokens(d, WORDS),
    "personal_data": personal_data.mark_personal_data,
    "secrets": secrets.mark_secrets,
    "quality": quality.apply_rules,
    "lines": lines.drop_repeated_lines,
    "simhash": simhash.simhash_groups,
}


@pytest.mark.parametrize("name", PER_ROW)
def test_one_row_out_for_each_row_in(spark, name):
    docs = spark.createDataFrame(rows(), SCHEMA)
    out = PER_ROW[name](docs)
    assert len(out.collect()) == len(rows())
    assert len(set(out.columns)) == len(out.columns)
    assert PER_ROW[name](docs.limit(0)).collect() == []


def test_mixing_and_stages(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    assert mixing.mix_sources(docs, epochs=3).count() > 0
    assert mixing.mix_sources(docs.limit(0)).collect() == []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, "")
        out.collect()
        assert stage(spark, docs.limit(0), "").collect() == []
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.columns == docs.columns


def test_one_row_of_each_group_stays(spark):
    other = "seven grey ships left a quiet harbour before any light could reach those cold northern waters"
    third = "please read every page of this manual twice and keep it near your new machine at work"
    docs = spark.createDataFrame([(1, PROSE), (1, PROSE), (2, PROSE), (None, other), (None, other), (None, third), (3, third)],
                                 "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(kept, key=lambda r: r["text"]) == sorted([(1, PROSE), (None, other), (3, third)], key=lambda r: r[1])


def test_archives(spark, scratch):
    pages = spark.createDataFrame(rows(), SCHEMA)
    for name, table in (("some", pages), ("none", pages.limit(0))):
        warc.write_archives(table, f"{scratch}/{name}", id_col="doc_id", uri="lang", payload="text")
        captures = warc.assemble_captures(warc.read_records(spark, f"{scratch}/{name}"))
        found = captures.select("record_id", "response.*").collect()
        assert len(found) == table.count()
        stored = {r["record_id"] for r in found if r["type"] == "response"}
        assert all(r["refers_to"] in stored for r in found if r["type"] == "revisit")


def test_vectors(spark):
    nan, inf = float("nan"), float("inf")
    values = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 0.0], [1.0, 0.0], [2.0, 0.0], [1.0]]
    data = [(i, v, "a", 1) for i, v in enumerate(values)] + [(20, [1.0, 0.0], None, 1), (None, [1.0, 0.01], "a", 1)]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>, label string, node int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectors.link_vectors(table, 0.93).collect()}
    assert len(got) == len(data)
    assert {k: v for k, v in got.items() if k in (0, 1, 2, 3, 4, 5, 20)} == {k: (0, k, True) for k in (0, 1, 2, 3, 4, 5, 20)}
    assert {k: got[k] for k in (6, 7, 8, 9, None)} == {6: (4, 6, True), **{k: (4, 6, False) for k in (7, 8, 9, None)}}
    assert vectors.link_vectors(table.limit(0), 0.93).collect() == []
