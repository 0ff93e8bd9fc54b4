"""Corpus operators against plain statements of what they compute."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adstash.llm import bpe, lines, mixing, personal_data, queries, secrets, simhash, token_counts, vectors
from adstash.llm.components import component_roots

VOCABULARIES = os.environ["TOKENIZER_DIR"]


def texts_of(spark, *folders):
    return [(r["doc_id"], r["text"]) for f in folders for r in spark.read.parquet(f"{f}/documents.parquet").collect()]


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def smallest_linked(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


# ---- tokens


@pytest.fixture(scope="module")
def byte_encoder():
    with open(f"{VOCABULARIES}/byte_bpe_50k.json", encoding="utf-8") as file:
        return bpe.Encoder(file.read())


@pytest.fixture(scope="module")
def byte_decoder():
    with open(f"{VOCABULARIES}/byte_bpe_50k.json", encoding="utf-8") as file:
        return bpe.Decoder(file.read())


@pytest.fixture(scope="module")
def word_counter():
    with open(f"{VOCABULARIES}/word_bpe_49k.json", encoding="utf-8") as file:
        return token_counts.Counter(file.read())


def test_tokens_equal_the_library(spark, odd):
    library = Tokenizer.from_file(f"{VOCABULARIES}/byte_bpe_50k.json")
    got = {r["doc_id"]: r for r in queries.encoded_documents(spark, odd).collect()}
    for doc_id, text in texts_of(spark, odd):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        row = got[doc_id]
        assert (row["n_tokens"], row["ids_sha256"], row["decoded_sha256"]) == (
            len(ids), sha(np.array(ids, "<u4").tobytes()), sha(decoded))


def test_counts_equal_the_library(spark, odd):
    library = Tokenizer.from_file(f"{VOCABULARIES}/word_bpe_49k.json")
    got = {r["doc_id"]: r["n_tokens"] for r in queries.document_token_counts(spark, odd).collect()}
    for doc_id, text in texts_of(spark, odd):
        assert got[doc_id] == len(library.encode(text or "", add_special_tokens=False).ids)


PARTS = st.sampled_from(["the", "ing", " ", "  ", "\n", "'s", "-", "=", "É", "Σ", "İ", "é", "中", "🙂", "7", "\x1c", "\xa0", " ", "<|endoftext|>", "zq"])


@settings(max_examples=300, deadline=None)
@given(st.lists(PARTS, max_size=60).map("".join))
def test_any_text_equals_the_library(byte_encoder, byte_decoder, word_counter, text):
    library = Tokenizer.from_file(f"{VOCABULARIES}/byte_bpe_50k.json") if not hasattr(byte_encoder, "library") else byte_encoder.library
    byte_encoder.library = library
    words = Tokenizer.from_file(f"{VOCABULARIES}/word_bpe_49k.json") if not hasattr(word_counter, "library") else word_counter.library
    word_counter.library = words
    ids = library.encode(text, add_special_tokens=False).ids
    packed = byte_encoder.encode(text)
    assert np.frombuffer(packed, "<u4").tolist() == ids
    assert byte_decoder.decode(packed) == text
    assert word_counter.count(text) == len(words.encode(text, add_special_tokens=False).ids)


def test_tokens_written_early_are_those_of_the_whole(byte_encoder):
    rng = random.Random(0)
    for letters in ("ab", "thing", "-=_", "eéao", "abcdefghijklmnopqrstuvwxyz"):
        data = "".join(rng.choice(letters) for _ in range(6000)).encode()
        parts = (data[i : i + 700] for i in range(0, len(data), 700))
        assert list(byte_encoder.stream(parts)) == byte_encoder.merge(data)


def test_lookahead_of_a_chain():
    assert bpe.sufficient_lookahead([(b"a", b"b")]) >= 1
    chain = [(b"y", b"z"), (b"x", b"y"), (b"w", b"x")]
    assert bpe.sufficient_lookahead(chain) >= 3  # "wxyz": whether w meets x hangs on the z


def test_broken_and_unknown_tokens(byte_encoder, byte_decoder):
    broken = np.array([byte_encoder.first[0xE2], byte_encoder.first[ord("a")], 4_000_000], "<u4").tobytes()
    assert byte_decoder.decode(broken) == "�a"


# ---- personal data; all values are made up for the test

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits):
    numbers = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(n - 9 if n > 9 else n for n in numbers) % 10 == 0


def personal_as_written(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = {
        "email": (EMAIL, lambda m: True),
        "ip": (IP, lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (CARD, lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (PHONE, lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (p, good) in tests.items() for m in re.finditer(p, text) if good(m)]


def test_personal_data_as_written(spark, odd, sf001):
    for folder in (odd, sf001):
        got = {r["doc_id"]: r for r in queries.personal_data_spans(spark, folder).collect()}
        for doc_id, text in texts_of(spark, folder):
            want = personal_as_written(text or "")
            row = got[doc_id]
            assert row["base_sha256"] == sha(",".join(f"{k}:{a}:{b}" for k, a, b in want))
            assert [row[f"n_{k}"] for k in personal_data.KINDS] == [sum(w[0] == k for w in want) for k in personal_data.KINDS]


@settings(max_examples=500, deadline=None)
@given(st.text(st.sampled_from("ab@.-_+ 0159()\n"), max_size=60))
def test_personal_data_forms(text):
    assert [s[:3] for s in personal_data.find_personal_data(text) if not s[3]] == personal_as_written(text)


@pytest.mark.parametrize("text, kind, found", [
    ("write to jo.smith at example dot com today", "email", "jo.smith at example dot com"),
    ("write to jo [at] example [dot] com.", "email", "jo [at] example [dot] com"),
    ("mail аlice@exаmple.com now", "email", "аlice@exаmple.com"),
    ("host 10 dot 0 dot 0 dot 7 is down", "ip", "10 dot 0 dot 0 dot 7"),
    ("call plus one five five five two three four five six seven eight now", "phone",
     "plus one five five five two three four five six seven eight"),
    ("ring +１ 555 123 4567 ok", "phone", "+１ 555 123 4567"),
    ("write to jo@example dot com.", "email", "jo@example dot com"),
    ("write to jo(at)example.com.", "email", "jo(at)example.com"),
    ("write to jo at x dot y dot example dot com.", "email", "jo at x dot y dot example dot com"),
    ("call plus 49 30 1234567", "phone", "plus 49 30 1234567"),
    ("pay with 4111 1111 1111 111 one", "card", "4111 1111 1111 111 one"),
    ("pay with four 111 1111 1111 1111", "card", "four 111 1111 1111 1111"),
    ("ring +49 (30 1234) six", "phone", "+49 (30 1234) six"),
])
def test_disguised_personal_data(text, kind, found):
    spans = [(k, text[a:b]) for k, a, b, disguised in personal_data.find_personal_data(text) if disguised]
    assert spans == [(kind, found)]


WORDS = st.sampled_from(["plus", "one", "Four", "oh", "at", "dot", "(at)", "[.]", "jo", "com", "@", "+", "4111", "11", "1", "111 1111 1111", "49 30 1234"])


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.tuples(WORDS, st.sampled_from([" ", " ", "-", ".", "", ") ", " ("])), max_size=9))
def test_no_disguise_is_skipped(parts):
    text = "".join(word + gap for word, gap in parts)
    # A full-width letter at the end has every text searched for disguises.
    assert personal_data.find_personal_data(text) == personal_data.find_personal_data(text + "\nｘ")


@pytest.mark.parametrize("text", [
    "look at example.com for more", "we met at noon. then one two three go", "a polka dot dress at home", "one or two at most",
    "look at this dot I drew",
])
def test_plain_prose_has_no_personal_data(text):
    assert personal_data.find_personal_data(text) == []


# ---- quality


def test_quality_measures(spark, odd, sf001):
    for folder in (odd, sf001):
        got = {r["doc_id"]: r for r in queries.quality_verdicts(spark, folder).collect()}
        for doc_id, text in texts_of(spark, folder):
            words = re.findall("[^\x20\x09-\x0d]+", text or "")
            windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
            count = Counter(windows)
            repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
            full = [ln for ln in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", ln)]
            want = (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(full) - len(set(full)), len(repeated))
            row = got[doc_id]
            assert tuple(row)[1:6] == want
            assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
            assert not (row["kept"] and row["base_failed"])


def test_good_labelled_documents_are_kept(spark, sf001):
    verdicts = queries.quality_verdicts(spark, sf001).where("not base_failed")
    rows = verdicts.join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("quality = 1").collect()
    assert sum(r["kept"] for r in rows) >= 0.99 * len(rows)


# ---- mixing


def test_sources_reach_their_weights(spark):
    docs = spark.range(40_000).selectExpr("id doc_id", "cast(id as string) text", "if(id % 10 < 8, 'a', if(id % 10 = 8, 'b', null)) source")
    mixed = mixing.mix_sources(docs, {"a": 1.0, "b": 1.0}, epochs=1.0)
    shares = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(shares) == {"a", "b"}
    assert all(abs(n - 20_000) < 6 * math.sqrt(20_000 * 5) for n in shares.values())
    copies = Counter(r["doc_id"] for r in mixed.where("source = 'b'").collect())
    by_count = Counter(copies.get(i, 0) for i in range(8, 40_000, 10))
    for k in range(12):  # a document of b is repeated five times on average
        expected = 4000 * math.exp(-5) * 5**k / math.factorial(k)
        assert abs(by_count[k] - expected) < 5 * math.sqrt(expected) + 1
    assert sorted(mixed.repartition(3).collect()) == sorted(mixing.mix_sources(docs.repartition(5), {"a": 1.0, "b": 1.0}).collect())


def test_high_rates(spark):
    docs = spark.createDataFrame([(0, "x", "rare")] + [(i, "y", "often") for i in range(1, 3000)], "doc_id long, text string, source string")
    n = mixing.mix_sources(docs, {"rare": 1.0, "often": 1.0}).where("source = 'rare'").count()
    assert abs(n - 1500) < 6 * math.sqrt(1500)


# ---- secrets; all values are made up for the test

ASSIGN = r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def secrets_by_form(text):
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(ASSIGN, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_secrets_by_form(spark, odd, sf001):
    made_up = ["secret=token: abcdefgh", "API_KEY='x=y=zzzz' \U0001f642 passwd : 123456", "AKIA" * 9 + "f" * 30,
               " ".join(f"é token={i:06d}" for i in range(1500)), None]
    docs = [(i, t) for i, t in enumerate(made_up)]
    docs += [(100 + i, t) for i, (_, t) in enumerate(texts_of(spark, odd, sf001))]
    found = secrets.mark_secrets(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    for row in found:
        got = [(s["start"], s["rank"], s["end"], s["kind"]) for s in row["secrets"] if s["kind"] != "random"]
        assert got == secrets_by_form(row["text"] or "")


def test_random_strings_are_told_from_words(spark):
    rng = random.Random(3)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(200)]
    words = [w for w in ("Donaudampfschifffahrtsgesellschaft internationalization/of/configurations "
                         "usr/local/share/documentation/readme counterrevolutionaries-and-others " * 50).split()]
    docs = spark.createDataFrame([(0, f"key {k} end") for k in keys] + [(1, w) for w in words], "doc_id long, text string")
    hits = Counter((r["doc_id"], bool(r["secrets"])) for r in secrets.mark_secrets(docs).collect())
    assert hits[0, True] >= 0.95 * len(keys)
    assert hits[1, True] == 0


DIGITS, SMALL = "0123456789", "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = {
    "hexadecimal": DIGITS + "ABCDEF", "base 32": SMALL.upper() + "234567", "base 36": DIGITS + SMALL,
    "base 36 in capitals": DIGITS + SMALL.upper(), "base 62": DIGITS + SMALL + SMALL.upper(),
    "base 64": DIGITS + SMALL + SMALL.upper() + "+/", "base 64 for links": DIGITS + SMALL + SMALL.upper() + "_-",
}


def test_short_keys_of_each_encoding_are_found_alone_and_among_long_words(spark):
    rng = random.Random(4)
    words = "usr/local/share/documentation internationalization getElementsByTagNameAndClass release_notes_2019-01-02_final".split()
    crowd = " ".join(f"{rng.choice(words)}{SMALL[i % 26] * (i % 3)}" for i in range(100))
    docs = [(f"{name} {n} {long}", f"{crowd if long else 'the'} key {''.join(rng.choice(letters) for _ in range(n))} end")
            for name, letters in ALPHABETS.items() for n in (20, 24, 32, 40) for long in (False, True) for _ in range(60)]
    table = spark.createDataFrame(docs, "doc_id string, text string").repartition(8)
    found = Counter()
    for row in secrets.mark_secrets(table).collect():
        key = row["text"].split()[-2]
        spans = {row["text"][s["start"] : s["end"]] for s in row["secrets"] if s["kind"] == "random"}
        assert spans <= {key}
        found[row["doc_id"]] += key in spans
    assert {k: n for k, n in found.items() if n < 0.85 * 60} == {}
    assert sum(found.values()) >= 0.95 * len(docs)


def test_keys_in_links_and_paths_are_found(spark):
    rng = random.Random(6)
    places = ["https://api.example.com/v1/my-app/{}", "https://api.example.com/static/bundles/{}/index-page",
              "backup_files/{}/copy", "see my-app/{}/other_part-of/the/path"]
    docs = [(name, place.format(key), key) for name in ("base 32", "base 36", "base 62", "base 64 for links") for place in places
            for key in ("".join(rng.choice(ALPHABETS[name]) for _ in range(n)) for n in (24, 40) for _ in range(25))]
    covered = exact = 0
    for row in secrets.mark_secrets(spark.createDataFrame(docs, "name string, text string, key string")).collect():
        spans = [row["text"][s["start"] : s["end"]] for s in row["secrets"] if s["kind"] == "random"]
        covered += any(row["key"] in span for span in spans)
        exact += spans == [row["key"]]
    assert covered >= 0.95 * len(docs)
    assert exact >= 0.85 * len(docs)
    plain = spark.createDataFrame([(place.format("release-notes/and_other-documentation"),) for place in places], "text string")
    assert not any(row["secrets"] for row in secrets.mark_secrets(plain).collect())


# ---- lines


def test_repeated_passages_survive_once(spark):
    passage = ["first line here", "second line here", "third line here", "fourth line here"]
    texts = {
        1: ["own one", *passage, "own two"],
        2: ["other one", *passage[:2], "", *passage[2:], "first line here"],
        3: ["only", *passage[:2], "not the same"],
        4: ["x y", "x y", "x y", "x y", "x y"],
    }
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"].split("\n"), r["n_removed"]) for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {
        1: (texts[1], 0),
        2: (["other one", "first line here"], 5),
        3: (texts[3], 0),
        4: (["x y"], 4),
    }


def test_repeated_lines_by_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        seen, want = set(), {}
        for doc_id, text in sorted(texts_of(spark, folder), key=lambda d: d[0]):
            parts = (text or "").split("\n")
            full = [i for i, ln in enumerate(parts) if re.search(r"[^\x20\x09-\x0d]", ln)]
            gone = set()
            for k in range(len(full) - 2):
                window = tuple(parts[i] for i in full[k : k + 3])
                if window in seen:
                    gone |= set(range(full[k], full[k + 2] + 1))
                seen.add(window)
            want[doc_id] = text if not gone else "\n".join(ln for i, ln in enumerate(parts) if i not in gone)
        assert {r["doc_id"]: r["text"] for r in queries.documents_without_repeated_lines(spark, folder).collect()} == want


# ---- SimHash


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, odd):
    docs = texts_of(spark, odd)
    prints = {i: slow_fingerprint(t) for i, t in docs}
    ids = sorted(prints)
    links = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = smallest_linked(ids, links)
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.simhash_components(spark, odd).collect()}
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in ids}


@pytest.mark.parametrize("budget", [0, 1, 3, 6])
def test_close_fingerprints_in_a_crowd(spark, monkeypatch, budget):
    rng = random.Random(budget)
    values = {rng.getrandbits(64) for _ in range(300)} | {0, 2**64 - 1}
    for _ in range(900):
        value = rng.choice(sorted(values))
        for bit in rng.sample(range(64), rng.randint(0, 7)):
            value ^= 1 << bit
        values.add(value)
    monkeypatch.setattr(simhash, "SUBTRIE", 40)
    signed = {v - 2**64 if v >= 2**63 else v for v in values}
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), budget)
    want = smallest_linked(signed, [(a, b) for a in signed for b in signed if a < b and (a & 2**64 - 1 ^ b & 2**64 - 1).bit_count() <= budget])
    assert smallest_linked(signed, [tuple(r) for r in links.collect()]) == want


def test_component_roots(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 400)] + [(500, 500)]
    links += [(rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)]
    rng.shuffle(links)
    nodes = {n for link in links for n in link}
    got = {r["node"]: r["root"] for r in component_roots(spark.createDataFrame(links, "x long, y long")).collect()}
    assert {n: got.get(n, n) for n in nodes} == smallest_linked(nodes, links)


# ---- vectors


def brute_links(rows, least):
    by_label = defaultdict(list)
    for vec_id, vector, label in rows:
        if label is not None and vector and None not in vector and np.all(np.isfinite(vector)) and np.any(vector):
            by_label[label].append((vec_id, np.array(vector, float) / np.linalg.norm(np.array(vector, float))))
    links = set()
    for members in by_label.values():
        ids, x = [m[0] for m in members], np.stack([m[1] for m in members])
        links |= {(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(x @ x.T >= least, 1)))}
    return links


def test_linked_vectors(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    links = brute_links(rows, 0.93)
    roots = smallest_linked([r[0] for r in rows], links)
    degree = Counter(v for link in links for v in link)
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in queries.linked_vectors(spark, odd).collect()}
    assert got == {r[0]: (degree[r[0]], roots[r[0]]) for r in rows}


def test_recall_among_scattered_and_crowded_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST_SIZE", 100)
    monkeypatch.setattr(vectors, "STORED_PART", 150)
    monkeypatch.setattr(vectors, "SEARCHING_PART", 200)
    rng = np.random.default_rng(1)
    spread = rng.normal(size=(1500, 24))
    near = spread[rng.integers(0, 1500, 1000)] + 0.3 * rng.normal(size=(1000, 24))
    crowd = spread[0] + 0.2 * rng.normal(size=(500, 24))
    rows = [(i, v.tolist(), "ab"[i % 2]) for i, v in enumerate(np.concatenate([spread, near, crowd]))]
    links = brute_links(rows, 0.93)
    degree = Counter(v for link in links for v in link)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    got = {r["vec_id"]: r["n_links"] for r in vectors.link_vectors(table, 0.93).collect()}
    assert all(got[i] <= degree[i] for i in got)
    assert sum(got.values()) >= 0.99 * sum(degree.values()) > 0


# ---- archives


def test_archived_pages(spark, odd, sf001):
    for folder in (odd, sf001):
        pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        last = {}
        for page_id, html in sorted(pages.items()):
            last[html] = page_id
        want = {}
        for page_id, html in pages.items():
            stored = len(html) < 1000 or last[html] == page_id
            want[page_id] = (len(html), hashlib.sha1(html).hexdigest(), "response" if stored else "revisit", None if stored else last[html])
        assert {r["page_id"]: tuple(r)[1:] for r in queries.archived_pages(spark, folder).collect()} == want
