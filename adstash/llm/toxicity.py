"""Toxicity of texts by a learned lexicon, also where its terms are misspelled.

Fitting takes labelled documents and has two steps:

* The lexicon: words, and stems with any ending, that mark toxic documents.  They are
  chosen from counts of all beginnings of words by how much they tell the classes apart.
* A logistic regression over a few measures of each document's mentions of these terms.

Mentions are found by one automaton: the Levenshtein automata of all terms, intersected with
the trie of the lexicon.  Its states are sets of trie nodes with the edits spent on the way, made
when a text first needs them.  Most words leave the trie after three or four letters.

Each mention is judged in a window of words around it.  Quotation marks that enclose it and
words of reporting ("called", "wrote") speak for a quotation, addressing somebody ("you")
speaks against it.  Quoted mentions are measured on their own, and so are misspelled ones, so
the regression decides what they count.  Mentions close to each other raise a window's score.

At most ``FIT_DOCUMENTS`` labelled documents of each class are used, those with the smallest
hashes; classes keep their true shares by weights.  Every document is scored, on its whole text.

Null and empty texts, and texts without mentions, get a low score, never null.  Labels that are
null are left out.  Without any label of one class every score is 0 or 1 by the other class, and
without labels it is 0.  Repeated rows get equal scores; an empty table gives an empty table.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from math import log
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstash.llm.columns import unused_name
from adstash.llm.text import Remembered
from adstash.sources.workspace import Scratch

#: Most labelled documents of a class that the model is fitted on.
FIT_DOCUMENTS = 10_000
#: Beginnings of words that can become a stem.
STEM_LETTERS = range(3, 10)
#: Share of the toxic documents that must hold a term, and how much likelier they must be to hold it.
LEAST_SHARE, LEAST_RATIO = 0.02, 5.0
MOST_TERMS = 1000
#: Shorter terms must be spelled as they are.
LEAST_MISSPELLED = 5
WINDOW = 8
END = "$"

WORD = re.compile(r"[^\W_]+")
REPORTING = frozenset(
    "said says wrote called calls quote quoted word term sagte schrieb nannte wort zitat dit appelé écrit mot dijo llamó escribió palabra".split()
)
ADDRESSING = frozenset("you your youre du dich dein ihr sie tu toi vous ton te tú usted ustedes".split())


class Term(NamedTuple):
    """A word of the lexicon, or a stem that any ending may follow, and how strongly it marks toxic texts."""

    letters: str
    stem: bool
    weight: float


class LexiconAutomaton:
    """Finds the term that a word stands for, with at most one letter changed, added or left out.

    The first letter must be right.
    """

    def __init__(self, terms: Iterable[Term]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[Term | None] = [None]
        for term in terms:
            node = 0
            for letter in term.letters:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                node = self.children[node][letter]
            self.ends[node] = term
        self.moves: dict[tuple[frozenset, str], frozenset] = {}
        self.start = frozenset([(0, 0)])

    def _move(self, state: frozenset, letter: str) -> frozenset:
        reached = set()
        for node, edits in state:
            term = self.ends[node]
            if term and term.stem and self._allowed(term, edits):
                reached.add((node, edits))  # any ending may follow
            children = self.children[node]
            if letter in children:
                reached.add((children[letter], edits))
            if node and not edits:
                reached.add((node, 1))  # an added letter
                for child in children.values():
                    reached.add((child, 1))  # a changed letter
                    if letter in self.children[child]:
                        reached.add((self.children[child][letter], 1))  # a letter left out
        return frozenset(reached)

    @staticmethod
    def _allowed(term: Term, edits: int) -> bool:
        return not edits or len(term.letters) >= LEAST_MISSPELLED

    def find(self, word: str) -> tuple[Term, int] | None:
        """The term with the fewest edits, the heaviest of several."""
        state = self.start
        for letter in word:
            key = state, letter
            after = self.moves.get(key)
            if after is None:
                after = self.moves[key] = self._move(state, letter)
            if not after:
                return None
            state = after
        found = [(edits, self.ends[node]) for node, edits in state if self.ends[node]]
        found += [(1, self.ends[child]) for node, edits in state if node and not edits
                  for child in self.children[node].values() if self.ends[child]]  # the last letter left out
        found = [(edits, -term.weight, term) for edits, term in found if self._allowed(term, edits)]
        return (min(found)[2], min(found)[0]) if found else None


class Mention(NamedTuple):
    place: int
    weight: float
    misspelled: bool
    quoted: bool


def quotation_score(text: str, words: list[re.Match], place: int) -> int:
    """Signs that the word at ``place`` is quoted, less signs that it addresses somebody."""
    around = words[max(0, place - WINDOW) : place + WINDOW + 1]
    before = text[around[0].start() : words[place].start()]
    after = text[words[place].end() : around[-1].end() + 2]
    opened = before.count('"') % 2 == 1 or any(before.rfind(a) > before.rfind(b) for a, b in ("“”", "„“", "«»", "‘’"))
    closed = any(mark in after for mark in '"”“»’')
    near = {w[0].lower() for w in around}
    return 2 * (opened and closed) + bool(near & REPORTING) - bool(near & ADDRESSING)


class Reader:
    """Measures what a text mentions."""

    MEASURES = 6

    def __init__(self, terms: list[Term]):
        self.found = Remembered(LexiconAutomaton(terms).find)

    def mentions(self, text: str) -> tuple[int, list[Mention]]:
        """The number of words, and the mentions in their order."""
        found = [self.found[w] for w in WORD.findall(text.lower())]
        if not any(found):
            return len(found), []
        words = list(WORD.finditer(text))
        hits = ((i, self.found[w[0].lower()]) for i, w in enumerate(words))
        return len(words), [Mention(i, hit[0].weight, hit[1] > 0, quotation_score(text, words, i) > 0) for i, hit in hits if hit]

    def measure(self, text: str | None) -> list[float]:
        """Weight of plain, misspelled and quoted mentions, the heaviest window, mentions a word, and length."""
        n_words, mentions = self.mentions(text or "")
        plain = [m for m in mentions if not m.quoted]
        heaviest, total, first = 0.0, 0.0, 0
        for mention in plain:
            total += mention.weight
            while mention.place - plain[first].place > 4 * WINDOW:
                total, first = total - plain[first].weight, first + 1
            heaviest = max(heaviest, total)
        sums = (
            sum(m.weight for m in plain if not m.misspelled),
            sum(m.weight for m in plain if m.misspelled),
            sum(m.weight for m in mentions if m.quoted),
            heaviest,
            100 * len(plain) / max(n_words, 1),
            n_words,
        )
        return [log(1 + max(0.0, s)) for s in sums]


def beginnings(text: str | None) -> set[str]:
    """All words of a text, marked with their end, and all stems that they could have."""
    words = set(WORD.findall((text or "").lower()))
    return {w[:n] for w in words for n in STEM_LETTERS if n <= len(w)} | {w + END for w in words if len(w) >= STEM_LETTERS[0]}


def _holding(docs: DataFrame, wanted: set[str] | None = None) -> DataFrame:
    """Documents that hold each beginning of a word (of ``wanted``)."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                held = Counter()
                for text in batch["text"].slice(start, 1000).to_pylist():
                    found = beginnings(text)
                    held.update(found if shared.value is None else found & shared.value)
                yield pa.RecordBatch.from_pydict({"term": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})

    return docs.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def learn_lexicon(toxic: DataFrame, clean: DataFrame) -> list[Term]:
    """Words and stems that tell toxic texts from clean ones.  Both tables have a column ``text``."""
    n_toxic, n_clean = toxic.count(), clean.count()
    if not n_toxic or not n_clean:
        return []
    common = F.col("n") >= max(3, LEAST_SHARE * n_toxic)
    in_toxic = {r["term"]: r["n"] for r in _holding(toxic).where(common).collect()}
    in_clean = {r["term"]: r["n"] for r in _holding(clean, set(in_toxic)).collect()}

    def information(term: str) -> float:
        """How much the documents with the term differ from all (log-likelihood ratio)."""
        a, b = in_toxic[term], in_clean.get(term, 0)
        share = (a + b) / (n_toxic + n_clean)
        part = lambda k, n: k * log(k / n / share) + (n - k) * log((1 - k / n) / (1 - share)) if 0 < k < n else -n * log(1 - share if k == 0 else share)
        return part(a, n_toxic) + part(b, n_clean) if share < 1 else 0.0

    terms: list[Term] = []
    taken: list[str] = []
    for term in sorted(in_toxic, key=lambda t: (-information(t), -len(t), t)):
        ratio = (in_toxic[term] / n_toxic) / ((in_clean.get(term, 0) + 0.5) / n_clean)
        if ratio >= LEAST_RATIO and not any(t.startswith(term) or term.startswith(t) for t in taken):
            taken.append(term)
            terms.append(Term(term.rstrip(END), not term.endswith(END), log(ratio)))
            if len(terms) == MOST_TERMS:
                break
    return terms


def measures(terms: list[Term], text: Column) -> Column:
    """The measures of each text as an array."""
    readers: list[Reader] = []  # one for each Python worker

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        if not readers:
            readers.append(Reader(terms))
        return texts.map(readers[0].measure, na_action=None)

    return measured(text)


class Model(NamedTuple):
    """A fitted lexicon and the regression over its measures."""

    terms: list[Term]
    coefficients: list[float]
    intercept: float

    def score(self, text: Column) -> Column:
        """Between 0 and 1; higher means likelier toxic."""
        values = F.zip_with(measures(self.terms, text), F.array(*map(F.lit, self.coefficients)), lambda m, c: m * c)
        return 1 / (1 + F.exp(-F.aggregate(values, F.lit(self.intercept), lambda acc, v: acc + v)))


def fit(labelled: DataFrame) -> Model:
    """A model of ``labelled``, which has the columns ``text``, ``toxic`` (0 or 1) and ``weight``."""
    toxic, clean = (labelled.where(F.col("toxic") == label) for label in (1, 0))
    terms = learn_lexicon(toxic, clean)
    shares = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(shares) < 2:
        return Model([], [0.0] * Reader.MEASURES, 1000.0 if 1 in shares else -1000.0)
    rows = labelled.select(array_to_vector(measures(terms, F.col("text"))).alias("features"), F.col("toxic").cast("double").alias("label"), "weight")
    rows = Scratch(labelled.sparkSession).table(rows, "toxicity-measures")
    regression = LogisticRegression(weightCol="weight", regParam=0.001).fit(rows)
    return Model(terms, [float(c) for c in regression.coefficients], float(regression.intercept))


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text: str, label: str) -> DataFrame:
    """At most ``FIT_DOCUMENTS`` documents of each class, with weights that keep the classes' shares."""
    parts = []
    for value in (0, 1):
        of_class = labels.where(F.col(label) == value).select(F.col(id_col).alias("id"), F.col(label).alias("toxic"))
        chosen = of_class.orderBy(F.xxhash64("id"), "id").limit(FIT_DOCUMENTS)
        parts.append(chosen.withColumn("weight", F.lit(max(1.0, of_class.count() / FIT_DOCUMENTS))))
    chosen = parts[0].union(parts[1])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    # Bounded by FIT_DOCUMENTS, so the texts need no shuffle.
    return Scratch(docs.sparkSession).table(texts.join(F.broadcast(chosen), "id").select("text", "toxic", "weight"), "labelled-texts")


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "toxic", score: str = "toxicity"
) -> DataFrame:
    """``docs`` with a column ``score``, by a model fitted on those that ``labels`` has a label for."""
    model = fit(labelled_sample(docs, labels, id_col, text, label))
    return docs.withColumn(unused_name(docs, score), model.score(F.col(text)))
