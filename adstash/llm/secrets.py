"""Secrets in texts: known forms, and strings that pass a battery of randomness tests.

Passwords and keys in assignments, access key ids and long hexadecimal strings are found
by their form.  Any other unbroken run of letters and digits is judged by its statistics:
the encoding it could have (hexadecimal, base 32, 36, 62 or 64) gives an alphabet, over
which the run must look uniform (chi-squared), switch between halves of the alphabet as
often as chance does (runs test) and show no link between neighbours (serial correlation).

Short words pass such tests by luck.  So each run is also compared with ordinary text: how
letters follow each other in it, and how seldom it goes from letters to digits or between
cases.  A run that is ``x`` times as probable by chance as in ordinary text comes from such
text with a probability of at most ``1 / x``.  The Benjamini-Hochberg procedure over all runs
of a document then keeps the share of false finds among the reported ones under ``FALSE_SHARE``.

A key can stand in a link or a path, so a run with separators is judged as a whole and also
split at its separators; the parts of the split that ordinary text explains worst are tested.

Everything is built from column functions and takes one scan without a shuffle.  Positions
count code points from 0, ends exclusive.  A null text has no secrets, like an empty one.
Other columns and repeated rows do not matter, an input column named like the added one is
replaced, and an empty table gives an empty table.
"""

from __future__ import annotations

import math
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstash.llm.columns import let, total

ASSIGN = (
    r"""(?=[pPsStTaA])(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = "AKIA[A-Z0-9]{16,}+"
HEX = "(?<![0-9a-f])[0-9a-f]{24,}+"
RUN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
#: Parts of a run between the separators that are foreign to one form of base 64, to the other, or to base 62.
PARTS = tuple(f"(?<![{c}])[{c}]{{20,}}+" for c in ("A-Za-z0-9_-", "A-Za-z0-9+/", "A-Za-z0-9"))
#: Bits by which a split must beat the whole run, so that keys which hold separators are not cut.
SPLIT_BITS = 10.0
KINDS = ("assign", "access", "hex", "random")
LEAST_VALUE = 6

#: Standard deviations from chance at which a test calls a run of characters not random.
NOT_RANDOM = 3.0
FALSE_SHARE = 0.001


class Encoding(NamedTuple):
    """An alphabet and the form of its strings."""

    form: str
    alphabet: str


ENCODINGS = (
    Encoding("^(?=.*[0-9])(?=.*[a-fA-F])([0-9a-f]+|[0-9A-F]+)$", string.digits + "abcdef"),
    Encoding("^(?=.*[A-Z])[A-Z2-7]+$", string.ascii_uppercase + "234567"),
    Encoding("^(?=.*[A-Za-z])([a-z0-9]+|[A-Z0-9]+)$", string.digits + string.ascii_lowercase),
    Encoding("^(?=.*[A-Za-z])[A-Za-z0-9]+$", string.digits + string.ascii_letters),
    Encoding("^(?=.*[A-Za-z])[A-Za-z0-9+/]+$", string.digits + string.ascii_letters + "+/"),
    Encoding("^(?=.*[A-Za-z])[A-Za-z0-9_-]+$", string.digits + string.ascii_letters + "_-"),
)
PART = 256

CHARACTERS = string.digits + string.ascii_letters + "+/_-"
#: Bits by which each letter a to z surprises in ordinary prose and program text: first
#: where a word starts, then after the letter a, after b and so on.
LETTER_BITS = (
    "45443566477454456444566788 76446769498443758333478769 48772889559388389667499949 "
    "49783992395489389674699989 37851697399697389656598989 47545678499463667234677576 "
    "37774488299487269355489979 37781864498565569445588998 36791975497686479654677997 "
    "56453569898542368643979796 19763999788788479849559999 58571879499686779746755999 "
    "38752499399389479855489949 35981999399656439968599989 46433636587675467643568778 "
    "66547579587552658345376999 28873596599498359354499949 79979999996487899788199999 "
    "37662857495665379444678968 57472774487668546642588979 47683892399778469355588956 "
    "56662678599443658353889499 29891989299969499888999999 39874992299785389458995999 "
    "38382799499559436572969779 67764847599565429533984998 46572967577669677766279997"
).split()
#: How often ordinary long runs go on with a small letter, a capital, a digit or a separator, by what came before.
STEPS = {
    "small": {"small": 0.85, "capital": 0.04, "digit": 0.04, "separator": 0.07},
    "capital": {"small": 0.30, "capital": 0.58, "digit": 0.06, "separator": 0.06},
    "digit": {"small": 0.12, "capital": 0.06, "digit": 0.62, "separator": 0.20},
    "separator": {"small": 0.60, "capital": 0.15, "digit": 0.20, "separator": 0.05},
}


def _class(char: str) -> str:
    return "small" if char.islower() else "capital" if char.isupper() else "digit" if char.isdigit() else "separator"


def text_bits(before: str, char: str) -> float:
    """Bits by which ``char`` surprises after ``before`` in a long run of ordinary text."""
    step = (_class(before), _class(char))
    bits = -math.log2(STEPS[step[0]][step[1]])
    if not char.isalpha():
        return bits + math.log2(10 if char.isdigit() else 4)
    starts = not before.isalpha() or step == ("small", "capital")
    row = 0 if starts else 1 + string.ascii_lowercase.index(before.lower())
    return bits + int(LETTER_BITS[row][string.ascii_lowercase.index(char.lower())])


#: ``text_bits`` of all pairs of ``CHARACTERS``, row by row.
PAIR_BITS = " ".join(f"{text_bits(a, b):.2f}" for a in CHARACTERS for b in CHARACTERS)


def _sums_before(values: Column) -> Column:
    """For each number of an array the sum of those before it, and last the sum of all."""
    return F.aggregate(
        values,
        F.array(F.lit(0).cast("long")),
        lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)),
    )


def running_total(values: Column) -> Column:
    """For each whole number of an array the sum of those before it, summed in parts and over the parts."""
    def joined(parts: Column) -> Column:
        ends = _sums_before(F.transform(parts, lambda p: F.element_at(p, -1)))
        return let(ends, lambda before: F.flatten(F.transform(
            parts, lambda part, i: F.transform(F.slice(part, 1, F.size(part) - 1), lambda x: x + F.get(before, i))
        )))

    starts = F.sequence(F.lit(1), F.size(values), F.lit(PART))
    return let(F.transform(starts, lambda at: _sums_before(F.slice(values, at, F.lit(PART)))), joined)


def _matches(text: Column, pattern: str) -> Column:
    """``(start, end, value)`` of each match, from the lengths of the matches and of the text between them."""
    def placed(found: Column) -> Column:
        def spans(between: Column) -> Column:
            long = lambda c: F.length(c).cast("long")
            steps = F.transform(found, lambda m, i: long(m) + long(F.get(between, i)))
            return let(running_total(steps), lambda before: F.transform(found, lambda m, i: F.struct(
                (F.get(before, i) + long(F.get(between, i))).alias("start"),
                (F.get(before, i) + long(F.get(between, i)) + long(m)).alias("end"),
                m.alias("value"),
            )))

        return F.when(F.size(found) > 0, let(F.split(text, pattern), spans)).otherwise(
            F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)


def _surprise(value: Column) -> Column:
    """Bits by which the characters surprise in ordinary text after a separator."""
    bits = F.split(F.lit(PAIR_BITS), " ").cast("array<double>")
    places = F.transform(F.split(F.concat(F.lit("/"), value), ""), lambda c: F.instr(F.lit(CHARACTERS), c) - 1)
    return let(places, lambda at: total(F.transform(
        F.slice(at, 2, F.size(at) - 1), lambda x, i: F.get(bits, F.get(at, i) * len(CHARACTERS) + x)
    )))


def _battery(value: Column, encoding: Encoding) -> Column:
    """Whether ``value`` looks random over the alphabet, and the bits by which its characters surprise in a random string."""
    k, alphabet = len(encoding.alphabet), encoding.alphabet
    if not any(c.isupper() for c in alphabet):
        value = F.lower(value)
    codes = F.transform(F.split(value, ""), lambda c: (F.instr(F.lit(alphabet), c) - 1).cast("double"))

    def judged(x: Column) -> Column:
        n = F.size(x).cast("double")
        squares = total(F.transform(
            F.array(*map(F.lit, alphabet)),
            lambda c: F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)),
        ))
        chi = k * squares / n - n
        pairs = F.arrays_zip(F.slice(x, 1, F.size(x) - 1).alias("a"), F.slice(x, 2, F.size(x) - 1).alias("b"))
        a, b = (lambda p: p["a"]), (lambda p: p["b"])
        middle, variance = (k - 1) / 2, (k * k - 1) / 12
        switches = total(F.transform(pairs, lambda p: ((a(p) > middle) != (b(p) > middle)).cast("double")))
        products = total(F.transform(pairs, lambda p: (a(p) - middle) * (b(p) - middle)))
        tests = (
            (chi - (k - 1)) / (2 * (k - 1)) ** 0.5,
            F.abs(switches - (n - 1) / 2) / F.sqrt((n - 1) / 4),
            F.abs(products) / variance / F.sqrt(n - 1),
        )
        return F.struct((F.greatest(*tests) <= NOT_RANDOM).alias("random"), (n * math.log2(k)).alias("bits"))

    return let(codes, judged)


def _random_runs(text: Column) -> Column:
    """Runs of characters, or parts of them, that pass the battery, at a bounded share of false finds."""
    def judged(part: Column, run: Column) -> Column:
        verdict = F
        for encoding in ENCODINGS:
            verdict = verdict.when(part["value"].rlike(encoding.form), _battery(part["value"], encoding))
        return let(verdict, lambda v: F.struct(
            (run["start"] + part["start"]).alias("start"),
            (run["start"] + part["end"]).alias("end"),
            v["random"].alias("random"),
            F.when(v.isNotNull(), v["bits"] - _surprise(part["value"])).alias("text_bits"),
        ))

    def best_split(run: Column) -> Column:
        """The parts of the split that ordinary text explains worst, and the number of parts compared."""
        whole = F.array(F.array(F.struct(
            F.lit(0).cast("long").alias("start"), (run["end"] - run["start"]).alias("end"), run["value"].alias("value")
        )))
        splits = F.when(
            run["value"].rlike("[+/_-]"), F.concat(whole, F.array(*(_matches(run["value"], p) for p in PARTS)))
        ).otherwise(whole)

        def scored(parts: Column, split: Column) -> Column:
            unlike_text = F.filter(F.transform(parts, lambda p: judged(p, run)), lambda p: p["text_bits"] < 0)
            return let(unlike_text, lambda r: F.struct(
                (total(F.transform(r, lambda p: p["text_bits"])) + F.when(split > 0, SPLIT_BITS).otherwise(0.0)).alias("bits"),
                r.alias("parts"),
            ))

        return let(splits, lambda s: F.struct(
            F.array_min(F.transform(s, scored))["parts"].alias("parts"), F.size(F.flatten(s)).alias("tests")
        ))

    def discovered(runs: Column) -> Column:
        def found(passed: Column, tests: Column) -> Column:
            ranked = F.sort_array(F.transform(passed, lambda p: p["text_bits"]))
            meets = lambda bits, i: F.pow(F.lit(2.0), bits) <= FALSE_SHARE * (i + 1) / tests
            return let(F.array_max(F.filter(ranked, meets)), lambda most: F.filter(passed, lambda p: p["text_bits"] <= most))

        tests = total(F.transform(runs, lambda r: r["tests"].cast("double")))
        passed = F.filter(F.flatten(F.transform(runs, lambda r: r["parts"])), lambda p: p["random"])
        return let(tests, lambda n: let(passed, lambda p: found(p, n)))

    return let(F.transform(_matches(text, RUN), best_split), discovered)


def secret_spans(text: Column) -> Column:
    """``(start, rank, end, kind)`` of each secret by start, then by the order of ``KINDS``."""
    text = F.coalesce(text, F.lit(""))
    assigned = F.filter(
        _matches(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 1)) >= LEAST_VALUE
    )
    found = (assigned, _matches(text, ACCESS), _matches(text, HEX), _random_runs(text))

    def of_kind(rank: int, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(KINDS[rank]).alias("kind")
        ))

    return F.sort_array(F.concat(*(of_kind(rank, spans) for rank, spans in enumerate(found))))


def mark_secrets(docs: DataFrame, text: str = "text", found: str = "secrets") -> DataFrame:
    """``docs`` with the spans of secrets in the array column ``found``."""
    return docs.withColumn(found, secret_spans(docs[text]))
