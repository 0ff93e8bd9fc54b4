"""Quality rules: a table of thresholds compiled into one Spark projection.

Each rule bounds one measure of a text (length, symbol, stop-word and line
ratios).  :func:`quality_measures` builds the measures as one struct column of
built-in functions, and :func:`apply_rules` turns the threshold table into one
boolean per document, so a corpus is judged in a single scan without a shuffle
and without user functions.

Words are runs of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  A null or empty text has no words and fails the
length rule.  Other columns, repeated rows and row order do not matter; input
columns named like an added column are replaced.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstash.llm.columns import let

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au avec dans de des du en est et la le les ou par pas pour que qui sur un une "
    "das dem den der die ein eine für im ist mit nicht sich und von zu "
    "al como con del el es las lo los más no para por se su una y"
).split()
#: All but the letters that none of these languages writes.  A text where those are frequent is in another one.
#: As runs are passed over at once, removing them is far faster than finding such letters one by one.
NO_OTHER_LETTERS = r"[\x00-\x7F\P{L}\u00C0-\u00FF\u0152\u0153]+"
OTHER_SHARE = 0.01
#: Plain and capitalized forms, looked up without changing the case of each word.
STOP_FORMS = sorted({*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)})


class Rule(NamedTuple):
    """A measure must lie between ``low`` and ``high``, ends included; None leaves an end open."""

    measure: str
    low: float | None
    high: float | None


#: A text under ten words, or with over a fifth of its words in repeated passages, always fails.
BASE_RULES = (Rule("n_words", 10, None), Rule("repeat_ratio", None, 0.2))

RULES = (
    *BASE_RULES,
    Rule("mean_word_length", 2, 20),
    Rule("symbol_ratio", None, 0.1),
    Rule("stop_word_ratio", 0.02, None),
    Rule("dup_line_ratio", None, 0.5),
    Rule("words_per_line", 1.5, None),
)


def _repeat_words(words: Column) -> Column:
    """Words inside five-word windows that occur at least twice in the text.

    Equal windows are brought together by sorting one number per window: its hash
    rounded down to a multiple of the number of windows, plus its position.
    """
    def covered(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)))
        )
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def repeated(hashes: Column, ordered: Column) -> Column:
        n = F.size(hashes)
        at = lambda w: F.get(hashes, F.pmod(w, n).cast("int"))

        def equal(w: Column, other: Column) -> Column:
            return F.coalesce((F.abs(w - other) < n) & (at(w) == at(other)), F.lit(False))

        starts = F.filter(ordered, lambda w, k: equal(w, F.get(ordered, k - 1)) | equal(w, F.get(ordered, k + 1)))
        return F.sort_array(F.transform(starts, lambda w: F.pmod(w, n)))

    def count(hashes: Column) -> Column:
        def numbered(h: Column, i: Column) -> Column:
            half = F.shiftright(h, 1)
            return half - F.pmod(half, F.size(hashes)) + i

        ordered = F.sort_array(F.transform(hashes, numbered))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(let(ordered, lambda o: repeated(hashes, o)), covered)
        )

    window = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW)))
    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), window)
    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(let(hashes, count))


def quality_measures(text: Column) -> Column:
    """The counts and ratios of a text that rules can bound, as one struct.

    One stop word is added to the count, so short texts without any are not judged by it.
    Texts in languages that the stop words do not cover get the ratio 1.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column, lines: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(F.filter(words, lambda w: w.isin(STOP_FORMS))).cast("long").alias("n_stop_words"),
            F.length(F.regexp_replace(text, NO_OTHER_LETTERS, "")).cast("long").alias("n_other_letters"),
        )

    def with_ratios(c: Column) -> Column:
        per = lambda part, whole: F.coalesce(F.try_divide(c[part], c[whole]), F.lit(0.0))
        return F.struct(
            *(c[name].alias(name) for name in (
                "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words")),
            per("n_repeat_words", "n_words").alias("repeat_ratio"),
            per("word_chars", "n_words").alias("mean_word_length"),
            per("n_symbols", "n_words").alias("symbol_ratio"),
            F.when(c["n_other_letters"] > OTHER_SHARE * c["word_chars"], 1.0)
            .otherwise(F.coalesce(F.try_divide(c["n_stop_words"] + 1, c["n_words"]), F.lit(0.0))).alias("stop_word_ratio"),
            per("n_dup_lines", "n_lines").alias("dup_line_ratio"),
            per("n_words", "n_lines").alias("words_per_line"),
        )

    return let(let(words, lambda w: let(lines, lambda ln: counts(w, ln))), with_ratios)


def passes(measures: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether the measures meet every rule of the table."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            verdict &= measures[rule.measure] >= rule.low
        if rule.high is not None:
            verdict &= measures[rule.measure] <= rule.high
    return verdict


def apply_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the struct column ``quality`` and the boolean column ``kept``."""
    return docs.withColumn("quality", quality_measures(docs[text])).withColumn(
        "kept", passes(F.col("quality"), rules)
    )
