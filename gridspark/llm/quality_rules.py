"""Quality rules: a table of thresholds compiled into one projection of built-in functions.

Every measure is a ratio of two counts of a text.  ``RULES`` bounds them; a text passes
when all its ratios lie within bounds.  Nothing is shuffled and no Python runs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.frames import free_name

_SPACE = r"[\x20\x09-\x0D]"
_SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, German, French and Spanish; a text is asked for two different ones.
STOP_WORDS = (
    "the of and to in a is that for it with as on be at by this from are or an have not was which "
    "der die das und ist nicht ein eine zu den von mit auf für im dem des es sich auch "
    "le la les de des et un une est que pour dans par sur qui au en du il elle "
    "el los las y del se no su una con lo como más pero al por").split()


@dataclass(frozen=True)
class Rule:
    """``numerator / denominator`` must lie in ``least .. most``; a text without the denominator passes.

    The denominator ``one`` bounds a plain count."""

    numerator: str
    denominator: str
    least: float = 0.0
    most: float = float("inf")


RULES = (
    Rule("word_chars", "n_words", 2, 15),
    Rule("n_symbols", "n_words", most=0.25),
    Rule("n_stop_words", "one", least=2),
    Rule("n_dup_lines", "n_lines", most=0.5),
    Rule("n_loud_words", "n_words", most=0.4),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text.

    Windows are sorted by their hashes, with their places, so that equal ones lie side by side.
    """
    def hashed(ws: Column) -> Column:
        return F.transform(F.slice(ws, 1, F.greatest(F.size(ws) - 2, F.lit(0))),
                           lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)))

    def repeated(windows: Column) -> Column:
        same = lambda x, j: F.coalesce(x["hash"] == F.get(windows, j)["hash"], F.lit(False))
        return F.sort_array(F.transform(F.filter(windows, lambda x, j: same(x, j + 1) | same(x, j - 1)), lambda x: x["place"].cast("long")))

    def found(hashes: Column) -> Column:
        windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(windows, repeated)).otherwise(F.array().cast("array<long>"))

    places = _let(hashed(words), found)
    return _let(places, lambda at: F.aggregate(
        F.transform(at, lambda p, j: F.least(F.lit(3).cast("long"), F.coalesce(F.get(at, j + 1) - p, F.lit(3).cast("long")))),
        F.lit(0).cast("long"), lambda total, n: total + n))


def measures(text: Column) -> Column:
    """Struct of the counts that rules may use; a null text counts as an empty one."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(ws: Column) -> Column:
        return F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
            _let(lines, lambda ls: F.struct(
                F.size(ls).cast("long").alias("n_lines"),
                (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"))).alias("lines"),
            _repeat_words(ws).alias("n_repeat_words"),
            F.size(F.array_intersect(ws, F.lit(STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size(F.filter(ws, lambda w: w.endswith("!!"))).cast("long").alias("n_loud_words"))

    return _let(F.filter(F.split(whole, _SPACE + "+"), lambda w: w != ""), of_words)


def _count(measured: Column, name: str) -> Column:
    if name == "one":
        return F.lit(1)
    return measured["lines"][name] if name in ("n_lines", "n_dup_lines") else measured[name]


def base_failed(measured: Column) -> Column:
    """Fewer than 50 words, or more than half of them in repeated windows."""
    words = measured["n_words"]
    return (words < 50) | (100 * measured["n_repeat_words"] > 50 * words)


def passes(measured: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Whether all ratios lie within their bounds."""
    verdict = F.lit(True)
    for rule in rules:
        top, bottom = _count(measured, rule.numerator), _count(measured, rule.denominator)
        within = top >= rule.least * bottom
        if rule.most != float("inf"):
            within &= top <= rule.most * bottom
        verdict &= (bottom == 0) | within
    return verdict


def judge(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Counts and verdict per row of ``documents`` (doc_id, text): ``kept`` is false where
    ``base_failed``, else the verdict of the rules.  Null and empty texts have no words and fail."""
    m = F.col("m")
    return documents.select(F.col("doc_id"), measures(F.col("text")).alias("m")).select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["lines"]["n_dup_lines"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        base_failed(m).alias("base_failed"), (~base_failed(m) & passes(m, rules)).alias("kept"))


def keep_good(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The rows of ``documents`` that ``judge`` keeps, with their columns unchanged."""
    name = free_name(documents, "measured")
    m = F.col(name)
    return documents.withColumn(name, measures(F.col("text"))).where(~base_failed(m) & passes(m, rules)).drop(name)
