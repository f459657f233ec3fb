"""Quality rules whose limits follow each language and source.

Two fixed rules reject a document outright: fewer than ``MIN_WORDS`` words, or
more than half of its words inside repeated three-word windows. The others
compare a document with its peers. Mergeable quantile sketches of each measure,
one per language and source, give its median and outer quantiles; a document fails
when a measure lies beyond an outer quantile by more than ``SPREAD`` times that
quantile's distance from the median. ``SLACK`` keeps a measure that is 0 in nearly
all documents of a group from rejecting ordinary ones, and a pair of
language and source with few documents uses the sketch of its language.

Everything is DataFrame expressions. NULL and empty texts have no words and
fail. NULL languages and sources are groups of their own. Repeated rows count each
time and get the same verdict; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import broadcast_if_small, stored

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
# A limit lies beyond an outer quantile by so many times its distance from the median.
SPREAD = 4.0
MIN_GROUP = 100

# The outer quantile of each measure. Up to a quarter of a source may be full of symbols.
OUTER = {"symbol_rate": 0.75, "repeat_rate": 0.9, "line_repeat_rate": 0.9, "word_length": 0.9}
# The least such distance. It matters for measures that are 0 in nearly all documents of a group.
SLACK = {"symbol_rate": 0.1, "repeat_rate": 0.4, "line_repeat_rate": 0.5, "word_length": 0.5}
# Measures for which a value far below the others fails as well.
TWO_SIDED = {"word_length"}

# A mark holds the place of a window in its low bits and part of its hash above.
PLACE_BITS = 26
PLACES = 1 << PLACE_BITS

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated(rows: Column, key: Callable[[Column], Column]) -> Column:
    """The elements of a sorted array whose ``key`` a neighbour shares."""

    def alike(row: Column, i: Column) -> Column:
        return F.coalesce(key(F.get(rows, i + 1)) == key(row), F.lit(False)) | F.coalesce(
            key(F.get(rows, i - 1)) == key(row), F.lit(False)
        )

    return F.filter(rows, alike)


def _covered(starts: Column) -> Column:
    """How many words the three-word windows at these sorted places hold together."""
    steps = F.zip_with(
        starts,
        F.slice(starts, F.lit(2), F.size(starts)),
        lambda at, after: F.coalesce(F.least(after - at, F.lit(3)), F.lit(3)),
    )
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def _repeat_words(hashes: Column, marks: Column) -> Column:
    """Words inside three-word windows that the text holds twice or more.

    ``marks`` holds part of each window's hash above its place, sorted. Only
    windows that share that part are compared by their whole hashes.
    """

    def window(mark: Column) -> Column:
        at = mark.bitwiseAND(F.lit(PLACES - 1)).cast("int")
        return F.struct(
            F.xxhash64(*[F.get(hashes, at + k) for k in range(3)]).alias("h"), at.alias("at")
        )

    near = _repeated(marks, lambda mark: F.shiftright(mark, PLACE_BITS))
    return _let(
        F.sort_array(F.transform(near, window)),
        lambda rows: _let(
            F.sort_array(F.transform(_repeated(rows, lambda r: r["h"]), lambda r: r["at"])),
            _covered,
        ),
    )


def text_counts(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Language, source, the counts ``q`` of each document, and ``carry`` in a struct ``doc``.

    Each step is a projection of its own, so that the next ones read the arrays
    it made instead of making them again.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"),
        "lang",
        "source",
        F.array_remove(F.split(text, SPACE), "").alias("words"),
        F.array_remove(F.split(text, r"\n(?:[\x20\x09-\x0D]*\n)*"), "").alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
    )
    hashed = split.select(
        "doc",
        "lang",
        "source",
        "n_symbols",
        F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )

    def mark(i: Column) -> Column:
        window = F.xxhash64(*[F.get(F.col("hashes"), i + k) for k in range(3)])
        return window.bitwiseAND(F.lit(-PLACES)).bitwiseOR(i.cast("bigint"))

    places = F.sequence(F.lit(0), F.size("hashes") - 3)
    marked = hashed.withColumn(
        "marks", F.when(F.size("hashes") >= 3, F.sort_array(F.transform(places, mark)))
    )
    repeat = F.coalesce(_repeat_words(F.col("hashes"), F.col("marks")), F.lit(0))
    return marked.select(
        "doc",
        "lang",
        "source",
        F.struct(
            F.size("hashes").cast("bigint").alias("n_words"),
            "word_chars",
            "n_symbols",
            F.size("lines").cast("bigint").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
            repeat.cast("bigint").alias("n_repeat_words"),
        ).alias("q"),
    )


def _measures() -> dict[str, Column]:
    q = F.col("q")
    words = F.greatest(q["n_words"], F.lit(1))
    return {
        "symbol_rate": q["n_symbols"] / words,
        "repeat_rate": q["n_repeat_words"] / words,
        "line_repeat_rate": q["n_dup_lines"] / F.greatest(q["n_lines"], F.lit(1)),
        "word_length": q["word_chars"] / words,
    }


def base_failed() -> Column:
    """The fixed rules, on the counts of :func:`text_counts`."""
    q = F.col("q")
    return (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > 50 * q["n_words"])


def quantiles(counted: DataFrame) -> DataFrame:
    """One row per language and source: low quantile, median and high quantile of each measure."""
    sketches = [
        F.percentile_approx(m, [1 - OUTER[name], 0.5, OUTER[name]], 10_000).alias(name)
        for name, m in _measures().items()
    ]
    usable = counted.where(~base_failed())
    pair = usable.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *sketches)
    whole = usable.groupBy(F.col("lang").alias("whole_lang")).agg(F.struct(*sketches).alias("whole"))
    few = F.col("n") < MIN_GROUP
    return pair.join(whole, F.col("lang").eqNullSafe(F.col("whole_lang"))).select(
        F.col("lang").alias("limit_lang"),
        F.col("source").alias("limit_source"),
        *[F.when(few, F.col("whole")[m]).otherwise(F.col(m)).alias(m) for m in SLACK],
    )


def judge(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Counts ``q``, ``base_failed``, ``kept`` and the columns ``carry`` (in ``doc``) per document.

    The counts are stored once and read twice: for the sketches and for the
    verdicts. A language and source without any document that passes the fixed
    rules has no limits and needs none.
    """
    counted = stored(text_counts(docs, carry), "text-counts")
    limits = broadcast_if_small(quantiles(counted), "quality-limits")
    within = F.lit(True)
    for name, measure in _measures().items():
        low, median, high = (F.col(name)[i] for i in range(3))
        within &= measure <= high + F.greatest(SPREAD * (high - median), F.lit(SLACK[name]))
        if name in TWO_SIDED:
            within &= measure >= low - F.greatest(SPREAD * (median - low), F.lit(SLACK[name]))
    same = F.col("lang").eqNullSafe(F.col("limit_lang"))
    same &= F.col("source").eqNullSafe(F.col("limit_source"))
    return counted.join(limits, same, "left").select(
        "doc",
        "q",
        base_failed().alias("base_failed"),
        (~base_failed() & F.coalesce(within, F.lit(True))).alias("kept"),
    )


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, whether a fixed rule rejects it, and the verdict."""
    judged = judge(docs, ["doc_id"])
    return judged.select("doc.doc_id", *[f"q.{c}" for c in COUNTS], "base_failed", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    return judge(docs, docs.columns).where("kept").select("doc.*")
