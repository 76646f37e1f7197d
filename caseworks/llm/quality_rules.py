"""Quality rules whose cutoffs are certified to reject few good documents.

Each document has a few measures (larger is worse). For each rule and language,
labelled documents show how many good ones a cutoff would reject. A cutoff is
certified when the exact binomial test says that its false rejection rate is
below the limit: cutoffs are tested from the mildest on and testing stops at
the first failure, and the error level is divided among all rules and
languages. Among certified cutoffs the one that best separates the labels wins.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseworks.llm.storage import stored, table

BLANK = r"[\x20\x09-\x0D]+"
BLANK_CHARS = " \t\n\x0b\x0c\r"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Highest share of good documents of a language that all rules together may
# reject, and the chance that this guarantee fails anywhere.
MAX_FALSE_REJECTION = 0.04
ERROR_LEVEL = 0.05
# A good document lost weighs as much as this many bad ones kept.
GOOD_WEIGHT = 5
CUTOFFS = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.12, 0.1, 0.08, 0.06, 0.04, 0.02]
RULES = ("symbols", "capitals", "repeated_words", "repeated_lines")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that the text holds twice or more."""
    def covered(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        return F.aggregate(places, start, lambda at, p: F.struct(
            (at["total"] + p + 3 - F.greatest(p, at["end"])).alias("total"), (p + 3).alias("end")),
            lambda at: at["total"])

    def repeated(windows: Column) -> Column:
        same = F.filter(windows, lambda x, i: (F.get(windows, i - 1)["h"] == x["h"])
                        | (F.get(windows, i + 1)["h"] == x["h"]))
        return F.sort_array(F.transform(same, lambda x: x["p"]))

    windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(
        F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("p"))))
    return F.when(F.size(words) < 3, F.lit(0)).otherwise(bind(windows, lambda w: covered(repeated(w))))


def measured(docs: DataFrame, *more: Column) -> DataFrame:
    """(doc_id, lang, counts of the text) for each document; a null text is empty."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, BLANK), lambda w: w != "")

    def counts(w: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, BLANK_CHARS, "")) > 0)
        without = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.translate(text, BLANK_CHARS, "")).cast("long").alias("word_chars"),
            without("#*$%&|<>").cast("long").alias("n_symbols"),
            bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"),
            F.size(F.split(text, "\n")).cast("long").alias("n_lines"))

    measures = docs.select("doc_id", "lang", bind(words, counts).alias("m"), *more)
    return measures.select("doc_id", "lang", "m.*", *measures.columns[3:])


def base_failed() -> Column:
    """Too short, or mostly repeated phrases."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def rule_values() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    return {"symbols": F.col("n_symbols") / words, "capitals": F.col("n_capitals") / chars,
            "repeated_words": F.col("n_repeat_words") / words, "repeated_lines": F.col("n_dup_lines") / F.col("n_lines")}


def _log_gamma(x: Column) -> Column:
    """ln Gamma(x) for x >= 1 by Stirling's series, shifted by 8."""
    z = x + 8
    shift = sum((F.ln(x + i) for i in range(1, 8)), F.ln(x))
    return ((z - 0.5) * F.ln(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z ** 3)
            + 1 / (1260 * z ** 5) - shift)


def binomial_tail(k: Column, n: Column, rate: float, terms: int = 2000) -> Column:
    """P(X <= k) for X binomial (n, rate), where k < n * rate; 1 elsewhere.

    Sums downward from k. What lies below the last summed term is replaced by
    a geometric bound, so the result is never too small.
    """
    k, n = k.cast("double"), n.cast("double")
    top = F.exp(_log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1)
                + k * math.log(rate) + (n - k) * math.log1p(-rate))
    ratio = lambda j: j * (1 - rate) / ((n - j + 1) * rate)
    steps = F.least(k, F.lit(terms)).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))
    grown = lambda at, i: bind(at["term"] * ratio(k - i), lambda t: F.struct(t.alias("term"), (at["sum"] + t).alias("sum")))
    total = F.aggregate(F.when(steps > 0, F.sequence(F.lit(0), steps - 1)).otherwise(F.array().cast("array<int>")),
                        start, grown, lambda at: at["sum"] + F.when(
                            k > terms, at["term"] * ratio(k - terms) / (1 - ratio(k - terms))).otherwise(0.0))
    return F.when(k < n * rate, F.least(top * total, F.lit(1.0))).otherwise(F.lit(1.0))


def certified_cutoffs(measures: DataFrame, labels: DataFrame, limit: float = MAX_FALSE_REJECTION,
                      level: float = ERROR_LEVEL) -> DataFrame:
    """(lang, cutoffs): a map from rule to its cutoff; a rule without a certified one is absent.

    ``labels`` has doc_id and quality (1 good, 0 bad). Documents that fail the
    base rule anyway don't count.
    """
    values = rule_values()
    rows = (measures.where(~base_failed())
            .join(labels.where(F.col("quality").isNotNull()).select("doc_id", "quality").distinct(), "doc_id")
            .select("lang", "quality", F.explode(F.create_map(
                *[x for name in RULES for x in (F.lit(name), values[name])])).alias("rule", "value")))
    grid = F.array(*map(F.lit, CUTOFFS))
    above = F.filter(grid, lambda c: F.col("value") > c)
    # The first cutoff, from the mildest on, that rejects the document.
    first = F.when(F.size(above) > 0, len(CUTOFFS) - F.size(above)).otherwise(F.lit(len(CUTOFFS)))
    counts = (rows.groupBy("lang", "rule", first.alias("at"))
              .agg(F.sum(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
                   F.sum(F.when(F.col("quality") == 1, 0).otherwise(1)).alias("bad")))
    hists = counts.groupBy("lang", "rule").agg(F.sum("good").alias("n_good"), F.collect_list(
        F.struct("at", "good", "bad")).alias("hist"))
    languages = F.count("*").over(Window.partitionBy("rule"))
    upto = lambda name: F.aggregate(F.filter("hist", lambda h: h["at"] <= F.col("at")),
                                    F.lit(0).cast("long"), lambda s, h: s + h[name])
    tests = (hists.withColumn("languages", languages).withColumn("at", F.explode(F.sequence(F.lit(0), F.lit(len(CUTOFFS) - 1))))
             .withColumn("lost", upto("good")).withColumn("caught", upto("bad"))
             .withColumn("passes", binomial_tail(F.col("lost"), F.col("n_good"), limit / len(RULES))
                         <= level / len(RULES) / F.col("languages")))
    in_order = Window.partitionBy("lang", "rule").orderBy("at")
    best = (tests.withColumn("passes", F.min("passes").over(in_order)).where("passes and caught > 0")
            .groupBy("lang", "rule")
            .agg(F.max(F.struct((F.col("caught") - GOOD_WEIGHT * F.col("lost")).alias("gain"),
                                (-F.col("at")).alias("at"))).alias("best"))
            .where("best.gain > 0"))
    return best.groupBy("lang").agg(F.map_from_entries(F.collect_list(
        F.struct("rule", F.get(grid, -F.col("best.at"))))).alias("cutoffs"))


def judged(measures: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """The measures with base_failed and kept."""
    values = rule_values()
    broken = [F.coalesce(values[name] > F.try_element_at("cutoffs", F.lit(name)), F.lit(False)) for name in RULES]
    rejected = broken[0]
    for other in broken[1:]:
        rejected = rejected | other
    return (measures.alias("m").join(cutoffs.withColumnRenamed("lang", "stratum"),
                                     F.col("lang").eqNullSafe(F.col("stratum")), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~rejected)
            .drop("stratum", "cutoffs"))


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    measures = stored(measured(docs), "measures")
    return judged(measures, stored(certified_cutoffs(measures, labels), "cutoffs"))


def without_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, all columns as they are.

    Rows that repeat an id are judged each by its own text.
    """
    measures = stored(measured(docs, F.xxhash64("text").alias("row_text")), "measures")
    kept = (judged(measures, stored(certified_cutoffs(measures, labels), "cutoffs")).where("kept")
            .select(F.col("doc_id").alias("row_id"), F.col("lang").alias("row_lang"), "row_text").distinct())
    same = (F.col("doc_id").eqNullSafe(F.col("row_id")) & F.col("lang").eqNullSafe(F.col("row_lang"))
            & (F.xxhash64("text") == F.col("row_text")))
    return docs.join(kept, same, "left_semi")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents of the corpus pass the quality rules."""
    return judged_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
