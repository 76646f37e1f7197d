"""Exact quantiles, most-frequent values and within-group wait percentiles.

All three work from counts of distinct values per group rather than from
per-group value lists: the first aggregation folds repeated values map-side
(a third of all close times can be exactly zero). Ranks come from running
counts within ranges of values, to which the totals of the lower ranges are
added, so that several tasks sort a large group and none holds all of it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Ranges for each doubling of a value. More would split large groups further, but weigh on small ones.
RANGES_PER_DOUBLING = 2
# The same where only the counts of ranges are shuffled for all values, so that few values share a range.
FINE_RANGES_PER_DOUBLING = 32


def value_range(value: Column, per_doubling: int = RANGES_PER_DOUBLING) -> Column:
    """The number of the range that a value lies in; larger values never have a smaller number."""
    value = value.cast("double")
    return F.floor(F.signum(value) * F.log2(1 + F.abs(value)) * per_doubling)


def value_counts_ranked(df: DataFrame, group_cols: Sequence[str], value_col: str,
                        times_col: str | None = None, needed: Column | None = None,
                        range_counts: DataFrame | None = None) -> DataFrame:
    """Per (group, distinct value): count ``_times``, running count ``_up_to`` and group size ``_size``.

    ``times_col`` says how often a row counts; each counts once without it.
    Only the ranges for which ``needed`` holds are sorted and returned; it may
    use ``_lower`` and ``_in_range``, the numbers of smaller values and of
    those in the range, and ``_size``.

    ``range_counts``, for few groups, holds ``_times`` by group and fine
    ``_range``. The needed ranges then go to every task, and values outside
    them are neither counted nor shuffled.
    """
    times = F.sum(times_col) if times_col else F.count(F.lit(1))
    values = df.filter(F.col(value_col).isNotNull())
    if range_counts is None:
        counts = (values.groupBy(*group_cols, value_col).agg(times.alias("_times"))
                  .withColumn("_range", value_range(F.col(value_col))))
    group = Window.partitionBy(*group_cols)
    totals = (counts if range_counts is None else range_counts.where("_range is not null")).groupBy(
        *group_cols, "_range").agg(F.sum("_times").alias("_in_range"))
    lower = F.sum("_in_range").over(group.orderBy("_range")) - F.col("_in_range")
    keys = [*group_cols, "_range"]
    totals = totals.select(F.struct(*keys).alias("_key"), "_in_range", lower.alias("_lower"), F.sum("_in_range").over(group).alias("_size"))
    if needed is not None:
        totals = totals.where(needed)
    if range_counts is not None:
        fine = values.withColumn("_range", value_range(F.col(value_col), FINE_RANGES_PER_DOUBLING))
        counts = (fine.join(F.broadcast(totals.select("_key")), F.struct(*keys).eqNullSafe(F.col("_key")), "left_semi")
                  .groupBy(*keys, value_col).agg(times.alias("_times")))
    within = Window.partitionBy(*keys).orderBy(value_col)
    return (counts.join(totals, F.struct(*keys).eqNullSafe(F.col("_key")))
            .withColumn("_within", F.sum("_times").over(within))
            .select(*group_cols, value_col, "_times", (F.col("_lower") + F.col("_within")).alias("_up_to"), "_size"))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Mapping[str, float], count_name: str | None = None,
                    times_col: str | None = None, range_counts: DataFrame | None = None) -> DataFrame:
    """Exact quantiles of ``value_col`` per group, linearly interpolated at rank p*(n-1).

    Nulls are ignored; groups without values are absent. ``probs`` maps output
    column names to probabilities. The value at 0-based rank r is the
    smallest distinct value whose running count exceeds r. ``times_col`` says
    how often a row counts; for ``range_counts`` see ``value_counts_ranked``.
    """
    def ranks(p: float) -> tuple[Column, Column]:
        at = F.lit(float(p)) * (F.col("_size") - 1)
        return F.floor(at), F.ceil(at)

    needed = reduce(Column.__or__, [(rank >= F.col("_lower")) & (rank < F.col("_lower") + F.col("_in_range"))
                                    for p in probs.values() for rank in ranks(p)])
    ranked = value_counts_ranked(df, group_cols, value_col, times_col, needed, range_counts)
    aggs: list[Column] = [F.first("_size").alias("_n")]
    for name, p in probs.items():
        for end, rank in zip(("lo", "hi"), ranks(p)):
            aggs.append(F.min(F.when(F.col("_up_to") > rank, F.col(value_col))).alias(f"_{name}_{end}"))
    out = ranked.groupBy(*group_cols).agg(*aggs)
    cols = [F.col(c) for c in group_cols]
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_{name}_lo").cast("double"), F.col(f"_{name}_hi").cast("double")
        cols.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(name))
    if count_name:
        cols.append(F.col("_n").cast("long").alias(count_name))
    return out.select(*cols)


def most_frequent(df: DataFrame, group_cols: Sequence[str], value_col: str,
                  out_name: str | None = None) -> DataFrame:
    """Most frequent non-null value per group; ties go to the smallest value."""
    counts = (df.filter(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c")))
    best = F.min_by(F.col(value_col), F.struct((-F.col("_c")).alias("k"), F.col(value_col).alias("v")))
    return counts.groupBy(*group_cols).agg(best.alias(out_name or value_col))


def wait_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     out_col: str = "wait_pct") -> DataFrame:
    """Add (percent_rank + cume_dist) / 2 of ``value_col`` within each group.

    percent_rank = rows with a smaller value / (group size - 1), 0 for a
    one-row group; cume_dist = rows with a value <= this one / group size.
    Ties share one value. Computed on distinct values, then joined back on
    (group, value); a hot (group, value) key is split by adaptive skew-join
    handling, since the other side holds one row per key.
    """
    ranked = value_counts_ranked(df, group_cols, value_col)
    less = F.col("_up_to") - F.col("_times")
    pr = F.when(F.col("_size") > 1, less / (F.col("_size") - 1)).otherwise(F.lit(0.0))
    cd = F.col("_up_to") / F.col("_size")
    scores = ranked.select(*group_cols, value_col, ((pr + cd) / 2).alias(out_col))
    return df.join(scores, on=[*group_cols, value_col], how="left")


def share(cond: Column) -> Column:
    """Share of rows where ``cond`` holds; rows where it is null are ignored."""
    return F.avg(cond.cast("int"))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (null counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
