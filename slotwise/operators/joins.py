"""Skew-tolerant joins for data where one campaign or zone accounts for a large share of rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_sub,
    explode,
    lead,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from slotwise.functions.numeric import fill_null

ROWS_PER_SALT_BUCKET = 1000


def splittable_join(
    skewed: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no
    downstream operator relies on the join's partitioning. An adjacent aggregation on the same key
    breaks both conditions. Adding the key's hash as an extra join key gives the join its own
    partitioning, which restores them.
    """
    keys = [key] if isinstance(key, str) else key
    key_hash = xxhash64(*keys)
    left = skewed.withColumn("_key_hash", key_hash)
    right = lookup.withColumn("_key_hash", key_hash)
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def salted_join(
    skewed: DataFrame,
    series: DataFrame,
    key: str,
    rows_per_bucket: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Perform a many-to-many inner equi-join, salting the hot keys.

    ``series`` has many rows per key and ``skewed`` may have any number. AQE detects skew from a
    join's input, so it misses keys that are hot only in the output. For those keys, distinct rows
    of ``skewed`` are hashed into salt buckets and the matching ``series`` rows are replicated to
    each bucket. Other keys use a single bucket and are not replicated.
    """
    bucket_counts = skewed.groupBy(key).agg(
        ceil(count("*") / rows_per_bucket).alias("_slices")
    )
    hot_keys = bucket_counts.where("_slices > 1")
    num_buckets = fill_null("_slices", 1)

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = splittable_join(df, hot_keys, key, "left")
        return joined.withColumn("_slice", salt).drop("_slices")

    left = with_salt(skewed, pmod(xxhash64(*skewed.columns), num_buckets))
    # Repartition explicitly to distribute the replicated rows even if ``skewed`` is broadcast.
    right = with_salt(series, explode(sequence(lit(0), num_buckets - 1))).repartition(
        key, "_slice"
    )
    return left.join(right, [key, "_slice"]).drop("_slice")


def with_totals_as_of(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    time_col: str,
    totals: Mapping[str, str],
) -> DataFrame:
    """As-of join: add per-key cumulative fact sums up to and including each probe row's time.

    ``totals`` maps each output column to the fact column it sums; probes that precede all facts
    get 0. Both sides are unioned and sorted once, which avoids join fan-out. All rows for a key go
    to one task, so both sides must have a bounded row count per key, such as one per day. If the
    number of probes per key is unbounded, join to the output of :func:`forward_fill` instead.
    """
    amounts = facts.select(
        key, time_col, *(col(fact).alias(name) for name, fact in totals.items())
    )
    timeline = probes.withColumn("_is_probe", lit(True)).unionByName(
        amounts, allowMissingColumns=True
    )
    window = Window.partitionBy(key).orderBy(time_col)
    running_totals = {name: fill_null(F.sum(name).over(window), 0) for name in totals}
    return timeline.withColumns(running_totals).where("_is_probe").drop("_is_probe")


def forward_fill(
    series: DataFrame, key: str | list[str], date_col: str, until: Column
) -> DataFrame:
    """Forward-fill missing dates in each key's daily series, up to and including ``until``.

    This turns an as-of lookup into a plain equi-join on key and date.
    """
    next_date = lead(date_col).over(Window.partitionBy(key).orderBy(date_col))
    return (
        series.withColumn("_last_day", least(date_sub(next_date, 1), until))
        .where(col(date_col) <= col("_last_day"))
        .withColumn(date_col, explode(sequence(date_col, "_last_day")))
        .drop("_last_day")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
