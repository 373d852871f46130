"""Global row numbers, running totals and medians that avoid moving all data to one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from slotwise.functions.numeric import as_column
from slotwise.sources.scratch import materialize

# monotonically_increasing_id puts the row index in the low bits and the partition ID above them.
_ROW_BITS = 33


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a global 1-based row number and return the result with the total row count.

    ``order_by`` must have no ties. The rows are range-partitioned, sorted and materialized. Only
    the per-partition counts are collected to the driver, to compute each partition's offset.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumn("_row", monotonically_increasing_id()),
        "ranked",
    )
    partition_id = shiftright("_row", _ROW_BITS).cast("int")
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    partitions = range(max(partition_sizes, default=0))
    offsets = accumulate(
        (partition_sizes.get(index, 0) for index in partitions), initial=1
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    position = partition_offset + col("_row").bitwiseAND((1 << _ROW_BITS) - 1)
    return numbered.withColumn(output_col, position).drop("_row"), sum(
        partition_sizes.values()
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add a running total ``NAME_so_far`` and group total ``NAME_total`` for each count column.

    Designed for a few very large groups. The rows are range-partitioned, sorted and materialized.
    One window sums each group within a partition, and another computes partition offsets from the
    subtotals alone.
    """
    sorted_df = df.orderBy(*keys, order_by)
    materialized = materialize(
        sorted_df.withColumn("_part", spark_partition_id()), "sorted"
    )
    group_window = Window.partitionBy(*keys)
    offset_window = group_window.orderBy("_part")
    subtotals = materialized.groupBy(*keys, "_part").agg(
        *(F.sum(c).alias(c) for c in count_cols)
    )
    offsets = subtotals.select(
        *keys,
        "_part",
        *(
            (F.sum(c).over(offset_window) - col(c)).alias(f"{c}_so_far")
            for c in count_cols
        ),
        *(F.sum(c).over(group_window).alias(f"{c}_total") for c in count_cols),
    )
    local_window = Window.partitionBy(*keys, "_part").orderBy(order_by)
    running_totals = {
        f"{c}_so_far": col(f"{c}_so_far") + F.sum(c).over(local_window)
        for c in count_cols
    }
    return (
        materialized.join(offsets, [*keys, "_part"])
        .withColumns(running_totals)
        .drop("_part")
    )


def exact_median(df: DataFrame, column: Column | str, key: Sequence[str]) -> Column:
    """Return the exact median of the non-null values as a scalar subquery.

    For an even count, the two middle values are averaged. Spark's built-in ``median`` gathers every
    distinct value in one task, so this ranks the rows instead, using the unique ``key`` as a
    tiebreaker to spread equal values across partitions.
    """
    values = df.select(as_column(column).alias("_value"), *key).where(
        "_value IS NOT NULL"
    )
    ranked, count = with_position(values, ["_value", *key], "_position")
    middle = ranked.where(col("_position").isin((count + 1) // 2, count // 2 + 1))
    return middle.agg(avg("_value")).scalar()


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows with a 1-based row number. Each task keeps at most ``n`` rows."""
    position = (monotonically_increasing_id() + 1).cast("int")
    return df.orderBy(*order_by).limit(n).withColumn(output_col, position)
