"""Mix sources to target weights using capped water-filling.

A word budget is allocated to sources in proportion to their weights. Each source is capped at
``max_epochs`` passes, and the excess is redistributed to the others. A source's documents are
repeated once per full epoch, and a seeded sample of them makes up the fractional epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from slotwise.llm.tasks import over_batches, over_texts
from slotwise.llm.words import WORD_PATTERN, get_word_offsets
from slotwise.operators.ranking import with_position
from slotwise.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]

_MAX_FILL_ATTEMPTS = 16


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. The key None matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weights[name]))
            for name in weights
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return add_weights


def cycling_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked, _ = with_position(sources, [asc_nulls_last("source")], "position")
        weight_index = ((col("position") - 1) % len(weights)).cast("int")
        weight_array = lit([float(weight) for weight in weights])
        return ranked.withColumn("weight", weight_array[weight_index]).drop("position")

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: each document's word count and sampling hash, and each source's allocation.

    Every row counts as a document, even with a null id, and duplicate rows are sampled together.
    Null is treated as a separate source. Null or empty texts have size 0 and appear only in full
    epochs.
    """

    docs: DataFrame
    sized: DataFrame
    sources: DataFrame
    seed: int

    def shares(self) -> DataFrame:
        """Return each row's ``size``, ``copies``, words ``taken`` and its source's ``target``."""
        copies = _num_copies(has_words=col("size") > 0)
        rows = _join_on_source(self.sized, self.sources).withColumn("copies", copies)
        sampled_words = (col("copies") * col("size")).alias("taken")
        return rows.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset with all input columns, repeating each row as planned."""
        rows = self.docs.select(*_source_and_draw(self.seed), struct("*").alias("row"))
        copies = _num_copies(has_words=col("row.text").rlike(WORD_PATTERN))
        repeats = explode(array_repeat(lit(0), copies.cast("int")))
        return (
            _join_on_source(rows, self.sources).select("row", repeats).select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``budget`` times the total word count of ``docs`` across its ``source`` values.

    Documents are never split. A source deviates from its target by at most half a document, where
    duplicate rows count as one combined document. Sources without a positive weight get nothing,
    and any budget beyond the sum of the caps is left unused.

    Long texts are counted and included in full, and null or empty texts have zero words. Null is
    treated as a separate source. Empty input produces an empty mix.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs must not be negative")
    word_count = over_texts(_count_words, "bigint", "text").alias("size")
    doc_sizes = materialize(
        docs.select("doc_id", word_count, *_source_and_draw(seed)), "sizes"
    )
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    targets = water_fill(
        materialize(weight_fn(source_totals), "weights"), budget, max_epochs
    )
    return MixPlan(
        docs, doc_sizes, materialize(_plan_repetitions(doc_sizes, targets), "mix"), seed
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count, computed from its ``source_size`` and ``weight``.

    The target is ``min(cap, weight * level)``, with one level shared by all sources. Each iteration
    raises the level to redistribute the excess of newly capped sources, until no more are capped.
    """
    weight = greatest(col("weight"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, weight).cast("decimal(38, 18)")),
        ).first()
        next_level = (
            (budget * total_words - max_epochs * capped_words) / float(uncapped_weight)
            if uncapped_weight
            else 0.0
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = next_level


def _plan_repetitions(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's full epochs and select the documents for its fractional epoch.

    Documents are hash-partitioned into slices. Leading slices are included in full, and individual
    documents are selected only from the slice where the remaining budget runs out. The slice count
    roughly equals the slice size, so a task sees O(sqrt(n)) of a source's n documents.
    """
    full_epochs = floor(col("target") / greatest("source_size", lit(1)))
    docs_per_slice = greatest(lit(1000), sqrt("documents"))
    sources = targets.withColumns(
        {
            "whole": full_epochs,
            "fraction": col("target") - full_epochs * col("source_size"),
            "slices": ceil(col("documents") / docs_per_slice),
        }
    )
    sliced_docs = _join_on_source(
        doc_sizes, sources.select("source", "slices", "fraction")
    ).withColumn("slice", _slice_id())
    slice_window = Window.partitionBy("source").orderBy("slice")
    remaining_words = col("fraction") - (
        F.sum("words").over(slice_window) - col("words")
    )
    last_slices = materialize(
        sliced_docs.groupBy("source", "slice", "fraction")
        .agg(F.sum("size").alias("words"))
        .withColumn("gap", remaining_words)
        .where("gap >= 0 AND gap < words")
        .select("source", col("slice").alias("last_slice"), "gap"),
        "slices",
    )
    selections = (
        _join_on_source(sliced_docs, last_slices)
        .where("slice = last_slice")
        .groupBy("source", "last_slice", "gap", "draw")
        .agg(F.sum("size").alias("size"))
        .groupBy("source", "last_slice", "gap")
        .agg(sort_array(collect_list(struct("draw", "size"))).alias("drawn"))
        .select(
            "source",
            "last_slice",
            over_batches(_select_draws_batch, "array<bigint>", "drawn", "gap").alias(
                "picks"
            ),
        )
    )
    return _join_on_source(sources.drop("fraction"), selections, "left")


def _select_draws_batch(drawn: pa.Array, gaps: pa.Array) -> pa.Array:
    selections = [
        _select_draws(docs.as_py(), gap)
        for docs, gap in zip(drawn, gaps.to_pylist(), strict=True)
    ]
    return pa.array(selections, pa.list_(pa.int64()))


def _select_draws(drawn: list[dict[str, int]], target_words: float) -> list[int]:
    """Return the sampling hashes of the greedy selection closest to ``target_words``.

    Trying several start offsets improves the fit for slices with only a few long documents.
    """
    starts = range(min(len(drawn), _MAX_FILL_ATTEMPTS))
    return min(_fill(drawn[start:] + drawn[:start], target_words) for start in starts)[
        1
    ]


def _fill(
    drawn: list[dict[str, int]], remaining_words: float
) -> tuple[float, list[int]]:
    """Greedily select documents that fit, then the smallest skipped one if it reduces the error."""
    selected, skipped = [], []
    for document in drawn:
        if document["size"] <= remaining_words:
            selected.append(document["draw"])
            remaining_words -= document["size"]
        else:
            skipped.append((document["size"], document["draw"]))
    if skipped and min(skipped)[0] < 2 * remaining_words:
        size, sampling_hash = min(skipped)
        return size - remaining_words, [*selected, sampling_hash]
    return remaining_words, selected


def _source_and_draw(seed: int) -> list[Column]:
    return [
        col("source").cast("string"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    ]


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(get_word_offsets(texts)[1])


def _slice_id() -> Column:
    return pmod("draw", "slices")


def _num_copies(has_words: Column) -> Column:
    last_slice = col("last_slice")
    is_selected = (_slice_id() == last_slice) & array_contains("picks", col("draw"))
    in_fractional_epoch = has_words & ((_slice_id() < last_slice) | is_selected)
    return col("whole") + when(in_fractional_epoch, 1).otherwise(0)


def _join_on_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Perform a null-safe join on ``source``.

    Spark broadcasts ``sources`` if its measured size is small enough. Otherwise it can split skewed
    partitions, since no downstream step can reuse the partitioning of a null-safe join.
    """
    right_df = sources.withColumnRenamed("source", "same_source")
    return df.join(right_df, expr("source <=> same_source"), how).drop("same_source")
