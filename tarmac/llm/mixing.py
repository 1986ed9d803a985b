"""Mixing sources to target weights, in words, by hash-random order and prefix sums.

Each source gets a budget of words. Its documents are put in a random order that depends
on their ids alone, so reruns agree, and the budget is cut off that order: as many whole
passes (epochs) over the source as fit, then documents up to the exact word at which the
budget is used up.

Finding that cut needs running sums over a source that may hold a third of the corpus.
The random keys are uniform, so equal ranges of them hold about equal shares: sizes are
summed by range first, running sums over the ranges find the one in which the cut lies,
and only that range is ordered row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.common import WORD, materialise

#: Weights of the sources in code point order, repeating.
WEIGHTS = (5, 2, 1)
#: Share of all words that the mix takes, and the most passes over one source.
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
#: Ranges of the random key in each source.
RANGES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Word budgets by source from rows ``(source, source_size)``, one for each source.

    Budgets are proportional to the weights. One that would exceed ``max_epochs`` times
    its source stops there, and what it leaves is shared out again by weight. That is one
    common level ``L`` with ``target = min(limit, L * weight)``: sources are ordered by
    the level at which they reach their limit, and the first that stays below it at the
    level left for it and all later ones sets ``L``. If the whole total exceeds all
    limits, every source gets its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"),
    )
    everything = Window.partitionBy(F.lit(0))
    by_level = Window.orderBy("_reach", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * F.lit(float(total_share))
    return (
        sources.withColumn("_weight", weight)
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_reach", F.col("_limit") / F.col("_weight"))
        .withColumn(
            "_level",
            (total - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
            / F.sum("_weight").over(onwards),
        )
        .withColumn("_level", F.when(F.col("_level") <= F.col("_reach"), F.col("_level")))
        .withColumn("_level", F.min_by("_level", F.when(F.col("_level").isNotNull(), F.col("_reach"))).over(everything))
        .select(
            "source",
            "source_size",
            F.coalesce(F.least("_limit", F.col("_level") * F.col("_weight")), "_limit").alias("target"),
        )
    )


def _key_range(doc_id: Column) -> Column:
    """The range of the random key of a document."""
    return F.pmod(F.shiftright(F.xxhash64(doc_id), 40), F.lit(RANGES))


def _sizes(docs: DataFrame) -> DataFrame:
    size = word_count(F.col("text")).alias("size")
    sized = docs.select("doc_id", "source", size, _key_range(F.col("doc_id")).alias("_range"))
    return materialise(sized, "document_sizes")


def _source_cuts(sized: DataFrame, **options) -> DataFrame:
    """For each source its whole passes, and the range in which the rest is used up.

    ``_rest`` words are left for the last pass, of which the ranges before take ``_before``.
    """
    ranges = sized.groupBy("source", "_range").agg(F.sum("size").alias("_range_size"))
    in_source = Window.partitionBy("source").orderBy("_range")
    before = F.sum("_range_size").over(in_source) - F.col("_range_size")
    ranges = materialise(ranges.withColumn("_before", before), "range_sizes")
    sources = ranges.groupBy("source").agg(F.sum("_range_size").alias("source_size"))
    budget = F.round("target").cast("long")
    targets = (
        source_targets(sources, **options)
        .withColumn("_epochs", F.coalesce(F.try_divide(budget, F.col("source_size")).cast("long"), F.lit(0)))
        .withColumn("_rest", budget - F.col("_epochs") * F.col("source_size"))
    )
    cuts = (
        ranges.withColumnRenamed("source", "_source")
        .join(targets, F.col("_source").eqNullSafe(F.col("source")))
        .where("_before <= _rest")
        .groupBy("_source", "source_size", "target", "_epochs", "_rest")
        .agg(F.max(F.struct("_range", "_before")).alias("_cut"))
    )
    cuts = cuts.select(
        "_source", "source_size", "target", "_epochs", "_rest", F.col("_cut._range").alias("_cut_range"), "_cut._before"
    )
    return materialise(cuts, "source_cuts")


def _passes() -> Column:
    """How often a document outside the range of the cut is taken."""
    return F.col("_epochs") + (F.col("_range") < F.col("_cut_range")).cast("long")


def _taken_at_cut(rows: DataFrame) -> DataFrame:
    """The rows in the range of their source's cut with the words ``taken`` of each."""
    order = Window.partitionBy("source").orderBy(F.xxhash64("doc_id"), "doc_id", "size")
    until = F.col("_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    last_pass = F.greatest(F.lit(0), F.least("size", F.col("_rest") - F.col("_until") + F.col("size")))
    cut = rows.where("_range = _cut_range").withColumn("_until", until)
    return cut.withColumn("taken", F.col("size") * F.col("_epochs") + last_pass)


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns one row per row of ``docs``: ``doc_id, source, size, source_size, target,
    taken``. ``taken`` sums up to the rounded ``target`` over a source; at most one
    document of a source is taken in part. NULL texts have size 0, and a NULL source is a
    source of its own. Rows with the same ``doc_id`` and size are taken alike up to the
    cut and in any order at it. ``options`` are those of :func:`source_targets`. Other
    columns are ignored.
    """
    sized = _sizes(docs)
    rows = sized.join(_source_cuts(sized, **options), F.col("source").eqNullSafe(F.col("_source")))
    output = ["doc_id", "source", "size", "source_size", "target"]
    whole = rows.where("_range != _cut_range").select(*output, (F.col("size") * _passes()).alias("taken"))
    return whole.unionByName(_taken_at_cut(rows).select(*output, "taken"))


def repeat_to_mix(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that make up the mix, each as often as it is taken.

    Documents stay whole: one that is taken in part counts if at least half of it is.
    Documents without words can't fill a budget and stay once. Rows that share a
    ``doc_id`` are repeated alike at the cut. A row without a ``doc_id`` stays once. All
    columns are kept, whatever their names.

    A document's source and key say how often it is taken, except in the one range where
    its source is cut. Texts therefore only meet the short tables of cuts and of the
    documents in those ranges.
    """
    sized = _sizes(docs)
    cuts = _source_cuts(sized, **options)
    at_cut = _taken_at_cut(sized.join(cuts, F.col("source").eqNullSafe(F.col("_source")))).where("size > 0")
    at_cut = at_cut.groupBy(F.col("doc_id").alias("_cut_id")).agg(F.max(F.round(F.col("taken") / F.col("size"))).alias("_cut_times"))
    at_cut = materialise(at_cut, "documents_at_cuts")
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_row"),
        _key_range(docs["doc_id"]).alias("_range"),
    )
    rows = rows.join(cuts, F.col("_row.source").eqNullSafe(F.col("_source")))
    rows = rows.join(at_cut, F.col("_row.doc_id") == F.col("_cut_id"), "left")
    no_words = F.coalesce(~F.col("_row.text").rlike(WORD), F.lit(True))
    times = (
        F.when(F.col("_row.doc_id").isNull() | no_words, 1)
        .when(F.col("_range") != F.col("_cut_range"), _passes())
        .otherwise(F.coalesce("_cut_times", F.lit(0)))
    )
    return rows.select(F.explode(F.array_repeat("_row", times.cast("int"))).alias("_row")).select("_row.*")
