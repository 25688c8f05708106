"""Source mixing with weights that change over the course of training.

Training time runs from 0 to 1. The integral of a source's weight curve sets its share of the word
budget, and the integral up to a given time sets its cumulative word target. A source's documents
are reshuffled for each epoch and concatenated, and each is scheduled at the time the cumulative
target reaches its midpoint. Sorting by that time gives the training order.

The implementation uses only Spark SQL expressions. The sampling plan is computed on a narrow
projection, and no window partition holds all documents of a source.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.llm.rows import NumberedTable, null_safe_key, lookup, partition_count
from formcast.llm.words import WORD_PATTERN, text_or_empty
from formcast.sources.workspace import materialize


@dataclass(frozen=True)
class MixConfig:
    """Settings for source mixing.

    ``budget`` is a multiple of the corpus word count. ``max_epochs`` caps the epochs per source.
    """

    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "budget must not be negative, and max_epochs must be positive."
            )


class Curriculum:
    """Sampling plan for ``docs``, which must have ``doc_id``, ``text`` and ``source`` columns.

    ``schedule`` has one row per ``source``, with ``weights`` at evenly spaced times from the start
    of training to the end. Weights are linearly interpolated; a single weight is constant. Budget
    that a source can't supply within ``max_epochs`` is redistributed to the others by weight.

    Null is treated as a regular source, and sources missing from the schedule have zero weight.
    Documents are never split, so a source may miss its target by up to half a document. Null texts
    and texts with no words are never sampled. Duplicate rows and rows with a null id count as
    separate documents.
    """

    def __init__(
        self, docs: DataFrame, schedule: DataFrame, config: MixConfig = MixConfig()
    ):
        self._docs = NumberedTable(docs)
        fallback_id = F.when(F.col("doc_id").isNull(), F.col(self._docs.number))
        self._sizes = materialize(
            self._docs.select(
                source=null_safe_key("source"),
                identity=F.xxhash64("doc_id", "text", fallback_id),
                size=F.regexp_count(text_or_empty("text"), F.lit(WORD_PATTERN)).cast(
                    "long"
                ),
            )
        )
        self._sources = _allocate_source_targets(
            self._sizes, _integrate_schedule(schedule), config
        )
        self._places = materialize(_places(self._sizes, self._sources, config))

    def allocation(self) -> DataFrame:
        """Return every document with its ``size`` in words, ``positions`` and words ``taken``.

        ``source_size`` and ``target`` are the available and target word counts of its source.
        """
        positions = F.sort_array(F.collect_list("position")).alias("positions")
        source_totals = self._sources.select("source", "source_size", "target")
        allocations = (
            lookup(self._sizes, source_totals, "source", spread="row", extra_bytes=64)
            .join(self._places.groupBy("row").agg(positions), "row", "left")
            .withColumn("positions", F.coalesce("positions", F.array()))
            .withColumn("taken", F.col("size") * F.size("positions"))
            .select("row", "size", "source_size", "target", "taken", "positions")
        )
        return self._docs.attach(allocations)

    def ordered(self) -> DataFrame:
        """Return one row per sampled copy with its ``epoch``, globally sorted by ``position``."""
        return self._docs.attach(self._places, "inner").orderBy("position", "source")


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Validate the weight curves and add their cumulative ``areas`` and mean ``weight``."""
    raw_weights = F.col("weights").cast("array<double>")
    weights = F.col("weights")
    is_valid = (F.size(raw_weights) > 0) & F.forall(
        raw_weights, lambda w: (w >= 0) & (w < math.inf)
    )
    source_checks = schedule.groupBy("source").agg(
        (F.count("*") > 1) | (F.count_if(is_valid) < 1)
    )
    if (
        invalid_row := source_checks.toDF("source", "is_faulty")
        .filter("is_faulty")
        .first()
    ):
        raise ValueError(
            f"Source {invalid_row.source} needs one list of finite weights, 0 or more."
        )

    def add_trapezoid(areas: Column, i: Column) -> Column:
        return F.array_append(areas, areas[i - 1] + (weights[i - 1] + weights[i]) / 2)

    steps = F.sequence(F.lit(1), F.size(weights) - 1)
    return (
        schedule.select(
            null_safe_key("source").alias("source"),
            F.when(F.size(raw_weights) == 1, F.concat(raw_weights, raw_weights))
            .otherwise(raw_weights)
            .alias("weights"),
        )
        .withColumn("areas", F.aggregate(steps, F.array(F.lit(0.0)), add_trapezoid))
        .withColumn("weight", F.element_at("areas", -1) / (F.size(weights) - 1))
    )


def _allocate_source_targets(
    doc_sizes: DataFrame, schedule: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: ``level * weight``, capped at capacity.

    The shared level is raised until the budget is allocated. Each iteration saturates at least one
    more source, and in practice most of those that will reach capacity.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(schedule, "source", "left").fillna({"weight": 0.0})
    )
    capacity = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_saturated = capacity <= level * weight
        saturated_words = F.sum(F.when(is_saturated, capacity).otherwise(0.0))
        remaining_budget = config.budget * F.sum("source_size") - saturated_words
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_saturated, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", F.least(capacity, level * weight))
        level = next_level


def _places(doc_sizes: DataFrame, sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``row``, ``epoch`` and ``position`` for each copy whose midpoint is within the target.

    Copies are bucketed by the leading bits of their random sort key. A copy's word offset is a
    two-level prefix sum: the words in earlier buckets plus those preceding it in its own bucket.
    """
    bucket_keys = ["source", "epoch", "stretch"]
    bucket_bits = (4 * partition_count(doc_sizes.sparkSession)).bit_length()
    copies = (
        doc_sizes.filter("size > 0")
        .withColumn(
            "epoch",
            F.explode(F.sequence(F.lit(0), F.lit(math.ceil(config.max_epochs) - 1))),
        )
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "epoch", "identity"))
        .withColumn("stretch", F.shiftright("draw", 64 - bucket_bits))
    )
    source_window = Window.partitionBy("source").orderBy("epoch", "stretch")
    bucket_offsets = (
        copies.groupBy(bucket_keys)
        .agg(F.sum("size").alias("words"))
        .withColumn("start", F.sum("words").over(source_window) - F.col("words"))
        .join(sources, "source")
        .filter("start < target")
    )
    bucket_window = Window.partitionBy(bucket_keys).orderBy("draw", "row")
    midpoint = F.col("start") + F.sum("size").over(bucket_window) - F.col("size") / 2
    sampled = (
        copies.join(bucket_offsets, bucket_keys)
        .withColumn("share", midpoint / F.col("target"))
        .filter("share <= 1")
    )
    return _with_position(sampled).select("row", "epoch", "position")


def _with_position(copies: DataFrame) -> DataFrame:
    """Add ``position``, the training time at which the source reaches ``share`` of its target.

    The weight is linear within a step, so its integral is quadratic. This form of the quadratic
    formula also works when the slope is zero.
    """
    weights = F.col("weights")
    areas = F.col("areas")
    step = F.col("step")
    start_weight = weights[step]
    slope = weights[step + 1] - weights[step]
    remaining_area = F.col("area") - areas[step]
    weight_at_position = F.sqrt(
        F.greatest(start_weight * start_weight + 2 * slope * remaining_area, F.lit(0.0))
    )
    return (
        copies.withColumn("area", F.col("share") * F.element_at(areas, -1))
        .withColumn(
            "step", F.size(F.filter(areas, lambda area: area < F.col("area"))) - 1
        )
        .withColumn(
            "position",
            (step + 2 * remaining_area / (start_weight + weight_at_position))
            / (F.size(weights) - 1),
        )
    )
