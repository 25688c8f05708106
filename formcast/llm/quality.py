"""Quality rules with thresholds calibrated to bound the false rejection rate.

Each rule has a nominal limit, and a *tolerance* scales all limits together. For each stratum, every
tolerance on a fixed grid defines a null hypothesis: "its false rejection rate exceeds the target".
These are checked with exact binomial tests on the labelled documents, and a tolerance is eligible
only if its hypothesis is rejected (Angelopoulos et al., "Learn then Test", 2021). Neither the rules
nor the grid are fitted, so all labels serve as the holdout set.

Multiple testing is handled at two levels. The error probability is split across strata (Bonferroni
correction). Within a stratum, fixed-sequence testing runs from the most lenient tolerance to the
strictest and stops at the first failure, so no further correction is needed.

All logic is implemented with Spark SQL expressions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.llm.binomial import lower_tail, upper_bound
from formcast.llm.rows import (
    broadcast_bytes,
    null_safe_key,
    lookup,
    unused_column_name,
    with_struct_fields,
)
from formcast.llm.words import (
    WORD_PATTERN,
    let,
    spelled,
    text_or_empty,
    map_ngrams,
    extract_words,
)
from formcast.sources.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
_REPEAT_WIDTH = 8
_SYMBOL_PATTERN = "[#*$%&|<>]"
# Each rule limits the ratio of two metrics: (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
_NOMINAL_LIMITS = {
    "symbols": 0.1,
    "capitals": 0.2,
    "duplicate_lines": 0.3,
    "repeated_words": 0.15,
}
# Geometric grid from 1/16 to 32 in steps of 9%.
_TOLERANCES = [2 ** (step / 8) for step in range(-32, 41)]
_LABEL_BYTES = 48


@dataclass(frozen=True)
class RiskControlConfig:
    """Settings for the false rejection guarantee.

    With probability ``confidence``, the rules reject at most ``false_rejection`` of the good
    documents that pass the base rules, in all strata simultaneously. This assumes that labelled
    documents were randomly sampled from their stratum.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    limits: Mapping[str, float] = field(default_factory=_NOMINAL_LIMITS.copy)

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "false_rejection must lie in (0, 1) and confidence in (0.5, 1)."
            )
        if (
            not self.limits
            or self.limits.keys() - RULES
            or min(self.limits.values()) <= 0
        ):
            raise ValueError(
                f"limits must be positive and name some of {', '.join(RULES)}."
            )


def screen_quality(
    docs: DataFrame, labels: DataFrame, config: RiskControlConfig = RiskControlConfig()
) -> DataFrame:
    """Run ``calibrate_thresholds`` on labelled documents, then ``apply_quality_rules`` on all."""
    return apply_quality_rules(docs, calibrate_thresholds(docs, labels, config), config)


def with_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics computed over the full ``text``. All are 0 for null or empty text.

    The columns are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals``, ``n_lines`` (lines containing a word), ``n_dup_lines`` (such lines that
    duplicate an earlier one) and ``n_repeat_words`` (words covered by any repeated 8-gram).
    """
    text = text_or_empty("text")

    def compute_metrics(parsed: Column) -> Column:
        metrics = {
            "n_words": F.size(parsed.words),
            "word_chars": F.length(F.concat_ws("", parsed.words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(parsed.lines),
            "n_dup_lines": F.size(parsed.lines)
            - F.size(F.array_distinct(parsed.lines)),
            "n_repeat_words": _count_repeated_words(parsed.words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed = F.struct(extract_words(text).alias("words"), lines.alias("lines"))
    # The generator blocks predicate pushdown, so filtering on a metric doesn't recompute it.
    return with_struct_fields(
        docs, F.explode(F.transform(F.array(parsed), compute_metrics))
    )


def calibrate_thresholds(
    docs: DataFrame, labels: DataFrame, config: RiskControlConfig = RiskControlConfig()
) -> DataFrame:
    """Return the selected ``tolerance`` and ``cutoffs`` per stratum, with supporting statistics.

    Among the tolerances that pass their test, select the one that maximises bad documents rejected
    minus good documents rejected, taking the median on ties. A stratum is omitted if it has too few
    labels to certify any tolerance, or if none has a positive gain. Null is its own stratum.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Labels with a null in either
    column are ignored. Ids duplicated in either table count once: as good if any label is good,
    and with the highest severity among their texts.
    """
    counts = materialize(_count_rejections(_build_holdout(docs, labels, config)))
    alpha = F.lit(
        (1 - config.confidence) / max(counts.select("stratum").distinct().count(), 1)
    )
    good_rejected = F.col("good_rejected")
    n_good = F.col("n_good")
    stratum_window = Window.partitionBy("stratum")
    ordered_window = stratum_window.orderBy(F.desc("tolerance"))
    certified = (
        counts.withColumn(
            "p_value", lower_tail(good_rejected, n_good, F.lit(config.false_rejection))
        )
        .withColumn("p_value", F.max("p_value").over(ordered_window))
        .filter(F.col("p_value") <= alpha)
    )
    selected = (
        certified.withColumn("gain", F.col("bad_rejected") - good_rejected)
        .withColumn("best", F.max("gain").over(stratum_window))
        .filter("gain = best AND gain > 0")
        .withColumn("place", F.row_number().over(ordered_window))
        .withColumn("middle", F.ceil(F.count("*").over(stratum_window) / 2))
        .filter("place = middle")
        .drop("gain", "best", "place", "middle")
    )
    cutoffs = (
        (F.col("tolerance") * limit).alias(rule)
        for rule, limit in config.limits.items()
    )
    columns = {
        "cutoffs": F.struct(*cutoffs),
        "risk_bound": upper_bound(good_rejected, n_good, alpha),
    }
    return materialize(selected.withColumns(columns))


def apply_quality_rules(
    docs: DataFrame,
    calibration: DataFrame,
    config: RiskControlConfig = RiskControlConfig(),
) -> DataFrame:
    """Add quality metrics and a pass/fail result to every row, including duplicates.

    ``base_failed`` flags texts with fewer than 20 words (including null and empty ones) or more
    than 30% repeated words. ``severity`` is the largest ratio of a rule's value to its limit.
    ``kept`` is true if the base rules pass and the severity is at most the stratum's ``tolerance``.
    If the tolerance is null, only the base rules apply.
    """
    join_key = unused_column_name(docs, "stratum")
    tolerances = calibration.select(
        null_safe_key("stratum").alias(join_key), "tolerance"
    )
    metrics = with_quality_metrics(
        docs.withColumn(join_key, null_safe_key(config.stratum))
    ).drop("tolerance")
    within_tolerance = F.coalesce(F.col("severity") <= F.col("tolerance"), F.lit(True))
    return (
        lookup(metrics, tolerances, join_key, spread="doc_id", extra_bytes=64)
        .withColumns({"base_failed": _base_failed(), "severity": _severity(config)})
        .withColumn("kept", ~F.col("base_failed") & within_tolerance)
        .drop(join_key)
    )


def _build_holdout(
    docs: DataFrame, labels: DataFrame, config: RiskControlConfig
) -> DataFrame:
    """Return the stratum, label and severity of each labelled document passing the base rules."""
    valid_labels = labels.select("doc_id", F.col("quality").cast("int")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("quality") > 0).alias("is_good")
    )
    texts = docs.select("doc_id", "text", F.col(config.stratum).alias("stratum"))
    # Broadcast small label sets to filter early. Otherwise join last to avoid shuffling the text.
    if valid_labels.count() * _LABEL_BYTES <= broadcast_bytes(docs.sparkSession):
        labelled = with_quality_metrics(texts.join(F.broadcast(doc_labels), "doc_id"))
    else:
        labelled = with_quality_metrics(texts).join(doc_labels, "doc_id")
    return (
        labelled.filter(~_base_failed())
        .groupBy("stratum", "doc_id", "is_good")
        .agg(F.max(_severity(config)).alias("severity"))
    )


def _count_rejections(holdout: DataFrame) -> DataFrame:
    """Count the good and bad documents rejected per stratum and tolerance."""
    grid = F.lit(_TOLERANCES)
    n_exceeded = F.size(F.filter(grid, lambda tolerance: F.col("severity") > tolerance))
    is_good = F.col("is_good")
    is_rejected = F.col("step") < F.col("n_exceeded")
    conditions = {
        "n_good": is_good,
        "good_rejected": is_good & is_rejected,
        "n_bad": ~is_good,
        "bad_rejected": ~is_good & is_rejected,
    }
    return (
        holdout.groupBy("stratum", "is_good", n_exceeded.alias("n_exceeded"))
        .count()
        .select("*", F.posexplode(grid).alias("step", "tolerance"))
        .groupBy("stratum", "tolerance")
        .agg(
            *(
                F.sum(F.col("count") * cond.cast("int")).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def _base_failed() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _severity(config: RiskControlConfig) -> Column:
    ratios = (
        F.try_divide(*RULES[rule]) / limit for rule, limit in config.limits.items()
    )
    return F.greatest(F.lit(0.0), *ratios)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    A hash check rules out most texts. For the rest, n-grams are sorted so duplicates are adjacent.
    """

    def has_duplicates(hashes: Column) -> Column:
        return F.size(F.array_distinct(hashes)) < F.size(hashes)

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.text.isin(F.get(ngrams, i - 1).text, F.get(ngrams, i + 1).text)

        return F.sort_array(F.filter(ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(_REPEAT_WIDTH))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, n: acc + n
        )

    indexed_ngrams = F.transform(
        map_ngrams(words, _REPEAT_WIDTH, spelled),
        lambda text, start: F.struct(text.alias("text"), start.alias("start")),
    )
    return F.when(
        let(map_ngrams(words, _REPEAT_WIDTH, F.xxhash64), has_duplicates),
        let(
            let(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)
