"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
labels and benchmark tables. Every stage except the last preserves its input columns and their
values, regardless of column names. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from formcast.llm.contamination import flag_contamination
from formcast.llm.curriculum import Curriculum
from formcast.llm.jobs import MIX, SHARDS, read, build_rotating_schedule
from formcast.llm.near_duplicates import remove_near_duplicates
from formcast.llm.quality import screen_quality
from formcast.llm.rows import scratch_tables
from formcast.llm.sharding import assign_shards, write_shards
from formcast.session import build_session, tune_shuffle_partitions
from formcast.sources.workspace import materialize

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "lang", "source")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts.

    Duplicate rows are either all kept or all dropped.
    """
    labels = read(spark, sf_dir, "labels")
    return _apply_preserving_columns(
        docs, lambda df: screen_quality(df, labels).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles overlap by at least 80%.

    Each cluster keeps the row with the lowest id, or the first occurrence among identical rows.
    Texts with no words are always kept.
    """
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing at least half of a benchmark item. Null and empty texts are kept."""
    benchmark = read(spark, sf_dir, "benchmark")
    return _apply_preserving_columns(
        docs, lambda df: flag_contamination(df, benchmark).filter("!contaminated")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each sampled 0 to 2 times by the curriculum.

    Null is treated as a separate source. Texts with no words are never sampled.
    """
    schedule = build_rotating_schedule(docs)
    return _apply_preserving_columns(
        docs, lambda df: Curriculum(df, schedule, MIX).ordered()
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, overwriting any with the same names.

    Shards are contiguous and balanced by byte size, so sorting by shard and slot gives the
    training order.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", keep_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    with scratch_tables(spark) as materialize_temp:
        for _, stage in upstream_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "shard_dir", help="where to write a Parquet folder for each shard"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    tune_shuffle_partitions(spark, args.data_dir)
    write_shards(run(spark, args.data_dir), args.shard_dir)


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, temporarily renaming passthrough columns so it can't overwrite them."""
    temp_names = [
        name if name.lower() in _OPERATOR_INPUT_COLUMNS else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*temp_names)).select(temp_names).toDF(*docs.columns)


if __name__ == "__main__":
    main()
