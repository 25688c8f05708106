"""Streaming jobs that maintain tables from the crawler's raw response logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formcast import schemas
from formcast.operators.documents import (
    explode_fixture_entries,
    get_latest_responses,
    explode_match_entries,
    build_observation_lists,
)
from formcast.operators.keyed import prefilter_by_keys
from formcast.operators.schedule import get_next_opponents_by_league
from formcast.schemas import FETCH_ORDER
from formcast.sources.responses import (
    BOOTSTRAP_LOG,
    QUARANTINE,
    SCHEDULE_LOG,
    SUMMARY_LOG,
    parse_usable,
    filter_unusable,
    usable,
    validate_responses,
)
from formcast.sources.workspace import checkpoint, ensure_min_partitions, staged
from formcast.streaming.runner import TriggerConfig, StreamJob, deduplicate_stream


def stream_summary_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally ingest match rows from each player's latest summary.

    A newer summary replaces all of the player's rows, deleting any it no longer lists. Stale
    summaries are ignored whenever they arrive. Unusable responses go to the job's ``quarantine``
    table.
    """
    job = StreamJob(spark, "summary_ingest", data_dir, output_dir, pace)
    quarantine_table = job.table(
        QUARANTINE,
        f"{schemas.TABLE_SCHEMAS[SUMMARY_LOG.table]}, verdict STRING",
        "fetch_id",
    )
    # Track each player's latest fetch separately, since an empty summary produces no match rows.
    fetches = job.table(
        "fetches",
        "player_id BIGINT, fetched_at TIMESTAMP_NTZ, fetch_id BIGINT",
        "player_id",
    )
    matches = job.table(
        "matches",
        f"player_id BIGINT, match_seq BIGINT, fetch_id BIGINT, {schemas.MATCH_STATE_SCHEMA}",
        "player_id",
    )
    fetch_order = F.struct(*FETCH_ORDER)

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        with staged(
            validate_responses(ensure_min_partitions(responses), SUMMARY_LOG)
        ) as validated:
            quarantine_table.upsert(
                filter_unusable(validated).dropDuplicates(["fetch_id"]), batch_id
            )
            previous_fetches = prefilter_by_keys(
                fetches.read(batch_id, near=validated), validated.select("player_id")
            )
            high_water_marks = previous_fetches.select(
                "player_id", fetch_order.alias("known")
            )
            new_summaries = checkpoint(
                get_latest_responses(usable(validated), "player_id")
                .join(high_water_marks, "player_id", "left")
                .filter(F.isnull("known") | (fetch_order > F.col("known")))
            )
        matches.upsert(
            explode_match_entries(new_summaries), batch_id, clear=new_summaries
        )
        fetches.upsert(new_summaries, batch_id)

    job.run(job.read(SUMMARY_LOG.table), process_batch)
    return matches.read()


def stream_next_fixtures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each team's next opponent and venue from its league's latest schedule.

    The next gameweek is determined per league. A team's row is deleted if a newer schedule has
    no fixture for it in that gameweek.
    """
    job = StreamJob(spark, "next_fixtures", data_dir, output_dir, pace)
    opponents = job.table(
        "opponents",
        """league_id BIGINT, team_id BIGINT,
        next_gameweek INT, opponent_team BIGINT, was_home BOOLEAN""",
        "league_id",
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        new_schedules = checkpoint(updates)
        opponents.upsert(
            get_next_opponents_by_league(explode_fixture_entries(new_schedules)),
            batch_id,
            clear=new_schedules,
        )

    latest_document = F.max_by("document", F.struct(*FETCH_ORDER)).alias("document")
    schedules = parse_usable(job.read(SCHEDULE_LOG.table), SCHEDULE_LOG)
    job.run(schedules.groupBy("league_id").agg(latest_document), process_batch)
    return opponents.read()


def stream_player_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each player's current price and price statistics for the season.

    Prices are in tenths and are ordered by fetch time rather than arrival time.
    ``cost_change`` is the latest price minus the first.
    """
    job = StreamJob(spark, "player_prices", data_dir, output_dir, pace)
    # Reduce each response to a few numeric fields per player before deduplicating.
    observations = build_observation_lists(
        parse_usable(job.read(BOOTSTRAP_LOG.table), BOOTSTRAP_LOG)
    )
    fetch_order = F.struct(*FETCH_ORDER)
    prices = (
        deduplicate_stream(observations, "fetch_id")
        .select(*FETCH_ORDER, F.inline("sightings"))
        .dropna(subset=["now_cost"])
        .groupBy("player_id")
        .agg(
            F.count("*").alias("n_sightings"),
            F.min_by("now_cost", fetch_order).alias("first_cost"),
            F.max_by("now_cost", fetch_order).alias("now_cost"),
            F.min("now_cost").alias("min_cost"),
            F.max("now_cost").alias("max_cost"),
        )
        .withColumn("cost_change", F.try_subtract("now_cost", "first_cost"))
    )
    return job.keep(prices, "prices", "player_id")
