"""Player recommendations: rankings by form and value for money, and suggested replacements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formcast.functions.match import (
    POSITIONS,
    PREMIUM_PRICE,
    round_for_comparison,
    price,
)
from formcast.operators.features import with_cost
from formcast.operators.form import get_latest_form
from formcast.operators.keyed import join_lookup, top_n_per_group
from formcast.operators.ranking import (
    nth_smallest,
    value_distribution,
    with_global_row_number,
)
from formcast.schemas import PREDICTION_COLUMN, PREDICTION_COLUMNS

# Lengths of the published lists.
TOP_PLAYERS = 15
TOP_VALUES = 5


def with_league(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add the ``league_id`` of each row's team. Rows with no matching team are dropped."""
    return df.join(teams.select("team_id", "league_id"), "team_id")


def ranking_order(score: Column) -> list[Column]:
    """Return sort columns for ``score`` descending, nulls last, with ties broken by player id."""
    return [score.desc_nulls_last(), F.col("player_id")]


def form_ranking_order() -> list[Column]:
    """Return sort columns for ranking by ``expected_points``."""
    return ranking_order(round_for_comparison("expected_points"))


def baseline_predictions(history: DataFrame, players: DataFrame) -> DataFrame:
    """Return each player's latest baseline prediction, with the current price in whole units."""
    with_price = with_cost(get_latest_form(history), players).withColumn(
        "now_cost", price()
    )
    return with_price.withColumnRenamed("expected_points", PREDICTION_COLUMN).select(
        *PREDICTION_COLUMNS
    )


def rank_players(predictions: DataFrame, score: Column) -> DataFrame:
    """Sort all players by ``score`` and return ``forecast_rank`` and the published columns."""
    published = predictions.select(*PREDICTION_COLUMNS)
    ranked = with_global_row_number(published, ranking_order(score), "forecast_rank")
    return ranked.select("forecast_rank", *PREDICTION_COLUMNS)


def top_by_form(
    history: DataFrame, teams: DataFrame, n: int = TOP_PLAYERS
) -> DataFrame:
    """Return the top ``n`` players per league by baseline points, ranked in ``pick_no``."""
    latest_form = with_league(
        get_latest_form(history).dropna(subset=["expected_points"]), teams
    )
    return top_n_per_group(
        latest_form, ["league_id"], form_ranking_order(), n, "pick_no"
    )


def build_market(history: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Return the listed players that have a position, price, league and ``expected_points``."""
    listed_players = players.selectExpr(
        "id AS player_id", "element_type AS position", "team AS team_id", "now_cost"
    ).dropna()
    form = get_latest_form(history).select("player_id", "expected_points").dropna()
    return with_league(form.join(listed_players, "player_id"), teams).drop("team_id")


def filter_valid_offers(offers: DataFrame) -> DataFrame:
    """Keep offers with a valid position and a positive price."""
    return offers.filter(F.col("position").isin(*POSITIONS) & (F.col("now_cost") > 0))


def top_by_value(offers: DataFrame, n: int = TOP_VALUES) -> DataFrame:
    """Return the top ``n`` per league and position by points per price, ranked in ``pick_no``."""
    with_value = offers.withColumns(
        {"price": price(), "points_per_price": F.col("expected_points") / price()}
    )
    order_by = [
        round_for_comparison("points_per_price", decimals=9).desc(),
        "player_id",
    ]
    return top_n_per_group(
        with_value, ["league_id", "position"], order_by, n, "pick_no"
    )


def find_replacements(offers: DataFrame) -> DataFrame:
    """Find each player's best replacement in the same league and position.

    A replacement must have higher expected points and cost no more. A cumulative window over the
    best player at each price avoids a pairwise self-join. ``offers`` is read twice.
    """
    group_cols = ["league_id", "position"]
    rounded_offers = offers.withColumn(
        "expected_points", round_for_comparison("expected_points")
    )
    sort_key = F.struct(
        -F.col("expected_points"), "now_cost", "player_id", "expected_points"
    )
    price_window = Window.partitionBy(*group_cols).orderBy("now_cost")
    best_affordable = (
        rounded_offers.groupBy(*group_cols, "now_cost")
        .agg(F.min(sort_key).alias("best"))
        .withColumn("best", F.min("best").over(price_window))
    )
    return (
        join_lookup(rounded_offers, best_affordable, [*group_cols, "now_cost"])
        .withColumn(
            "best", F.expr("IF(best.expected_points > expected_points, best, NULL)")
        )
        .selectExpr(
            "player_id",
            "league_id",
            "expected_points",
            "best.player_id AS replacement_id",
            "best.expected_points AS replacement_points",
            "try_subtract(now_cost, best.now_cost) AS cost_saved",
        )
    )


def returns_by_price_band(history: DataFrame, players: DataFrame) -> DataFrame:
    """Aggregate season points by position and whole-unit price band, including an exact median."""
    group_cols = ["position", "price_band"]
    season_totals = history.groupBy("player_id").agg(
        F.expr("coalesce(sum(total_points), 0) AS points")
    )
    player_prices = players.select(
        F.col("id").alias("player_id"),
        F.col("element_type").alias("position"),
        F.floor(price()).cast("int").alias("price_band"),
        "now_cost",
    ).dropna()
    distribution = value_distribution(
        season_totals.join(player_prices, "player_id"),
        group_cols,
        "points",
        F.sum("now_cost").alias("tenths"),
    )
    total_points = F.sum(F.col("points") * F.col("n_equal"))
    lower_median, upper_median = (
        nth_smallest("points", F.expr(f"(n_in_group + {offset}) DIV 2"))
        for offset in (1, 2)
    )
    return distribution.groupBy(*group_cols).agg(
        (F.col("price_band") >= PREMIUM_PRICE).alias("is_premium"),
        F.sum("n_equal").alias("n_players"),
        (total_points / F.sum("n_equal")).alias("mean_points"),
        ((lower_median + upper_median) / 2).alias("median_points"),
        F.try_divide(total_points, F.sum("tenths") / 10).alias("points_per_price"),
    )
