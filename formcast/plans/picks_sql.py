"""DuckDB SQL equivalents of the player recommendation jobs."""

from formcast.plans import common_sql as common

MARKET = f"""
    SELECT id AS player_id, league_id, element_type AS position, now_cost, expected_points
    FROM players JOIN teams ON teams.team_id = team
    JOIN ({common.LATEST_FORM}) AS form ON form.player_id = id
    WHERE element_type IS NOT NULL AND now_cost IS NOT NULL AND expected_points IS NOT NULL
"""

LEAGUE_TOP_PLAYERS = f"""
    SELECT league_id, (row_number() OVER (
               PARTITION BY league_id ORDER BY round(expected_points, 6) DESC, player_id
           ))::INT AS pick_no,
           player_id, player_name, position, team_id, expected_points
    FROM ({common.LATEST_FORM}) JOIN teams USING (team_id)
    WHERE expected_points IS NOT NULL QUALIFY pick_no <= 15
"""

VALUE_PICKS = f"""
    SELECT league_id, position, (row_number() OVER (
               PARTITION BY league_id, position ORDER BY round(points_per_price, 9) DESC, player_id
           ))::INT AS pick_no,
           player_id, price, expected_points, points_per_price
    FROM (
        SELECT *, now_cost / 10 AS price, expected_points / price AS points_per_price
        FROM ({MARKET}) WHERE position BETWEEN 1 AND 4 AND now_cost > 0
    )
    QUALIFY pick_no <= 5
"""

BEST_REPLACEMENTS = f"""
    WITH rated AS (SELECT *, round(expected_points, 6) AS points FROM ({MARKET}))
    SELECT own.player_id, own.league_id, own.points AS expected_points,
           other.player_id AS replacement_id, other.points AS replacement_points,
           try(own.now_cost - other.now_cost) AS cost_saved
    FROM rated AS own LEFT JOIN rated AS other
      ON other.league_id = own.league_id AND other.position = own.position
     AND other.now_cost <= own.now_cost AND other.points > own.points
    QUALIFY row_number() OVER (
        PARTITION BY own.player_id ORDER BY other.points DESC, other.now_cost, other.player_id
    ) = 1
"""

PRICE_BAND_RETURNS = """
    SELECT element_type AS position, floor(now_cost / 10)::INT AS price_band,
           price_band >= 11 AS is_premium, count(*) AS n_players, avg(points) AS mean_points,
           median(points) AS median_points,
           sum(points) / nullif(sum(now_cost) / 10, 0) AS points_per_price
    FROM players JOIN (
        SELECT player_id AS id, coalesce(sum(total_points), 0)::DOUBLE AS points
        FROM match_history GROUP BY 1
    ) USING (id)
    WHERE element_type IS NOT NULL AND now_cost IS NOT NULL GROUP BY 1, 2
"""
