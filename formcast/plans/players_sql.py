"""DuckDB SQL equivalents of the player jobs."""

from formcast.plans import common_sql as common


def season_rates(over_clause: str) -> str:
    """Build SQL for the season rates as aggregates, or window functions given an ``OVER`` clause."""
    appearances = f"greatest(count(CASE WHEN minutes > 0 THEN 1 END) {over_clause}, 1)"
    return f"""
        avg(total_points) {over_clause} AS season_avg,
        coalesce(sum(total_points) {over_clause}, 0)::BIGINT AS season_points_total,
        coalesce(sum(total_points) {over_clause}, 0) / {appearances} AS season_points_per_appearance,
        coalesce(sum(goals_scored) {over_clause}, 0) / {appearances} AS season_goal_rate,
        coalesce(sum(assists) {over_clause}, 0) / {appearances} AS season_assist_rate
    """


def home_avg(over_clause: str) -> str:
    """Build a window expression that returns mean home points on home rows and 0 otherwise."""
    mean = f"avg(CASE WHEN was_home THEN total_points END) {over_clause}"
    return f"CASE WHEN was_home THEN coalesce({mean}, 0) ELSE 0 END AS home_avg"


ROLLING_FORM = f"""
    SELECT player_id, match_seq, gameweek,
           if(minutes >= 60, 1, 0) AS start_flag, if(minutes > 0, 1, 0) AS appearances,
           last_points, form_last3, form_last5, minutes_last5, starts_last5,
           goals_last3, goals_last5, assists_last3, assists_last5, points_per_90
    FROM ({common.FORM})
"""

WEIGHTED_FORM = f"""
    WITH numbered AS (SELECT *, row_number() OVER ({common.MATCH_WINDOW_SPEC}) AS n FROM match_history)
    SELECT now.player_id, now.match_seq, now.gameweek,
           weighted_avg(past.total_points, pow(1 / 2, now.n - past.n)) AS weighted_points,
           weighted_avg(past.minutes, pow(2 / 3, now.n - past.n)) AS weighted_minutes
    FROM numbered AS now JOIN numbered AS past ON past.player_id = now.player_id AND past.n <= now.n
    GROUP BY 1, 2, 3
"""

PLAYER_SEASON_RATES = f"""
    SELECT player_id, count(*) AS n_matches, count(*) FILTER (minutes > 0) AS n_appearances,
           {season_rates("")},
           avg(total_points) FILTER (was_home) AS home_mean,
           avg(total_points) FILTER (NOT was_home) AS away_mean
    FROM match_history GROUP BY player_id
"""

PLAYER_RATES_TO_DATE = f"""
    SELECT player_id, match_seq, gameweek, {season_rates("OVER past")}, {home_avg("OVER past")}
    FROM match_history WINDOW past AS ({common.MATCH_WINDOW_SPEC})
"""

START_STREAKS = f"""
    WITH marked AS (
        SELECT *, count(*) FILTER ((minutes >= 60) IS NOT TRUE) OVER played AS breaks,
               lead(gameweek) OVER played IS NULL AS is_last
        FROM match_history WINDOW played AS ({common.MATCH_WINDOW_SPEC})
    ), streaks AS (
        SELECT player_id, breaks, count(*) AS size, min(gameweek) AS since, max(is_last) AS is_open
        FROM marked WHERE minutes >= 60 GROUP BY 1, 2
    )
    SELECT player_id, coalesce(sum(size), 0)::BIGINT AS n_starts, count(size) AS n_streaks,
           coalesce(max(size), 0) AS longest_streak,
           first(since ORDER BY size DESC, breaks) AS longest_from_gameweek,
           coalesce(max(size) FILTER (is_open), 0) AS current_streak
    FROM (SELECT DISTINCT player_id FROM match_history) LEFT JOIN streaks USING (player_id)
    GROUP BY player_id
"""

SEASON_RANK_HISTORY = """
    WITH weekly AS (
        SELECT player_id, gameweek, coalesce(sum(total_points), 0)::BIGINT AS gameweek_points
        FROM (SELECT player_id, min(gameweek) AS debut FROM match_history GROUP BY 1)
        JOIN (SELECT DISTINCT gameweek FROM match_history) ON gameweek >= debut
        LEFT JOIN match_history USING (player_id, gameweek)
        GROUP BY 1, 2
    ), running AS (
        SELECT *, (sum(gameweek_points) OVER weeks)::BIGINT AS points_to_date
        FROM weekly WINDOW weeks AS (PARTITION BY player_id ORDER BY gameweek)
    ), ranked AS (
        SELECT *, rank() OVER (PARTITION BY gameweek ORDER BY points_to_date DESC) AS overall_rank
        FROM running
    )
    SELECT *, lag(overall_rank) OVER (PARTITION BY player_id ORDER BY gameweek)
              - overall_rank AS places_gained
    FROM ranked
"""

APPROX_FORM_PERCENTILES = f"""
    SELECT *, 100 * cume_dist() OVER (PARTITION BY position ORDER BY expected_points)
              AS form_percentile
    FROM (
        SELECT player_id, position, round(expected_points, 6) AS expected_points
        FROM ({common.LATEST_FORM})
    )
    WHERE position IS NOT NULL AND expected_points IS NOT NULL
"""

# The exact counts that ``approx_active_players`` estimates.
EXACT_ACTIVE_PLAYERS = """
    SELECT position, weeks.gameweek,
           count(DISTINCT player_id) FILTER (minutes > 0) AS n_appeared,
           count(DISTINCT player_id) FILTER (minutes >= 60) AS n_started
    FROM (SELECT DISTINCT position, gameweek FROM match_history) AS weeks
    JOIN match_history USING (position)
    WHERE weeks.gameweek - match_history.gameweek BETWEEN 0 AND 4
    GROUP BY 1, 2
"""

UNSCALED_PROFILES = """
    SELECT player_id, last(position ORDER BY gameweek, match_seq) AS position,
           count(*) FILTER (minutes > 0) AS played, avg(minutes) AS mean_minutes,
           coalesce(sum(total_points), 0) / played AS season_points_per_appearance,
           coalesce(sum(goals_scored), 0) / played AS season_goal_rate,
           coalesce(sum(assists), 0) / played AS season_assist_rate
    FROM match_history GROUP BY 1 HAVING played > 0
"""
