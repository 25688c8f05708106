"""DuckDB SQL equivalents of the baseline jobs."""

from formcast.plans import common_sql as common

BASELINE_FORECAST = f"""
    SELECT row_number() OVER (ORDER BY round(expected_points, 6) DESC NULLS LAST, player_id)
               AS forecast_rank,
           player_id, player_name, position, team_id, now_cost / 10 AS now_cost,
           expected_points AS predicted_points
    FROM ({common.LATEST_FORM}) LEFT JOIN players ON id = player_id
"""

BASELINE_ERRORS = f"""
    SELECT *, abs(target_next_points - expected_points) AS abs_error
    FROM ({common.FORM}) WHERE abs_error IS NOT NULL
"""

BASELINE_ERROR_BREAKDOWN = f"""
    SELECT coalesce(label, 'all') AS position_group, gameweek, count(*) AS n_rows,
           avg(abs_error) AS mae, sqrt(avg(abs_error * abs_error)) AS rmse,
           avg(expected_points) AS mean_expected, avg(target_next_points) AS mean_actual
    FROM (
        SELECT *, CASE position WHEN 1 THEN 'GK' WHEN 2 THEN 'DEF' WHEN 3 THEN 'MID'
                                WHEN 4 THEN 'FWD' ELSE 'other' END AS label
        FROM ({BASELINE_ERRORS})
    )
    GROUP BY CUBE (label, gameweek) HAVING n_rows > 0
"""

BASELINE_RANK_CORRELATION = f"""
    WITH ranked AS (
        SELECT gameweek,
            rank() OVER (PARTITION BY gameweek ORDER BY round(expected_points, 6))
                + (count(*) OVER (PARTITION BY gameweek, round(expected_points, 6)) - 1) / 2 AS x,
            rank() OVER (PARTITION BY gameweek ORDER BY target_next_points)
                + (count(*) OVER (PARTITION BY gameweek, target_next_points) - 1) / 2 AS y
        FROM ({BASELINE_ERRORS})
    )
    SELECT gameweek, count(*) AS n_rows,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS spearman
    FROM ranked GROUP BY gameweek
"""

FORM_WINDOW_SWEEP = f"""
    WITH pasts AS (
        SELECT list(total_points) OVER last8 AS points, list(minutes) OVER last8 AS played,
               lead(total_points) OVER ({common.MATCH_WINDOW_SPEC}) AS target
        FROM match_history WINDOW last8 AS ({common.MATCH_WINDOW_SPEC} ROWS 7 PRECEDING)
    ), windows AS (
        SELECT range::INT AS form_window, unnest([1, 3, 5, 8]) AS minutes_window FROM range(1, 9)
    ), errors AS (
        SELECT windows.*, abs(target - list_avg(list_reverse(points)[:form_window])
            * coalesce(list_avg(list_reverse(played)[:minutes_window]), 90) / 90) AS error
        FROM windows LEFT JOIN pasts ON true
    )
    SELECT form_window, minutes_window, count(error) AS n_rows, avg(error) AS mae
    FROM errors GROUP BY 1, 2
"""

TOP_PICK_BACKTEST = f"""
    WITH standing AS (
        SELECT player_id, weeks.gameweek, team_id, expected_points
        FROM (SELECT DISTINCT gameweek FROM match_history) AS weeks
        JOIN ({common.FORM}) AS form ON form.gameweek < weeks.gameweek
        QUALIFY row_number() OVER (
            PARTITION BY player_id, weeks.gameweek ORDER BY form.gameweek DESC, match_seq DESC
        ) = 1
    ), candidates AS (
        SELECT league_id, gameweek, player_id, round(expected_points, 6) AS expected,
               coalesce(sum(total_points), 0) AS actual
        FROM standing JOIN teams USING (team_id) LEFT JOIN match_history USING (player_id, gameweek)
        WHERE expected_points IS NOT NULL GROUP BY 1, 2, 3, 4
    )
    SELECT league_id, gameweek, count(*) AS n_candidates,
           list_sum(list(actual ORDER BY expected DESC, player_id)[:15])::BIGINT AS picked_points,
           list_sum(list(actual ORDER BY actual DESC)[:15])::BIGINT AS best_points
    FROM candidates GROUP BY 1, 2
"""

FORECAST_VS_ACTUALS = f"""
    SELECT player_id, gameweek, expected_points, total_points AS actual_points,
           round(abs(total_points - expected_points), 6) AS abs_error
    FROM (SELECT player_id, expected_points FROM ({common.LATEST_FORM}))
    JOIN (SELECT player_id, max(match_seq::HUGEINT) + 1 AS match_seq FROM match_history GROUP BY 1)
        USING (player_id)
    JOIN ({common.CURRENT_MATCHES}) USING (player_id, match_seq)
    WHERE abs_error IS NOT NULL
"""
