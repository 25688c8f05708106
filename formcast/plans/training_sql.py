"""DuckDB SQL equivalents of the training job outputs that don't depend on a fitted model."""

from formcast.plans.common_sql import MATCH_WINDOW_SPEC

START_LABELS = f"""
    SELECT player_id, match_seq,
        CASE WHEN lead(minutes) OVER played IS NULL THEN 'score'
             WHEN lead(gameweek) OVER played <= max(gameweek) OVER () - 4 THEN 'train'
             ELSE 'test' END AS split,
        (lead(minutes) OVER played >= 60)::INT AS starts_next
    FROM match_history WINDOW played AS ({MATCH_WINDOW_SPEC})
"""
