"""DuckDB SQL equivalents of the change tracking jobs."""

from formcast.plans import common_sql as common

PLAYER_VERSIONS = f"""
    WITH seen AS (
        SELECT *, row_number() OVER fetches AS place, count(*) OVER (PARTITION BY id) AS total,
               lag((team, element_type, now_cost)) OVER fetches AS before
        FROM ({common.PLAYER_SNAPSHOTS})
        WINDOW fetches AS (PARTITION BY id ORDER BY fetched_at, fetch_id)
    )
    SELECT id AS player_id, (row_number() OVER starts)::INT AS version_no, team AS team_id,
           element_type AS position, now_cost,
           fetched_at AS valid_from, lead(fetched_at) OVER starts AS valid_to,
           coalesce(lead(place) OVER starts, total + 1) - place AS n_sightings
    FROM seen WHERE place = 1 OR before IS DISTINCT FROM (team, element_type, now_cost)
    WINDOW starts AS (PARTITION BY id ORDER BY place)
"""

PRICES_AT_DEADLINE = f"""
    SELECT player_id, match_seq, match_history.gameweek, fetched_at AS seen_at,
           now_cost AS cost_at_deadline, team AS team_at_deadline
    FROM match_history LEFT JOIN gameweeks USING (gameweek)
    LEFT JOIN ({common.PLAYER_SNAPSHOTS}) ON id = player_id AND fetched_at <= deadline_time
    QUALIFY row_number() OVER (PARTITION BY player_id, match_seq {common.NEWEST_FIRST}) = 1
"""

SUMMARY_REVISIONS = f"""
    WITH successive AS (
        SELECT fetch_id,
               lag(fetch_id) OVER (PARTITION BY player_id ORDER BY fetched_at, fetch_id) AS before
        FROM ({common.SUMMARIES})
    ), fields AS (
        SELECT player_id, fetch_id, match_seq,
            unnest(['total_points', 'minutes', 'goals_scored', 'assists', 'clean_sheets']) AS field,
            unnest([total_points, minutes, goals_scored, assists, clean_sheets]) AS value
        FROM ({common.MATCH_ENTRIES})
    )
    SELECT later.player_id, later.fetch_id, later.match_seq, later.field AS field_name,
           earlier.value AS old_value, later.value AS new_value
    FROM successive JOIN fields AS later USING (fetch_id)
    JOIN fields AS earlier ON earlier.fetch_id = before
     AND earlier.match_seq = later.match_seq AND earlier.field = later.field
    WHERE earlier.value IS DISTINCT FROM later.value
"""

FIXTURE_RESCHEDULES = f"""
    WITH ends AS (
        SELECT league_id, first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch,
               last(fetch_id ORDER BY fetched_at, fetch_id) AS last_fetch
        FROM ({common.SCHEDULES}) GROUP BY 1
    ), entries AS (
        SELECT * FROM ({common.FIXTURE_ENTRIES})
        QUALIFY row_number() OVER (PARTITION BY fetch_id, fixture_id ORDER BY fixture_seq DESC) = 1
    )
    SELECT ends.league_id, later.fixture_id, later.team_h, later.team_a,
        earlier.event AS old_event, later.event AS new_event,
        CASE WHEN old_event IS NULL THEN 'scheduled'
             WHEN new_event IS NULL THEN 'postponed' ELSE 'moved' END AS change_kind
    FROM ends JOIN entries AS earlier ON earlier.fetch_id = first_fetch
    JOIN entries AS later ON later.fetch_id = last_fetch AND later.fixture_id = earlier.fixture_id
    WHERE earlier.event IS DISTINCT FROM later.event
"""
