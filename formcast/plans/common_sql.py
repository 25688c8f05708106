"""DuckDB SQL fragments shared across jobs. They favour readability over performance."""

MEASURES = "total_points, minutes, was_home, opponent_team, goals_scored, assists, clean_sheets"
MATCH_WINDOW_SPEC = "PARTITION BY player_id ORDER BY gameweek, match_seq"
NEWEST_FIRST = "ORDER BY fetched_at DESC, fetch_id DESC"
PLAYER_NAME = "coalesce(first_name || ' ' || second_name, first_name, second_name)"


def _select_usable_responses(table: str, json_path: str) -> str:
    return f"""
        SELECT *, json_extract(document, '{json_path}[*]') AS entries
        FROM (
            SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document
            FROM {table} WHERE http_status = 200
        )
        WHERE json_type(document, '{json_path}') = 'ARRAY'
    """


def _latest(responses_query: str, partition_key: str) -> str:
    return f"""
        SELECT * FROM ({responses_query})
        QUALIFY row_number() OVER (PARTITION BY {partition_key} {NEWEST_FIRST}) = 1
    """


def _unnest_entries(responses_query: str, index_column: str, field_exprs: str) -> str:
    return f"""
        SELECT * EXCLUDE (entry), {field_exprs}
        FROM (
            SELECT * EXCLUDE (http_status, body, document, entries),
                   generate_subscripts(entries, 1) - 1 AS {index_column}, unnest(entries) AS entry
            FROM ({responses_query})
        )
    """


_PLAYER_FIELDS = """
    (entry->>'id')::BIGINT AS id, entry->>'first_name' AS first_name,
    entry->>'second_name' AS second_name, (entry->>'element_type')::INT AS element_type,
    (entry->>'team')::BIGINT AS team, (entry->>'now_cost')::INT AS now_cost
"""
_MATCH_FIELDS = """
    (entry->>'round')::INT AS gameweek, (entry->>'total_points')::INT AS total_points,
    (entry->>'minutes')::INT AS minutes, (entry->>'was_home')::BOOLEAN AS was_home,
    (entry->>'opponent_team')::BIGINT AS opponent_team,
    (entry->>'goals_scored')::INT AS goals_scored, (entry->>'assists')::INT AS assists,
    (entry->>'clean_sheets')::INT AS clean_sheets
"""
_FIXTURE_FIELDS = """
    (entry->>'id')::BIGINT AS fixture_id, (entry->>'event')::INT AS event,
    (entry->>'finished')::BOOLEAN AS finished,
    (entry->>'team_h')::BIGINT AS team_h, (entry->>'team_a')::BIGINT AS team_a
"""

BOOTSTRAPS = _select_usable_responses("bootstrap_docs", "$.elements")
SUMMARIES = _select_usable_responses("summary_docs", "$.history")
SCHEDULES = _select_usable_responses("fixture_docs", "$")
LATEST_BOOTSTRAPS = _latest(BOOTSTRAPS, "league_id")
LATEST_SUMMARIES = _latest(SUMMARIES, "player_id")

PLAYER_ENTRIES = _unnest_entries(BOOTSTRAPS, "list_seq", _PLAYER_FIELDS)
MATCH_ENTRIES = _unnest_entries(SUMMARIES, "match_seq", _MATCH_FIELDS)
FIXTURE_ENTRIES = _unnest_entries(SCHEDULES, "fixture_seq", _FIXTURE_FIELDS)
CURRENT_PLAYER_ENTRIES = _unnest_entries(LATEST_BOOTSTRAPS, "list_seq", _PLAYER_FIELDS)
CURRENT_MATCHES = _unnest_entries(LATEST_SUMMARIES, "match_seq", _MATCH_FIELDS)
CURRENT_FIXTURES = _unnest_entries(
    _latest(SCHEDULES, "league_id"), "fixture_seq", _FIXTURE_FIELDS
)

LISTED_PLAYERS = f"""
    SELECT * FROM ({CURRENT_PLAYER_ENTRIES}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id {NEWEST_FIRST}, list_seq DESC) = 1
"""

PLAYER_SNAPSHOTS = f"""
    SELECT * FROM ({PLAYER_ENTRIES}) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetch_id ORDER BY list_seq DESC) = 1
"""

LATEST_UPDATES = """
    SELECT * FROM match_feed
    QUALIFY row_number() OVER (
        PARTITION BY player_id, match_seq ORDER BY updated_at DESC, update_id DESC
    ) = 1
"""

UPCOMING_FIXTURES = (
    "SELECT * FROM fixtures WHERE event IS NOT NULL AND finished IS NOT TRUE"
)


def build_form_query(matches: str) -> str:
    """Return SQL adding form and baseline columns to a match table or parenthesized subquery."""
    return f"""
        SELECT *, form_last3 * coalesce(minutes_last5, 90) / 90 AS expected_points
        FROM (
            SELECT *,
                lag(total_points) OVER played AS last_points,
                avg(total_points) OVER last3 AS form_last3,
                avg(total_points) OVER last5 AS form_last5,
                avg(minutes) OVER last5 AS minutes_last5,
                count(CASE WHEN minutes >= 60 THEN 1 END) OVER last5 AS starts_last5,
                (sum(goals_scored) OVER last3)::BIGINT AS goals_last3,
                (sum(goals_scored) OVER last5)::BIGINT AS goals_last5,
                (sum(assists) OVER last3)::BIGINT AS assists_last3,
                (sum(assists) OVER last5)::BIGINT AS assists_last5,
                lead(total_points) OVER played AS target_next_points,
                lead(gameweek) OVER played AS next_gameweek,
                coalesce(90 * total_points::DOUBLE / nullif(minutes, 0), 0) AS points_per_90
            FROM {matches}
            WINDOW played AS ({MATCH_WINDOW_SPEC}),
                   last3 AS ({MATCH_WINDOW_SPEC} ROWS 2 PRECEDING),
                   last5 AS ({MATCH_WINDOW_SPEC} ROWS 4 PRECEDING)
        )
    """


def build_sides_query(fixtures_query: str) -> str:
    """Return SQL expanding each row of a fixtures query into a home row and an away row."""
    return f"""
        SELECT *, team_h AS team_id, team_a AS opponent_team, true AS was_home FROM ({fixtures_query})
        UNION ALL
        SELECT *, team_a, team_h, false FROM ({fixtures_query})
    """


def build_strengths_query(matches: str) -> str:
    """Return SQL computing team strengths from a match table or parenthesized subquery."""
    return f"""
        SELECT team_id, attack, points_conceded,
               points_conceded / nullif(max(points_conceded) OVER (), 0) AS defence_index
        FROM (SELECT team_id, avg(goals_scored) AS attack FROM {matches} GROUP BY 1)
        FULL JOIN (
            SELECT opponent_team AS team_id, avg(total_points) AS points_conceded
            FROM {matches} GROUP BY 1
        ) USING (team_id)
        WHERE team_id IS NOT NULL
    """


FORM = build_form_query("match_history")
LATEST_FORM = f"SELECT * FROM ({FORM}) WHERE next_gameweek IS NULL"
