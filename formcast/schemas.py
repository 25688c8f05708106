"""DDL schemas for the input tables and JSON documents."""

MATCH_KEY = ("player_id", "match_seq")
# A player can have two matches in a gameweek, so the index in their match list breaks the tie.
MATCH_ORDER = ("gameweek", "match_seq")
FETCH_ORDER = ("fetched_at", "fetch_id")
UPDATE_ORDER = ("updated_at", "update_id")

# Per-match player statistics.
MEASURE_TYPES = {
    "total_points": "INT",
    "minutes": "INT",
    "was_home": "BOOLEAN",
    "opponent_team": "BIGINT",
    "goals_scored": "INT",
    "assists": "INT",
    "clean_sheets": "INT",
}
MEASURES = tuple(MEASURE_TYPES)
MATCH_VALUE_COLUMNS = ("gameweek", *MEASURES)
# Player attributes denormalised onto each history row, and the players table's non-key columns.
PLAYER_DETAIL_COLUMNS = ("player_name", "position", "team_id")
PLAYER_VALUE_COLUMNS = ("first_name", "second_name", "element_type", "team", "now_cost")

# The twelve columns of a history export, in file order.
EXPORT_TYPES = {
    "player_id": "BIGINT",
    "player_name": "STRING",
    "position": "INT",
    "team_id": "BIGINT",
    "gameweek": "INT",
    **MEASURE_TYPES,
}
HISTORY_COLUMNS = (*EXPORT_TYPES, "match_seq")
PREDICTION_COLUMN = "predicted_points"
PREDICTION_COLUMNS = (
    "player_id",
    *PLAYER_DETAIL_COLUMNS,
    "now_cost",
    PREDICTION_COLUMN,
)


def to_ddl(column_types: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


HISTORY_SCHEMA = f"{to_ddl(EXPORT_TYPES)}, match_seq BIGINT"
MATCH_STATE_SCHEMA = f"gameweek INT, {to_ddl(MEASURE_TYPES)}"
PREDICTIONS_SCHEMA = (
    "player_id BIGINT, player_name STRING, position INT, team_id BIGINT, "
    "now_cost DOUBLE, predicted_points DOUBLE"
)

_PLAYER_FIELDS = "id BIGINT, first_name STRING, second_name STRING, element_type INT, team BIGINT, now_cost INT"
_FIXTURE_FIELDS = "event INT, finished BOOLEAN, team_h BIGINT, team_a BIGINT"
_RESPONSE_FIELDS = "fetched_at TIMESTAMP_NTZ, http_status INT, body STRING"

# Teams and gameweeks ("events") are only counted, so they are kept as raw JSON strings.
BOOTSTRAP_DOCUMENT_SCHEMA = f"STRUCT<elements ARRAY<STRUCT<{_PLAYER_FIELDS}>>, teams ARRAY<STRING>, events ARRAY<STRING>>"
SUMMARY_DOCUMENT_SCHEMA = (
    f"STRUCT<history ARRAY<STRUCT<round INT, {to_ddl(MEASURE_TYPES)}>>>"
)
SCHEDULE_DOCUMENT_SCHEMA = f"ARRAY<STRUCT<id BIGINT, {_FIXTURE_FIELDS}>>"

# Maps each response log to the key column that identifies the requested entity.
RESPONSE_KEY_COLUMNS = {
    "bootstrap_docs": "league_id",
    "fixture_docs": "league_id",
    "summary_docs": "player_id",
}

TABLE_SCHEMAS = {
    "gameweeks": "gameweek BIGINT, deadline_time TIMESTAMP_NTZ",
    "teams": "team_id BIGINT, league_id BIGINT, team_name STRING",
    "players": _PLAYER_FIELDS,
    "fixtures": f"fixture_seq BIGINT, {_FIXTURE_FIELDS}",
    "match_history": HISTORY_SCHEMA,
    "match_feed": (
        "update_id BIGINT, updated_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, player_id BIGINT, "
        f"match_seq BIGINT, team_id BIGINT, {MATCH_STATE_SCHEMA}"
    ),
    "history_files": "file_id BIGINT, content STRING",
    **{
        name: f"fetch_id BIGINT, {key_column} BIGINT, {_RESPONSE_FIELDS}"
        for name, key_column in RESPONSE_KEY_COLUMNS.items()
    },
}
