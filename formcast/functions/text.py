"""Display formatting for player names and one-line match summaries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match summary template and its placeholder for null values.
MATCH_FORMAT = "GW %s: %s pts, %s mins vs team %s"
MISSING_TEXT = "None"


def player_name(first_name: Column, second_name: Column) -> Column:
    """Join the names with a space, skipping nulls. Return null if both are null."""
    has_name = first_name.isNotNull() | second_name.isNotNull()
    return F.when(has_name, F.concat_ws(" ", first_name, second_name))


def match_summary(entry: Column) -> Column:
    """Format an entry in a player's match history as a one-line summary."""
    values = [
        F.coalesce(entry[field].cast("string"), F.lit(MISSING_TEXT))
        for field in ("round", "total_points", "minutes", "opponent_team")
    ]
    return F.format_string(MATCH_FORMAT, *values)
