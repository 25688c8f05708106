"""Latest-state table for the live match feed, used by jobs that need complete match records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.operators.keyed import prefilter_by_keys, of_players
from formcast.operators.merges import get_latest_updates
from formcast.schemas import MATCH_KEY, UPDATE_ORDER, to_ddl
from formcast.sources.workspace import checkpoint
from formcast.streaming.runner import StreamJob

FEED_TABLE = "match_feed"


class LatestMatchTable:
    """A versioned table holding the ``values`` columns from the latest update for each match."""

    def __init__(self, job: StreamJob, values: Sequence[str]):
        projected = job.read(FEED_TABLE).select(*MATCH_KEY, *UPDATE_ORDER, *values)
        self.table = job.table("matches", to_ddl(dict(projected.dtypes)), *MATCH_KEY)

    def apply(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch of updates and return the resulting changelog.

        Applied updates have ``sign`` 1, and the rows they replace have ``sign`` -1. Duplicate and
        stale updates produce no rows.
        """
        existing = prefilter_by_keys(
            self.table.read(batch_id, near=updates), updates.select(*MATCH_KEY)
        )
        state = F.struct(*[name for name in existing.columns if name not in MATCH_KEY])
        new_order, old_order = (
            F.struct(*[f"{side}.{c}" for c in UPDATE_ORDER]) for side in ("new", "old")
        )
        changes = checkpoint(
            get_latest_updates(updates)
            .select(*MATCH_KEY, state.alias("new"))
            .join(
                existing.select(*MATCH_KEY, state.alias("old")), list(MATCH_KEY), "left"
            )
            .filter(F.isnull("old") | (new_order > old_order))
            .selectExpr(*MATCH_KEY, "stack(2, 1, new, -1, old) AS (sign, state)")
            .filter("state IS NOT NULL")
            .select(*MATCH_KEY, "sign", "state.*")
        )
        self.table.upsert(changes.filter("sign = 1"), batch_id)
        return changes

    def of_players(self, changes: DataFrame) -> DataFrame:
        """Return all current match rows for the players in ``changes``."""
        return of_players(self.table.read(near=changes), changes)
