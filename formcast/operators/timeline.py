"""Skew-aware window functions over each player's rows in chronological order.

Most players have a few dozen rows, which a window partitioned by player handles in one shuffle.
A stuck crawler or a placeholder ID can skew a large share of a table onto one player. Skewed keys
are detected up front and their rows are distributed across many tasks, with identical results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formcast.operators.keyed import (
    get_slice_rows,
    find_skewed_keys,
    join_lookup,
    semi_join,
)
from formcast.operators.ranking import with_global_row_number
from formcast.schemas import MATCH_ORDER
from formcast.sources.workspace import checkpoint

Combine = Callable[[Column | str], Column]


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each entity. Methods add columns; ``rows`` returns the result.

    ``oversized`` holds the rows of the ``n_oversized`` skewed entities (those with more than
    ``slice_rows`` rows), if any. These rows are range-partitioned and sorted, and carry a global
    row number in ``_position`` and a partition ID in ``_range``.
    """

    ordinary: DataFrame
    oversized: DataFrame | None
    entity: str
    order: Sequence[str]
    slice_rows: int
    n_oversized: int = 0

    @classmethod
    def of_matches(
        cls,
        history: DataFrame,
        order: Sequence[str] = MATCH_ORDER,
        slice_rows: int | None = None,
        probe: DataFrame | None = None,
    ) -> Timeline:
        """Build a timeline of each player's matches, in chronological order by default.

        ``match_seq`` is unique per player, so a skewed player must have a large value. Filtering
        for one uses Parquet footer statistics and avoids counting rows. If ``history`` is the
        result of joins, pass a plain scan containing all its keys as ``probe``.
        """
        slice_rows = slice_rows or get_slice_rows(history.sparkSession)
        keys = history if probe is None else probe
        if keys.filter(f"match_seq < 0 OR match_seq >= {slice_rows}").isEmpty():
            return cls(history, None, "player_id", order, slice_rows)
        return cls.of_rows(history, order, slice_rows=slice_rows)

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        order: Sequence[str],
        entity: str = "player_id",
        slice_rows: int | None = None,
    ) -> Timeline:
        """Build a timeline from any DataFrame with a non-null entity key.

        ``df`` is read more than once, so it should be materialised.
        """
        slice_rows = slice_rows or get_slice_rows(df.sparkSession)
        skewed_keys = checkpoint(find_skewed_keys(df, entity, slice_rows))
        n_skewed = skewed_keys.count()
        if not n_skewed:
            return cls(df, None, entity, order, slice_rows)
        ordinary = join_lookup(df, skewed_keys, entity, "left_anti", n_skewed)
        oversized = join_lookup(df, skewed_keys, entity, "left_semi", n_skewed)
        numbered = with_global_row_number(
            oversized, [entity, *order], "_position", "_range"
        )
        return cls(ordinary, numbered, entity, order, slice_rows, n_skewed)

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        if self.oversized is None:
            return self.ordinary
        return self.ordinary.unionByName(self.oversized.drop("_position", "_range"))

    def joined(self, lookup: DataFrame) -> Timeline:
        """Left join a numeric lookup table that has at most one row per entity."""
        result = replace(self, ordinary=self.ordinary.join(lookup, self.entity, "left"))
        if self.oversized is None:
            return result
        skewed_lookup = semi_join(lookup, self.oversized.select(self.entity))
        joined = join_lookup(
            self.oversized, skewed_lookup, self.entity, table_rows=self.n_oversized
        )
        return replace(result, oversized=joined)

    def nearby(
        self, build_columns: Callable[[WindowSpec], dict[str, Column]], reach: int
    ) -> Timeline:
        """Add window columns that read at most ``reach`` preceding or following rows.

        Skewed entities are split into slices, each padded with rows from the adjacent slices.
        """
        window = Window.partitionBy(self.entity).orderBy(*self.order)
        result = replace(
            self, ordinary=self.ordinary.withColumns(build_columns(window))
        )
        if self.oversized is None:
            return result
        first_slice, own_slice, last_slice = (
            F.expr(f"(_position + {offset}) DIV {self.slice_rows}")
            for offset in (-reach, 0, reach)
        )
        sliced = (
            self.oversized.withColumn(
                "_slice", F.explode(F.sequence(first_slice, last_slice))
            )
            .withColumns(
                build_columns(
                    Window.partitionBy(self.entity, "_slice").orderBy("_position")
                )
            )
            .filter(F.col("_slice") == own_slice)
        )
        return replace(result, oversized=sliced.drop("_slice"))

    def to_date(self, values: dict[str, Column], agg_func: Combine = F.sum) -> Timeline:
        """Add each value's running sum, minimum or maximum per entity, including the current row.

        For skewed entities, each range partition is seeded with an extra row that holds the
        aggregate of all preceding partitions.
        """

        def with_running_aggs(
            df: DataFrame, window: WindowSpec, frame_end: int = 0
        ) -> DataFrame:
            frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            return df.withColumns({name: agg_func(name).over(frame) for name in values})

        entity_window = Window.partitionBy(self.entity)
        ordinary = with_running_aggs(
            self.ordinary.withColumns(values), entity_window.orderBy(*self.order)
        )
        if self.oversized is None:
            return replace(self, ordinary=ordinary)
        skewed_df = self.oversized.withColumns(values)
        totals = skewed_df.groupBy(self.entity, "_range").agg(
            *[agg_func(name).alias(name) for name in values]
        )
        seed_rows = with_running_aggs(
            totals, entity_window.orderBy("_range"), frame_end=-1
        )
        oversized = with_running_aggs(
            skewed_df.unionByName(seed_rows, allowMissingColumns=True),
            Window.partitionBy(self.entity, "_range").orderBy(
                F.asc_nulls_first("_position")
            ),
        )
        return replace(
            self, ordinary=ordinary, oversized=oversized.dropna(subset=["_position"])
        )

    def overall(
        self, aggregates: dict[str, Column], alike: Sequence[str] = ()
    ) -> Timeline:
        """Add aggregates to each row, partitioned by the entity and any ``alike`` columns."""
        window = Window.partitionBy(self.entity, *alike)
        columns = {name: agg.over(window) for name, agg in aggregates.items()}
        result = replace(self, ordinary=self.ordinary.withColumns(columns))
        if self.oversized is None:
            return result
        skewed_df = self.oversized.withColumn("_group", F.struct(self.entity, *alike))
        totals = skewed_df.groupBy("_group").agg(
            *[agg.alias(name) for name, agg in aggregates.items()]
        )
        joined = join_lookup(
            skewed_df, totals, "_group", table_rows=None if alike else self.n_oversized
        )
        return replace(result, oversized=joined.drop("_group"))
