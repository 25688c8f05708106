"""K-nearest-neighbour search over player season profiles, without an all-pairs comparison.

Players are first sorted along Z-order curves, which mostly preserve locality. A curve is
discontinuous at cell boundaries, so several shifted curves are used. A player's neighbours on
these curves give a search radius that must contain their true nearest neighbours.

Short runs along one curve are then grouped into a hierarchy of bounding boxes (a packed R-tree).
Each query descends through the boxes that intersect its radius. The fan-out is small and fixed
regardless of how players cluster, and each indexed player belongs to exactly one leaf box.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from formcast.operators.keyed import join_lookup, top_n_per_group
from formcast.operators.profiles import PROFILE, distance
from formcast.operators.ranking import with_global_row_number
from formcast.operators.timeline import Timeline
from formcast.sources.workspace import checkpoint

NEIGHBOURS = 5
_NUM_CURVES = 3
_BOX_SIZE = 6
# Bits per axis of the Z-order grid, whose cells are 2 ** _FINEST_LEVEL standard deviations wide.
_BITS = 15
_FINEST_LEVEL = -9
# Neighbours within one grid cell's diagonal are treated as equally close and end the search early.
DISTANCE_TOLERANCE = 2.0 ** (_FINEST_LEVEL + 1)


def find_nearest_neighbours(profiles: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Return each player's ``k`` nearest same-position neighbours, ranked by ``neighbour_no``.

    The result is exact, except that the search stops early for a player whose initial neighbours
    are all within ``DISTANCE_TOLERANCE``.
    """
    candidates = (
        find_candidate_pairs(profiles, k).filter("distance <= radius").drop("radius")
    )
    return top_n_per_group(
        candidates, ["player_id"], ["distance", "neighbour_id"], k, "neighbour_no"
    )


def find_candidate_pairs(profiles: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Return candidate pairs with their ``distance`` and the player's search ``radius``."""
    points = checkpoint(_with_curve_neighbours(profiles.dropna(subset=["position"]), k))
    is_within_tolerance = F.col("radius") <= DISTANCE_TOLERANCE
    resolved_pairs = points.filter(is_within_tolerance).select(
        "point.player_id", "radius", F.inline("nearest")
    )
    return resolved_pairs.unionByName(
        _find_radius_candidates(
            points.filter(~is_within_tolerance), points.filter("!is_spare")
        )
    )


def _with_curve_neighbours(profiles: DataFrame, k: int) -> DataFrame:
    """Return each ``point`` with its ``nearest`` curve neighbours and their bounding ``radius``."""
    max_offset = 2 * k

    def build_neighbour_columns(window: WindowSpec) -> dict[str, Column]:
        profile = F.struct(*PROFILE)
        return {
            "around": F.collect_list("point").over(
                window.rowsBetween(-max_offset, max_offset)
            ),
            # Flag redundant duplicates: a player needs at most ``k`` identical profiles besides their own.
            "is_spare": profile.eqNullSafe(F.lag(profile, k + 1).over(window)),
        }

    shift = F.explode(F.sequence(F.lit(0), F.lit(_NUM_CURVES - 1))).alias("shift")
    points = profiles.select("*", F.struct("player_id", *PROFILE).alias("point"), shift)
    points = points.withColumns(
        {
            "curve": F.expr(f"BIGINT(position) * {_NUM_CURVES} + shift"),
            "code": _z_order_code("shift"),
        }
    )
    curves = Timeline.of_rows(points, ["code", *PROFILE, "player_id"], entity="curve")
    curve_top_k_sql = f"""slice(sort_array(transform(
        filter(around, other -> other.player_id != point.player_id),
        other -> ({distance("point", "other")} AS distance, other.player_id AS neighbour_id)
    )), 1, {k})"""
    merged_candidates = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list(F.expr(curve_top_k_sql))))
    )
    return (
        curves.nearby(build_neighbour_columns, max_offset)
        .rows.groupBy("position", "point")
        .agg(
            F.slice(merged_candidates, 1, k).alias("nearest"),
            F.max("is_spare").alias("is_spare"),
        )
        .withColumn("radius", F.array_max("nearest.distance"))
    )


def _z_order_code(shift: str = "0") -> Column:
    """Compute the Z-order (Morton) code by bit-interleaving the shifted grid coordinates."""
    midpoint = 1 << (_BITS - 1)
    shifted_coords = (
        f"floor((point.{n} + {shift} / {_NUM_CURVES}) * {2**-_FINEST_LEVEL})"
        for n in PROFILE
    )
    clamped_coords = [
        f"greatest(0, least({2 * midpoint - 1}, {coord} + {midpoint}))"
        for coord in shifted_coords
    ]
    # Parsing binary digits as hexadecimal spaces the bits four positions apart.
    spread_bits = [f"BIGINT(conv(bin({coord}), 16, 10))" for coord in clamped_coords]
    return F.expr(
        " + ".join(
            f"shiftleft({bits}, {axis})" for axis, bits in enumerate(spread_bits)
        )
    )


def _find_radius_candidates(queries: DataFrame, points: DataFrame) -> DataFrame:
    """Pair each query point with the other points in every leaf box that intersects its radius."""
    parent_box = f"place DIV {_BOX_SIZE} AS box"
    order_by = ["position", _z_order_code(), "point.player_id"]
    indexed_points = with_global_row_number(
        points.select("position", "point"), order_by, "place"
    ).selectExpr("position", "point", parent_box)
    bound_specs = [(agg, name) for name in PROFILE for agg in ("min", "max")]
    boxes = indexed_points.selectExpr(
        "position", "box", *(f"point.{n} AS {agg}_{n}" for agg, n in bound_specs)
    )
    n_points, levels = indexed_points.count(), []
    while _BOX_SIZE ** (len(levels) + 1) <= n_points:
        bounds = (
            F.expr(f"{agg}({agg}_{name}) AS {agg}_{name}") for agg, name in bound_specs
        )
        bounding_boxes = boxes.groupBy("position", F.col("box").alias("place")).agg(
            *bounds
        )
        boxes = checkpoint(bounding_boxes.selectExpr("*", parent_box))
        levels.append(boxes)

    squared_distances = (
        f"pow(greatest(min_{n} - seeker.{n}, seeker.{n} - max_{n}, 0), 2)"
        for n in PROFILE
    )
    # The margin prevents rounding error from excluding a point that lies exactly on the radius.
    intersects_radius = f"sqrt({' + '.join(squared_distances)}) <= radius * 1.000001"
    queries = queries.selectExpr("position", "point AS seeker", "radius", "0L AS box")
    for boxes in reversed(levels):
        intersecting = join_lookup(
            queries, boxes, ["position", "box"], "inner", boxes.count()
        ).filter(intersects_radius)
        queries = intersecting.selectExpr(
            "position", "seeker", "radius", "place AS box"
        )
    return (
        join_lookup(queries, indexed_points, ["position", "box"], "inner", n_points)
        .filter("seeker.player_id != point.player_id")
        .withColumn("distance", F.expr(distance("seeker", "point")))
        .selectExpr(
            "seeker.player_id", "radius", "distance", "point.player_id AS neighbour_id"
        )
    )
