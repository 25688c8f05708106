"""Check nearest neighbours and archetype clustering against brute-force results."""

import numpy as np
import pandas as pd
import pytest

from formcast.operators.keyed import SLICE_ROWS_SETTING
from formcast.operators.neighbours import (
    DISTANCE_TOLERANCE,
    find_candidate_pairs,
    find_nearest_neighbours,
)
from formcast.operators.profiles import PROFILE
from formcast.plans.players import player_archetypes, similar_players
from formcast.plans.players_sql import UNSCALED_PROFILES
from tests.support import configured, match, collect_sorted_rows, run_sql, write_tables

PROFILE_COLUMNS = list(PROFILE)


def load_profiles(data_dir):
    profiles = run_sql(data_dir, UNSCALED_PROFILES).to_pandas()
    profiles[PROFILE_COLUMNS] = (
        profiles[PROFILE_COLUMNS] - profiles[PROFILE_COLUMNS].mean()
    ) / profiles[PROFILE_COLUMNS].std(ddof=0)
    return profiles.set_index("player_id")


def assert_exact_neighbours(neighbours, profiles):
    neighbours = neighbours.toPandas().sort_values("neighbour_no")
    neighbours_by_player = dict(list(neighbours.groupby("player_id")))
    for _, peers in profiles.groupby("position"):
        vectors = peers[PROFILE_COLUMNS].to_numpy()
        for player_id, vector in zip(peers.index, vectors):
            distances = pd.Series(
                np.linalg.norm(vectors - vector, axis=1), peers.index
            ).drop(player_id)
            actual = neighbours_by_player.pop(player_id, neighbours[:0])
            expected_distances = np.sort(distances)[:5]
            tolerance = (
                DISTANCE_TOLERANCE
                if (expected_distances <= DISTANCE_TOLERANCE).all()
                else 1e-9
            )
            assert list(actual.neighbour_no) == list(
                range(1, len(expected_distances) + 1)
            )
            assert actual.neighbour_id.is_unique
            np.testing.assert_allclose(
                actual.distance, distances[actual.neighbour_id], atol=1e-9
            )
            np.testing.assert_allclose(
                actual.distance, expected_distances, atol=tolerance
            )
    assert not neighbours_by_player


def test_neighbours_handle_duplicates_outliers_and_small_position_groups(spark):
    rng = np.random.default_rng(3)
    vectors = np.vstack(
        [
            np.zeros((300, 4)),
            rng.normal(1, 1e-4, (100, 4)),
            rng.normal(0, 1, (400, 4)),
            rng.normal(0, 500, (12, 4)),
        ]
    )
    profiles = (
        pd.DataFrame(vectors, columns=PROFILE_COLUMNS)
        .assign(position=1)
        .rename_axis("player_id")
    )
    profiles.loc[[0, 500, 811], "position"] = 2
    profiles.loc[501, "position"] = 3
    with configured(spark, {SLICE_ROWS_SETTING: "50"}):
        neighbours_df = find_nearest_neighbours(
            spark.createDataFrame(profiles.reset_index())
        )
        assert_exact_neighbours(neighbours_df, profiles)


def test_candidate_pairs_scale_near_linearly_with_player_count(spark):
    def count_pairs_per_player(num_players):
        vectors = np.random.default_rng(0).standard_t(3, (num_players, 4)) * [
            1,
            1,
            0.01,
            0,
        ]
        profiles = pd.DataFrame(vectors, columns=PROFILE_COLUMNS).assign(
            position=1, player_id=range(num_players)
        )
        return (
            find_candidate_pairs(spark.createDataFrame(profiles)).count() / num_players
        )

    assert count_pairs_per_player(20_000) < 1.3 * count_pairs_per_player(2_000) < 100


def test_archetypes_converge_to_compact_clusters(spark, sample_dir, tmp_path):
    assignments = (
        player_archetypes(spark, sample_dir, tmp_path).toPandas().set_index("player_id")
    )
    profiles = load_profiles(sample_dir)
    assert sorted(assignments.index) == sorted(profiles.index)
    vectors = profiles.loc[assignments.index, PROFILE_COLUMNS]
    centroids = vectors.groupby(assignments.archetype).mean()
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == list(range(8))
    np.testing.assert_allclose(
        assignments.distance,
        distances[range(len(assignments)), assignments.archetype],
        atol=1e-9,
    )
    assert (assignments.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (assignments.distance**2).sum() <= 0.35 * (vectors**2).to_numpy().sum()
    saved_centroids = pd.read_parquet(
        tmp_path / "archetype_centres.parquet"
    ).sort_values("archetype")
    np.testing.assert_allclose(saved_centroids[PROFILE_COLUMNS], centroids, atol=1e-9)
    assert saved_centroids.n_players.sum() == len(assignments)


def test_identical_players_form_one_archetype(spark, tmp_path):
    history = [
        match(player_id, 0, minutes=30, total_points=1) for player_id in (1, 2, 3)
    ]
    archetypes_df = player_archetypes(
        spark, write_tables(tmp_path, match_history=history)
    )
    assert collect_sorted_rows(archetypes_df) == [(1, 0, 0.0), (2, 0, 0.0), (3, 0, 0.0)]


@pytest.mark.parametrize("job", [similar_players, player_archetypes])
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
