"""Tests that the hash-based holdout split selects the expected rows without extra computation."""

import hashlib

import pytest
from formcast.models.split import TEST, in_split, with_split
from formcast.operators.strength import TeamStrengths
from formcast.plans.training import train_points_model
from formcast.sources.tables import HISTORY_TABLE
from formcast.streaming.rescoring import stream_forecast_updates
from tests.support import get_executed_plan


def test_split_matches_numeric_hash_threshold_without_hex_conversion(spark):
    keys_df = spark.range(200).selectExpr("id AS player_id", "3L AS match_seq")
    digests = [
        hashlib.md5(f"42:{player}:3".encode()).hexdigest() for player in range(200)
    ]
    normalized_hashes = [int(digest[:8], 16) / 16**8 for digest in digests]
    for test_fraction in (
        0,
        0.01,
        0.25,
        0.7,
        1,
        normalized_hashes[0],
        normalized_hashes[0] + 1e-12,
    ):
        test_df = with_split(keys_df, test_fraction).filter(in_split(TEST))
        assert "conv(" not in get_executed_plan(test_df)
        expected = [
            player
            for player, value in enumerate(normalized_hashes)
            if value < test_fraction
        ]
        assert [row.player_id for row in test_df.collect()] == expected
