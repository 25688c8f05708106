"""Tests for the iterative team rating jobs."""

import numpy as np
import pytest
from formcast.plans.teams import opponent_adjusted_ratings, team_goal_ratings


@pytest.mark.parametrize("job", [team_goal_ratings, opponent_adjusted_ratings])
def test_empty_input_returns_no_ratings(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
