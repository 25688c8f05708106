"""Preprocessing settings applied to the data before a model is trained."""

from dataclasses import dataclass

from formcast.functions.match import PREMIUM_PRICE
from formcast.models.split import SEED, TEST_SHARE


@dataclass(frozen=True)
class PreprocessingConfig:
    """Feature engineering and train/test split settings, saved with a model and reused in scoring.

    ``premium_threshold`` is compared with a player's price in tenths.
    """

    premium_threshold: float = PREMIUM_PRICE
    test_share: float = TEST_SHARE
    split_seed: int = SEED

    def __post_init__(self):
        if not 0 <= self.test_share < 1:
            raise ValueError("test_share must be at least 0 and below 1.")
