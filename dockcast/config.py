"""Frozen defaults shared by the feature, modeling and scoring jobs.

Every job takes these as parameters; the values below are only the defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone


def utc(*args: int) -> datetime:
    """A timezone-aware UTC datetime, e.g. ``utc(2026, 1, 1)``."""
    return datetime(*args, tzinfo=timezone.utc)


@dataclass(frozen=True)
class BoostingParams:
    """Squared-loss boosted trees, in the usual (trees, rate, depth, leaf, subsample) terms."""

    n_estimators: int
    learning_rate: float
    max_depth: int
    min_samples_leaf: int
    subsample: float
    seed: int = 42

    def as_text_map(self) -> dict[str, str]:
        return {
            "n_estimators": str(self.n_estimators),
            "learning_rate": str(self.learning_rate),
            "max_depth": str(self.max_depth),
            "min_samples_leaf": str(self.min_samples_leaf),
            "subsample": str(self.subsample),
            "random_state": str(self.seed),
        }


# The ordered feature sets a model can be trained on, and the served one.
CORE_FEATURES = ("free_bikes_current", "empty_slots_current", "hour_of_day", "is_weekend")
FEATURE_SETS: dict[str, tuple[str, ...]] = {
    "core": CORE_FEATURES,
    "core_plus_capacity": CORE_FEATURES + ("capacity",),
    "core_plus_lat_lon": CORE_FEATURES + ("latitude", "longitude"),
    "core_plus_lat_lon_plus_lags": CORE_FEATURES
    + (
        "latitude",
        "longitude",
        "free_bikes_t_minus_1",
        "free_bikes_t_minus_2",
        "free_bikes_t_minus_3",
        "delta_1h",
        "delta_3h",
    ),
}
SERVED_FEATURE_SET = "core_plus_lat_lon_plus_lags"
TARGET_COLUMN = "free_bikes_next_hour"

# Boosted-tree presets: baseline, tuned and best (the served model's parameters).
GBT_PRESETS: dict[str, BoostingParams] = {
    "baseline": BoostingParams(100, 0.1, 3, 1, 1.0),
    "tuned": BoostingParams(200, 0.05, 3, 1, 1.0),
    "best": BoostingParams(200, 0.05, 3, 5, 0.8),
}

# The five explicit configurations of the boosted-tree grid search (not a cross product).
GBT_GRID: tuple[BoostingParams, ...] = (
    BoostingParams(100, 0.1, 3, 1, 1.0),
    BoostingParams(200, 0.05, 3, 1, 1.0),
    BoostingParams(300, 0.03, 3, 1, 1.0),
    BoostingParams(200, 0.05, 2, 5, 1.0),
    BoostingParams(200, 0.05, 3, 5, 0.8),
)


@dataclass(frozen=True)
class Defaults:
    """Dataset window, split bounds, lags and model settings."""

    window_start: datetime = utc(2026, 1, 1)
    window_end: datetime = utc(2026, 3, 16)
    train_end: datetime = utc(2026, 3, 11)
    val_end: datetime = utc(2026, 3, 13)
    lags: tuple[int, ...] = (1, 2, 3)
    folds: int = 3
    forest_trees: int = 100
    forest_depth: int = 12
    seed: int = 42
    max_bins: int = 128
    served_model_name: str = "gradient_boosting"
    holdout_run_name: str = "holdout"
    feature_sets: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(FEATURE_SETS))


DEFAULTS = Defaults()
