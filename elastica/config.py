"""Parameters and defaults of the pricing operators, as frozen dataclasses."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class PriceLimits:
    """Business limits; a null limit in a policy table falls back to these."""

    min_price: float = 5.0
    max_price: float = 50.0
    max_change: float = 0.2
    break_even_price: float = 8.0
    base_price: float = 15.0
    competitor_weight: float = 0.3

    def with_cap(self, max_change: float) -> "PriceLimits":
        return PriceLimits(
            self.min_price,
            self.max_price,
            max_change,
            self.break_even_price,
            self.base_price,
            self.competitor_weight,
        )


# Default limits of the daily optimiser and of the forecast-driven pricing job
# (the latter allows a 30% daily move).
OPTIMIZER_LIMITS = PriceLimits()
PIPELINE_LIMITS = PriceLimits(max_change=0.3)


@dataclass(frozen=True)
class ElasticityPriors:
    """Independent priors of ``q = alpha + beta * price (+ gamma * sunny)``."""

    alpha_mean: float = 100.0
    alpha_sd: float = 20.0
    beta_mean: float = -2.0
    beta_sd: float = 1.0
    gamma_mean: float = 10.0
    gamma_sd: float = 5.0
    sigma_scale: float = 10.0  # HalfNormal scale of the noise sd


@dataclass(frozen=True)
class ForecastSettings:
    horizon: int = 7
    season: int = 7
    level: float = 0.9
    min_rows: int = 30


@dataclass(frozen=True)
class AnomalySettings:
    contamination: float = 0.05
    windows: tuple[int, ...] = (3, 7, 14)
    knn_k: int = 5
    lof_k: int = 20
    n_trees: int = 100
    max_samples: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0.0 < self.contamination < 0.5:
            raise ValueError("contamination must lie in (0, 0.5)")


# Confidence presets: (high, medium) thresholds, both inclusive.
CONFIDENCE_PRESETS: dict[str, tuple[float, float]] = {
    "conservative": (0.95, 0.80),
    "balanced": (0.90, 0.70),
    "aggressive": (0.80, 0.60),
}


@dataclass(frozen=True)
class ConfidenceWeights:
    forecast: float = 0.4
    elasticity: float = 0.4
    anomaly: float = 0.2


@dataclass(frozen=True)
class ServiceDefaults:
    """Values a published recommendation uses when a number is missing."""

    current_price: float = 15.0
    missing_width: float = 50.0
    missing_demand: float = 100.0
    extra: dict = field(default_factory=dict)
