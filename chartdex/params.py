"""Model parameters, as frozen dataclasses with the defaults the index uses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RevenueParams:
    """Estimated daily revenue (EDR) model.

    dau = alpha * avg_ccu; pcr = clip(base_rate * ln(1 + offers), pcr_floor, pcr_cap);
    premium = gamma * dau * engagement, engagement = clip(scale * 0.5 * rates, 0, cap).
    """

    alpha: float = 20.0
    base_rate: float = 0.01
    gamma: float = 0.02
    pcr_floor: float = 0.001
    pcr_cap: float = 0.05
    engagement_scale: float = 50.0
    engagement_cap: float = 1.5


@dataclass(frozen=True)
class RollingParams:
    """Rolling features; windows count observations, not calendar days."""

    mean_window: int = 7
    mean_min_periods: int = 3
    vol_window: int = 14
    vol_min_periods: int = 2
    ema_fast: int = 7
    ema_slow: int = 30


@dataclass(frozen=True)
class RebalanceParams:
    """Constituent selection. Score weights are level, momentum and risk."""

    n_constituents: int = 100
    enter_rank: int = 90
    exit_rank: int = 130
    min_coverage_7d: float = 0.0
    w_level: float = 0.65
    w_momentum: float = 0.25
    w_risk: float = -0.10
    max_staleness_days: int | None = None


@dataclass(frozen=True)
class IndexParams:
    """Index level chaining."""

    base_level: float = 1000.0
    eps: float = 1.0


@dataclass(frozen=True)
class KeywordParams:
    """Title keyword mining."""

    min_n: int = 1
    max_n: int = 3
    min_count: int = 2
    threshold: float = 0.8
    min_phrase_count: int = 3


@dataclass(frozen=True)
class FreshnessParams:
    """Timed attribute caches: a value is fresh for ttl_days after its fetch."""

    ttl_days: int = 7
