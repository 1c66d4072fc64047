"""Fourier terms for the additive model's daily, weekly and yearly seasonality."""

from __future__ import annotations

import math
from typing import NamedTuple

from linkgauge.functions.time import MINUTES_PER_DAY


class Seasonality(NamedTuple):
    name: str
    period_days: float
    order: int
    min_span_days: int


# Each seasonality's period, Fourier order and the minimum history required to enable it.
SEASONALITIES = (
    Seasonality("daily", 1, 4, 2),
    Seasonality("weekly", 7, 3, 14),
    Seasonality("yearly", 365.25, 10, 730),
)

# Term i is sin(FREQUENCIES[i] * minutes + PHASES[i]). Longer periods require more history, so the
# terms used by any series are a prefix of these lists.
FREQUENCIES = [
    2 * math.pi * harmonic / (seasonality.period_days * MINUTES_PER_DAY)
    for seasonality in SEASONALITIES
    for harmonic in range(1, seasonality.order + 1)
    for _ in ("sine", "cosine")
]
PHASES = [0.0, math.pi / 2] * (len(FREQUENCIES) // 2)
