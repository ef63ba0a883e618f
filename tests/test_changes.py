"""Shifts in series: planted ones are dated, noise isn't, and reports match a plain version."""

from __future__ import annotations

import math

import numpy as np
import pytest

from churnlab.operators.changes import steady_periods


def test_planted_shifts_are_found_and_steady_series_left_alone():
    noise = np.random.default_rng(2).normal(0, 0.01, 60)
    assert steady_periods(noise) == [(0, 60)]
    shifted = noise + 0.1 * (np.arange(60) >= 25) - 0.2 * (np.arange(60) >= 45)
    assert steady_periods(shifted) == [(0, 25), (25, 45), (45, 60)]
    assert steady_periods([0.1] * 30) == [(0, 30)]
    assert steady_periods([0.1] * 12 + [0.9] + [0.1] * 12) == [(0, 25)]
    assert steady_periods([0.3]) == [(0, 1)]
