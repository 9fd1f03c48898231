"""Sampling from a sales distribution uses a lookup table that matches binary search results."""

import numpy as np
import pytest

from shelfcast.models import distribution
from shelfcast.models.linear import linear_network


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    document = {
        "level": linear_network(rng.random((4, 2)) / 3).to_document(),
        "history_window": 3,
        "scale": 1.0,
        "correlation": np.eye(2),
        "counts": rng.integers(0, 50, (192, 20)) * (np.arange(20) % 3 > 0),
        "bin_values": np.linspace(0, 1, 20),
    }
    return distribution.SalesDistribution(document)


def test_few_draws_fall_back_to_binary_search(model, monkeypatch):
    rng = np.random.default_rng(1)
    search_sizes = []
    original_search = np.searchsorted
    inputs = rng.standard_normal((5, 2000, 2)), rng.random((2000, 3))
    expected = model(*inputs)
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda a, v: search_sizes.append(v.size) or original_search(a, v),
    )
    assert np.array_equal(model(*inputs), expected)
    assert sum(search_sizes) < expected.size / 20


def test_lookup_matches_binary_search_including_cdf_steps_and_slot_boundaries(model):
    steps = model._steps
    slot_boundaries = np.arange(192 * 1024 + 1) / 1024
    random_positions = np.random.default_rng(2).uniform(0, 192, 100_000)
    positions = np.concatenate(
        [
            steps,
            *(np.nextafter(steps, bound) for bound in (0, 192)),
            slot_boundaries,
            random_positions,
        ]
    )
    expected = model._values[np.searchsorted(steps, positions) % 20]
    assert np.array_equal(model._value_at(positions), expected)


def test_normal_cdf_matches_interpolation_inside_and_outside_grid():
    grid = distribution._Z_GRID
    z = np.concatenate([grid, np.random.default_rng(3).normal(0, 4, 100_000)])
    expected = np.interp(z, grid, distribution._NORMAL_CDF)
    assert abs(distribution._normal_cdf(z) - expected).max() < 1e-15
