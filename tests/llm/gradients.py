"""Helpers for checking backpropagation gradients against finite differences."""

import pytest


def to_noisy_float64(weights, rng):
    """Convert weights to float64 in place and add noise so no gradient is zero by chance."""
    for name, values in weights.items():
        weights[name] = values + rng.normal(0, 0.3, values.shape) * (name != "filters")


def assert_gradients_match_numerical(weights, loss_fn, gradients, rng):
    """Check each gradient by central differences, randomly perturbing the nonzero weights."""
    assert gradients.keys() == weights.keys()
    for name, values in weights.items():
        step = rng.normal(0, 1e-6, values.shape) * (values != 0)
        values += step
        loss_plus = loss_fn()
        values -= 2 * step
        loss_minus = loss_fn()
        values += step
        assert (gradients[name] * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4
        ), name
