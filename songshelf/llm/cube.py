"""Flight and landing phases of cube-method balanced sampling (Deville and Tillé, 2004) for a single bucket.

Both phases balance on two totals: the expected sample size and the expected sum of the sampled units' sizes.
"""

import numpy as np

MAX_LANDING_UNITS = 8
_EPSILON = 1e-9


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``MAX_LANDING_UNITS`` are undecided, preserving both totals.

    Any three undecided units have a direction in the null space of the two constraints. Each triple moves forwards or
    backwards along it until one probability reaches a bound. The sign is drawn so that expectations are preserved.
    """
    probs = probs.copy()
    while len(undecided := _undecided_units(probs)) > MAX_LANDING_UNITS:
        num_triples = min(len(undecided) // 3, len(undecided) - MAX_LANDING_UNITS)
        triples = rng.permutation(undecided)[: 3 * num_triples].reshape(num_triples, 3)
        current_probs = probs[triples]
        direction = _null_space_directions(sizes[triples])
        forwards = _max_step_sizes(current_probs, direction)
        backwards = _max_step_sizes(current_probs, -direction)
        step = np.where(
            rng.random(num_triples) * (forwards + backwards) < backwards,
            forwards,
            -backwards,
        )
        new_probs = current_probs + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(new_probs - new_probs.round()) < _EPSILON,
            new_probs.round(),
            new_probs,
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the probabilities left undecided by the flight phase, minimizing the balancing error.

    Total size takes priority: a count error of one unit costs the same as a size error of a tenth of the mean size.
    """
    units = rng.permutation(_undecided_units(probs))
    if not len(units):
        return probs
    roundings = (np.arange(1 << len(units))[:, None] >> np.arange(len(units))) & 1
    deltas = roundings - probs[units]
    cost = (deltas @ sizes[units] / max(sizes[units].mean(), 1)) ** 2 + (
        deltas.sum(axis=1) / 10
    ) ** 2
    rounded_probs = probs.copy()
    rounded_probs[units] = roundings[cost.argmin()]
    return rounded_probs


def _undecided_units(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _null_space_directions(sizes: np.ndarray) -> np.ndarray:
    """For each row of three sizes, return a vector orthogonal to both that row and (1, 1, 1)."""
    directions = np.cross(sizes, np.ones(3))
    directions[~directions.any(axis=1)] = (1, -1, 0)
    return directions


def _max_step_sizes(probs: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Return the largest step along each row's direction that stays within the unit cube."""
    with np.errstate(divide="ignore"):
        return (np.where(directions > 0, 1 - probs, probs) / np.abs(directions)).min(
            axis=1
        )
