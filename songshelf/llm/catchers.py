"""Online detection of periodic runs in a word stream, using dyadic square catchers.

A square (tandem repeat) is a word sequence immediately followed by a copy of itself. The first half of a square with
period p contains a full aligned block of 2^k words, where p / 4 < 2^k <= p / 2. Each completed block therefore gets a
catcher, which checks whether it recurs as the suffix within the next 4 * 2^k words. Only a few per size are active.

A match gives a candidate period, and extending it backwards gives the position where its square would end. A completed
square opens a run. Each subsequent word that matches the period extends the run, and the first mismatch closes it.
Words are compared exactly, so hash collisions cannot cause false matches.
"""

from array import array
from collections import defaultdict
from collections.abc import Hashable, Iterable
from itertools import count, pairwise
from typing import NamedTuple

# Lifetime of a catcher, as a multiple of its block size.
_REACH = 4
_WORD_BYTES = array("I").itemsize


class Run(NamedTuple):
    """A maximal repetition of ``length`` words from index ``start``, with minimal period ``period``."""

    start: int
    length: int
    period: int


class RunDetector:
    """Detects runs of at least ``min_length`` words and ``min_repeats`` periods, emitting each as soon as it ends."""

    def __init__(self, min_length: int, min_repeats: int):
        if min_length < 6 or min_repeats < 2:
            raise ValueError(
                f"A run has at least 6 words and 2 repeats, not {min_length} and {min_repeats}"
            )
        self._min_length = min_length
        self._min_repeats = min_repeats
        # In any qualifying run, at least this many words recur one period later. This sets the smallest block needed.
        min_match_length = min_length - min_length // min_repeats
        self._least_block = _floor_power_of_two((min_match_length + 1) // 2)
        self._numbers: dict[Hashable, int] = {}
        self._words = array("I")
        self._packed = bytearray()
        # Blocks with the same end position share a catcher, which is only checked when their last bigram recurs.
        self._catchers: dict[tuple[int, int], list[int]] = defaultdict(list)
        self._due_squares: dict[int, dict[int, int]] = defaultdict(dict)
        self._open_runs: dict[int, int] = {}

    def extend(self, words: Iterable[Hashable]) -> list[Run]:
        """Append words to the stream and return the runs they close."""
        previous_size, closed_runs = len(self._words), []
        word_ids = array(
            "I", map(self._numbers.setdefault, words, count(previous_size))
        )
        self._words.extend(word_ids)
        self._packed.extend(word_ids.tobytes())
        catchers = self._catchers
        pending = self._due_squares
        open_runs = self._open_runs
        block_size = self._least_block
        start = max(previous_size - 1, 0)
        for size, bigram in enumerate(pairwise(self._words[start:]), start + 2):
            if open_runs:
                closed_runs += self._advance_runs(size)
            if bigram in catchers:
                self._catch(catchers[bigram], size)
            if size in pending:
                self._open_squares(size)
            if not size % block_size:
                catchers[bigram].append(size)
        return closed_runs

    def finish(self) -> list[Run]:
        """Close and return the runs that extend to the end of the stream."""
        return self._close(list(self._open_runs), len(self._words))

    def _advance_runs(self, size: int) -> list[Run]:
        words, last = self._words, size - 1
        mismatched_periods = [
            period for period in self._open_runs if words[last] != words[last - period]
        ]
        return mismatched_periods and self._close(mismatched_periods, last)

    def _close(self, periods: list[int], end: int) -> list[Run]:
        starts = map(self._open_runs.pop, periods)
        runs = [
            Run(start, end - start, period) for start, period in zip(starts, periods)
        ]
        return [
            run
            for run in runs
            if run.length >= max(self._min_length, self._min_repeats * run.period)
        ]

    def _catch(self, block_ends: list[int], size: int) -> None:
        """Match the suffix against the active catchers' blocks and schedule candidate squares for verification."""
        block_ends[:] = [
            end for end in block_ends if size - end < _REACH * (end & -end)
        ]
        for end in block_ends:
            period = size - end
            if self._repeats_open_run(period, size):
                continue
            block_size = max(self._least_block, _floor_power_of_two(period) // 2)
            if self._recurs(end - block_size, block_size, period):
                start = self._reach_back(end - block_size, period)
                self._due_squares[max(size, start + 2 * period)][period] = start

    def _open_squares(self, size: int) -> None:
        for period, start in sorted(self._due_squares.pop(size).items()):
            if not self._repeats_open_run(period, size) and self._recurs(
                start, size - period - start, period
            ):
                self._open_runs[period] = start

    def _repeats_open_run(self, period: int, size: int) -> bool:
        """Check whether the last ``period`` words are full periods of an open run, making their square redundant."""
        for run_period, start in self._open_runs.items():
            if not period % run_period and start <= size - period:
                return True
        return False

    def _recurs(self, start: int, length: int, period: int) -> bool:
        """Check whether ``length`` words from ``start`` recur one period later (zero-copy, short-circuiting)."""
        words = memoryview(self._packed)[
            _WORD_BYTES * start : _WORD_BYTES * (start + length)
        ]
        return self._packed.startswith(words, _WORD_BYTES * (start + period))

    def _reach_back(self, start: int, period: int) -> int:
        """Extend a match backwards from ``start`` using exponential search and return its first index."""
        step = 1
        while step <= start and self._recurs(start - step, step, period):
            start, step = start - step, 2 * step
        while step := step // 2:
            if step <= start and self._recurs(start - step, step, period):
                start -= step
        return start


def _floor_power_of_two(limit: int) -> int:
    """Return the largest power of two that does not exceed ``limit``."""
    return 1 << (limit.bit_length() - 1)
