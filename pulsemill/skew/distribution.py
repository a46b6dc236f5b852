"""In-memory histogram of a single group, used to compute its statistics within a task."""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np

BIN_COLUMNS = ("rows", "least", "most", "mean", "variance")

# Bins within this rank margin of a flagged bin are split with it, plus a few more on each side.
_NEARBY_SHARE = 0.002
_MAX_NEARBY_ROWS = 2000
_NEARBY_BINS = 2


@dataclass(frozen=True)
class Distribution:
    """A histogram of ascending, non-overlapping bins, with one array entry per bin.

    When a bin is too coarse for an exact result, methods return an estimate and flag the bin in
    the ``doubted`` mask, which is shared by every distribution derived from this one.
    """

    rows: np.ndarray
    least: np.ndarray
    most: np.ndarray
    mean: np.ndarray
    variance: np.ndarray
    doubted: np.ndarray

    @classmethod
    def of_bins(cls, *columns: np.ndarray) -> "Distribution":
        """Build from arrays in ``BIN_COLUMNS`` order, fixing rounding in single-value bins."""
        counts, mins, maxs, means, variances = columns
        variances = np.where(mins == maxs, 0.0, variances)
        return cls(
            counts,
            mins,
            maxs,
            means.clip(mins, maxs),
            variances,
            np.zeros(len(counts), bool),
        )

    @property
    def size(self) -> int:
        """The total number of values."""
        return int(self.rows.sum())

    def rows_below(self, subset: "Distribution") -> int:
        """Count the values below a non-empty ``subset`` returned by :meth:`within`."""
        return int(self.rows[: np.argmax(subset.rows > 0)].sum())

    def moments(self) -> tuple[float, float]:
        """Return the mean and the sample standard deviation (0 if all values are equal)."""
        nonempty = self.rows > 0
        counts = self.rows[nonempty]
        means = self.mean[nonempty]
        variances = self.variance[nonempty]
        mean = means[0] if len(means) == 1 else (counts * means).sum() / self.size
        sum_of_squares = (counts * (variances + (means - mean) ** 2)).sum()
        return float(mean), math.sqrt(sum_of_squares / max(self.size - 1, 1))

    def at_rank(self, rank: int) -> float | None:
        """Return the value at a 1-based ascending rank, or None if the rank is out of range."""
        if not 1 <= rank <= self.size:
            return None
        index = self.rows.cumsum().searchsorted(rank)
        self.doubted[index] = True
        return float(self.mean[index])

    def quantile(self, q: float) -> float | None:
        """Return the value at ascending rank ``ceil(q * size)``, or None if there is none."""
        return self.at_rank(math.ceil(Fraction(str(q)) * self.size))

    def median_distance(self, centre: float) -> float:
        """Return the median absolute deviation from ``centre``."""
        distances = np.abs(self.mean - centre)
        sort_order = distances.argsort()
        median_index = self.rows[sort_order].cumsum().searchsorted((self.size + 1) // 2)
        median = float(distances[sort_order[median_index]])
        self._doubt_where_cut(centre, lambda distance: distance > median)
        self._doubt_where_cut(centre, lambda distance: distance >= median)
        return median

    def within(self, centre: float, reach: float) -> "Distribution":
        """Return the distribution of values at most ``reach`` away from ``centre``."""
        self._doubt_where_cut(centre, lambda distance: distance > reach)
        min_distances, _ = self._distances(centre)
        return replace(self, rows=np.where(min_distances > reach, 0, self.rows))

    def too_coarse(self) -> np.ndarray:
        """Return a mask of the bins to split, all False if every result so far is exact.

        Ranks and bounds shift slightly as estimates improve, so nearby bins are included.
        """
        splittable = self.least < self.most
        if not (self.doubted & splittable).any():
            return np.zeros_like(splittable)
        ranks = self.rows.cumsum()
        margin = min(self.size * _NEARBY_SHARE, _MAX_NEARBY_ROWS)
        nearby = np.zeros_like(splittable)
        for index in np.flatnonzero(self.doubted):
            first, last = ranks.searchsorted(
                [ranks[index] - margin, ranks[index] + margin]
            )
            nearby[max(first - _NEARBY_BINS, 0) : last + _NEARBY_BINS + 1] = True
        return splittable & nearby

    def _distances(self, centre: float) -> tuple[np.ndarray, np.ndarray]:
        """Return each bin's minimum and maximum possible distance from ``centre``."""
        min_distances = np.abs(np.clip(centre, self.least, self.most) - centre)
        return min_distances, np.maximum(
            np.abs(self.least - centre), np.abs(self.most - centre)
        )

    def _doubt_where_cut(
        self, centre: float, exceeds_bound: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        """Flag the bins that straddle the bound and the last bin inside it on each side."""
        min_distances, max_distances = self._distances(centre)
        outside = np.pad(exceeds_bound(min_distances), 1)
        at_bound = exceeds_bound(max_distances) | outside[:-2] | outside[2:]
        self.doubted[at_bound & ~outside[1:-1] & (self.rows > 0)] = True
