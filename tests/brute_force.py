"""Pure-Python reference implementations of the distributed operators, for small inputs."""

import json
import math
import statistics
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from fractions import Fraction

from pulsemill.schema import NUMBER_FIELDS, TEXT_FIELDS


def parse_payload(payload: bytes) -> list:
    """Parse the six fields of a payload; all are null unless it is a single JSON object."""
    try:
        document = json.loads(payload)
    except ValueError:
        document = None
    fields = document if isinstance(document, dict) else {}

    def parse_text(value: object) -> str | None:
        is_str_or_null = value is None or isinstance(value, str)
        return value if is_str_or_null else json.dumps(value, separators=(",", ":"))

    def parse_number(value: object) -> float | None:
        is_number = type(value) in (int, float) or value in (
            "NaN",
            "Infinity",
            "-Infinity",
        )
        return float(value) if is_number else None

    text_values = [parse_text(fields.get(name)) for name in TEXT_FIELDS]
    return text_values + [parse_number(fields.get(name)) for name in NUMBER_FIELDS]


def group_by_key(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    """Group rows by key, preserving input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def day_and_type(row: dict) -> tuple:
    """Return an event's (date, device type) grouping key for the daily aggregates."""
    return row["event_time"] and row["event_time"].date(), row["device_type"]


def is_reportable(row: dict) -> bool:
    """Check that an event has a type, a time and a positive duration. NaN counts as positive."""
    has_required_fields = None not in (
        row["device_type"],
        row["event_time"],
        row["event_duration"],
    )
    return has_required_fields and not row["event_duration"] <= 0


def is_measured(row: dict) -> bool:
    """Check that an event is reportable and has a finite duration."""
    return is_reportable(row) and math.isfinite(row["event_duration"])


def distinct(rows: Iterable[dict], column: str) -> int:
    """Count the distinct non-null values in ``column``."""
    return len({row[column] for row in rows} - {None})


def sort_nan_last(values: Iterable[float]) -> list[float]:
    """Sort values in ascending order with NaN last, as Spark does."""
    return sorted(values, key=lambda value: (math.isnan(value), value))


def nearest_rank(probability: float, size: int) -> int:
    """Return the 1-based nearest rank of a quantile among ``size`` values."""
    return math.ceil(Fraction(str(probability)) * size)


def quantile(values: Sequence[float], probability: float) -> float:
    """Return the exact quantile using the nearest-rank method."""
    return sort_nan_last(values)[nearest_rank(probability, len(values)) - 1]


def approx_quantile_candidates(
    values: Sequence[float], probability: float, accuracy: int = 10_000
) -> list[float]:
    """Return the values within a relative rank error of ``1 / accuracy`` of the exact quantile."""
    rank = nearest_rank(probability, len(values))
    tolerance = math.ceil(len(values) / accuracy)
    return sort_nan_last(values)[max(rank - tolerance - 1, 0) : rank + tolerance]


def trim_outliers(values: Sequence[float], sigmas: float = 3) -> list[float]:
    """Return the values within ``sigmas`` sample standard deviations of the mean."""
    mean = statistics.mean(values)
    max_deviation = sigmas * statistics.stdev(values)
    return [value for value in values if abs(value - mean) <= max_deviation]


def sigma_clip(values: Sequence[float]) -> tuple:
    """Trim outliers repeatedly until convergence.

    Return the number of iterations that removed values, the removed and remaining counts, and the
    mean, standard deviation and p95 of the remaining values.
    """
    remaining, iterations = values, 0
    while len(trimmed := trim_outliers(remaining)) < len(remaining):
        remaining, iterations = trimmed, iterations + 1
    moments = statistics.mean(remaining), statistics.stdev(remaining)
    return (
        iterations,
        len(values) - len(remaining),
        len(remaining),
        *moments,
        quantile(remaining, 0.95),
    )


def split_at_change_points(
    points: Sequence[tuple], min_points: int = 30
) -> list[Sequence[tuple]]:
    """Split ordered (time, level) pairs by exhaustive binary segmentation in exact arithmetic."""

    def sum_squared_errors(segment: Sequence[tuple]) -> Fraction:
        levels = [Fraction(level) for _, level in segment]
        return sum(level * level for level in levels) - sum(levels) ** 2 / len(levels)

    candidate_splits = range(min_points, len(points) - min_points + 1)
    if not candidate_splits or sum_squared_errors(points) == 0:
        return [points]
    min_cost, split = min(
        (sum_squared_errors(points[:split]) + sum_squared_errors(points[split:]), split)
        for split in candidate_splits
    )
    if min_cost > sum_squared_errors(points) / 2:
        return [points]
    return split_at_change_points(points[:split], min_points) + split_at_change_points(
        points[split:], min_points
    )
