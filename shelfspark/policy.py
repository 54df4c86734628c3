"""Decision policy configuration: the weights, thresholds, grids and date windows used by a run.

The defaults below define policy ``category-decision-v2``. Policies are validated on construction,
so invalid settings fail before a job reads any data.
"""

from __future__ import annotations

import csv
import hashlib
import io
import json
import math
from bisect import bisect_right
from collections.abc import Mapping
from dataclasses import asdict, astuple, dataclass, fields, replace
from datetime import date
from itertools import pairwise
from typing import Any, NamedTuple

# The price increase whose gross profit impact determines a band's pricing verdict.
PROBE_PRICE_MOVE = 0.05


class PolicyError(ValueError):
    """Raised when a policy is incomplete or inconsistent."""


def _require(condition: object, message: str) -> None:
    if not condition:
        raise PolicyError(message)


class Period(NamedTuple):
    """A date range, inclusive of both ends."""

    first: date
    last: date


@dataclass(frozen=True)
class PriceBands:
    """Band names in ascending price order, the boundaries between them and each band's assumed margin."""

    names: tuple[str, ...] = ("low", "mid", "mid_high", "high")
    edges: tuple[float, ...] = (25, 50, 100)
    margins: tuple[float, ...] = (0.20, 0.28, 0.35, 0.40)

    def __post_init__(self) -> None:
        _require(
            len(set(self.names)) == len(self.names) > 1,
            "price bands need at least two distinct names",
        )
        _require(
            len(self.edges) == len(self.names) - 1,
            "there must be one edge between each two bands",
        )
        _require(
            all(low < high for low, high in pairwise(self.edges)),
            "band edges must rise",
        )
        _require(
            len(self.margins) == len(self.names),
            "there must be one margin for each band",
        )
        _require(
            all(0 < margin < 1 for margin in self.margins),
            "margins must lie strictly between 0 and 1",
        )

    def with_margin_sheet(self, csv_text: str) -> PriceBands:
        """Return a copy with margins parsed from CSV text that has one row per band, in any order.

        Each row is matched to a band by its minimum price, read from the column starting with ``price_min``.
        """
        try:
            band_rates = sorted(
                (
                    bisect_right(self.edges, float(row[name])),
                    float(row["assumed_margin_rate"]),
                )
                for row in csv.DictReader(io.StringIO(csv_text))
                for name in row
                if str(name).startswith("price_min")
            )
        except (KeyError, TypeError, ValueError):
            raise PolicyError(
                "each row of a margin sheet needs a price_min and an assumed_margin_rate"
            ) from None
        _require(
            [band for band, _ in band_rates] == list(range(len(self.names))),
            "there must be one margin for each band",
        )
        return replace(self, margins=tuple(rate for _, rate in band_rates))


@dataclass(frozen=True)
class ScoreWeights:
    """The weight of each component in a SKU's score."""

    gmv: float = 0.35
    velocity: float = 0.25
    review: float = 0.25
    freight: float = 0.15

    def __post_init__(self) -> None:
        _require(
            abs(math.fsum(astuple(self)) - 1) <= 1e-9,
            "scoring weights must add up to 1",
        )


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the delisting, supply and shortlist rules."""

    delist_percentile: float = 0.15
    hard_review_floor: float = 3.0
    hard_review_min_items: int = 3
    gap_ratio: float = 1.25
    intro_review_floor: float = 4.5
    intro_seller_limit: int = 15

    def __post_init__(self) -> None:
        _require(
            0 < self.delist_percentile < 1,
            "delist_percentile must lie strictly between 0 and 1",
        )
        _require(self.gap_ratio >= 1, "gap_ratio must be at least 1")


@dataclass(frozen=True)
class PricingGrid:
    """The price moves and assumed elasticities that are combined into pricing scenarios."""

    price_moves: tuple[float, ...] = (-0.05, 0.0, 0.05)
    elasticities: tuple[float, ...] = (-0.8, -1.2, -1.6)

    def __post_init__(self) -> None:
        _require(
            PROBE_PRICE_MOVE in self.price_moves,
            f"price_moves must include {PROBE_PRICE_MOVE:+.0%}",
        )
        _require(self.elasticities, "there must be at least one elasticity")


@dataclass(frozen=True)
class PromotionWindows:
    """The promotion and baseline periods, and the divisor that converts baseline totals to weekly averages."""

    event_start: date = date(2017, 11, 20)
    event_end: date = date(2017, 11, 26)
    baseline_start: date = date(2017, 10, 23)
    baseline_end: date = date(2017, 11, 19)
    baseline_weeks: float = 4.0

    def __post_init__(self) -> None:
        _require(self.event_start <= self.event_end, "the event ends before it starts")
        _require(
            self.baseline_start <= self.baseline_end,
            "the baseline ends before it starts",
        )
        _require(self.baseline_weeks > 0, "baseline_weeks must be positive")

    @property
    def event(self) -> Period:
        return Period(self.event_start, self.event_end)

    @property
    def baseline(self) -> Period:
        return Period(self.baseline_start, self.baseline_end)

    @property
    def both(self) -> tuple[Period, Period]:
        return self.event, self.baseline


@dataclass(frozen=True)
class Policy:
    """A versioned set of decision rules. Each field maps to a top-level key of the policy file."""

    policy_version: str = "category-decision-v2"
    main_category: str = "housewares"
    benchmark_categories: tuple[str, ...] = ("bed_bath_table", "furniture_decor")
    scoring_weights: ScoreWeights = ScoreWeights()
    thresholds: Thresholds = Thresholds()
    pricing: PricingGrid = PricingGrid()
    promotion_windows: PromotionWindows = PromotionWindows()
    reconciliation_tolerance: float = 0.01
    price_bands: PriceBands = PriceBands()

    def __post_init__(self) -> None:
        _require(
            not isinstance(self.benchmark_categories, str),
            "benchmark_categories must be a list",
        )
        _require(
            self.benchmark_categories, "there must be at least one benchmark category"
        )
        _require(
            self.main_category not in self.benchmark_categories,
            "the main category can't be a benchmark",
        )

    @property
    def categories(self) -> tuple[str, ...]:
        """The main category followed by the benchmark categories."""
        return (self.main_category, *self.benchmark_categories)

    def deciding_on(self, category: str) -> Policy:
        """Return a copy with ``category`` as the main category and the remaining categories as benchmarks."""
        benchmarks = tuple(name for name in self.categories if name != category)
        return replace(self, main_category=category, benchmark_categories=benchmarks)

    @classmethod
    def from_json(cls, text: str) -> Policy:
        """Parse a policy from a JSON document. All settings except ``price_bands`` are required."""
        try:
            document = json.loads(text)
        except json.JSONDecodeError as error:
            raise PolicyError(f"policy is not valid JSON: {error}") from None
        _require(isinstance(document, Mapping), "policy must be an object")
        return _parse_value(
            cls(), {"price_bands": asdict(PriceBands()), **document}, "policy"
        )

    def to_json(self) -> str:
        """Serialise the policy to a JSON document that ``from_json`` accepts."""
        return (
            json.dumps(
                asdict(self), indent=2, ensure_ascii=False, default=date.isoformat
            )
            + "\n"
        )

    def fingerprint(self) -> dict[str, str | int]:
        """Return the SHA-256 and byte size of the ``to_json`` output, so source file formatting has no effect."""
        content = self.to_json().encode()
        return {"sha256": hashlib.sha256(content).hexdigest(), "bytes": len(content)}


def _parse_value(default: Any, value: Any, key_path: str) -> Any:
    """Validate the JSON ``value`` at ``key_path`` and convert it to match the structure of ``default``."""
    if isinstance(default, tuple):
        _require(isinstance(value, list | tuple), f"{key_path} must be a list")
        return tuple(_parse_value(default[0], item, key_path) for item in value)
    if isinstance(default, int | float):
        _require(
            isinstance(value, int | float) and math.isfinite(value),
            f"{key_path} must be a number",
        )
        return value
    if isinstance(default, str):
        _require(isinstance(value, str), f"{key_path} must be text")
        return value
    if isinstance(default, date):
        try:
            return date.fromisoformat(value)
        except (TypeError, ValueError):
            raise PolicyError(
                f"{key_path} must be a date written as YYYY-MM-DD"
            ) from None
    _require(isinstance(value, Mapping), f"{key_path} must be an object")
    field_names = [field.name for field in fields(default)]
    missing_keys = [name for name in field_names if name not in value]
    unknown_keys = [name for name in value if name not in field_names]
    _require(not missing_keys, f"{key_path} lacks {', '.join(missing_keys)}")
    # Extra top-level keys are allowed for notes; unknown keys inside a section are errors.
    _require(
        not unknown_keys or isinstance(default, Policy),
        f"{key_path} has no setting named {', '.join(unknown_keys)}",
    )
    return type(default)(
        **{
            name: _parse_value(
                getattr(default, name), value[name], f"{key_path}.{name}"
            )
            for name in field_names
        }
    )


DEFAULT_POLICY = Policy()
