"""Model configuration: source census columns, income tiers and scoring parameters."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from fractions import Fraction

BLOCK_GROUP_COL = "census_block_group"
YEAR_COL = "acs_year"
GRAIN = (BLOCK_GROUP_COL, YEAR_COL)
TIER_AND_YEAR = ("income_tier", YEAR_COL)

HIGH_RISK = "High Risk"
LOW_RISK = "Low Risk"
ALL_TIERS = "All tiers"

RATE_DECIMALS = 2
SCORE_DECIMALS = 1
WEIGHT_DECIMALS = 6
DEFAULT_SEED = 42


@dataclass(frozen=True)
class IncomeBracket:
    """A bracket of the household income distribution. The top bracket has no upper bound."""

    cell_no: int
    start: int
    end: int | None

    @property
    def cell(self) -> str:
        return f"b19001e{self.cell_no}"


# The sixteen published household income brackets, in dollars.
INCOME_BRACKETS = (
    IncomeBracket(2, 0, 10_000),
    IncomeBracket(3, 10_000, 15_000),
    IncomeBracket(4, 15_000, 20_000),
    IncomeBracket(5, 20_000, 25_000),
    IncomeBracket(6, 25_000, 30_000),
    IncomeBracket(7, 30_000, 35_000),
    IncomeBracket(8, 35_000, 40_000),
    IncomeBracket(9, 40_000, 45_000),
    IncomeBracket(10, 45_000, 50_000),
    IncomeBracket(11, 50_000, 60_000),
    IncomeBracket(12, 60_000, 75_000),
    IncomeBracket(13, 75_000, 100_000),
    IncomeBracket(14, 100_000, 125_000),
    IncomeBracket(15, 125_000, 150_000),
    IncomeBracket(16, 150_000, 200_000),
    IncomeBracket(17, 200_000, None),
)


def get_bracket_columns(start: float = 0, end: float = float("inf")) -> tuple[str, ...]:
    """Return the columns of the brackets whose lower bound, in dollars, is in `[start, end)`."""
    return tuple(
        bracket.cell for bracket in INCOME_BRACKETS if start <= bracket.start < end
    )


@dataclass(frozen=True)
class Rate:
    """A percentage computed from two counts. All three fields are column names."""

    name: str
    numerator: str
    denominator: str


@dataclass(frozen=True)
class TopicSpec:
    """The columns and rows that the model selects from one subject table.

    `renamed` columns preserve nulls, while `summed` columns treat null as 0. If `universe` is set,
    the topic includes only rows where that column is greater than 0.
    """

    subject: str
    renamed: Mapping[str, str]
    summed: Mapping[str, Sequence[str]] = field(default_factory=dict)
    universe: str | None = None
    rate: Rate | None = None

    @property
    def cells(self) -> list[str]:
        """The distinct source columns that the topic reads."""
        columns = [self.universe] if self.universe else []
        columns += self.renamed.values()
        columns += [column for group in self.summed.values() for column in group]
        return list(dict.fromkeys(columns))

    @property
    def unfiltered(self) -> TopicSpec:
        """A copy of this spec without the universe filter."""
        return replace(self, universe=None)

    def cells_of(self, column: str) -> Sequence[str]:
        """Return the source columns that an output column is derived from."""
        return self.summed.get(column) or [self.renamed[column]]


# American Community Survey (ACS) source columns for each topic.
INCOME = TopicSpec(
    subject="b19",
    universe="b19001e1",
    renamed={"median_hh_income": "b19013e1", "hh_total": "b19001e1"},
    summed={
        "hh_under_25k": get_bracket_columns(0, 25_000),
        "hh_25k_to_50k": get_bracket_columns(25_000, 50_000),
        "hh_50k_to_100k": get_bracket_columns(50_000, 100_000),
        "hh_over_100k": get_bracket_columns(100_000),
    },
)
LABOR = TopicSpec(
    subject="b23",
    universe="b23025e1",
    renamed={
        "pop_16_and_over": "b23025e1",
        "labor_force": "b23025e2",
        "unemployed": "b23025e5",
    },
    rate=Rate("unemployment_rate_pct", "unemployed", "labor_force"),
)
RENTERS = TopicSpec(
    subject="b25",
    renamed={"renter_hh_total": "b25070e1"},
    summed={
        "rent_burdened_30_plus": ("b25070e9", "b25070e10"),
        "rent_severely_burdened": ("b25070e10",),
    },
    rate=Rate("rent_burden_rate_pct", "rent_burdened_30_plus", "renter_hh_total"),
)
INSURANCE = TopicSpec(
    subject="b27",
    universe="b27010e1",
    renamed={"insurance_universe": "b27010e1"},
    summed={"uninsured_working_age": ("b27010e17", "b27010e33")},
    rate=Rate("uninsured_rate_pct", "uninsured_working_age", "insurance_universe"),
)
POVERTY = TopicSpec(
    subject="b17",
    renamed={"poverty_universe": "b17001e1", "below_poverty": "b17001e2"},
    rate=Rate("poverty_rate_pct", "below_poverty", "poverty_universe"),
)
OWNERS = TopicSpec(
    subject="b25",
    renamed={"owner_hh_total": "b25091e1"},
    summed={"owner_burdened": ("b25091e9", "b25091e10")},
    rate=Rate("owner_burden_rate_pct", "owner_burdened", "owner_hh_total"),
)


@dataclass(frozen=True)
class Tiers:
    """Income tiers in ascending order. Each bound is the next tier's inclusive lower bound."""

    bounds: tuple[int, ...] = (25_000, 50_000, 100_000)
    labels: tuple[str, ...] = (
        "Tier 1: Under $25k",
        "Tier 2: $25k-$50k",
        "Tier 3: $50k-$100k",
        "Tier 4: $100k+",
    )

    def __post_init__(self) -> None:
        if not self.bounds or list(self.bounds) != sorted(set(self.bounds)):
            raise ValueError(f"Tier bounds must rise, but are {self.bounds}")
        if len(self.labels) != len(self.bounds) + 1:
            raise ValueError("Tiers need one more label than bounds")

    @property
    def poorest(self) -> str:
        return self.labels[0]

    @property
    def richest(self) -> str:
        return self.labels[-1]


@dataclass(frozen=True)
class ScoreComponent:
    """A weighted rate in the score. A rate of `scale` percent contributes `100 * weight` points."""

    name: str
    rate: str
    scale: int
    weight: float

    def __post_init__(self) -> None:
        if 10**WEIGHT_DECIMALS % Fraction(str(self.weight)).denominator:
            raise ValueError(
                f"A weight can have {WEIGHT_DECIMALS} decimals, but is {self.weight}"
            )

    @property
    def points_per_percent(self) -> Fraction:
        """The exact coefficient of the rate."""
        return 100 * Fraction(str(self.weight)) / self.scale


@dataclass(frozen=True)
class Scoring:
    """The adversity score's components and its inclusive high-risk threshold."""

    components: tuple[ScoreComponent, ...] = (
        ScoreComponent("unemployment", "unemployment_rate_pct", scale=30, weight=0.33),
        ScoreComponent("rent", "rent_burden_rate_pct", scale=80, weight=0.33),
        ScoreComponent("uninsured", "uninsured_rate_pct", scale=50, weight=0.34),
    )
    threshold: float = 50

    def with_weights(self, weights: Sequence[float]) -> Scoring:
        """Return a copy with new weights, given in component order."""
        if len(weights) != len(self.components):
            raise ValueError(
                f"Expected {len(self.components)} weights, got {len(weights)}"
            )
        reweighted = (replace(c, weight=w) for c, w in zip(self.components, weights))
        return replace(self, components=tuple(reweighted))


@dataclass(frozen=True)
class Model:
    """All settings that determine the fact table's contents. Override with `dataclasses.replace`.

    A block group is reliable enough to score when it has more than `min_households` households.
    """

    years: tuple[int, ...] = (2019, 2020)
    tiers: Tiers = Tiers()
    scoring: Scoring = Scoring()
    min_households: int = 50
    income: TopicSpec = INCOME
    labor: TopicSpec = LABOR
    renters: TopicSpec = RENTERS
    insurance: TopicSpec = INSURANCE
    poverty: TopicSpec = POVERTY
    owners: TopicSpec = OWNERS

    def __post_init__(self) -> None:
        if not self.years or list(self.years) != sorted(set(self.years)):
            raise ValueError(f"Years must rise, but are {self.years}")

    def for_years(self, *years: int) -> Model:
        """Return a copy restricted to the given years, so other years' tables are not read."""
        return replace(self, years=tuple(sorted(set(years))))

    def fact_settings(self) -> str:
        """Serialize the settings that affect a year's rows to JSON, stored with the fact table."""
        settings = {
            "tiers": self.tiers,
            "points": {
                c.rate: str(c.points_per_percent) for c in self.scoring.components
            },
            "threshold": float(self.scoring.threshold),
            "min_households": self.min_households,
            "topics": self.fact_topics,
        }
        return json.dumps(settings, default=asdict, sort_keys=True)

    @property
    def first_year(self) -> int:
        return self.years[0]

    @property
    def last_year(self) -> int:
        return self.years[-1]

    @property
    def compared_years(self) -> tuple[int, int]:
        """The first and last year, for jobs that compare the two."""
        if len(self.years) < 2:
            raise ValueError(
                f"A comparison needs two years, but the model has only {self.years}"
            )
        return self.first_year, self.last_year

    @property
    def fact_topics(self) -> tuple[TopicSpec, ...]:
        return (self.income, self.labor, self.renters, self.insurance)

    @property
    def topics(self) -> tuple[TopicSpec, ...]:
        return (*self.fact_topics, self.poverty, self.owners)


DEFAULT_MODEL = Model()
