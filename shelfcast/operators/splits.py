"""Chronological train, validation and test splits of a panel."""

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.runtime import repartition_by_keys
from shelfcast.settings import DEFAULT_WINDOW, PRODUCT_COL, SPLITS, WindowSpec


@dataclass(frozen=True)
class Period:
    """The date range of one split; an empty split has no first or last date."""

    n_days: int = 0
    first_date: dt.date | None = None
    last_date: dt.date | None = None


def validate_splits(*splits: str) -> tuple[str, ...]:
    """Return the deduplicated split names, or all three if none are given.

    Raises ``ValueError`` for an unknown name.
    """
    unknown = [name for name in splits if name not in SPLITS]
    if unknown:
        raise ValueError(f"unknown split {unknown[0]!r}; expected one of {SPLITS}")
    return tuple(dict.fromkeys(splits)) or SPLITS


def select_split(df: DataFrame, *splits: str) -> DataFrame:
    """Keep the rows whose ``split`` column matches one of the given names."""
    return df.filter(F.col("split").isin(*validate_splits(*splits)))


def drop_short_series(
    panel: DataFrame, spec: WindowSpec = DEFAULT_WINDOW, key: str = PRODUCT_COL
) -> DataFrame:
    """Drop a series from each split in which it has too few days for a single example."""
    with_day_counts = panel.withColumn(
        "_days", F.expr(f"count(*) OVER (PARTITION BY {key}, split)")
    )
    return with_day_counts.filter(f"_days >= {spec.days}").drop("_days")


class Timeline:
    """The split boundaries of a panel and the example keys derived from them.

    Only ``spans`` is needed, with one row per series holding its ``first_date`` and ``last_date``,
    so examples can be listed and counted without building the panel. The boundaries are shared by
    all series and computed over the days covered by at least one series.
    """

    def __init__(
        self,
        spans: DataFrame,
        spec: WindowSpec = DEFAULT_WINDOW,
        key: str = PRODUCT_COL,
    ) -> None:
        self.spans = spans
        self.spec = spec
        self.key = key
        self.periods = _split_into_periods(_collect_covered_days(spans), spec)

    def with_split(self, panel: DataFrame) -> DataFrame:
        """Add a ``split`` column based on each panel row's date."""
        when_clauses = " ".join(
            f"WHEN date <= {_date_literal(period.last_date)} THEN '{name}'"
            for name, period in self.periods.items()
        )
        return panel.withColumn("split", F.expr(f"CASE {when_clauses} END"))

    def stretches(self, spans: DataFrame) -> DataFrame:
        """Explode each series into one row per split that overlaps its date range.

        Adds ``split`` and the series' ``start``, ``n_rows`` and ``n_examples`` within that split.
        """
        start = "greatest(first_date, split_start)"
        n_rows = f"datediff(least(last_date, split_end), {start}) + 1"
        return (
            spans.select("*", self._period_rows())
            .filter("first_date <= split_end AND last_date >= split_start")
            .selectExpr(
                *spans.columns,
                "split",
                f"{start} AS start",
                f"{n_rows} AS n_rows",
                f"greatest({n_rows} - {self.spec.days - 1}, 0) AS n_examples",
            )
        )

    def example_keys(self, *splits: str) -> DataFrame:
        """Return the series key, first target ``date`` and ``split`` of every example."""
        first_target_date = (
            f"date_add(start, shift + {self.spec.history_window}) AS date"
        )
        # Repartitioning by the key alone would be optimized away after a groupBy on the same key.
        spans = repartition_by_keys(self.spans, self.key, "first_date")
        return (
            select_split(self.stretches(spans), *splits)
            .filter("n_examples > 0")
            .selectExpr("*", "explode(sequence(0, n_examples - 1)) AS shift")
            .selectExpr(self.key, first_target_date, "split")
        )

    def count(self, split: str) -> int:
        """Return the number of examples in a split."""
        validate_splits(split)
        return self._counts.get(split, 0)

    def profile(self) -> DataFrame:
        """Return one row per split with its date range and row, series and example counts."""
        agg_exprs = {
            "n_rows": "sum(n_rows)",
            "n_products": "count(*)",
            "n_short_products": "count_if(n_examples = 0)",
            "n_examples": "sum(n_examples)",
        }
        totals = (
            self.stretches(self.spans)
            .groupBy("split")
            .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
        )
        periods = self.spans.sparkSession.range(1, numPartitions=1).select(
            self._period_rows()
        )
        return periods.join(totals, "split", "left").selectExpr(
            "split",
            "n_days",
            "split_start AS first_date",
            "split_end AS last_date",
            *(f"coalesce({name}, 0) AS {name}" for name in agg_exprs),
        )

    @cached_property
    def _counts(self) -> dict[str, int]:
        return dict(
            self.stretches(self.spans).groupBy("split").sum("n_examples").collect()
        )

    def _period_rows(self) -> Column:
        period_structs = ", ".join(
            f"('{name}', {p.n_days}L, {_date_literal(p.first_date)}, {_date_literal(p.last_date)})"
            for name, p in self.periods.items()
        )
        return F.expr(
            f"inline(array({period_structs})) AS (split, n_days, split_start, split_end)"
        )


def _collect_covered_days(spans: DataFrame) -> list[int]:
    """Return the ordinals of all days covered by any series; collects at most one row per day."""
    days: list[int] = []
    for first_date, last_date in sorted(
        spans.groupBy("first_date").agg(F.max("last_date")).collect()
    ):
        start = (
            max(first_date.toordinal(), days[-1] + 1)
            if days
            else first_date.toordinal()
        )
        days.extend(range(start, last_date.toordinal() + 1))
    return days


def _split_into_periods(days: list[int], spec: WindowSpec) -> dict[str, Period]:
    # int() truncates the floating-point product, so 90 days at 0.7 give 62 train days, not 63.
    val_start = int(len(days) * spec.train_ratio)
    test_start = int(len(days) * (spec.train_ratio + spec.val_ratio))
    days_by_split = (days[:val_start], days[val_start:test_start], days[test_start:])
    to_date = dt.date.fromordinal
    return {
        name: (
            Period(len(split_days), to_date(split_days[0]), to_date(split_days[-1]))
            if split_days
            else Period()
        )
        for name, split_days in zip(SPLITS, days_by_split)
    }


def _date_literal(day: dt.date | None) -> str:
    return f"DATE'{day}'" if day else "CAST(NULL AS date)"
