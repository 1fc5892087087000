"""Layer 2: staging views. They are not materialized, and log data quality checks on creation."""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, Row, SparkSession

from blocklens.config import DEFAULT_MODEL, Model
from blocklens.operators import checks
from blocklens.operators.copies import expand_copies
from blocklens.operators.income import unpivot_estimates
from blocklens.plans.layers import CountedDataset, Layers, log_report

__all__ = [
    "income_brackets",
    "labor_housing",
    "health_geo",
    "poverty_rate",
    "owner_burden",
    "income_cells_long",
    "query_views",
]

log = logging.getLogger(__name__)

# Temp views are session-scoped. This lock stops another thread from pointing them at a different
# source between view registration and query analysis.
_view_lock = threading.RLock()


def income_brackets(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Create the view of households by income band, with each block group's income tier."""
    return define_income_view(Layers(spark, source, model)).rows


def labor_housing(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Create the view of each block group's unemployment rate and rent burden."""
    return define_labor_view(Layers(spark, source, model)).rows


def health_geo(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Create the view of each block group's uninsured rate, state, county and centroid."""
    return define_health_view(Layers(spark, source, model)).rows


def poverty_rate(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compute the poverty rate for each block group."""
    return Layers(spark, source, model).topic_rates(model.poverty)


def owner_burden(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Compute the share of cost-burdened homeowners in each block group."""
    return Layers(spark, source, model).topic_rates(model.owners)


def income_cells_long(
    spark: SparkSession, source: str, *, model: Model = DEFAULT_MODEL
) -> DataFrame:
    """Unpivot the wide income tables to one row per estimate, with its margin of error."""
    return unpivot_estimates(
        Layers(spark, source, model).census.vintages(model.income.subject)
    )


def query_views(
    spark: SparkSession,
    source: str,
    *,
    statement: str = "SELECT * FROM national_summary",
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Register the raw tables, staging views and marts as temp views and run a SQL statement."""
    layers = Layers(spark, source, model)
    views = {
        **layers.census.tables(layers.census.all_names()),
        "income_brackets": layers.income,
        "labor_housing": layers.labor,
        "health_geo": layers.health,
        "scored_fact": layers.fact,
        "national_summary": layers.summary,
    }
    with _view_lock:
        for name, df in views.items():
            create_temp_view(df, name)
        return spark.sql(statement)


def create_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Expand the row copies in `df`, register the result as a temp view and return it."""
    expanded_df = expand_copies(df)
    with _view_lock:
        expanded_df.createOrReplaceTempView(name)
    return expanded_df


def define_income_view(layers: Layers) -> CountedDataset:
    """Create or replace the `income_brackets` view and log its row, tier and null median counts."""
    stats = log_report(
        "income_brackets by tier and year", checks.income_figures(layers.income)
    )
    log.info(
        "income_brackets has %d null medians", sum(row.null_medians for row in stats)
    )
    return _create_counted_view("income_brackets", layers.income, stats)


def define_labor_view(layers: Layers) -> CountedDataset:
    """Create or replace the `labor_housing` view and log its row count and mean rates."""
    stats = log_report("labor_housing by year", checks.labor_figures(layers.labor))
    return _create_counted_view("labor_housing", layers.labor, stats)


def define_health_view(layers: Layers) -> CountedDataset:
    """Create or replace the `health_geo` view and log its row count, mean rate and state count."""
    stats = log_report(
        "health_geo by year", checks.health_figures(layers.health), hide=["states"]
    )
    log.info(
        "health_geo covers %d states",
        len({state for row in stats for state in row.states}),
    )
    return _create_counted_view("health_geo", layers.health, stats)


def _create_counted_view(name: str, df: DataFrame, stats: list[Row]) -> CountedDataset:
    view = CountedDataset(
        create_temp_view(df, name), sum(row.cbg_count for row in stats)
    )
    log.info("%s has %d rows", name, view.row_count)
    return view
