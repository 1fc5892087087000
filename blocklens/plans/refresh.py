"""Full and incremental (per-year) warehouse refresh jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from blocklens.config import DEFAULT_MODEL, BLOCK_GROUP_COL, YEAR_COL, Model
from blocklens.functions.exact import to_wide_decimal
from blocklens.functions.scoring import IS_HIGH_RISK
from blocklens.functions.sql import (
    Sql,
    explode_records,
    literal,
    to_named_columns,
    quoted,
)
from blocklens.operators.change import PROFILE_COLUMNS, upsert_profile
from blocklens.operators.fact import FACT_SCHEMA
from blocklens.operators.measures import ROW_COUNT, Total, count_where, summarize
from blocklens.operators.staging import union_all
from blocklens.plans import marts, staging
from blocklens.plans.ingest import stage_changed_tables
from blocklens.plans.layers import CountedDataset, Layers, log_report
from blocklens.session import in_parallel
from blocklens.sources.census import CensusTables
from blocklens.sources.scratch import discard, materialize
from blocklens.sources.tables import Table, VersionedTable
from blocklens.sources.warehouse import Warehouse

__all__ = [
    "full_refresh",
    "refresh_changed_years",
    "load_vintage",
    "append_vintage",
    "upsert_current_profile",
]

_VIEW_BUILDERS = {
    "income_brackets": staging.define_income_view,
    "labor_housing": staging.define_labor_view,
    "health_geo": staging.define_health_view,
}


def full_refresh(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Refresh all three layers, from the source tables to both marts, and return an inventory.

    Fails before writing anything if a required cell is missing. After any other failure, rerun with
    the same target: fully staged tables are reused and the rest is rebuilt. Downstream layers read
    only the staged tables.
    """
    census = CensusTables(spark, source, model.years)
    census.check_cells(*model.fact_topics)
    warehouse = Warehouse.open(spark, target)
    staged_tables = stage_changed_tables(census, warehouse)

    layers = Layers(spark, warehouse.root.path, model).open_tables(*model.fact_topics)
    lazy_dfs = dict(zip(_VIEW_BUILDERS, layers.staged))
    layers.store_joins()
    views = in_parallel(
        spark, lambda name: _VIEW_BUILDERS[name](layers), _VIEW_BUILDERS
    )
    # The checks and fact table share the materialized joins, but the final views use lazy plans.
    for name, df in lazy_dfs.items():
        staging.create_temp_view(df, name)

    fact = marts.store_checked_fact(layers, warehouse)
    summary = marts.store_summary(fact.rows, warehouse)
    summary_rows = log_report("national_summary", summary)
    mart_tables = {
        "scored_fact": fact,
        "national_summary": CountedDataset(summary, len(summary_rows)),
    }

    inventory = explode_records(
        {
            "layer": layer,
            "object_name": literal(name),
            "row_count": f"{dataset.row_count}L",
            "column_count": len(dataset.rows.columns),
        }
        for layer, datasets in enumerate((staged_tables, views, mart_tables), start=1)
        for name, dataset in datasets.items()
    )
    single_row_df = spark.range(1, numPartitions=1)
    return Table(warehouse.reports / "refresh_inventory").replace(
        single_row_df.select(inventory)
    )


def refresh_changed_years(
    spark: SparkSession,
    source: str | Mapping[str, str],
    *,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Rebuild the year partitions whose source data changed, and report row changes per year.

    Changes are detected by content hash, so rewriting or reordering a table does not trigger a
    rebuild. Interrupted builds are rerun, and the summary is refreshed if stale. `source` is a
    directory of tables, or a mapping of table names to paths.
    """
    warehouse = Warehouse.open(spark, target)
    layers = Layers(spark, source, model).open_tables(*model.fact_topics)
    table_names = {name for year in model.years for name in layers.input_names(year)}
    digests = in_parallel(
        spark, lambda name: _content_digest(layers.census.table(name)), table_names
    )

    changes_by_year = {}
    for year in model.years:
        year_digests = {name: digests[name] for name in layers.input_names(year)}
        inputs = layers.inputs_of(year, warehouse) | {"content": year_digests}
        if not warehouse.was_built_from(year, inputs):
            changes_by_year[year] = _rebuild_year(
                Layers(spark, source, model.for_years(year)), warehouse, year_digests
            )
    if not warehouse.summary.is_newer_than(warehouse.fact):
        marts.store_summary(warehouse.fact.read(FACT_SCHEMA), warehouse)

    summary_rows = log_report("national_summary", warehouse.summary.read())
    metrics = []
    for year in model.years:
        year_rows = [row for row in summary_rows if row[YEAR_COL] == year]
        added, removed = changes_by_year.get(year, (0, 0))
        metrics.append(
            {
                YEAR_COL: year,
                "rebuilt": str(year in changes_by_year),
                "row_count": f"{sum(row.cbg_count for row in year_rows)}L",
                "high_risk_rows": f"{sum(row.high_risk_cbg_count for row in year_rows)}L",
                "rows_added": f"{added}L",
                "rows_removed": f"{removed}L",
            }
        )
    return spark.range(1, numPartitions=1).select(explode_records(metrics))


def _row_hash(table: DataFrame) -> Sql:
    """Return a SQL expression that hashes all of a row's values, regardless of column order."""
    columns = sorted(quoted(name.lower()) for name in table.columns)
    # xxhash64 skips nulls, so include a null indicator for each column.
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"


def _content_digest(table: DataFrame) -> str:
    """Compute a checksum of the table's contents that is independent of row and column order."""
    row_count, hash_sum = table.selectExpr(
        "count(*)", f"sum({to_wide_decimal(_row_hash(table))})"
    ).first()
    return f"{row_count} rows, {hash_sum}"


def _rebuild_year(
    layers: Layers, warehouse: Warehouse, content: dict[str, str]
) -> tuple[int, int]:
    """Overwrite the partition for the layers' only year, and count the rows added and removed.

    Each block group's rows are compared by the same 64-bit row hash used for the source tables.
    """

    def hash_rows(fact: DataFrame, weight: int) -> DataFrame:
        return layers.in_years(fact).select(
            BLOCK_GROUP_COL,
            *to_named_columns(content=_row_hash(fact), gain=f"{weight}L"),
        )

    existing_df = (
        warehouse.fact.read(FACT_SCHEMA) if warehouse.fact.is_complete() else None
    )
    if existing_df is None or layers.in_years(existing_df).isEmpty():
        return layers.in_years(layers.store_year(warehouse, content=content)).count(), 0

    before_df = materialize(hash_rows(existing_df, -1))
    after_df = hash_rows(layers.store_year(warehouse, content=content), 1)
    diff_df = (
        union_all([before_df, after_df])
        .groupBy(BLOCK_GROUP_COL, "content")
        .agg(*to_named_columns(gain="sum(gain)"))
    )
    change_counts = diff_df.selectExpr(
        *(f"nvl(sum(greatest({sign}gain, 0)), 0)" for sign in "+-")
    ).first()
    discard(before_df)
    return change_counts


def load_vintage(
    spark: SparkSession,
    source: str,
    *,
    year: int | None = None,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Load one year (default: the latest) into the fact table and return totals per stored year.

    Only that year's subject tables are read, and only that year's partition is overwritten.
    """
    year = year or model.last_year
    fact = Layers(spark, source, model.for_years(year)).store_year(
        Warehouse.open(spark, target)
    )
    measures = {
        "row_count": ROW_COUNT,
        "high_risk_rows": count_where(IS_HIGH_RISK),
        "total_households": Total("hh_total"),
    }
    # Materialize now, because the next load overwrites the files these totals are computed from.
    return materialize(summarize(fact, [YEAR_COL], measures))


def append_vintage(
    spark: SparkSession,
    source: str,
    *,
    loads: Sequence[int] | None = None,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Load years into the fact table sequentially, and report per-year totals after each load.

    By default, loads every model year in order and then reloads the last one to simulate a retry.
    """
    loads = loads or (*model.years, model.last_year)
    target = Warehouse.open(spark, target).root.path
    load_results = []
    for load_no, year in enumerate(loads, start=1):
        totals_df = load_vintage(spark, source, year=year, target=target, model=model)
        load_results.append(
            totals_df.select(*to_named_columns(load_no=str(load_no)), "*")
        )
    return union_all(load_results)


def upsert_current_profile(
    spark: SparkSession,
    source: str,
    *,
    deliveries: Sequence[int] | None = None,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Upsert fact rows, one year at a time, into a table of each block group's latest values.

    By default, upserts every model year in order and then replays the first to simulate late data.
    """
    deliveries = deliveries or (*model.years, model.first_year)
    table = VersionedTable(Warehouse.open(spark, target).marts / "current_profile")
    fact = Layers(spark, source, model.for_years(*deliveries)).fact
    updates_df = materialize(fact.select(BLOCK_GROUP_COL, YEAR_COL, *PROFILE_COLUMNS))

    profile = None if table.version() is None else table.read()
    for year in deliveries:
        profile = table.commit(
            upsert_profile(profile, updates_df.filter(f"{YEAR_COL} = {year:d}"))
        )
    return profile
