"""Register warehouse tables and views in the session catalog so they can be queried with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blocklens.config import DEFAULT_MODEL, BLOCK_GROUP_COL, YEAR_COL, Model, TopicSpec
from blocklens.errors import IncompleteTableError, UnsafeTargetError
from blocklens.functions.cells import collapse_brackets, rename_cells
from blocklens.functions.exact import rate_pct
from blocklens.functions.geography import COUNTY_CODE, LOOKUP_COUNTY_CODE
from blocklens.functions.scoring import assign_tier
from blocklens.functions.sql import Sql, literal, to_named_columns, quoted
from blocklens.operators import checks
from blocklens.operators.staging import (
    HEALTH_GEO_COLUMNS,
    LABOR_HOUSING_COLUMNS,
    union_all,
)
from blocklens.plans import marts
from blocklens.plans.ingest import catalog_tables, stage_tables
from blocklens.plans.layers import Layers, log_report
from blocklens.sources.census import (
    COUNTIES_TABLE,
    GEOGRAPHY_TABLE,
    source_table_names,
    require_cells,
    table_name,
)
from blocklens.sources.filesystem import Location
from blocklens.sources.tables import Table
from blocklens.sources.warehouse import Warehouse

__all__ = ["refresh_catalog"]


def refresh_catalog(
    spark: SparkSession,
    source: str,
    *,
    staging_database: str = "staging",
    mart_database: str = "marts",
    map_year: int = 2020,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Refresh all layers from a catalog database and return an inventory of the tables and views.

    Data is written to the `target` warehouse and registered as external tables. The resulting
    tables and views do not depend on the source database.
    """
    source_names = source_table_names(model.years, map_year)
    tables = catalog_tables(spark, source, source_names)
    for topic in model.fact_topics:
        for name in (table_name(topic.subject, year) for year in model.years):
            require_cells(name, tables[name], [BLOCK_GROUP_COL, *topic.cells])
    warehouse = Warehouse.open(spark, target)
    databases = {"staging": staging_database, "marts": mart_database}
    for area, database in databases.items():
        database_dir = warehouse.root / "databases" / area
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {literal(database_dir.uri)}"
        )

    for name, staged_df in stage_tables(tables, warehouse).items():
        _register_table(
            f"{staging_database}.{name}",
            staged_df,
            warehouse.staging / f"{name}.parquet",
        )
    views = _view_statements(staging_database, model)
    metric_fns = (checks.income_figures, checks.labor_figures, checks.health_figures)
    for (name, statement), metric_fn in zip(views.items(), metric_fns):
        spark.sql(f"CREATE OR REPLACE VIEW {staging_database}.{name} AS {statement}")
        log_report(
            name, metric_fn(spark.table(f"{staging_database}.{name}")), hide=["states"]
        )

    fact = marts.store_checked_fact(
        Layers(spark, warehouse.root.path, model), warehouse
    ).rows
    _register_table(
        f"{mart_database}.scored_fact",
        fact,
        warehouse.fact.location,
        partitioned_by=YEAR_COL,
    )
    summary = marts.store_summary(fact, warehouse)
    _register_table(
        f"{mart_database}.national_summary", summary, warehouse.summary.location
    )

    objects = {
        "staging": [*tables, *views],
        "marts": ["scored_fact", "national_summary"],
    }
    inventory = union_all(
        _describe_object(spark, area, databases[area], name, source_names.get(name))
        for area, names in objects.items()
        for name in names
    )
    return Table(warehouse.reports / "catalog_inventory").replace(inventory)


def _register_table(
    name: str, df: DataFrame, location: Location, partitioned_by: str = ""
) -> None:
    """Register Parquet files as an external table. Refuse to replace a managed table or view."""
    spark = location.spark
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise UnsafeTargetError(
                f"{name} exists, and is not a name for a warehouse's files"
            )
        spark.sql(f"DROP TABLE {name}")
    schema_ddl = ", ".join(f"{quoted(column)} {dtype}" for column, dtype in df.dtypes)
    partition_clause = f"PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    storage_clause = (
        f"USING parquet {partition_clause} LOCATION {literal(location.uri)}"
    )
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) {storage_clause}")
    if partitioned_by:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def _view_statements(database: str, model: Model) -> dict[str, Sql]:
    """Build the three staging view queries. Persistent catalog views must be defined in SQL."""

    def build_topic_subquery(topic: TopicSpec) -> Sql:
        expressions = rename_cells(topic.renamed) | collapse_brackets(topic.summed)
        if rate := topic.rate:
            expressions[rate.name] = rate_pct(
                expressions[rate.numerator], expressions[rate.denominator]
            )
        cells = ", ".join(
            f"bigint({cell}) AS {cell}" for cell in map(quoted, topic.cells)
        )
        union_sql = " UNION ALL ".join(
            f"SELECT {BLOCK_GROUP_COL}, {year} AS {YEAR_COL}, {cells}"
            f" FROM {database}.{table_name(topic.subject, year)}"
            for year in model.years
        )
        columns = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
        predicate = f"{quoted(topic.universe)} > 0" if topic.universe else "true"
        return f"(SELECT {BLOCK_GROUP_COL}, {YEAR_COL}, {columns} FROM ({union_sql}) WHERE {predicate})"

    tier = assign_tier("median_hh_income", model.tiers)
    return {
        "income_brackets": f"SELECT *, {tier} AS income_tier FROM {build_topic_subquery(model.income)}",
        "labor_housing": (
            f"SELECT {', '.join(LABOR_HOUSING_COLUMNS)} FROM {build_topic_subquery(model.labor)} labor"
            f" JOIN {build_topic_subquery(model.renters)} housing USING ({BLOCK_GROUP_COL}, {YEAR_COL})"
        ),
        "health_geo": (
            f"SELECT {', '.join(HEALTH_GEO_COLUMNS)} FROM {build_topic_subquery(model.insurance)} insurance"
            f" JOIN {database}.{COUNTIES_TABLE} ON {COUNTY_CODE} = {LOOKUP_COUNTY_CODE}"
            f" JOIN {database}.{GEOGRAPHY_TABLE} USING ({BLOCK_GROUP_COL})"
        ),
    }


def _describe_object(
    spark: SparkSession, area: str, database: str, name: str, source_name: str | None
) -> DataFrame:
    """Return one inventory row with a catalog object's type and its row, column and null counts."""
    if not spark.catalog.tableExists(f"{database}.{name}"):
        raise IncompleteTableError(f"The catalog does not list {database}.{name}")
    is_view = spark.catalog.getTable(f"{database}.{name}").tableType == "VIEW"
    df = spark.table(f"{database}.{name}")
    agg_columns = to_named_columns(
        area=literal(area),
        object_name=literal(name),
        object_type=literal("view" if is_view else "table"),
        source_name=literal(source_name.lower()) if source_name else "string(NULL)",
        row_count="count(*)",
        column_count=str(len(df.columns)),
        null_cells=" + ".join(
            f"count_if({quoted(column)} IS NULL)" for column in df.columns
        ),
    )
    return df.agg(*agg_columns)
