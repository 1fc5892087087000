"""Export the fact table for use outside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blocklens.config import DEFAULT_MODEL, DEFAULT_SEED, BLOCK_GROUP_COL, Model
from blocklens.functions.draws import uniform
from blocklens.operators.copies import deduplicate_by_key, expand_copies
from blocklens.plans.layers import Layers
from blocklens.sources.exports import export_rows
from blocklens.sources.warehouse import Warehouse

__all__ = ["export_fact", "export_dev_sample"]


def export_fact(
    spark: SparkSession,
    source: str,
    *,
    file_format: str = "csv",
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Export the full fact table as `csv` or `parquet`, and return it read back from the files."""
    output_dir = Warehouse.open(spark, target).exports / f"scored_fact_{file_format}"
    return export_rows(
        expand_copies(Layers(spark, source, model).fact), output_dir, file_format
    )


def export_dev_sample(
    spark: SparkSession,
    source: str,
    *,
    fraction: float = 0.05,
    seed: int = DEFAULT_SEED,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Export a reproducible random sample of block groups, with all their years, as CSV.

    Sampling depends only on the key, so the filter is pushed down to every table before the joins.
    """
    sample_filter = f"{uniform(seed, 'sample', BLOCK_GROUP_COL)} < {fraction}"
    sample_df = Layers(
        spark, source, model, narrow=lambda df: df.filter(sample_filter)
    ).fact
    output_dir = Warehouse.open(spark, target).exports / "dev_sample_csv"
    return export_rows(deduplicate_by_key(sample_df), output_dir)
