"""Streaming jobs. `files_per_batch` caps micro-batch size; `trigger_interval` sets the cadence."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from blocklens.config import DEFAULT_MODEL, GRAIN, TIER_AND_YEAR, Model, TopicSpec
from blocklens.errors import SettingsMismatchError
from blocklens.operators import staging
from blocklens.operators.copies import expand_copies, join_counted
from blocklens.operators.fact import FACT_SCHEMA, filter_reliable, score_topics
from blocklens.operators.joins import prefilter_for_join
from blocklens.operators.measures import (
    merge_partial_sums,
    aggregate_partial_sums,
    final_measure_columns,
    partial_sum_expressions,
)
from blocklens.operators.summary import (
    SUMMARY_MEASURES,
    sort_by_year_and_tier,
    national_summary,
)
from blocklens.plans.layers import Layers
from blocklens.session import STATE_STORE_SETTINGS
from blocklens.sources.filesystem import Location
from blocklens.sources.scratch import materialize
from blocklens.sources.tables import BatchedTable, VersionedTable
from blocklens.sources.warehouse import Warehouse
from blocklens.streaming.pairing import append_new_pairs, complete_pairs

__all__ = ["stream_scored_fact", "stream_labor_housing", "stream_national_summary"]

_session_conf_lock = threading.Lock()


def stream_scored_fact(
    spark: SparkSession,
    source: str,
    *,
    files_per_batch: int | None = None,
    trigger_interval: str | None = None,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Join incoming income rows to the other tables, score them, and append to a fact table."""
    warehouse = Warehouse.open(spark, target)
    layers = Layers(spark, source, model)
    score_batch = _make_batch_scorer(
        layers, many_batches=bool(files_per_batch or trigger_interval)
    )
    table = BatchedTable(warehouse.marts / "streamed_fact")

    def append_batch(income_df: DataFrame, batch_id: int) -> None:
        table.append(expand_copies(score_batch(income_df)), batch_id)

    writer = _read_topic_stream(
        layers, model.income, files_per_batch
    ).writeStream.foreachBatch(append_batch)
    _run_stream(
        writer,
        warehouse.streams / "streamed_fact",
        trigger_interval,
        model.fact_settings(),
    )
    return table.read(FACT_SCHEMA)


def stream_labor_housing(
    spark: SparkSession,
    source: str,
    *,
    files_per_batch: int | None = None,
    trigger_interval: str | None = None,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Match employment and housing rows that arrive separately, and append each pair once."""
    warehouse = Warehouse.open(spark, target)
    layers = Layers(spark, source, model)
    topics = (model.labor, model.renters)
    pairs_df = complete_pairs(
        *(_read_topic_stream(layers, topic, files_per_batch) for topic in topics)
    )
    rates_df = staging.with_rates(pairs_df, *(topic.rate for topic in topics))
    output_df = rates_df.selectExpr(*staging.LABOR_HOUSING_COLUMNS)

    table = BatchedTable(warehouse.marts / "streamed_labor_housing")
    writer = output_df.writeStream.outputMode("update").foreachBatch(
        partial(append_new_pairs, table)
    )
    _run_stream(
        writer,
        warehouse.streams / "streamed_labor_housing",
        trigger_interval,
        repr(topics),
    )
    return table.read(output_df.schema)


def stream_national_summary(
    spark: SparkSession,
    source: str,
    *,
    files_per_batch: int | None = None,
    trigger_interval: str | None = None,
    target: str | None = None,
    model: Model = DEFAULT_MODEL,
) -> DataFrame:
    """Incrementally update a summary table by tier and year as income rows arrive.

    The table stores exact partial sums alongside the rounded measures, and each batch is merged
    into those sums. The table version is the last committed batch ID, so a replayed batch is
    skipped.
    """
    warehouse = Warehouse.open(spark, target)
    layers = Layers(spark, source, model)
    score_batch = _make_batch_scorer(
        layers, many_batches=bool(files_per_batch or trigger_interval)
    )
    table = VersionedTable(warehouse.marts / "streamed_summary")

    def upsert_batch(income_df: DataFrame, batch_id: int) -> None:
        last_batch_id = table.version()
        if batch_id == last_batch_id:
            return
        sums_df = aggregate_partial_sums(
            score_batch(income_df), TIER_AND_YEAR, SUMMARY_MEASURES
        )
        if last_batch_id is not None:
            combined_df = sums_df.unionByName(table.read(sums_df.schema))
            sums_df = combined_df.groupBy(*TIER_AND_YEAR).agg(
                *merge_partial_sums(SUMMARY_MEASURES)
            )
        table.commit(
            sums_df.select("*", *final_measure_columns(SUMMARY_MEASURES)),
            version=batch_id,
        )

    writer = _read_topic_stream(
        layers, model.income, files_per_batch
    ).writeStream.foreachBatch(upsert_batch)
    _run_stream(
        writer,
        warehouse.streams / "streamed_summary",
        trigger_interval,
        model.fact_settings(),
    )
    if table.version() is None:
        return national_summary(spark.createDataFrame([], FACT_SCHEMA))
    return sort_by_year_and_tier(
        table.read().drop(*partial_sum_expressions(SUMMARY_MEASURES))
    )


def _read_topic_stream(
    layers: Layers, topic: TopicSpec, files_per_batch: int | None
) -> DataFrame:
    options = {"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch else {}
    return staging.topic_rows(layers.census.topic_streams(topic, options), topic)


def _make_batch_scorer(
    layers: Layers, many_batches: bool
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that maps a batch of income rows to fact rows with duplicate counts.

    Unlike a stream-static join, per-batch scoring can count duplicates before the shuffle.
    With `many_batches`, the other topics are joined once and materialized as a startup snapshot.
    """
    model = layers.model
    layers.open_tables(model.labor, model.renters, model.insurance)
    static_df = join_counted(layers.labor, layers.health)
    if many_batches:
        static_df = materialize(static_df)

    def score_batch(income_df: DataFrame) -> DataFrame:
        reliable_df = filter_reliable(income_df, model.min_households)
        lookup_df = (
            prefilter_for_join(static_df, reliable_df, GRAIN)
            if many_batches
            else static_df
        )
        return score_topics(join_counted(reliable_df, lookup_df), model)

    return score_batch


def _run_stream(
    writer: DataStreamWriter,
    checkpoint: Location,
    trigger_interval: str | None,
    settings: str,
) -> None:
    """Start or resume a streaming query from its checkpoint, and block until it terminates.

    Raises `SettingsMismatchError` if `settings` changed since the first run, because the output
    table would mix results from both configurations.
    """
    settings_file = checkpoint / "_SETTINGS"
    saved_settings = settings_file.read_text()
    if not saved_settings:
        settings_file.write_text(settings)
    elif saved_settings != settings:
        raise SettingsMismatchError(
            f"The stream at {checkpoint.path} began with {saved_settings}"
        )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _default_to_rocksdb(checkpoint.spark):
        query = (
            writer.option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Temporarily default unset state store configs to RocksDB. A query copies them on start."""
    with _session_conf_lock:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_STORE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
