"""Streaming sinks that write to tables without losing or duplicating rows on restart."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wellcast.operators.frames import create_local_df
from wellcast.operators.keys import thin_out_copies
from wellcast.sources.keyed_tables import KeyedTable
from wellcast.sources.outputs import Outputs
from wellcast.sources.tables import VersionedTable


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query. The default processes all available data in one batch, then stops.

    ``files_per_batch`` limits the micro-batch size. With an ``interval`` such as ``"1 minute"``,
    the query polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


DEFAULT_TRIGGER = Pace()


def deduplicate_reports(reports_df: DataFrame) -> DataFrame:
    """Deduplicate reports by ``report_id``.

    Duplicates can arrive arbitrarily late, so no watermark can expire the state, which holds only the IDs.
    Streaming deduplication shuffles all rows for an ID to one task, so duplicates are reduced first to limit skew.
    """
    return thin_out_copies(reports_df, "report_id").dropDuplicates(["report_id"])


def append_to_table(
    stream_df: DataFrame, outputs: Outputs, table_name: str, trigger_config: Pace
) -> DataFrame:
    """Append the stream to a Parquet table. The file sink's metadata log guarantees exactly-once writes."""
    _run_query(
        stream_df.writeStream.format("parquet").option(
            "path", outputs.path(table_name)
        ),
        outputs,
        table_name,
        trigger_config,
    )
    return outputs.spark.read.schema(stream_df.schema).parquet(outputs.path(table_name))


def publish_aggregates(
    agg_df: DataFrame,
    outputs: Outputs,
    table_name: str,
    trigger_config: Pace,
    transform_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """After each micro-batch, apply ``transform_fn`` to a small streaming aggregate and overwrite the table."""

    def publish_batch(batch_df: DataFrame, batch_outputs: Outputs) -> None:
        batch_outputs.table(table_name).replace(transform_fn(batch_df))

    return apply_batches(
        agg_df,
        outputs,
        outputs.table(table_name),
        trigger_config,
        publish_batch,
        "complete",
    )


def apply_batches(
    stream_df: DataFrame,
    outputs: Outputs,
    target_table: VersionedTable | KeyedTable,
    trigger_config: Pace,
    write_batch: Callable[[DataFrame, Outputs], None],
    output_mode: str = "append",
) -> DataFrame:
    """Call ``write_batch`` on each micro-batch and return the contents of the ``target_table`` it maintains.

    An interrupted batch is replayed after a restart, so ``write_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        lambda batch_df, _: write_batch(
            batch_df, Outputs(batch_df.sparkSession, outputs.folder)
        )
    )
    _run_query(writer, outputs, target_table.name, trigger_config)
    if not target_table.exists():
        write_batch(create_local_df(outputs.spark, [], stream_df.schema), outputs)
    return target_table.read()


def _run_query(
    writer: DataStreamWriter, outputs: Outputs, table_name: str, trigger_config: Pace
) -> None:
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", outputs.path(f"progress/{table_name}"))
        .trigger(**trigger_kwargs)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
