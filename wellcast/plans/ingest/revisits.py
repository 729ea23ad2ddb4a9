"""Job that upserts resurvey reports into the stored pump table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wellcast.operators.latest import latest_column_groups_per_key
from wellcast.schema import ATTRIBUTES, KEY, LABEL, PUMP_COLUMNS, REPORT_ORDER
from wellcast.sources.outputs import Outputs
from wellcast.sources.pump_tables import PumpTables

# Timestamp and id of the report that supplied the status, which is not always the latest report.
_STATUS_ORDER = ["judged_at", "judged_report_id"]


def resurvey_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert reports into the ``pumps`` table, keeping each pump's latest attributes and status.

    The first run initialises the table from the training pumps. Rows track their source reports, so the merge
    is idempotent and handles late and duplicate reports. Reports without a pump id are written to ``quarantine``.
    """
    tables = PumpTables(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    key_is_null = col(KEY).isNull()
    status_order_cols = {
        target: when(col(LABEL).isNotNull(), col(source))
        for target, source in zip(_STATUS_ORDER, REPORT_ORDER)
    }
    incoming = tables.reports.filter(~key_is_null).withColumns(
        {**status_order_cols, "is_original": lit(False)}
    )

    pumps = outputs.keyed_table("pumps", KEY)
    if not pumps.exists():
        original = tables.features.withColumn("is_original", lit(True))
        pumps.replace_with_join(original, tables.labels, incoming.schema.toNullable())
    outputs.keyed_table("quarantine", "report_id").merge(
        tables.reports.filter(key_is_null), DataFrame.distinct
    )
    pumps.merge(incoming, _latest_facts_and_status)

    change_type = (
        when(~col("is_original"), "inserted")
        .when(col("report_id").isNull(), "kept")
        .otherwise("updated")
    )
    return pumps.read().select(
        *PUMP_COLUMNS, LABEL, "report_id", change_type.alias("change")
    )


def _latest_facts_and_status(rows: DataFrame) -> DataFrame:
    return latest_column_groups_per_key(
        rows,
        KEY,
        [*REPORT_ORDER, *ATTRIBUTES],
        [*_STATUS_ORDER, LABEL],
        ["is_original"],
    )
