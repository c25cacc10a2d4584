"""Jobs that load report files into the flat pool history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, desc, lit, xxhash64
from pyspark.sql.types import StructType

from poolgauge.functions.times import epoch_seconds
from poolgauge.operators.report_lines import (
    rejected_lines,
    skip_preamble,
    valid_readings,
)
from poolgauge.operators.skew import first_per_key
from poolgauge.schemas import LONG, POOL_HISTORY, STRING, build_schema
from poolgauge.sources.outputs import IdempotencyKey, Table
from poolgauge.sources.publishing import publish

# Flat history schema with an `origin` column to distinguish stored readings from report file rows.
POOL_HISTORY_WITH_ORIGIN = StructType([*POOL_HISTORY, *build_schema(origin=STRING)])

# Quarantine schema for invalid report lines. `report_id` is the source file path.
REJECTED_LINES = build_schema(
    report_id=STRING, line_no=LONG, line_text=STRING, reason=STRING
)


def load_reports(
    lines: DataFrame, table: Table, quarantine_path: str, start: str | None = None
) -> None:
    """Overwrite `table` with the valid `lines` and quarantine the invalid ones.

    Invalid lines never fail the load, and the table changes only after all writes complete. If
    `start` is set, lines before the first match of that pattern in each file are skipped.
    """
    if start is not None:
        lines = skip_preamble(lines, start)
    publish(rejected_lines(lines), quarantine_path)
    table.overwrite(valid_readings(lines))


def append_reports(
    lines: DataFrame, table: Table, quarantine: Table, start: str | None = None
) -> None:
    """Append valid `lines` to `table` and invalid ones to `quarantine`, keeping existing rows.

    Lines are not deduplicated against existing rows. A checksum of the input paths and lines is
    the idempotency key, so retrying or rerunning a load appends each line exactly once.
    """
    checksum = F.hex(bit_xor(xxhash64("report_id", "line_no", "line_text")))
    idempotency_key = IdempotencyKey(f"load-{lines.agg(checksum).first()[0]}")
    if start is not None:
        lines = skip_preamble(lines, start)
    quarantine.append(rejected_lines(lines), once=idempotency_key)
    table.append(valid_readings(lines), once=idempotency_key)


def backfill(
    lines: DataFrame, table: Table, collected_df: DataFrame | None = None
) -> None:
    """Append readings from report `lines` that are missing from the flat history `table`.

    Missing rows from `collected_df` are appended first, so they take precedence over the reports.
    Reports have second precision, so stored timestamps are truncated for comparison. Conflicts
    between reports resolve to the last line of the last report. If the table has an `origin`
    column, it is set to `stored` or `csv` for new rows.
    """
    if collected_df is not None:
        missing_df = collected_df.select(POOL_HISTORY.names)
        if table.exists():
            missing_df = missing_df.exceptAll(table.read().select(POOL_HISTORY.names))
        table.append(missing_df.withColumn("origin", lit("stored")))
    keys = ["second", "name"]
    epoch_second = epoch_seconds("snap_timestamp").alias("second")
    valid_df = valid_readings(lines, complete=True).select("*", epoch_second)
    deduped_df = first_per_key(valid_df, keys, desc("report_id"), desc("line_no"))
    # Force a sort-merge join: the history compresses so well that Spark would try to broadcast it.
    existing_df = table.read().select("name", epoch_second).hint("merge")
    table.append(
        deduped_df.join(existing_df, keys, "left_anti").withColumn("origin", lit("csv"))
    )
