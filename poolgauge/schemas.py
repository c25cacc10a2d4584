"""Schemas of the tables that the library reads and writes.

Timestamps are wall-clock values without a time zone. An MB is 1,048,576 bytes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` by name and cast them. Raises if a column is missing."""
    return df.selectExpr(*(f"`{name}`" for name in schema.names)).to(schema)


# Raw capacity, raw free space, space reserved for rebuilding mirrors, and usable space for files.
POOL_SIZE_FIELDS = dict(
    total_mb=LONG, free_mb=LONG, required_mirror_free_mb=LONG, usable_file_mb=LONG
)

# Composite key of a file. A pool reuses file numbers, each time with a new incarnation.
FILE_KEY = ["group_number", "file_number", "incarnation"]

# Composite key of a reading: one pool in one collection run.
READING_KEY = ["snap_id", "group_number"]

SNAPSHOTS = build_schema(snap_id=LONG, snap_timestamp=TIMESTAMP_NTZ)

POOL_SNAPSHOTS = build_schema(
    group_number=LONG,
    name=STRING,
    sector_size=LONG,
    snap_id=LONG,
    block_size=LONG,
    allocation_unit_size=LONG,
    type=STRING,
    **POOL_SIZE_FIELDS,
)

FILE_SNAPSHOTS = build_schema(
    group_number=LONG,
    file_number=LONG,
    incarnation=LONG,
    snap_id=LONG,
    db_name=STRING,
    full_path=STRING,
    block_size=INT,
    blocks=LONG,
    bytes=LONG,
    space_allocated=LONG,
    file_type=STRING,
)

POOL_HISTORY = build_schema(
    name=STRING, snap_timestamp=TIMESTAMP_NTZ, **POOL_SIZE_FIELDS
)

SRC_POOL = StructType([field for field in POOL_SNAPSHOTS if field.name != "snap_id"])

SRC_FILE = build_schema(
    group_number=LONG,
    file_number=LONG,
    incarnation=LONG,
    block_size=INT,
    blocks=LONG,
    bytes=LONG,
    space=LONG,
    type=STRING,
    creation_date=TIMESTAMP_NTZ,
)

SRC_ALIAS = build_schema(
    group_number=LONG,
    name=STRING,
    parent_index=LONG,
    reference_index=LONG,
    file_number=LONG,
    file_incarnation=LONG,
    alias_directory=STRING,
    system_created=STRING,
)

POOL_FEED = StructType(
    [*build_schema(feed_id=LONG, arrived_at=TIMESTAMP_NTZ), *SNAPSHOTS, *SRC_POOL]
)

REPORT_LINES = build_schema(report_id=LONG, line_no=LONG, line_text=STRING)
