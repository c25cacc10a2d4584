"""Random, fully synthetic test tables that satisfy only the guaranteed key constraints.

Values are drawn from small sets, so that duplicates, ties and accidental matches are common.
"""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from poolgauge import schemas
from tests.rows import make_arrow_table, at

SCHEMAS = {
    "snapshots": schemas.SNAPSHOTS,
    "pool_snapshots": schemas.POOL_SNAPSHOTS,
    "file_snapshots": schemas.FILE_SNAPSHOTS,
    "src_pool": schemas.SRC_POOL,
    "src_file": schemas.SRC_FILE,
    "src_alias": schemas.SRC_ALIAS,
    "pool_feed": schemas.POOL_FEED,
    "report_lines": schemas.REPORT_LINES,
}

POOL_NAMES = [
    "DATA",
    "data",
    "DATA ",
    "",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r",
    "#Ä/\\",
    "𝒳",
    "ｚ",
]
DATABASES = ["sales", "Unknown", "unknown", "", "a,b", "a_very_long_database_name"]
FILE_TYPES = ["DATAFILE", "ARCHIVELOG", "datafile", "ONLINELOG", 'odd,"type"']

# Month ends, a leap day, hours that daylight saving skips or repeats, and tied first and last runs.
EDGE_CASE_TIMESTAMPS = [
    *["2022-12-31 23:59:59.999999"] * 2,
    "2023-01-30 23:00:00",
    "2023-01-31 01:00:00",
    "2023-02-28 06:00:00",
    "2023-03-12 02:30:00.5",
    "2023-03-26 02:30:00",
    "2023-10-29 02:30:00",
    "2023-11-05 01:30:00",
    "2024-02-28 23:00:00",
    *["2024-02-29 00:30:00.25"] * 2,
    None,
    None,
]


def write(data_dir: Path, tables: dict[str, list]) -> str:
    """Write every table as Parquet and return the directory. Tables not in `tables` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
