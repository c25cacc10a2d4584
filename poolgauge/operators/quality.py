"""Data quality checks for keys, references and values, run as queries as Parquet enforces none."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from poolgauge.functions.paths import convention_breach
from poolgauge.functions.sizes import BYTES_PER_MB
from poolgauge.operators.file_states import filter_identified_files, pool_file_totals
from poolgauge.operators.skew import find_missing_keys, force_shuffle
from poolgauge.schemas import FILE_KEY, READING_KEY
from poolgauge.sources.scratch import stage

# Maps each rule name to the SQL predicate that matches violating rows.
POOL_RULES = {
    "pool_size_missing": "total_mb IS NULL OR usable_file_mb IS NULL",
    "pool_offline": "total_mb <= 0",
    "free_over_total": "free_mb > total_mb",
    "reserve_short": "usable_file_mb < 0",
}
FILE_RULES = {
    "file_size_missing": "bytes IS NULL OR space_allocated IS NULL",
    # try_multiply returns null on bigint overflow, which counts as a mismatch.
    "bytes_mismatch": "bytes IS NOT NULL AND blocks IS NOT NULL AND block_size IS NOT NULL"
    " AND bytes IS DISTINCT FROM try_multiply(blocks, block_size)",
    "under_allocated": "space_allocated < bytes",
    "long_path": "octet_length(full_path) > 200 AND char_length(full_path) > 200",
    "long_db_name": "char_length(db_name) > 15",
}

_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


def find_key_violations(
    df: DataFrame, key: Sequence[str], nullable: bool = False
) -> DataFrame:
    """Return the `key` values that are duplicated or, unless `nullable`, contain a null."""
    has_null_key = lit(False) if nullable else _any_null(key)
    return (
        df.groupBy(*key)
        .agg(count("*").alias("row_count"))
        .filter(has_null_key | (col("row_count") > 1))
        .withColumn("problem", when(has_null_key, "null_key").otherwise("repeated"))
    )


def find_orphan_rows(
    child: DataFrame, parent: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the `child` rows with no match in `parent`. Keys containing a null are skipped."""
    return child.filter(~_any_null(key)).join(parent, list(key), "left_anti")


def check_unique_keys(
    snapshots: DataFrame, pools: DataFrame, files: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return duplicate and null keys in the history tables and the feed, by `rule_name`."""
    key_cols = [*READING_KEY, "name", "file_number", "incarnation"]
    return _union_rule_violations(
        snapshot_id=find_key_violations(snapshots, ["snap_id"]),
        pool_number=find_key_violations(pools, READING_KEY),
        pool_name=find_key_violations(pools, ["snap_id", "name"], nullable=True),
        file_key=find_key_violations(files, ["snap_id", *FILE_KEY]),
        feed_key=find_key_violations(feed, READING_KEY),
    ).select("rule_name", *key_cols, "row_count", "problem")


def check_foreign_keys(
    snapshots: DataFrame, pools: DataFrame, files: DataFrame
) -> DataFrame:
    """Return history rows that reference a missing pool row or snapshot header, by `rule_name`."""
    files = files.select(*READING_KEY, col("full_path").alias("object_name"))
    pools = pools.select(*READING_KEY, col("name").alias("object_name"))
    # The pool table is too large to broadcast. Finding the few missing keys first avoids shuffling
    # the file rows.
    missing_pool_keys = stage(find_missing_keys(files, pools, READING_KEY)).rows
    return _union_rule_violations(
        file_pool=files.join(missing_pool_keys, READING_KEY, "left_semi"),
        file_snapshot=find_orphan_rows(files, snapshots, ["snap_id"]),
        pool_snapshot=find_orphan_rows(pools, snapshots, ["snap_id"]),
    ).select("rule_name", *READING_KEY, "object_name")


def count_rule_violations(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Count the rows that violate each rule, per run. All rules are evaluated in a single pass."""
    violation_counts = [
        struct(
            lit(name).alias("rule_name"), count_if(expr(predicate)).alias("bad_rows")
        )
        for name, predicate in rules.items()
    ]
    return (
        df.groupBy("snap_id")
        .agg(array(violation_counts).alias("counts"), count("*").alias("checked_rows"))
        .select("snap_id", inline("counts"), "checked_rows")
        .filter("bad_rows > 0")
    )


def check_value_rules(pools: DataFrame, files: DataFrame) -> DataFrame:
    """Count the rows with invalid sizes or strings over the length limit, per run."""
    return count_rule_violations(pools, POOL_RULES).unionByName(
        count_rule_violations(files, FILE_RULES)
    )


def path_convention_audit(files: DataFrame) -> DataFrame:
    """Return stored paths that violate the naming convention used to derive database names."""
    return (
        files.withColumn("reason", convention_breach("full_path", "file_type"))
        .filter(isnotnull("reason"))
        .groupBy("full_path", "reason")
        .agg(
            F.min("snap_id").alias("first_snap_id"),
            F.max("snap_id").alias("last_snap_id"),
            count("*").alias("row_count"),
        )
    )


def multi_name_files(files: DataFrame) -> DataFrame:
    """Return files listed more than once in a run, with the bytes a naive sum would overcount.

    Duplicates are detected on the numeric key first, so only those few files are grouped by path.
    """
    key = ["snap_id", *FILE_KEY]
    space = coalesce("space_allocated", lit(0))
    duplicate_keys = stage(
        find_key_violations(filter_identified_files(files), key)
        .select(FILE_KEY)
        .distinct()
    ).rows
    return (
        force_shuffle(files.join(duplicate_keys, FILE_KEY, "left_semi"))
        .groupBy(*key, "full_path")
        .agg(
            count("*").alias("copies"),
            F.sum(space).alias("total"),
            F.max(space).alias("most"),
        )
        .groupBy(key)
        .agg(
            F.sum("copies").alias("row_count"),
            count("full_path").alias("path_count"),
            F.min("full_path").alias("first_path"),
            (F.sum("total") - F.max("most")).alias("overcounted_bytes"),
        )
        .filter("row_count > 1")
    )


def pool_file_reconciliation(pools: DataFrame, files: DataFrame) -> DataFrame:
    """Reconcile each pool's reported raw usage against the total space allocated to its files."""
    file_bytes = coalesce("space_allocated", lit(0))
    raw_used_bytes = (col("total_mb") - col("free_mb")) * BYTES_PER_MB
    # Staging shows Spark how few runs have file rows, so it filters out the other runs' pool rows
    # before any shuffle.
    runs_with_files = stage(files.select("snap_id").distinct()).rows
    return (
        pools.join(runs_with_files, "snap_id", "left_semi")
        .join(force_shuffle(pool_file_totals(files)), READING_KEY, "left")
        .select(
            *READING_KEY,
            "name",
            coalesce("files", lit(0)).alias("files"),
            file_bytes.alias("file_bytes"),
            raw_used_bytes.alias("taken_bytes"),
            (raw_used_bytes - file_bytes).alias("unexplained_bytes"),
        )
    )


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, row count and null count for every column of each table."""
    profiles = []
    for name, df in tables.items():
        counts = df.agg(
            count("*").alias("row_count"),
            array(*map(count, df.columns)).alias("filled"),
        )
        profiles.append(
            counts.select("row_count", posexplode("filled")).select(
                lit(name).alias("table_name"),
                get(lit(df.columns), "pos").alias("column_name"),
                (col("pos") + 1).alias("position"),
                "row_count",
                (col("row_count") - col("col")).alias("null_count"),
            )
        )
    return reduce(_union_by_name, profiles)


def count_rows_per_run(**tables: DataFrame) -> DataFrame:
    """Count rows per `snap_id` in any table, with one column per table named after its keyword."""
    tagged_dfs = [
        df.select("snap_id", lit(True).alias(name)) for name, df in tables.items()
    ]
    counts = [count(name).alias(name) for name in tables]
    return reduce(_union_by_name, tagged_dfs).groupBy("snap_id").agg(*counts)


def _any_null(key: Sequence[str]) -> Column:
    return reduce(or_, map(isnull, key))


def _union_rule_violations(**violations: DataFrame) -> DataFrame:
    return reduce(
        _union_by_name,
        (df.withColumn("rule_name", lit(rule)) for rule, df in violations.items()),
    )
