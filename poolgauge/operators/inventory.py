"""Current storage inventory: file aliases, folders and space usage."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from poolgauge.functions.paths import full_path, path_db_name, path_pool_name
from poolgauge.functions.times import days_between, timestamp_text
from poolgauge.operators.hierarchy import traverse_folders, is_file_name, with_paths
from poolgauge.operators.skew import (
    first_per_key,
    sort_skew_safe,
    find_missing_keys,
    force_shuffle,
)
from poolgauge.schemas import FILE_KEY
from poolgauge.sources.tables import LiveSources

# Exclusive upper bound of each age bucket, in days. Files beyond the last bound are `older`.
AGE_BUCKET_DAYS = {"week": 7, "month": 30, "year": 365}


def current_files(files: DataFrame) -> DataFrame:
    """Rename the live file columns to match the history schema."""
    return files.withColumnsRenamed({"space": "space_allocated", "type": "file_type"})


def with_pool_name(df: DataFrame, pools: DataFrame, how: str = "inner") -> DataFrame:
    """Add `pool_name` by joining on pool number. By default, rows of unknown pools are dropped."""
    pool_names = pools.select("group_number", col("name").alias("pool_name"))
    return df.join(pool_names, "group_number", how)


def join_aliases_to_files(aliases: DataFrame, files: DataFrame) -> DataFrame:
    """Join each alias to its file rows, replacing its file key with the file columns.

    Aliases of deleted files are kept, with nulls in all file columns, including the pool number.
    """
    join_key = ["_pool", "_file", "_incarnation"]
    alias_file_key = ["group_number", "file_number", "file_incarnation"]
    aliases = aliases.withColumnsRenamed(dict(zip(alias_file_key, join_key)))
    files = current_files(files).withColumns(dict(zip(join_key, map(col, FILE_KEY))))
    # Spark cannot split a skewed file key on the right side of a left join. Adding a placeholder
    # row for each deleted file allows an inner join, where it can.
    missing_keys = find_missing_keys(aliases, files, join_key)
    padded_files = files.unionByName(missing_keys, allowMissingColumns=True).alias(
        "file"
    )
    join_condition = [
        col(f"entry.{column}").eqNullSafe(col(f"file.{column}")) for column in join_key
    ]
    return aliases.alias("entry").join(padded_files, join_condition).drop(*join_key)


def resolve_files(live: LiveSources) -> DataFrame:
    """Return each file alias reachable through known pools, joined to its file's columns.

    The result includes `full_path` and `db_name`; these are the rows that a snapshot records.
    """
    aliased_files = join_aliases_to_files(_file_aliases(live), live.files)
    return (
        with_paths(aliased_files, traverse_folders(_aliases_in_known_pools(live)))
        .withColumn("full_path", full_path("pool_name", "path"))
        .withColumn("db_name", path_db_name("full_path"))
    )


def file_inventory(live: LiveSources) -> DataFrame:
    """List every current file alias with its path, pool, database and sizes, oldest file first."""
    return sort_skew_safe(resolve_files(live), "creation_date").select(
        path_pool_name("full_path").alias("dg_name"),
        "db_name",
        *FILE_KEY,
        "full_path",
        "block_size",
        "bytes",
        "space_allocated",
        "system_created",
        "file_type",
        timestamp_text("creation_date").alias("creation_date"),
    )


def directory_usage(live: LiveSources) -> DataFrame:
    """Roll up file count and space per pool and folder. A file with several aliases counts once."""
    file_sizes = live.files.groupBy(FILE_KEY).agg(
        coalesce(F.max("space"), lit(0)).alias("space")
    )
    aliases = _file_aliases(live).withColumnRenamed("file_incarnation", "incarnation")
    folder_paths = traverse_folders(_aliases_in_known_pools(live), repeat_folders=False)
    dir_path = concat_ws(
        "/", concat(lit("+"), "pool_name"), F.slice("levels", 1, col("depth"))
    )
    return (
        with_paths(aliases.join(force_shuffle(file_sizes), FILE_KEY), folder_paths)
        .withColumn("depth", explode(sequence(lit(0), col("depth") - 1)))
        .select(dir_path.alias("dir_path"), "depth", *FILE_KEY, "space")
        .distinct()
        .groupBy("dir_path", "depth")
        .agg(count("*").alias("files"), F.sum("space").alias("space_allocated"))
    )


def catalog_file_mismatches(aliases: DataFrame, files: DataFrame) -> DataFrame:
    """Find files without an alias (`unnamed`) and aliases without a file.

    An orphaned alias is `reused` if its file number exists in another incarnation, else `stale`.
    """
    alias_keys = (
        aliases.filter(is_file_name())
        .withColumnRenamed("file_incarnation", "incarnation")
        .select(*FILE_KEY, lit(False).alias("is_file"))
        .dropna()
    )
    unmatched = (
        files.select(*FILE_KEY, lit(True).alias("is_file"), "space")
        .unionByName(alias_keys, allowMissingColumns=True)
        .groupBy(FILE_KEY)
        .agg(
            count("*").alias("row_count"),
            count_if("is_file").alias("file_rows"),
            F.max("space").alias("space_allocated"),
        )
        .filter("file_rows IN (0, row_count)")
    )
    join_key = ["group_number", "file_number"]
    numbers_in_use = force_shuffle(
        files.select(*join_key, lit(True).alias("number_in_use")).distinct()
    )
    problem = (
        when(col("file_rows") > 0, "unnamed")
        .when(col("number_in_use"), "reused")
        .otherwise("stale")
    )
    return unmatched.join(numbers_in_use, join_key, "left").select(
        *FILE_KEY, problem.alias("problem"), "row_count", "space_allocated"
    )


def file_age_profile(files: DataFrame, pools: DataFrame, today: date) -> DataFrame:
    """Aggregate each pool's files by type and age, including redundancy and rounding overhead."""
    age_days = days_between(lit(today), "creation_date")
    age_bucket = when(age_days.isNull(), "unknown")
    for label, upper_bound in AGE_BUCKET_DAYS.items():
        age_bucket = age_bucket.when(age_days < upper_bound, label)
    dedup_order = map(
        asc_nulls_last, ["creation_date", "file_type", "space_allocated", "bytes"]
    )
    overhead = col("space_allocated") - col("bytes")
    profile = (
        first_per_key(current_files(files), FILE_KEY, *dedup_order)
        .groupBy(
            "group_number", "file_type", age_bucket.otherwise("older").alias("age_band")
        )
        .agg(
            count("*").alias("files"),
            coalesce(F.sum("space_allocated"), lit(0)).alias("space_allocated"),
            coalesce(F.sum(overhead), lit(0)).alias("overhead_bytes"),
        )
    )
    return with_pool_name(profile, pools, how="left").select(
        "group_number",
        "file_type",
        "age_band",
        "pool_name",
        "files",
        "space_allocated",
        "overhead_bytes",
    )


def _aliases_in_known_pools(live: LiveSources) -> DataFrame:
    return live.aliases.join(live.pools, "group_number", "left_semi")


def _file_aliases(live: LiveSources) -> DataFrame:
    return with_pool_name(live.aliases.filter(is_file_name()), live.pools)
