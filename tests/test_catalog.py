"""Tests for alias catalog traversal and the file inventory built on it."""

import pytest

from poolgauge.operators import hierarchy, inventory
from poolgauge.schemas import SRC_ALIAS
from tests.rows import (
    ROOT_INDEX,
    collect_multiset,
    file_name,
    folder,
    frame,
    collect_rows,
    make_live_sources,
)


def make_nested_folders(levels: int) -> list[tuple]:
    """Build a chain of nested folders with a file alias as the last level."""
    folders = [
        folder("d", ROOT_INDEX + level, ROOT_INDEX + level + 1)
        for level in range(levels - 1)
    ]
    return [*folders, file_name("f", ROOT_INDEX + levels - 1)]


def test_inventory_lists_reachable_aliases_oldest_first(spark):
    columns = ["full_path", "db_name", "group_number", "creation_date"]
    first, *same_file_rows, last = collect_rows(
        inventory.file_inventory(make_live_sources(spark)), *columns
    )
    assert first == ("+DATA/init.cfg", None, 1, "2023-01-01 09:00:00")
    assert sorted(same_file_rows) == [
        ("+DATA/SALES/DATAFILE/users.256", "sales", 1, "2023-02-01 10:00:00"),
        ("+DATA/SALES/users.dbf", "sales", 1, "2023-02-01 10:00:00"),
    ]
    assert last == ("+DATA/SALES/stale", "sales", None, None)


def test_directory_usage_counts_multi_alias_file_once_per_ancestor(spark):
    assert collect_multiset(inventory.directory_usage(make_live_sources(spark))) == {
        ("+DATA", 0, 2, 21000): 1,
        ("+DATA/SALES", 1, 1, 20000): 1,
        ("+DATA/SALES/DATAFILE", 2, 1, 20000): 1,
    }


def test_duplicate_folder_duplicates_its_descendants(spark):
    entries = [folder("A", ROOT_INDEX, ROOT_INDEX + 1)] * 2 + [
        folder(None, ROOT_INDEX + 1, ROOT_INDEX + 2)
    ]
    catalog = frame(spark, SRC_ALIAS, [*entries, file_name("x/y", ROOT_INDEX + 2)])
    assert collect_multiset(hierarchy.resolve_paths(catalog), "path", "depth") == {
        ("/A", 1): 2,
        ("/A/", 2): 2,
        ("/A//x/y", 3): 2,
    }


def test_resolves_folder_reachable_at_multiple_depths(spark):
    shallow_branch = [
        folder("near", ROOT_INDEX, 50),
        folder("inner", 50, 51),
        file_name("x", 51),
    ]
    catalog = frame(
        spark,
        SRC_ALIAS,
        [*make_nested_folders(7), *shallow_branch, folder("far", ROOT_INDEX + 6, 50)],
    )
    paths = collect_rows(hierarchy.resolve_paths(catalog).filter("name = 'x'"), "path")
    assert sorted(paths) == [("/d/d/d/d/d/d/far/inner/x",), ("/near/inner/x",)]


def test_resolves_paths_up_to_32_levels(spark):
    paths = hierarchy.resolve_paths(frame(spark, SRC_ALIAS, make_nested_folders(32)))
    assert sorted(collect_rows(paths, "depth", "path")) == [
        *((depth, "/d" * depth) for depth in range(1, 32)),
        (32, "/d" * 31 + "/f"),
    ]


def test_path_deeper_than_32_levels_raises(spark):
    with pytest.raises(hierarchy.CatalogTooDeepError, match="over 32 levels"):
        hierarchy.resolve_paths(frame(spark, SRC_ALIAS, make_nested_folders(33)))


def test_reachable_cycle_raises_before_path_explosion(spark):
    back_edges = [
        folder(f"loop{i}", ROOT_INDEX + 4, ROOT_INDEX + 3) for i in range(200)
    ]
    with pytest.raises(hierarchy.CatalogTooDeepError, match="loop"):
        hierarchy.resolve_paths(
            frame(spark, SRC_ALIAS, make_nested_folders(5) + back_edges)
        )


def test_finds_unreachable_aliases_regardless_of_depth_or_cycles(spark):
    unreachable = {
        folder("no index", None, 10): "no_parent",
        file_name("orphan", 77): "no_parent",
        file_name("below orphan", 10): "cut_off",
        folder("own parent", 20, 20): "in_loop",
        folder("between loops", 20, 30): "cut_off",
        folder("there", 30, 31): "in_loop",
        folder("back", 31, 30): "in_loop",
    }
    reachable = [
        *make_nested_folders(50),
        folder("reachable loop", ROOT_INDEX + 9, ROOT_INDEX + 2),
    ]
    result = hierarchy.unreachable_aliases(
        frame(spark, SRC_ALIAS, [*reachable, *unreachable, *unreachable])
    )
    assert collect_multiset(result, "name", "cause") == {
        (entry[1], cause): 2 for entry, cause in unreachable.items()
    }
