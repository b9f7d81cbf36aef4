"""Test file tree inventories and line counts against a plain Python reference."""

from __future__ import annotations

import gzip
from collections import Counter

import pytest

from tests.support import assert_rows_equal, sorted_rows, run_sql
from tunelode.plans.archive import archive_inventory, dataset_line_counts
from tunelode.session import create_small_dataframe
from tunelode.sources.file_tree import (
    count_lines,
    read_delivered_lines,
    restore_tree,
    walk_tree,
)
from tunelode.sources.tables import SCHEMAS


def expected_inventory(data_dir: str) -> list[tuple]:
    rows = []
    for path, payload in sorted_rows(run_sql("FROM archive_files", data_dir)):
        segments = path.split("/")
        if payload and not any(segment[0] in "_." for segment in segments):
            content = gzip.decompress(payload) if path.endswith(".gz") else payload
            rows.append(
                (
                    path,
                    segments[0],
                    len(segments),
                    len(payload),
                    len(content.splitlines()),
                )
            )
    return rows


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_inventory_supports_hidden_root_with_special_characters(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    special_chars_dir = tmp_path / "_hidden" / ".a b+c%20[é]" / "day=1"
    inventory_df = archive_inventory(spark, data_dir, str(special_chars_dir))
    assert_rows_equal(inventory_df, expected_inventory(data_dir))


def test_dataset_totals_include_files_with_no_lines(spark, odd_dir):
    file_counts, line_counts = Counter(), Counter()
    for _, dataset, _, _, line_count in expected_inventory(odd_dir):
        file_counts[dataset] += 1
        line_counts[dataset] += line_count
    assert (file_counts["hollow"], line_counts["hollow"]) == (1, 0)
    expected = [
        (dataset, file_counts[dataset], line_counts[dataset]) for dataset in file_counts
    ]
    assert_rows_equal(dataset_line_counts(spark, odd_dir), expected)


def test_walk_tree_lists_all_entries_when_per_task_limit_is_exceeded(spark, tmp_path):
    for path in ("a/b/c/d", "a/e/f", "g/h"):
        (tmp_path / path).mkdir(parents=True)
        (tmp_path / path / "file").write_text(path)
    expected = [
        (str(path.relative_to(tmp_path)), "file" if path.is_file() else "folder")
        for path in tmp_path.rglob("*")
    ]
    assert_rows_equal(
        walk_tree(spark, str(tmp_path), task_entries=1).drop("bytes"), expected
    )


@pytest.mark.parametrize("range_bytes", [1, 2, 7])
def test_each_line_is_read_once_across_byte_ranges(spark, tmp_path, range_bytes):
    content = "é1\r\n\r\n\n\r22\r\r\na long line\n\ufeff3\r\nlast".encode()
    (tmp_path / "file").write_bytes(content)
    root = str(tmp_path)
    lines = [line.decode() for line in content.splitlines()]
    assert_rows_equal(
        read_delivered_lines(spark, root, range_bytes).select("line_text"), zip(lines)
    )
    assert count_lines(
        walk_tree(spark, root), root, range_bytes
    ).first().line_count == len(lines)


def test_restore_tree_rejects_path_traversal(spark, tmp_path):
    files_df = create_small_dataframe(
        spark, [("../escaped.txt", b"x")], SCHEMAS["archive_files"]
    )
    with pytest.raises(Exception, match="not a path inside the tree"):
        restore_tree(files_df, str(tmp_path / "tree"))
    assert not (tmp_path / "escaped.txt").exists()


def test_restore_tree_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        restore_tree(
            create_small_dataframe(spark, [], SCHEMAS["archive_files"]), str(tmp_path)
        )
