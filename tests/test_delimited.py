"""Tests that delimited files round-trip losslessly and never overwrite existing output."""

from __future__ import annotations

import csv
import gzip
import itertools

import pytest

from tests.odd_tables import EDGE_CASE_NUMBERS, EDGE_CASE_STRINGS, song, write_tables
from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    read_report,
    session_settings,
)
from tunelode.plans.cleaning import clean_genres, clean_plays, load_play_lines
from tunelode.plans.listening import export_listening_activity
from tunelode.session import create_small_dataframe
from tunelode.sources.delimited import TAB, read_delimited, read_lines, write_delimited


@pytest.mark.parametrize(("sep", "header"), [(",", True), (TAB, False)])
def test_round_trip_is_lossless(spark, tmp_path, sep, header):
    strings = [
        *EDGE_CASE_STRINGS,
        '"',
        '""',
        "\\",
        "a\\",
        "#a",
        "\r",
        "\n",
        "\0",
        "a",
        "b",
        "x" * 50_000,
    ]
    numbers = [*EDGE_CASE_NUMBERS, -0.0, 5e-324, 0.1 + 0.2, 1.7976931348623157e308]
    rows = [(a, b, None) for a, b in itertools.product(strings, repeat=2)]
    rows += [("a", "b", number) for number in numbers]
    df = create_small_dataframe(spark, rows, "a string, b string, c double")
    path = str(tmp_path / "odd [name]*")
    write_delimited(df, path, sep, header)
    reloaded = read_delimited(spark, path, df.schema, sep, header, multiline=True)
    assert_rows_equal(reloaded, rows, tolerance=0)


def test_preserves_leading_bom_character_in_first_value(spark, tmp_path):
    play = ("\ufeffu", "\ufeffs", 1)
    label = ("\ufefft", "Rock")
    data_dir = write_tables(
        tmp_path,
        plays=[play, ("\ufeffu", song(1), 0)],
        track_genres=[label],
        mismatch_lines=[(1, f"\ufeff.......{song(1)}")],
        play_feed=[
            (line_id, None, None, "\ufeffu\t\ufeffs\t1") for line_id in range(8)
        ],
    )
    assert_rows_equal(clean_plays(spark, data_dir), [play])
    assert_rows_equal(clean_genres(spark, data_dir), [label])
    assert_rows_equal(load_play_lines(spark, data_dir), [play] * 8)
    totals = [("user", "\ufeffu", 1), ("song", "\ufeffs", 1), ("song", song(1), 0)]
    assert_rows_equal(export_listening_activity(spark, data_dir), totals)


def test_header_without_schema_yields_string_columns(spark, tmp_path):
    path = str(tmp_path / "scores")
    write_delimited(
        spark.range(3).selectExpr("id", "id / 2 AS half"), path, header=True
    )
    reloaded = read_delimited(spark, path, header=True)
    assert reloaded.dtypes == [("id", "string"), ("half", "string")]
    assert_rows_equal(reloaded, [("0", "0.0"), ("1", "0.5"), ("2", "1.0")])


def test_header_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "part.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_delimited(spark, str(tmp_path), "a int, b int", header=True).collect()


def test_reads_external_files_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "part.tsv").write_bytes(b"a\t1\r\nb\t?\r\n\r\nc\t3")
    df = read_delimited(spark, str(tmp_path), "id string, n int", TAB)
    assert_rows_equal(df, [("a", 1), ("b", None), ("c", 3)])


def test_read_lines_handles_gzip_and_uncompressed_files(spark, tmp_path):
    (tmp_path / "plain.txt").write_text("a\nb")
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"c\n"))
    assert_rows_equal(read_lines(spark, str(tmp_path)), [("a",), ("b",), ("c",)])


def test_existing_output_directory_raises_and_is_not_modified(spark, odd_dir, tmp_path):
    (tmp_path / "song_totals").mkdir()
    (tmp_path / "song_totals" / "keep.txt").write_text("precious")
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        export_listening_activity(spark, odd_dir, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_delimited(spark.range(1), str(tmp_path / "song_totals"))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_export_is_sorted_descending_across_part_files(spark, odd_dir, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        export_listening_activity(spark, odd_dir, str(tmp_path))
    files = sorted((tmp_path / "song_totals").glob("part-*"))
    totals = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as lines:
            totals += [total for _, total in csv.reader(lines)]
    assert len(files) > 1
    assert totals[-1] == ""
    assert totals[:-1] == sorted(totals[:-1], key=int, reverse=True)


def test_cleaning_jobs_report_output_counts(spark, odd_dir, tmp_path):
    plays = clean_plays(spark, odd_dir, str(tmp_path / "plays")).collect()
    genres = clean_genres(spark, odd_dir, str(tmp_path / "genres")).collect()
    track_ids = {row.track_id for row in genres} - {None}
    assert read_report(tmp_path / "plays") == {"rows_left": len(plays)}
    assert read_report(tmp_path / "genres") == {"distinct_tracks": len(track_ids)}
