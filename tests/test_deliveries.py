"""Tests for ingesting externally produced files. The data quality issues are synthetic."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest

from tests.odd_tables import edge_case_tables, song, track, write_tables
from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    read_report,
    session_settings,
)
from tunelode.cli import main
from tunelode.plans.cleaning import clean_play_files
from tunelode.plans.deliveries import clean_delivered_plays, import_delivered_tracks
from tunelode.sources.attributes import read_with_attributes
from tunelode.sources.tables import read_table

MISMATCH_LINE = f"........{song(1)} {track(1)}"


def write_files(root: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


@pytest.fixture
def mismatches(tmp_path) -> str:
    return write_files(
        tmp_path / "mismatches", {"list.txt": f"{MISMATCH_LINE}\r\n".encode()}
    )


def test_crlf_and_unescaped_quotes_preserve_rows_across_input_splits(
    spark, tmp_path, mismatches
):
    rows = [("u", '"s', 1), ('"u"', 's"', 2), *((f"u{n}", "s", n) for n in range(1000))]
    text = "".join(
        f"{user}\t{song_id}\t{n}\r\n" for user, song_id, n in [*rows, ("u", song(1), 1)]
    )
    input_dir = write_files(tmp_path / "plays", {"all.tsv": text.encode()})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        cleaned = clean_play_files(spark, input_dir, mismatches)
        assert cleaned.rdd.getNumPartitions() > 10
        assert_rows_equal(cleaned, rows)


def test_reads_feature_files_with_mixed_line_endings(spark, tmp_path):
    write_files(
        tmp_path,
        {"names": b"id,string\r\nx,Numeric\r\n", "data/1": b'"a,1.5\r\nb,?\rc,-2e1'},
    )
    df = read_with_attributes(spark, f"{tmp_path}/names", f"{tmp_path}/data")
    assert_rows_equal(df, [('"a', 1.5), ("b", None), ("c", -20.0)])


def test_ingests_archived_plays_into_table(spark, tmp_path):
    files = {
        "a.tsv": f'\ufeff"u\ts\t+7\r\n \t\r\n\ufeffu\t{song(1)}\t1\r\ufeffv\t\t2.5\tx'.encode(),
        "up._COPYING_/b.gz": gzip.compress("\ufeffw\ts\t9999999999\n".encode()),
        "_tmp/c.tsv": b"x\ts\t1\n",
    }
    archive = [(f"listening/counts/{name}", content) for name, content in files.items()]
    archive.append(("listening/other.tsv", b"y\ts\t1\n"))
    data_dir = write_tables(
        tmp_path, archive_files=archive, mismatch_lines=[(1, MISMATCH_LINE)]
    )
    plays = [('"u', "s", 7), ("\ufeffv", None, None), ("w", "s", None)]
    assert_rows_equal(
        clean_delivered_plays(spark, data_dir, f"{tmp_path}/out"),
        [
            (archive[file_index][0], *play)
            for file_index, play in zip((0, 0, 1), plays, strict=True)
        ],
    )
    assert_rows_equal(read_table(spark, f"{tmp_path}/out", "plays"), plays)
    assert read_report(tmp_path / "out") == {
        "lines_read": 4,
        "lines_removed": 1,
        "lines_kept": 3,
    }


def test_ingests_archived_features_with_and_without_labels(spark, tmp_path):
    def make_line(first_value: str, instance_name: str) -> str:
        return ",".join([first_value, *["0"] * 59, instance_name])

    valid_lines = [
        make_line(" -1.5e1 ", f"'{track(2)}'"),
        make_line("2", f"'{track(1)}'"),
        make_line("3", '"x'),
    ]
    invalid_lines = [
        make_line("1e999", "'a'"),
        make_line("?", "'a'"),
        make_line("1", ""),
        make_line("1", "'a',b"),
        "",
    ]
    label_lines = [
        f"{track(2)}\tRock",
        f"{track(2)}\t Pop",
        f"{track(1)}\tRock",
        "x\t",
        "x\ta\tb",
    ]
    path = "audio/features/rhythm/1.csv.gz"
    data_dir = write_tables(
        tmp_path,
        archive_files=[
            (path, gzip.compress("\r\n".join(invalid_lines + valid_lines).encode())),
            ("genres/1.tsv", "\r".join(label_lines).encode()),
        ],
        feature_attributes=edge_case_tables()["feature_attributes"],
        mismatch_lines=[(1, MISMATCH_LINE)],
    )
    valid_labels = [(track(2), "Rock"), (track(2), " Pop")]
    expected = [
        *((*label, -15) for label in valid_labels),
        (track(1), None, 2),
        ("x", None, 3),
    ]
    assert_rows_equal(
        import_delivered_tracks(spark, data_dir, f"{tmp_path}/out"),
        [
            (path, track_id, genre, [first_value, *[0] * 59])
            for track_id, genre, first_value in expected
        ],
    )
    assert read_table(spark, f"{tmp_path}/out", "audio_features").dropna().count() == 3
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/out", "track_genres"), valid_labels
    )
    assert read_report(tmp_path / "out") == {
        "labelled_lines": 1,
        "unlabelled_lines": 2,
        "unusable_feature_lines": 5,
        "unusable_genre_lines": 3,
    }


def test_cli_inventory_lists_directory_without_modifying_it(spark, tmp_path):
    compressed = gzip.compress(b"1\r\n\r\n3")
    files = {
        "a/b.gz": compressed,
        "a/.c/d._COPYING_": b"x\n",
        "_done": b"",
        "cut.gz": compressed[:12],
    }
    input_dir = write_files(tmp_path / "tree", files)
    (tmp_path / "tree" / "empty").mkdir()
    mtimes_before = get_file_mtimes(tmp_path / "tree")
    main(["inventory", "--folder", input_dir, "--save", f"{tmp_path}/result"])
    size = len(compressed)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/result"),
        [
            (".", "folder", 0, False, 4, size + 14, 4),
            ("_done", "file", 1, True, 1, 0, 0),
            ("cut.gz", "file", 1, False, 1, 12, None),
            ("empty", "folder", 1, False, 0, 0, 0),
            ("a", "folder", 1, False, 2, size + 2, 4),
            ("a/b.gz", "file", 2, False, 1, size, 3),
            ("a/.c", "folder", 2, True, 1, 2, 1),
            ("a/.c/d._COPYING_", "file", 3, True, 1, 2, 1),
        ],
    )
    with pytest.raises(ValueError, match="inside"):
        main(["inventory", "--folder", input_dir, "--output", input_dir])
    assert get_file_mtimes(tmp_path / "tree") == mtimes_before


@pytest.mark.parametrize(
    ("command", "inputs", "expected"),
    [
        ("import-plays", ["plays"], [("1.tsv", "u", "s", 2)]),
        ("clean-genres", ["genres"], [("t", '"Rock')]),
        (
            "import-tracks",
            ["features", "attributes", "genres"],
            [("1.csv", "t", '"Rock', [1.5])],
        ),
    ],
)
def test_cli_ingests_files(spark, tmp_path, mismatches, command, inputs, expected):
    files = {
        "plays/1.tsv": f"u\ts\t2\r\nu\t{song(1)}\t3\r\n".encode(),
        "genres/1.tsv": f't\t"Rock\r\n{track(1)}\tPop\r\n'.encode(),
        "features/1.csv": b"1.5,'t\r\n",
        "attributes": b"mean.tempo,NUMERIC\r\ntrack name,STRING\r\n",
    }
    write_files(tmp_path, files)
    options = [
        f"--{name}={tmp_path}/{name}" for name in (*inputs, "mismatches", "save")
    ]
    main([command, *options])
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/save"), expected)
