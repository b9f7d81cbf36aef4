"""Small input tables for tests. All rows are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import gzip
import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunelode.sources.tables import COMPONENTS, SCHEMAS, table_path

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a ",
    "A",
    "a,b",
    'a"b',
    "a\tb",
    "a\r\nb",
    "\\N",
    "é",
    "ﬁ",
    "😀",
]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf]


def song(number: int) -> str:
    return f"SO{number:016d}"


def track(number: int) -> str:
    return f"TR{number:016d}"


def mismatch_line(song_id: str, track_id: str) -> str:
    return f"ERROR: <{song_id} {track_id}> no match"


def write_tables(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write the input tables to ``folder`` as Parquet; omitted tables are written empty."""
    for table_name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True))
            for row in tables.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(folder), table_name)
        )
    return str(folder)


def edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(0)
    user_ids = [f"user{number}" for number in range(30)] + EDGE_CASE_STRINGS
    song_ids = [song(number) for number in range(40)] + EDGE_CASE_STRINGS
    return {
        "plays": _plays(rng, user_ids, song_ids),
        "play_feed": _feed(rng),
        "mismatch_lines": _mismatches(),
        "accepted_lines": _accepted(),
        "audio_features": _measurements(rng),
        "feature_attributes": _attributes(),
        "feature_lines": _feature_lines(),
        "track_genres": _genres(rng),
        "genre_audits": _audits(rng),
        "trial_scores": _scores(rng, user_ids, song_ids),
        "trial_lists": _lists(rng, user_ids, song_ids),
        "archive_files": _archive(),
    }


def learnable_tables() -> dict[str, list[tuple]]:
    """Return the edge-case tables plus rows with learnable genre and user preference signals."""
    rng = random.Random(1)
    tables = edge_case_tables()
    for number in range(100, 900):
        genre_index, genre = rng.choice(
            [(0, "Electronic"), (1, "Folk"), (1, "Folk"), (2, "Polka")]
        )
        features = [
            rng.gauss(2 if i % 3 == genre_index else 0, 1)
            for i in range(len(COMPONENTS))
        ]
        tables["audio_features"].append((f"'{track(number)}'", *features))
        if number % 8:
            tables["track_genres"].append((track(number), genre))
    for user_index in range(120):
        for number in rng.sample(range(100, 160), rng.randint(30, 55)):
            play_count = (
                rng.randint(20, 40)
                if user_index % 2 == number % 2
                else rng.randint(1, 2)
            )
            tables["plays"].append((f"user{user_index}", song(number), play_count))
    return tables


def _plays(rng: random.Random, user_ids: list, song_ids: list) -> list[tuple]:
    play_counts = [1] * 12 + [2, 2, 3, 5, 9, 40, 0, -3, None]
    rows = [
        (
            rng.choice(user_ids[: rng.randint(5, 43)]),
            rng.choice(song_ids),
            rng.choice(play_counts),
        )
        for _ in range(1500)
    ]
    rows += [(user_ids[0], song_ids[5], 1)] * 700
    rows += [(user_ids[1], song_ids[6], 2**31 - 1)] * 3
    return [
        *rows,
        ("only once", song_ids[7], 2),
        (user_ids[2], "only once", None),
        (None, None, None),
    ]


def _feed(rng: random.Random) -> list[tuple]:
    lines = [
        f"user{rng.randrange(35)}\t{song(rng.randrange(45))}\t{rng.randrange(4)}"
        for _ in range(150)
    ]
    raw_counts = ["007", "-1", "+4", "2.5", "n/a", "", " 3", "٣", "1\t", "1\tx"]
    raw_counts += ["999999999", "2147483648"]
    lines += [f"user1\t{song(9)}\t{count}" for count in raw_counts]
    lines += [
        None,
        "",
        " \t ",
        "\t\t1",
        "user\tsong\tcount",
        "a,b,1",
        '"a\t"b\t1',
        " \t \t2",
        "😀",
    ]
    delays = [timedelta(hours=hours) for hours in (0, 1, 24, 24.001, 200, -5)]
    rows = []
    for line_id, line in enumerate(lines):
        received_at = datetime(2025, 3, 3) + timedelta(hours=rng.randrange(28 * 4) * 6)
        played_at = None if line_id % 17 == 0 else received_at - rng.choice(delays)
        rows.append((line_id, received_at, played_at, line))
    return rows + rows[::4] + [rows[3]] * 80


def _mismatches() -> list[tuple]:
    lines = [mismatch_line(song(number), track(number)) for number in (1, 2, 3, 3)]
    lines += [mismatch_line(song(2), track(90)), " " + mismatch_line(song(8), track(8))]
    lines += [
        None,
        "",
        "ERROR: <a ",
        f"😀RROR: <{song(10)} {track(10)}>",
        f"ERROR: <{song(11)}",
    ]
    return list(enumerate(lines))


def _accepted() -> list[tuple]:
    pairs = [(1, 1), (1, 1), (2, 2), (3, 91), (4, 4)]
    lines = ["< " + mismatch_line(song(s), track(t)) for s, t in pairs]
    return list(enumerate([*lines, None, "@@ 3"]))


def _measurements(rng: random.Random) -> list[tuple]:
    instance_names = [f"'{track(number)}'" for number in [*range(60), 5, 5, 6]]
    instance_names += [
        None,
        "",
        "'",
        "'a ",
        track(12),
        f"😀{track(13)} and more",
        f"'{track(14).lower()}'",
    ]
    rows = []
    for instance_name in instance_names:
        features = [rng.gauss(0, 1) for _ in COMPONENTS]
        noise = rng.gauss(0, 0.3)
        base = features[0]
        features[1:8] = [
            base + noise,
            noise - base,
            2 * base,
            0.1,
            base // 1,
            base * 1e-9,
            -0.0,
        ]
        rows.append((instance_name, *features))
    rows += [
        (f"'{track(57 + i)}'", invalid_value, *rows[i][2:])
        for i, invalid_value in enumerate(EDGE_CASE_NUMBERS)
    ]
    return [*rows, rows[20], (None,) * 61]


def _attributes() -> list[tuple]:
    rows = [("rhythm", i + 1, name, "NUMERIC") for i, name in enumerate(COMPONENTS)]
    rows += [
        ("rhythm", 61, "instance_name", "STRING"),
        ("never used", 1, "x", "Numeric"),
    ]
    rows += [("../b", 30, "std.dev 1", "numeric"), ("../b", 4, "name", "String")]
    return [*rows, ("../b", 10, "Name", "NUMERIC")][::-1]


def _feature_lines() -> list[tuple]:
    raw_values = [
        "1",
        "-2.5",
        "+.5",
        "3.",
        "1E-3",
        " 4 ",
        "1e999",
        "?",
        "NaN",
        "",
        " ",
        "nan",
        "1d",
    ]
    raw_values += ["Infinity", "0x1", ".", "1e", "1 2", " ?", "٣"]
    lines = [("../b", f"x,{value},7") for value in raw_values]
    lines += [
        ("../b", text)
        for text in (None, "", "  ", "\t", "x,1", "x,1,2,", ",1,2", "?,1,2")
    ]
    lines += [("rhythm", "1," * 60 + "'x'"), ("Rhythm", "1"), ("unlisted", None)]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _genres(rng: random.Random) -> list[tuple]:
    genres = ["Electronic", "Electronic", "Folk", "Folk", "Folk", "Brass, Pipes"]
    rows = [(track(number), rng.choice(genres)) for number in [*range(50), 5, 5, 7, 70]]
    rows += [(track(20), "electronic"), (track(21), "Electronic "), (track(52), None)]
    return (
        rows
        + [(track_id, rng.choice(EDGE_CASE_STRINGS)) for track_id in EDGE_CASE_STRINGS]
        + [(None, None)]
    )


def _audits(rng: random.Random) -> list[tuple]:
    genres = ["Electronic", "electronic", "Folk", "ﬁ", "😀", "", None]
    rows = [
        (
            rng.choice([track(1), None]),
            rng.choice(["a", "A"]),
            rng.choice(genres),
            rng.choice([*genres, "Unsure"]),
        )
        for _ in range(120)
    ]
    return [
        *rows,
        (None, "silent", "Folk", None),
        (None, "stubborn", "Electronic", "Folk"),
    ]


def _scores(rng: random.Random, user_ids: list, song_ids: list) -> list[tuple]:
    scores = [
        0.0,
        -0.0,
        1.0,
        1.5,
        1.5,
        2.0,
        3.5,
        5.0,
        -1.0,
        9.5,
        10.2,
        9.9e-4,
        *EDGE_CASE_NUMBERS,
    ]
    rows = [
        (rng.choice(user_ids), rng.choice(song_ids[30:]), *rng.choices(scores, k=2))
        for _ in range(900)
    ]
    rows += [(user_ids[3], song_ids[31], 2.0, 11.0)] * 350
    return [*rows, ("stranger", "unheard", 1.0, None), (None, None, None, None)]


def _lists(rng: random.Random, user_ids: list, song_ids: list) -> list[tuple]:
    scores = [0.0, -0.0, 1.0, 2.0, 2.0, 4.5, -1.0, 10.2, *EDGE_CASE_NUMBERS]

    def generate_entries() -> list:
        candidates = [
            (rng.choice(song_ids[30:]), rng.choice(scores)) for _ in range(30)
        ]
        return [*candidates[: rng.randrange(30)], None]

    return [
        (user_id, generate_entries()) for user_id in user_ids if user_id is not None
    ] + [("x", None), ("y", [])]


def _archive() -> list[tuple]:
    return [
        ("notes.txt", b"one\ntwo\nno ending"),
        ("a/crlf.csv", b"x\r\n\r\ny\r\n"),
        ("a/cr.csv", b"x\ry\r"),
        ("a/copy.csv", b"x\ry\r"),
        ("a/b/c/d/deep.tsv.gz", gzip.compress("é\n\n😀".encode())),
        ("a/b/not-packed.bz2", b"x\r\n\ny\rz"),
        ("a/b/not-packed.GZ", b"x\n"),
        ("a/empty.csv", b""),
        ("a/_SUCCESS", b"x"),
        ("a/.part.tmp", b"x"),
        ("a/_staging/part.csv", b"x\n"),
        ("a/_metadata", b"x\n"),
        ("a/half.tsv._COPYING_", b"x\ny"),
        ("upload._COPYING_/part.txt", b"x\n"),
        ("hollow/no-text.gz", gzip.compress(b"")),
        ("hidden-only/_log", b"x\n"),
        ("blank/newline.txt", b"\n"),
    ]
