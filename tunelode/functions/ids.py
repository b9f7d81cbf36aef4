"""Expressions for user, song and track ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelode.functions.text import matches

ID_LENGTH = 18

# Values of the `kind` discriminator column in tables that contain both users and songs.
USER, SONG = "user", "song"
KINDS = (USER, SONG)


def extract_id(text: Column | str, start: int) -> Column:
    """Extract the song or track id at the 1-based character position ``start``."""
    return F.substring(text, start, ID_LENGTH)


def parse_track_id(instance_name: Column | str = "instance_name") -> Column:
    """Extract the track id from a single-quoted instance name."""
    return extract_id(instance_name, 2)


def is_valid_id(catalogue_id: Column) -> Column:
    """Check that a song or track id is exactly 18 uppercase ASCII letters or digits; never null."""
    return matches(catalogue_id, f"[A-Z0-9]{{{ID_LENGTH}}}")


def explode_kind_and_id() -> Column:
    """Unpivot each play into two ``(kind, id)`` rows to aggregate users and songs in one pass."""
    return F.expr(f"stack(2, '{USER}', user_id, '{SONG}', song_id) AS (kind, id)")


def value_by_kind(user_value: object, song_value: object) -> Column:
    """Select ``user_value`` or ``song_value`` based on the row's ``kind``."""
    return F.when(F.col("kind") == USER, user_value).otherwise(song_value)
