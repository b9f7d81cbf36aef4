"""Common table expressions (CTEs) shared by the SQL queries of several jobs."""

from tunelode.sources.tables import COMPONENTS

COMPONENT_LIST = ", ".join(COMPONENTS)
IS_COMPLETE_PREDICATE = " AND ".join(f"isfinite({name})" for name in COMPONENTS)

MISMATCHES_CTE = """mismatches AS (
    SELECT substr(line_text, 9, 18) AS song_id, substr(line_text, 28, 18) AS track_id
    FROM mismatch_lines
)"""

ACCEPTED_CTE = """accepted AS (
    SELECT substr(line_text, 11, 18) AS song_id, substr(line_text, 30, 18) AS track_id
    FROM accepted_lines
)"""

MEASURED_CTE = f"""measured AS (
    SELECT substr(instance_name, 2, 18) AS track_id, {COMPONENT_LIST}
    FROM audio_features WHERE {IS_COMPLETE_PREDICATE}
)"""

EXAMPLES_CTE = f"""{MISMATCHES_CTE}, {MEASURED_CTE}, examples AS (
    SELECT * FROM measured JOIN track_genres USING (track_id) ANTI JOIN mismatches USING (track_id)
    WHERE genre IS NOT NULL
)"""

COMPLETE_PLAYS_CTE = """complete_plays AS (
    SELECT * FROM plays
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND play_count IS NOT NULL
)"""

VALID_FEED_CTE = r"""valid_feed AS (
    SELECT DISTINCT line_id, received_at, played_at,
        split_part(line_text, chr(9), 1) AS user_id,
        split_part(line_text, chr(9), 2) AS song_id,
        try_cast(split_part(line_text, chr(9), 3) AS INTEGER) AS play_count
    FROM play_feed WHERE regexp_full_match(line_text, '[^\t]+\t[^\t]+\t[0-9]{1,9}')
)"""
