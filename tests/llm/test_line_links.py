"""Test candidate line verification against brute force. All text is synthetic."""

from __future__ import annotations

import random
import string
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import component_labels, documents, replace_words, generate_text
from tunelode.llm import edit_bands, gram_search, line_dedup, line_links, linking
from tunelode.llm.edit_distance import are_similar, edit_distance
from tunelode.llm.line_dedup import MIN_SIMILARITY, dedup_lines
from tunelode.session import create_small_dataframe

MEASURE = linking.SimilarityMeasure(
    line_dedup._is_similar, line_dedup._spanning_links, MIN_SIMILARITY
)


def compare_banded(
    lines: list[str], pairs: list[tuple[int, int]], threshold: float
) -> list[bool]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(edit_bands, "FEW_PAIRS", 1)
        banded = edit_bands.BandedLines(pa.array(lines), threshold)
        is_similar = banded.are_similar(
            *np.array(pairs).T, lambda *_: pytest.fail("left open")
        )
    return is_similar.tolist()


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.text("ab \0é\U0001f3b5", min_size=1, max_size=90), min_size=2, max_size=8
    ),
    st.sampled_from([0.1, 0.5, MIN_SIMILARITY, 1]),
)
def test_banded_comparison_matches_edit_distance(lines, threshold):
    pairs = list(combinations(range(len(lines)), 2))
    expected = [are_similar(lines[a], lines[b], threshold) for a, b in pairs]
    assert compare_banded(lines, pairs, threshold) == expected


@pytest.mark.parametrize("letters", [3, 100, 9000])
@pytest.mark.parametrize("length", [20, 370, 900, 4000])
def test_banded_comparison_is_exact_at_threshold(length, letters):
    rng = random.Random(length)
    alphabet = "".join(chr(0x4E00 + n) for n in range(letters))
    line = "".join(rng.choices(alphabet, k=length))
    num_edits = length * 15 // 100
    edited_chars = list(line)
    padding = "".join(rng.choices(alphabet, k=num_edits // 2))
    for pos in rng.sample(range(length), num_edits):
        edited_chars[pos] = "".join(rng.choices(alphabet, k=rng.randrange(3)))
    shifted = (padding + line[: -len(padding)], line[len(padding) :] + padding)
    for other in ("".join(edited_chars), line[num_edits:], line[:-num_edits], *shifted):
        distance = edit_distance(line, other)
        max_len = max(length, len(other))
        assert compare_banded(
            [line, other, alphabet], [(0, 1)], 1 - distance / max_len
        )[0]
        assert not compare_banded(
            [alphabet, other, line], [(1, 2)], 1 - (distance - 1) / max_len
        )[0]


def shared_prefix_lines(num_lines: int, prefix_words: int) -> list[str]:
    """Generate lines with a shared prefix whose suffixes differ enough to make them dissimilar."""
    prefix = generate_text("passage", prefix_words)
    rng = random.Random(3)
    suffixes = (
        rng.choices(string.ascii_lowercase, k=len(prefix) // 3)
        for _ in range(num_lines)
    )
    return [f"{prefix} {''.join(suffix)}" for suffix in suffixes]


def test_shared_prefix_lines_are_not_compared_individually(spark, monkeypatch):
    num_comparisons = spark.sparkContext.accumulator(0)
    spanning_links = line_dedup._spanning_links

    def spanning_links_spy(left, right, pair_mask, threshold):
        num_comparisons.add(int(pair_mask.sum()))
        return spanning_links(left, right, pair_mask, threshold)

    monkeypatch.setattr(line_dedup, "_spanning_links", spanning_links_spy)
    lines = shared_prefix_lines(150, 25)
    lines += [replace_words(line, 3) for line in lines[:20]]
    result = dedup_lines(documents(spark, enumerate(lines))).collect()
    assert {row.doc_id for row in result if row.n_removed} == {*range(150, 170)}
    assert num_comparisons.value < 3 * len(lines)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("block_bytes", [2**19, 2000], ids=["whole", "in blocks"])
def test_similar_lines_in_same_bucket_are_always_connected(spark, block_bytes):
    rng = random.Random(8)
    passage = generate_text("windows", 150)
    long_line = generate_text("long", 1500)
    lines = [
        passage[start : start + rng.randint(190, 210)] for start in range(0, 600, 11)
    ]
    lines += [
        replace_words(line, pos)
        for line in shared_prefix_lines(40, 20)
        for pos in range(2)
    ]
    lines += [replace_words(generate_text("banner", 60), pos) for pos in range(40)]
    lines += [
        long_line,
        replace_words(long_line, 5),
        generate_text("other", 1500),
        "a",
        "b",
    ]
    rng.shuffle(lines)
    nodes = range(len(lines))
    pairs = combinations(nodes, 2)
    similar_pairs = [
        (a, b) for a, b in pairs if are_similar(lines[a], lines[b], MIN_SIMILARITY)
    ]
    # Every pair shares a bucket (usually just one), and line 0 is the host of over 64 buckets.
    buckets = [{*nodes[a::15], *nodes[b::15]} for a, b in combinations(range(15), 2)]
    buckets[:80] = [bucket | {0} for bucket in buckets[:80]]
    rows = [
        (bucket_id, node) for bucket_id, bucket in enumerate(buckets) for node in bucket
    ]
    members = linking.shared_buckets(
        create_small_dataframe(spark, rows, "bucket long, node long")
    )
    payloads = create_small_dataframe(
        spark, enumerate(map(str.encode, lines)), "node long, payload binary"
    )

    actual = line_links.connect_lines(payloads, members, MEASURE, block_bytes).collect()
    roots = component_labels(len(lines), similar_pairs)
    expected = [
        (node, root) for node, root in enumerate(roots) if roots.count(root) > 1
    ]
    assert sorted(map(tuple, actual)) == expected


def test_rebatching_bounds_table_size_without_splitting_tiles(monkeypatch):
    monkeypatch.setattr(line_links, "GATHERED_BYTES", 200)
    tiles = np.repeat(np.arange(12), [1, 30, 2, 7] * 3)
    tile_rows = pa.table(
        {"host": tiles // 4, "low_block": tiles // 2 % 2, "high_block": tiles % 2}
    )
    tables = list(line_links._rebatch_by_tile(tile_rows.to_batches(4)))
    assert pa.concat_tables(tables) == tile_rows
    assert sum(len(line_links._tile_bounds(table)) - 1 for table in tables) == 12
    assert max(map(len, tables)) < 45


@pytest.mark.parametrize("is_chain", [True, False], ids=["chain", "near copies"])
def test_large_group_is_emitted_as_pairs_only_when_candidates_are_sparse(is_chain):
    search = gram_search.GramSearch.for_similarity(MIN_SIMILARITY)
    count = 400
    entries = np.zeros(count, search.entry())
    entries["node"], entries["length"], entries["equal"] = np.arange(count), 100, 12
    entries["blocks"] = np.arange(search.blocks)
    if is_chain:
        # Each line shares half of its samples with each neighbour.
        halves = (
            np.random.default_rng(0).integers(0, 256, (2, count, 32)).repeat(2, axis=1)
        )
        entries["samples"] = np.hstack([halves[0, :count], halves[1, 1 : count + 1]])
    buckets = defaultdict(list)
    for member in pa.Table.from_batches(search._members(entries)).to_pylist():
        buckets[member["bucket"]].append(member["node"])
    expected = [[n, n + 1] for n in range(count - 1)] if is_chain else [[*range(count)]]
    assert sorted(map(sorted, buckets.values())) == expected
