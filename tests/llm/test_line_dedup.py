"""Test fuzzy line deduplication, its pigeonhole join and its edit distance against brute force."""

from __future__ import annotations

import random
import string
import tracemalloc
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    component_labels,
    documents,
    replace_words,
    edge_case_documents,
    generate_text,
)
from tests.support import (
    assert_rows_equal,
    session_settings,
    measure_retained_shuffle_bytes,
)
from tunelode.llm import edit_distance as edits
from tunelode.llm import gram_search, line_dedup
from tunelode.llm.batches import sizes_to_bounds
from tunelode.llm.corpus import SHUFFLE_CLEANUP
from tunelode.llm.line_dedup import MIN_SIMILARITY, dedup_lines
from tunelode.llm.simhash import (
    MAX_HAMMING_DISTANCE,
    hamming_distance,
    compute_fingerprints,
    pigeonhole_buckets,
)
from tunelode.llm.words import fold_words, hash_words
from tunelode.session import create_small_dataframe


def fingerprint_lines(lines: list[str]) -> np.ndarray:
    words = fold_words(pa.array(lines))
    return compute_fingerprints(words, hash_words(words))


def are_candidates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    equal_blocks = (left.view(np.uint16) == right.view(np.uint16)).sum(axis=-1)
    return (equal_blocks >= 2) & (hamming_distance(left, right) <= MAX_HAMMING_DISTANCE)


@settings(deadline=None, max_examples=300, database=None)
@given(st.text("ab é\U0001f3b5"), st.text("ab é"), st.sampled_from([1, 4, 99]))
def test_edit_distance_matches_full_dp_table(left, right, strip_size):
    row = list(range(len(right) + 1))
    for a in left:
        prev_row, row = row, [row[0] + 1]
        for column, b in enumerate(right):
            row.append(
                min(row[-1] + 1, prev_row[column + 1] + 1, prev_row[column] + (a != b))
            )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(edits, "STRIP_CHARACTERS", strip_size)
        assert edits.edit_distance(left, right) == row[-1]
    assert edits.word_distance_upper_bound(left, right) >= row[-1]
    assert edits.are_similar(left, right, 0.5) == (
        2 * row[-1] <= max(len(left), len(right))
    )


def test_most_lines_with_one_word_changed_become_candidates():
    lines = [generate_text(seed, 60) for seed in range(400)]
    originals = fingerprint_lines(lines)
    edited = fingerprint_lines([replace_words(line, 9) for line in lines])
    assert are_candidates(originals, edited).mean() > 0.9
    assert not are_candidates(originals[1:], originals[:-1]).any()


@pytest.mark.parametrize("group_entries", [400_000, 10], ids=["screened", "crowded"])
def test_pigeonhole_join_finds_all_close_pairs(spark, group_entries):
    rng = np.random.default_rng(5)
    bits = rng.random((60, 192)) < 0.5
    bits = bits[[*range(60), *range(60), *[0] * 80]] ^ (rng.random((200, 192)) < 0.03)
    fingerprints = np.packbits(bits, axis=1).view(np.uint64)
    nodes = create_small_dataframe(
        spark, enumerate(map(bytes, fingerprints)), "node long, fingerprint binary"
    )
    buckets = defaultdict(set)
    for bucket, node in pigeonhole_buckets(nodes, group_entries).collect():
        buckets[bucket].add(node)
    actual = {
        pair
        for members in buckets.values()
        for pair in combinations(sorted(members), 2)
    }
    pairs = list(combinations(range(200), 2))
    assert actual == {
        (a, b) for a, b in pairs if are_candidates(fingerprints[a], fingerprints[b])
    }
    assert actual >= {(a, b) for a, b in pairs if (bits[a] != bits[b]).sum() <= 10}


def test_pair_is_emitted_in_only_one_bucket(spark):
    fingerprint = bytes(range(24))
    nodes = create_small_dataframe(
        spark, [(1, fingerprint), (2, fingerprint)], "node long, fingerprint binary"
    )
    members = pigeonhole_buckets(nodes).collect()
    assert sorted(member.node for member in members) == [1, 2]
    assert members[0].bucket == members[1].bucket


@pytest.mark.usefixtures("no_broadcasts")
def test_keeps_one_occurrence_per_connected_component(spark):
    rng = random.Random(6)
    banner = generate_text("banner", 300)
    chain = generate_text("chain", 200)
    lines = [replace_words(banner, pos) for pos in range(0, 300, 10)]
    lines += [replace_words(chain, *range(step)) for step in range(50)]
    # Lines with reordered words share a fingerprint, but aren't similar by edit distance.
    lines += [" ".join(rng.sample(banner.split(), 300)) for _ in range(3)]
    lines += [generate_text(seed, 12) for seed in range(10)]
    assert not edits.are_similar(lines[30], lines[79], MIN_SIMILARITY)
    similar_pairs = [
        (n, n + 1)
        for n in range(len(lines) - 1)
        if edits.are_similar(lines[n], lines[n + 1], MIN_SIMILARITY)
    ]
    labels = component_labels(len(lines), similar_pairs)

    order = rng.sample([*range(len(lines))] * 2, 2 * len(lines))
    rows, expected, seen = [], [], set()
    for doc_id in range(0, len(order), 6):
        line_ids = order[doc_id : doc_id + 6]
        retained = [
            lines[n]
            for n in line_ids
            if labels[n] not in seen and not seen.add(labels[n])
        ]
        rows.append((doc_id, "\n".join(lines[n] for n in line_ids)))
        expected.append(
            (doc_id, len(line_ids), len(line_ids) - len(retained), "\n".join(retained))
        )
    assert_rows_equal(dedup_lines(documents(spark, rows), block_bytes=8000), expected)


def add_typos(line: str, similarity: float) -> str:
    """Return ``line`` with as many synthetic typos as ``similarity`` allows."""
    rng, characters = random.Random(line), list(line)
    for pos in rng.sample(range(len(line)), int((1 - similarity) * len(line))):
        letter = rng.choice(string.ascii_lowercase)
        characters[pos] = rng.choice([letter, "", characters[pos] + letter])
    return " ".join("".join(characters).split())


@pytest.mark.parametrize("similarity", [MIN_SIMILARITY, 0.75])
def test_dedup_of_short_and_heavily_edited_lines_approximates_brute_force(
    spark, similarity
):
    lines, categories = [], []
    for num_words in (2, 4, 8, 15, 30, 60):
        for seed in range(20):
            line = generate_text(
                (num_words, seed), num_words, ("ka", "or", "жи")[seed % 3]
            )
            lines += [line, add_typos(line, similarity)]
            categories += [num_words] * 2
    for seed in range(20):
        line = generate_text(("cut", seed), 12)
        other = generate_text(("reworded", seed), 10)
        lines += [
            line,
            line[int((1 - similarity) * len(line)) :].strip(),
            other,
            replace_words(other, 4),
        ]
        categories += ["cut"] * 2 + ["reworded"] * 2
    pairs = combinations(range(len(lines)), 2)
    similar_pairs = [
        (a, b) for a, b in pairs if edits.are_similar(lines[a], lines[b], similarity)
    ]
    expected = {
        n
        for n, root in enumerate(component_labels(len(lines), similar_pairs))
        if n != root
    }

    result = dedup_lines(documents(spark, enumerate(lines)), similarity)
    removed = {row.doc_id for row in result.collect() if row.n_removed}
    assert removed <= expected
    for category in set(categories):
        category_expected = {n for n in expected if categories[n] == category}
        assert (
            len(category_expected & removed) >= 0.9 * len(category_expected) > 0
        ), category


@pytest.mark.parametrize("group_entries", [400_000, 100], ids=["screened", "crowded"])
def test_ngram_search_connects_large_cluster(spark, monkeypatch, group_entries):
    monkeypatch.setattr(gram_search, "PASS_BYTES", 2**21)
    banner = generate_text("banner", 40)
    unrelated = [generate_text(seed, 20) for seed in range(20)]
    lines = [f"{banner} {i}" for i in range(300)]
    lines += [*unrelated, *(add_typos(line, 0.95) for line in unrelated)]
    search = gram_search.GramSearch.for_similarity(MIN_SIMILARITY)
    sketches = search.sketches(pa.array(lines)).to_pylist()
    nodes = create_small_dataframe(
        spark, enumerate(sketches), "node long, sketches binary"
    )
    members = search.buckets(nodes, group_entries).collect()
    first_node_by_bucket = {}
    edges = {
        (first_node_by_bucket.setdefault(bucket, node), node)
        for bucket, node in members
    }
    if group_entries < len(lines):
        # Oversized groups skip the prefilter, so their pairs must be verified by edit distance.
        edges = [
            (a, b)
            for a, b in edges
            if edits.are_similar(lines[a], lines[b], MIN_SIMILARITY)
        ]
    assert component_labels(len(lines), edges) == [0] * 300 + [*range(300, 320)] * 2


def test_handles_edge_case_rows(spark):
    notice = "All rights reserved."
    formatted = [
        (30, f"\n{notice}\n---\n\n---\nALL  RIGHTS “reserved”\r\n"),
        (31, notice.lower()),
    ]
    rows = [*edge_case_documents(), *formatted]
    common_text = rows[4][1]
    multiline_text = rows[9][1]
    replacements = {
        multiline_text: "\n".join(multiline_text.split("\n")[:3]),
        common_text: "",
        rows[17][1]: "",
        "Two  words": "",
        formatted[0][1]: f"\n{notice}\n---\n\n---\n",
        notice.lower(): "",
    }
    expected = [
        (
            i,
            text.count("\n") + bool(text),
            int(text in replacements),
            replacements.get(text, text),
        )
        for i, text in ((i, text or "") for i, text in rows)
    ]
    assert_rows_equal(dedup_lines(documents(spark, rows)), expected)


def test_candidate_line_shuffle_files_are_cleaned_up(spark):
    lines = [generate_text(seed, 60) for seed in range(100)]
    docs = documents(
        spark, enumerate([*lines, *(replace_words(line, 9) for line in lines)])
    )
    results = []
    retained_bytes = measure_retained_shuffle_bytes(
        spark, lambda: results.append(dedup_lines(docs))
    )
    assert sum(row.n_removed for row in results[0].collect()) == len(lines)
    assert retained_bytes < sum(map(len, lines)) / 2


def test_pair_prefilter_does_not_copy_all_samples():
    search = gram_search.GramSearch.for_similarity(MIN_SIMILARITY)
    entries = np.zeros(2000, search.entry())
    entries["length"], entries["equal"] = 100, 12
    entries["samples"] = (
        np.random.default_rng(0).integers(0, 256, (1000, 64)).repeat(2, axis=0)
    )
    linker = gram_search._PairLinker(entries, MIN_SIMILARITY)
    rows = np.arange(2000, dtype=np.uint64)
    tracemalloc.start()
    linker.connect(rows // 100)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (linker.roots == rows - rows % 2).all()
    assert peak_bytes < gram_search.SAMPLES * len(rows) * 99 / 2


def test_ngram_search_shuffles_under_three_kilobytes_per_long_line(spark):
    lines = [generate_text(seed, 80) for seed in range(2000)]
    search = gram_search.GramSearch.for_similarity(MIN_SIMILARITY)
    sketches = search.sketches(pa.array(lines)).to_pylist()
    nodes = create_small_dataframe(
        spark, enumerate(sketches), "node long, sketches binary"
    )
    with session_settings(spark, {SHUFFLE_CLEANUP: "false"}):
        shuffle_bytes = measure_retained_shuffle_bytes(
            spark, lambda: search.buckets(nodes)
        )
    assert 0 < shuffle_bytes < 3000 * len(lines)


def test_blocks_are_smallest_distinct_ngrams_even_for_repetitive_lines():
    rng = np.random.default_rng(1)
    pools = [rng.integers(0, 2**32, size, np.uint32) for size in (1, 5, 30, 5000)]
    lines = [rng.choice(pool, size) for pool in pools for size in (3, 100, 20_000)]
    bounds = sizes_to_bounds([len(line) for line in lines])
    bottom_k = gram_search._bottom_k_distinct(
        np.concatenate(lines), bounds, 24
    ).tolist()
    for line, blocks in zip(lines, bottom_k, strict=True):
        expected = np.unique(line)[:24].tolist()
        assert blocks[: len(expected)] == expected
        assert len(set(blocks)) == 24


def test_unrelated_lines_are_rejected_without_computing_edit_distance(monkeypatch):
    monkeypatch.setattr(
        edits, "edit_distance", lambda *_: pytest.fail("a distance was computed")
    )
    lines = [
        "".join(random.Random(n).choices(string.ascii_lowercase, k=300))
        for n in range(10)
    ]
    for left, right in combinations(lines, 2):
        assert not line_dedup._is_similar(left.encode(), right.encode(), MIN_SIMILARITY)


@pytest.mark.parametrize("length", [1, 3, 4, 7, 20, 100, 1000])
def test_ngram_filter_keeps_similar_lines_when_edits_affect_disjoint_ngrams(length):
    line = "".join(chr(0x1F300 + pos) for pos in range(length))
    max_edits = int(edits.max_edit_distance(length, MIN_SIMILARITY))
    for num_edits in (max_edits, max_edits + 1):
        positions = range(min(3, length - 1), length, 4)[:num_edits]
        edited = "".join(
            "x" if pos in positions else char for pos, char in enumerate(line)
        )
        is_similar = line_dedup._is_similar(
            line.encode(), edited.encode(), MIN_SIMILARITY
        )
        assert is_similar == (len(positions) <= max_edits)


def test_long_lines_sharing_ngrams_at_different_positions_skip_edit_distance(
    monkeypatch,
):
    monkeypatch.setattr(
        edits, "edit_distance", lambda *_: pytest.fail("a distance was computed")
    )
    lines = [bytes(random.Random(n).choices(b"abcdefgh", k=3000)) for n in range(6)]
    pair_mask = np.ones((3, 3), bool)
    assert not line_dedup._spanning_links(
        lines[:3], lines[3:], pair_mask, MIN_SIMILARITY
    ).any()


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.tuples(*[st.text("abc é", max_size=size) for size in (12, 3, 3)]), max_size=8
    )
)
def test_ngram_lower_bound_never_exceeds_edit_distance(pieces):
    left, right = (
        "".join(piece[0] + piece[side] for piece in pieces) for side in (1, 2)
    )
    similarity = 1 - edits.edit_distance(left, right) / max(len(left), len(right), 1)
    assert line_dedup._passes_ngram_filter(left, right, similarity)
