"""Tests comparing substring deduplication with brute force, and the loser tree with sorting."""

import hashlib
import itertools
import random
import re
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_document_rows,
    random_text,
)
from tickloom.llm.blocks import MAX_FAN_IN_KEY
from tickloom.llm.corpus import read_corpus
from tickloom.llm.loser_tree import merge_sorted_runs
from tickloom.llm.queries import substring_dedup
from tickloom.llm.substrings import remove_repeated_substrings
from tickloom.session import using_settings


def brute_force_substring_dedup(rows, length: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        deduped = bytes(
            byte for byte, flag in zip(data, duplicate_mask, strict=True) if not flag
        )
        results.append((doc_id, len(data), spans, deduped))
    return results


def common_prefix_lengths(strings: list[bytes]) -> list[int]:
    return [len(commonprefix(pair)) for pair in itertools.pairwise([b"", *strings])]


@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode)).map(sorted), max_size=9
    )
)
def test_loser_tree_returns_sort_order_and_common_prefix_lengths(runs):
    strings = [string for run in runs for string in run]
    prefix_lengths = [size for run in runs for size in common_prefix_lengths(run)]
    suffixes = [
        string[size:] for string, size in zip(strings, prefix_lengths, strict=True)
    ]
    order, merged_prefix_lengths = merge_sorted_runs(
        [0, *itertools.accumulate(map(len, runs))], prefix_lengths, suffixes
    )
    assert sorted(order) == list(range(len(strings)))
    assert [strings[index] for index in order] == sorted(strings)
    assert merged_prefix_lengths == common_prefix_lengths(sorted(strings))


def test_sample_corpus_dedup_matches_brute_force(spark, sample_corpus):
    rows = read_corpus(spark, sample_corpus).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_substring_dedup(rows, 100)
    ]
    assert (
        sorted(map(tuple, substring_dedup(spark, sample_corpus).collect())) == expected
    )


@pytest.mark.parametrize(
    ("length", "hot_count"), [(100, 2**15), (100, 4), (13, 16), (1, 2**15)]
)
def test_dedups_edge_case_and_periodic_texts_at_any_hot_key_threshold(
    spark, small_blocks, length, hot_count
):
    passage = random_text(0, 80)
    long_text = random_text(1, 15_000)
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[passage] * 20,
        *(replace_random_words(passage, seed, 2) for seed in range(30)),
        *(
            f"{size}<{random_text(3, 30)[:size]}>{size}"
            for size in (98, 99, 100, 101, 150)
        ),
        *(random_text(4, 40)[:120], random_text(4, 40)[60:], random_text(4, 40)),
        *(
            "a" * 99,
            "b" * 100,
            "c" * 101,
            "d" * 70_000,
            "\0" * 300,
            "é語🙂" * 40,
            "ab\0" * 90,
        ),
        *(
            "".join(rng.choices(["\0" * 30, "ab" * 20, "é" * 9], k=30))
            for _ in range(20)
        ),
        *(long_text, replace_random_words(long_text, 0, 400)),
    ]
    rows = make_document_rows(texts)
    docs = documents(spark, [*rows, *rows[10:40], (None, passage)])
    deduped = remove_repeated_substrings(docs, length, hot_count).collect()
    actual = sorted(
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), r.kept) for r in deduped
    )
    assert actual == brute_force_substring_dedup(rows, length)


@pytest.mark.parametrize("fan_in", ["4", "1000"])
def test_dedups_passage_repeated_in_every_block_at_any_fan_in(
    spark, small_blocks, fan_in
):
    passage = random_text(0, 60)
    rows = make_document_rows(
        [
            f"{random_text(i, 99)} {replace_random_words(passage, i, i % 3)} {i}"
            for i in range(1, 500)
        ]
    )
    with using_settings(spark, {MAX_FAN_IN_KEY: fan_in}):
        deduped = remove_repeated_substrings(
            documents(spark, rows), hot_count=8
        ).collect()
    actual = sorted(
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), r.kept) for r in deduped
    )
    assert actual == brute_force_substring_dedup(rows, 100)


def test_empty_and_duplicate_free_inputs_are_unchanged(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
    (row,) = remove_repeated_substrings(
        documents(spark, [(1, random_text(0, 99))])
    ).collect()
    assert (row.removed, row.kept) == ([], random_text(0, 99).encode())
