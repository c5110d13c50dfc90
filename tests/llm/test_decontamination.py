"""Test the q-gram filter and banded alignment against a full edit-distance matrix."""

import random

import numpy as np
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text
from tickloom.llm import decontamination, qgrams
from tickloom.llm.corpus import read_corpus
from tickloom.llm.decontamination import (
    benchmark_matches,
    detect_contamination,
    decontaminate,
)
from tickloom.llm.qgrams import PassageIndex, normalise_texts
from tickloom.llm.queries import benchmark_leaks

BENCHMARK_SCHEMA = "item_id long, text string"


def min_substring_edit_distance(passage: str, text: str) -> int:
    """Return the minimum edit distance between ``passage`` and any substring of ``text``."""
    chars = np.array(list(map(ord, text)))
    positions = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (chars != ord(char)))
        costs = np.minimum.accumulate(next_costs - positions) + positions
    return costs.min()


def quote_edit_distances(
    passage: str, text: str, error_rate: float, min_quote_chars: int
) -> list[int]:
    """Return the edit distances of ``passage`` substrings found in ``text`` within ``error_rate``.

    Substrings must span at least ``min_quote_chars``, or the whole passage if it is shorter.
    """
    chars = np.array(list(map(ord, text)))
    positions = np.arange(len(text) + 1)
    costs = np.zeros((0, len(text) + 1), int)
    distances = []
    for char in passage:
        costs = np.vstack([np.zeros_like(positions), costs])
        next_costs = costs + 1
        next_costs[:, 1:] = np.minimum(
            next_costs[:, 1:], costs[:, :-1] + (chars != ord(char))
        )
        costs = np.minimum.accumulate(next_costs - positions, axis=1) + positions
        for length, edits in enumerate(costs.min(axis=1).tolist(), 1):
            if (
                length >= min(min_quote_chars, len(passage))
                and edits <= length * error_rate
            ):
                distances.append(edits)
    return distances


def add_typos(
    text: str, rng: random.Random, num_typos: int, edit_types: str = "ids"
) -> str:
    """Deliberately corrupted text, made up for the test: insertions, deletions, substitutions."""
    chars = list(text)
    for _ in range(num_typos):
        pos = rng.randrange(len(chars))
        edit_type = rng.choice(edit_types)
        chars[pos : pos + (edit_type != "i")] = "" if edit_type == "d" else "ø"
    return "".join(chars)


@pytest.mark.parametrize("error_rate", [0, 0.1, 0.25])
@pytest.mark.parametrize("letters", ["ab", "abcdé語"])
def test_qgram_filter_finds_all_matches_within_error_rate(
    monkeypatch, letters, error_rate
):
    monkeypatch.setattr(qgrams, "_SLAB_CHARS", 1024)
    monkeypatch.setattr(qgrams, "_HITS_PER_SORT", 500)
    rng = random.Random(5)

    def random_string(length: int) -> str:
        return "".join(rng.choices(letters, k=length))

    passages = [random_string(length) for length in (9, 20, 33, 64, 100, 128)] + [
        "a" * 40
    ]
    texts = ["", "a" * 500, passages[4][:50], passages[4][50:]]
    for passage in passages:
        for edit_types in ("i", "d", "s", "ids"):
            for extra_typos in (-1, 0, 1):
                quote = add_typos(
                    passage,
                    rng,
                    int(len(passage) * error_rate) + extra_typos,
                    edit_types,
                )
                texts.append(
                    random_string(rng.choice([0, 37]))
                    + quote
                    + random_string(rng.choice([0, 50]))
                )
    index = PassageIndex(
        [normalise_texts([passage])[0][1:-1] for passage in passages], error_rate
    )
    expected = [
        [text_idx, passage_idx, edits]
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := min_substring_edit_distance(passage, text))
        <= len(passage) * error_rate
    ]
    assert index.search(texts).tolist() == expected


@pytest.mark.parametrize("error_rate", [0, 0.1, 0.25])
@pytest.mark.parametrize("letters", ["ab", "abcdé語"])
def test_matches_substrings_of_any_offset_and_length(monkeypatch, letters, error_rate):
    monkeypatch.setattr(qgrams, "_SLAB_CHARS", 1024)
    monkeypatch.setattr(qgrams, "_HITS_PER_SORT", 500)
    rng = random.Random(6)

    def random_string(length: int) -> str:
        return "".join(rng.choices(letters, k=length))

    passages = [random_string(length) for length in (20, 31, 60, 130)] + ["a" * 40]
    texts = ["", "a" * 200, passages[3][:18], passages[3][18:60], passages[3][60:]]
    for passage in passages * 16:
        excerpt = passage[rng.randrange(len(passage) // 3) :][: rng.randint(22, 70)]
        num_typos = int(len(excerpt) * error_rate) + rng.randint(-1, 2)
        quote = add_typos(excerpt, rng, num_typos, rng.choice(["i", "d", "s", "ids"]))
        texts.append(
            random_string(rng.choice([0, 17]))
            + quote
            + random_string(rng.choice([0, 20]))
        )
    index = PassageIndex(
        [normalise_texts([passage])[0][1:-1] for passage in passages], error_rate, 27
    )
    expected = [
        [text_idx, passage_idx, min(edits)]
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := quote_edit_distances(passage, text, error_rate, 27))
    ]
    assert index.search(texts).tolist() == expected


def test_flags_exactly_the_contaminated_sample_documents(spark, sample_corpus):
    items = [
        row.text for row in read_corpus(spark, sample_corpus, "benchmark").collect()
    ]
    docs = read_corpus(spark, sample_corpus).collect()
    expected = {doc.doc_id: any(item in doc.text for item in items) for doc in docs}
    actual = benchmark_leaks(spark, sample_corpus).collect()
    assert {row.doc_id: row.contaminated for row in actual} == expected
    assert any(expected.values())


def test_detects_partial_quotes_at_any_offset(spark):
    item, rng = random_text(0, 250), random.Random(0)
    quotes = [item[start : start + 72] for start in range(len(item) - 71)]
    quotes += [
        add_typos(item[start : start + 100], rng, 8) for start in range(len(item) - 99)
    ]
    short_quotes = [item[start : start + 50] for start in range(len(item) - 49)]
    texts = [
        f"{random_text(1, 9, 'wxyz')}{quote}{random_text(2, 9, 'wxyz')}"
        for quote in quotes + short_quotes
    ]
    tables = documents(spark, list(enumerate(texts))), documents(
        spark, [(1, item)], BENCHMARK_SCHEMA
    )
    flagged = detect_contamination(*tables).where("contaminated").collect()
    assert len(flagged) == len(quotes)
    assert sorted(row.doc_id for row in flagged) == list(range(len(quotes)))


def test_drops_edited_recased_and_partial_quotes_and_keeps_clean_documents(
    spark, small_tasks
):
    short_item = random_text(0, 15)
    long_item = random_text(1, 200)
    items = [
        (1, short_item),
        (1, short_item),
        (2, long_item),
        (3, None),
        (4, "x"),
        (None, random_text(2, 15)),
    ]
    contaminated_rows = [
        (1, short_item.upper().replace(" ", " \n\t")),
        (2, f"{random_text(3, 60_000)} {add_typos(short_item, random.Random(0), 5)}"),
        (3, f"{random_text(4, 9)}{long_item[300:500]}{random_text(5, 9)}"),
        (4, random_text(2, 15)),
        (5, long_item[:90]),
        (None, short_item),
    ]
    clean_rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, short_item[:40], long_item[:64], random_text(6, 500)], 10
        )
    )
    docs = documents(spark, (contaminated_rows + clean_rows) * 2)
    benchmark = documents(spark, items, BENCHMARK_SCHEMA)
    result = decontaminate(docs, benchmark, block_passages=8)
    assert result.dtypes == docs.dtypes
    assert sorted(row[:2] for row in result.collect()) == sorted(clean_rows * 2)
    flags = {
        row.doc_id: row[1:] for row in detect_contamination(docs, benchmark).collect()
    }
    assert (flags[1], flags[3], flags[4]) == (
        (True, 1, 1, 0),
        (True, 1, 2, 0),
        (True, 1, None, 0),
    )
    assert (
        flags[None][0] and 0 < flags[2][3] <= 5 and flags[10] == (False, 0, None, None)
    )


def test_splits_long_items_across_blocks_and_deduplicates_passages(spark, monkeypatch):
    shared_passage = random_text(0, 15)
    long_item = random_text(1, 1000).replace(" ", "")[:4192]
    index_sizes = []

    def spy_passage_index(passages, *args):
        index_sizes.append(len(passages))
        return PassageIndex(passages, *args)

    monkeypatch.setattr(decontamination, "PassageIndex", spy_passage_index)
    benchmark = documents(
        spark, list(enumerate([*[shared_passage] * 300, long_item])), BENCHMARK_SCHEMA
    )
    docs = documents(
        spark, [(1, shared_passage), (2, long_item), (3, random_text(2, 99))]
    )
    matches = sorted(
        map(tuple, benchmark_matches(docs, benchmark, block_passages=6).collect())
    )
    assert index_sizes == [6, 6]
    assert matches[:300] == [
        (1, item_id, 0, len(shared_passage), 0) for item_id in range(300)
    ]
    assert matches[300:] == [
        (2, 300, 368 * passage_idx, 512, 0) for passage_idx in range(11)
    ]


def test_empty_tables_have_no_matches(spark):
    rows = [(1, random_text(0, 30))]
    for docs, items in ((rows, []), ([], rows)):
        tables = documents(spark, docs), documents(spark, items, BENCHMARK_SCHEMA)
        assert benchmark_matches(*tables).collect() == []
