"""Test partitioning documents into blocks."""

from tests.llm.texts import documents, make_document_rows, random_text
from tickloom.llm.blocks import Blocks


def test_skewed_doc_id_is_deduplicated_to_one_row(spark, small_blocks):
    hot_key_rows = [(7, random_text(seed % 50, 40)) for seed in range(600)] + [
        (7, None),
        (7, "é"),
    ]
    other_rows = make_document_rows(
        [random_text(seed, 40) for seed in range(30)] + [random_text(0, 10_000)]
    )
    blocks = Blocks.of(documents(spark, [*hot_key_rows, *other_rows, (None, "lost")]))
    assert sorted(map(tuple, blocks.texts.collect())) == sorted([*other_rows, (7, "é")])
