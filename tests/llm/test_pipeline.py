"""Test the pipeline on the sample corpus, with synthetic documents injected for each stage."""

import shutil
from collections import Counter

import corpus_pipeline
from tests.llm.texts import replace_random_words, with_conflicting_columns
from tickloom.llm.corpus import read_corpus
from tickloom.storage import make_checkpointer


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, sample_corpus):
    sample = read_corpus(spark, sample_corpus)
    benchmark_text = read_corpus(spark, sample_corpus, "benchmark").first().text
    english_docs = sample.where(
        "lang = 'en' and n_chars > 3000 and text not rlike '[!#|]'"
    )
    texts = [row.text for row in english_docs.orderBy("doc_id").take(40)]
    clean_text, quote_prefix = (" ".join(reversed(text.split())) for text in texts[:2])
    long_text = " ".join(sorted(" ".join(texts).split(), key=lambda word: word[::-1]))
    injected_texts = [
        None,
        "",
        "1 2 3",
        "語の列 " * 99,
        clean_text,
        clean_text,
        replace_random_words(clean_text, 0, 2),
        quote_prefix + benchmark_text,
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([*injected_texts, long_text], 5000)
    ]
    docs = with_conflicting_columns(
        sample.union(spark.createDataFrame([*rows, rows[4]], sample.schema))
    )

    checkpoint = make_checkpointer(spark, "stages")
    expected_dtypes = docs.dtypes
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = checkpoint(stage(spark, docs, sample_corpus))
        ids_by_stage.append(
            sorted(row.doc_id for row in docs.select("doc_id").collect())
        )
    remaining_injected = [
        [doc_id - 5000 for doc_id in ids if doc_id >= 5000] for ids in ids_by_stage[:3]
    ]
    assert remaining_injected == [[4, 4, 5, 6, 7, 8], [4, 7, 8], [4, 8]]
    assert len(ids_by_stage[0]) > 990 and len(ids_by_stage[2]) > 800
    assert 0.7 < len(ids_by_stage[3]) / len(ids_by_stage[2]) < 0.9 and set(
        ids_by_stage[3]
    ) < set(ids_by_stage[2])
    assert ids_by_stage[4] == ids_by_stage[3] == sorted(set(ids_by_stage[3]))
    shard_sizes = Counter(row.shard for row in docs.select("shard").collect())
    assert (
        len(shard_sizes) == 16
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_pipeline_handles_empty_corpus(spark, sample_corpus, tmp_path):
    sample = read_corpus(spark, sample_corpus)
    sample.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    shutil.copy(f"{sample_corpus}/benchmark.parquet", tmp_path)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*sample.columns, "shard", "slot"] and result.isEmpty()
