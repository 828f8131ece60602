from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from ridecast.session import materialize
from tests.llm.brute_force import crc32_of_ids
from tests.llm.corpus import to_multiset, documents, replace_words, generate_text

BENCHMARK_ITEM = generate_text(500, 40)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Write six clean, equal-length documents in two sources, plus synthetic junk, duplicates and a benchmark leak."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean_rows = [
        (doc_id, generate_text(doc_id, 140), "a" if doc_id == 0 else "b")
        for doc_id in range(6)
    ]
    dirty_texts = [
        generate_text(9, 140).replace(" ", "### "),
        generate_text(1, 140),
        replace_words(generate_text(0, 140), 70),
        f"{generate_text(8, 100)} {BENCHMARK_ITEM}",
    ]
    documents(spark, clean_rows + list(enumerate(dirty_texts, start=6))).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    documents(spark, [BENCHMARK_ITEM]).selectExpr(
        "doc_id AS item_id", "text"
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def manifest(spark, data_dir) -> DataFrame:
    return corpus_pipeline.run(spark, data_dir)


def test_token_files_reflect_all_pipeline_stages(manifest, library_ids):
    written = to_multiset(manifest, "doc_id", "ids_crc32")
    checksums = [
        (doc_id, crc32_of_ids([*library_ids(generate_text(doc_id, 140)), 0]))
        for doc_id in range(6)
    ]
    assert set(written) <= set(checksums)
    assert written[checksums[0]] == 3 and sorted(written.values()) == [1, 1, 1, 3]


def test_python_task_retries_do_not_change_output(
    spark, data_dir, manifest, monkeypatch, tmp_path
):
    original_map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                (tmp_path / str(TaskContext.get().stageId())).touch()
                raise ConnectionError("Lost on purpose")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)
    assert to_multiset(corpus_pipeline.run(spark, data_dir)) == to_multiset(manifest)
    assert len(list(tmp_path.iterdir())) >= len(corpus_pipeline.STAGES)


@pytest.mark.parametrize(
    "name, doc_ids",
    [
        ("quality_rules", [4, 4, 5, 5, None, 2**62]),
        ("near_dedup", [1, 2, 3, 4, 5, 5, None, None, -7, 2**62]),
        ("decontamination", [1, 2, 3, 4, 4, 5, 5, None, None, -7, 2**62]),
        ("source_mix", [4, 4, 5, None, -7] * 3 + [5, 2**62]),
    ],
)
def test_stage_returns_expected_edge_case_rows_unmodified(
    spark, odd_docs, data_dir, name, doc_ids
):
    result = materialize(dict(corpus_pipeline.STAGES)[name](spark, odd_docs, data_dir))
    assert result.dtypes == odd_docs.dtypes and set(to_multiset(result)) <= set(
        to_multiset(odd_docs)
    )
    assert to_multiset(result, "doc_id") == Counter((doc_id,) for doc_id in doc_ids)


def test_encode_tokens_writes_all_edge_case_rows(spark, odd_docs, data_dir):
    assert to_multiset(
        corpus_pipeline.encode_tokens(spark, odd_docs, data_dir), "doc_id"
    ) == to_multiset(odd_docs, "doc_id")


def test_all_stages_return_no_rows_for_empty_input(spark, no_docs, data_dir):
    assert [
        stage(spark, no_docs, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
