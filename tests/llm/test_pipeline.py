from random import Random

import pytest

import corpus_pipeline
from sprintlake.llm.runtime import finish_step
from tests.llm.corpora import edge_case_documents, documents, generate_text
from tests.support import to_sorted_tuples


def write_corpus(spark, corpus_dir, rows, labels, items) -> str:
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = Random(20)
    clean_rows = [(doc_id, generate_text(rng, 60)) for doc_id in range(100, 300)]
    benchmark_text = generate_text(rng, 20)
    # "grobnik" is a made-up insult.
    toxic_rows = [
        (doc_id, f"{generate_text(rng, 20)} grobnik {generate_text(rng, 20)}")
        for doc_id in range(30)
    ]
    injected_rows = [
        (50, clean_rows[0][1].replace("k", "K")),
        (400, clean_rows[1][1].replace(" ", "\n", 3)),
        (500, f"So: {benchmark_text}."),
    ]
    labels = [
        (doc_id, int(doc_id < 30)) for doc_id, _ in toxic_rows[:25] + clean_rows[:150]
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*clean_rows, *toxic_rows, *injected_rows],
        labels,
        [(1, benchmark_text)],
    )

    docs_df, removed_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = finish_step(stage(spark, docs_df, corpus_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        removed_ids.append(
            sorted(
                row.doc_id
                for row in set(docs_df.collect()) - set(filtered_df.collect())
            )
        )
        docs_df = filtered_df
    assert removed_ids == [list(range(30)), [50], [400], [500]]


@pytest.mark.parametrize(
    ("rows", "survivors"),
    [
        ([], []),
        (
            edge_case_documents(),
            [None, -7, 9002, 9004, 9005, 9006, 9006, 9007, 9008, 2**63 - 1],
        ),
    ],
)
def test_end_to_end_with_edge_cases_and_empty_tables(spark, tmp_path, rows, survivors):
    tokens_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, [], []))
    assert to_sorted_tuples(tokens_df, "doc_id", "parity", "round_trip") == [
        (doc_id, True, True) for doc_id in survivors
    ]
