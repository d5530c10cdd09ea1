from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    perturb_text,
    make_documents_df,
    random_text,
    assert_same_rows,
)
from tierlens.llm.queries import BYTE_TOKENIZER, resolve_tokenizer_path
from tierlens.scratch import CHECKPOINT_DIR_SETTING, materialize

pytestmark = pytest.mark.usefixtures("tokenizer_files")

CLEAN_DOCUMENTS = [(doc_id, random_text(doc_id, 300)) for doc_id in range(60)]
LONG_DOCUMENT = (None, random_text(99, 30_000))
LEAKED_TEXT = random_text(100, 20)

# Synthetic documents that exercise each stage.
INJECTED_DOCUMENTS = [
    (101, "BUY!! " * 300),
    (102, None),
    (103, ""),
    (104, perturb_text(random_text(1, 300), 100)),
    (105, f"{random_text(105, 300)} {random_text(2, 60)}"),
    (106, f"{random_text(106, 300)} {LEAKED_TEXT}"),
]


def write_tables(spark, sf_dir, documents):
    tables = {
        "documents": make_documents_df(spark, documents).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": spark.createDataFrame(
            [(101, 0), *((n, 1) for n in range(60))], "doc_id long, quality int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, LEAKED_TEXT)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{sf_dir}/{name}.parquet")
    return str(sf_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    sf_dir = write_tables(
        spark,
        tmp_path,
        [*CLEAN_DOCUMENTS, CLEAN_DOCUMENTS[0], LONG_DOCUMENT, *INJECTED_DOCUMENTS],
    )
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    retained_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
        assert docs.dtypes == input_dtypes
        retained_ids_by_stage.append(
            sorted(row.doc_id for row in docs.filter("doc_id > 100").collect())
        )
    assert retained_ids_by_stage == [[104, 105, 106], [105, 106], [105, 106], [105]]
    assert docs.filter("n_chars != length(text)").isEmpty()

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER)))
    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs, sf_dir).collect()
    texts = [
        (row.doc_id, tokenizer.decode(np.frombuffer(row.token_ids, "<u4").tolist()))
        for row in encoded_rows
    ]
    assert sorted(texts, key=repr) == sorted(
        [*CLEAN_DOCUMENTS, LONG_DOCUMENT, (105, f"{random_text(105, 300)} ")], key=repr
    )


def test_run_leaves_only_final_output_in_checkpoint_dir(spark, tmp_path):
    sf_dir = write_tables(spark, tmp_path, [*CLEAN_DOCUMENTS, *INJECTED_DOCUMENTS])
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_SETTING))
    existing_paths = set(checkpoint_dir.iterdir())
    encoded_df = corpus_pipeline.run(spark, sf_dir)
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    assert sorted(row.doc_id for row in encoded_df.collect()) == [*range(60), 105]
    assert spark.read.parquet(f"{sf_dir}/documents.parquet").count() == len(
        CLEAN_DOCUMENTS
    ) + len(INJECTED_DOCUMENTS)


@pytest.mark.parametrize(
    "stage, kept", enumerate([[4, 4], [1, 2, 3, 4], *[[1, 2, 3, 4, 4]] * 3])
)
def test_stage_handles_nulls_empty_texts_duplicates_and_conflicting_columns(
    spark, tmp_path, stage, kept
):
    texts = {1: None, 2: "", 3: " \n", 4: random_text(4, 300)}
    sf_dir = write_tables(spark, tmp_path, [*texts.items(), (4, texts[4])])
    result_df = corpus_pipeline.STAGES[stage][1](
        spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), sf_dir
    )
    if stage == 4:
        assert_same_rows(
            result_df.selectExpr("doc_id", "n_tokens > 0"),
            [(doc_id, doc_id > 2) for doc_id in kept],
        )
    else:
        assert_same_rows(
            result_df.drop("n_chars"),
            [
                (doc_id, texts[doc_id], *["extra"] * len(CONFLICTING_COLUMNS))
                for doc_id in kept
            ],
        )


def test_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
