import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hopline.sources.tables import table
from tests.llm.samples import replace_random_words, generate_text
from tests.support import assert_rows_equal, collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = generate_text(-1, 30)


@pytest.fixture
def tables(frame, cluttered, tmp_path):
    def write_input_tables(document_rows: list[tuple]) -> str:
        cluttered(frame(document_rows, DOCUMENTS_SCHEMA)).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)] + [
            (None, 1),
            (101, None),
        ]
        frame(labels, "doc_id bigint, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        frame(
            [(1, BENCHMARK_ITEM.upper())], "item_id bigint, text string"
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_input_tables


def test_each_stage_transforms_previous_stage_output(spark, tables, tmp_path):
    # The toxic term is a nonsense word made up for the test.
    rows = [
        (doc_id, generate_text(doc_id + 2, 60, 300) + " grubloa" * (doc_id % 5 == 0))
        for doc_id in range(200)
    ]
    long_text = generate_text(500, 50_000)
    rows += [
        (200, long_text),
        (201, replace_random_words(long_text, 1, 9)),
        (202, rows[1][1]),
        rows[2],
        (None, "no id"),
    ]
    rows += [
        (203, f"{generate_text(600, 90)} {BENCHMARK_ITEM}"),
        (204, None),
        (205, ""),
    ]
    data_dir = tables(
        [
            (doc_id, text, None, [None, "a", "b"][(doc_id or 0) % 3], None)
            for doc_id, text in rows
        ]
    )

    stage_df = input_df = table(spark, data_dir, "documents")
    id_counts = {}
    for stage_name, transform in corpus_pipeline.STAGES[:-1]:
        transform(spark, stage_df, data_dir).write.option(
            "maxRecordsPerFile", 40
        ).parquet(f"{tmp_path}/{stage_name}")
        stage_df = spark.read.parquet(f"{tmp_path}/{stage_name}")
        assert stage_df.dtypes == input_df.dtypes
        id_counts[stage_name] = Counter(
            doc_id for (doc_id,) in collect_sorted_rows(stage_df, "doc_id")
        )
    assert id_counts["toxicity"] == Counter(doc_id for doc_id, _ in rows) - Counter(
        range(0, 200, 5)
    )
    assert id_counts["near_duplicates"] == id_counts["toxicity"] - Counter(
        [201, 202, 2, None]
    )
    assert id_counts["decontamination"] == id_counts["near_duplicates"] - Counter([203])
    assert (
        id_counts["mixing"].keys() < id_counts["decontamination"].keys() - {204, 205}
        and max(id_counts["mixing"].values()) == 3
    )

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    expected = []
    offset = 0
    for row in corpus_pipeline.mix_sources(
        spark, spark.read.parquet(f"{tmp_path}/decontamination"), data_dir
    ).collect():
        token_ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((row.doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_rows_equal(
        corpus_pipeline.write_token_ids(spark, stage_df, data_dir), expected
    )
    assert_rows_equal(corpus_pipeline.run(spark, data_dir), expected)


def test_empty_input_returns_no_rows(spark, tables):
    assert collect_sorted_rows(corpus_pipeline.run(spark, tables([]))) == []
