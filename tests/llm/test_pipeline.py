"""End-to-end tests for the corpus pipeline stages."""

import struct
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from inkmill.llm.frames import materialize
from inkmill.llm.queries import PACKING_TOKENIZER
from inkmill.llm.tokens import tokenizer_path
from tests.llm.corpus import (
    documents,
    replace_words,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)


def test_sequences_contain_filtered_deduplicated_masked_and_mixed_documents(
    spark, tmp_path
):
    # The insult and the email address are synthetic test data.
    clean = [(i, prose(i, 100), "b" if i < 10 else "a") for i in range(60)]
    toxic = [
        (100 + i, f"{prose(-i - 1, 50)} you grumbwit. {prose(-i - 99, 50)}", "a")
        for i in range(15)
    ]
    duplicates = [(200, clean[0][1], "a"), (201, replace_words(clean[1][1], [50]), "b")]
    pii_row = 300, f"{prose('private', 97)} mail ann@example.com today", "b"
    documents(spark, [*clean, *toxic, *duplicates, pii_row]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, *_ in clean + toxic]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    copy_counts = Counter(piece.doc_id for piece in pieces)
    # Source b would get two thirds of 6,100 words but is capped at three times its 1,100, leaving 2,800 for source a.
    assert {doc_id for doc_id, count in copy_counts.items() if count == 3} == {
        *range(10),
        300,
    }
    assert copy_counts.total() == 33 + 28 and set(copy_counts) <= {*range(60), 300}

    expected_texts = {
        doc_id: text.replace("ann@example.com", "<EMAIL>")
        for doc_id, text, _ in [*clean, pii_row]
    }
    tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    for piece in pieces:
        assert (
            tokenizer.decode(struct.unpack(f"<{piece.length}I", piece.ids)[:-1])
            == expected_texts[piece.doc_id]
        )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_stages_handle_edge_case_and_empty_input_and_preserve_columns(
    spark, tmp_path, rows
):
    docs_df = with_conflicting_columns(documents(spark, rows))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame(
        [(3, 0), (None, None)], "doc_id bigint, toxic int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    columns, counts = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        counts[name] = docs_df.count()
    # Null, empty and whitespace-only texts count as duplicates of each other, and one row appears twice.
    assert (counts["toxicity"], counts["near_dedup"], counts["pii"]) == (
        len(rows),
        *[max(len(rows) - 3, 0)] * 2,
    )
    assert docs_df.filter("piece = 0").count() == counts["mixing"]
