from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    reference_token_ids,
    generate_text,
    unpack_token_ids,
)
from tillhouse.llm.queries import WORD_TOKENIZER


def write_corpus(spark, output_dir, rows, labels) -> str:
    make_documents_df(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


def test_applies_all_stages_to_edge_case_documents(spark, tmp_path):
    # The low-quality documents and the email address are synthetic.
    high_quality = [(i, generate_text(i, 60)) for i in range(60)]
    low_quality = [
        (100 + i, "!! ".join(generate_text(i, 6).upper().split() * 10))
        for i in range(30)
    ]
    pii_template = generate_text(200, 80) + " Write to {} soon."
    retained = [
        (200, pii_template.format("jo@example.org")),
        (201, generate_text(201, 30_000)),
        (None, generate_text(202, 50)),
    ]
    dropped = [
        (300, None),
        (301, ""),
        (302, high_quality[0][1]),
        (303, high_quality[1][1] + " Yes."),
        (None, high_quality[2][1]),
        high_quality[3],
    ]
    labels = (
        [(doc_id, 1) for doc_id, _ in high_quality]
        + [(doc_id, 0) for doc_id, _ in low_quality]
        + [(None, 0), (300, None)]
    )

    pieces = corpus_pipeline.run(
        spark,
        write_corpus(
            spark, tmp_path, high_quality + low_quality + retained + dropped, labels
        ),
    ).collect()

    tokens_by_doc_id: dict[int | None, list[int]] = {}
    for piece in sorted(pieces, key=lambda row: row.piece):
        tokens_by_doc_id.setdefault(piece.doc_id, []).extend(
            unpack_token_ids(piece.token_ids)
        )
    expected_texts = dict(high_quality + retained) | {
        200: pii_template.format("[EMAIL]")
    }
    assert tokens_by_doc_id == {
        doc_id: reference_token_ids(WORD_TOKENIZER, text) + [0]
        for doc_id, text in expected_texts.items()
    }
    assert (
        max(
            Counter(
                piece.sequence_id for piece in pieces for _ in range(piece.length)
            ).values()
        )
        == 2048
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
