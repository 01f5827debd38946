"""End-to-end pipeline tests. The toxic text and the password are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from epiloom.operators.reuse import materialize
from tests.comparing import bag
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    make_arrow_table,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def test_each_stage_affects_only_targeted_documents(spark, tmp_path):
    shared_passage = generate_text(60, 500)
    unique_text = generate_text(200, 501)
    clean_rows = [(n, generate_text(80, n)) for n in range(100)]
    clean_rows += [(None, generate_text(9000, 502)), (190, None), (191, "")]
    toxic_rows = [
        (n, f"{generate_text(70, n)} you stupid worthless idiot")
        for n in range(100, 130)
    ]
    duplicate_rows = [
        (200, clean_rows[0][1]),
        (201, replace_random_words(clean_rows[1][1], 1, 1)),
        clean_rows[2],
    ]
    shared_span_rows = [
        (210, f"{generate_text(200, 503)} {shared_passage}"),
        (211, f"{shared_passage}\n{unique_text}"),
        (212, shared_passage),
    ]
    secret_rows = [(220, "my password = hunter22 again")]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(125)]
    pq.write_table(make_arrow_table(labels, LABELS_SCHEMA), tmp_path / "labels.parquet")
    expected_by_stage = [
        clean_rows + duplicate_rows + shared_span_rows + secret_rows,
        clean_rows + shared_span_rows + secret_rows,
        [*clean_rows, shared_span_rows[0], (211, unique_text), *secret_rows],
        [
            *clean_rows,
            shared_span_rows[0],
            (211, unique_text),
            (220, "my [REDACTED] again"),
        ],
    ]

    extra_columns = ("score", "kept", "row", "spans", "n_words")
    docs = documents(spark, toxic_rows + expected_by_stage[0], *extra_columns)
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    expected_dtypes = docs.dtypes
    for (_, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == expected_dtypes
        assert bag(docs) == Counter(
            (doc_id, text, *extra_columns, None if text is None else len(text))
            for doc_id, text in expected_rows
        )
    packed_df = corpus_pipeline.pack(spark, docs, str(tmp_path))
    assert bag(packed_df.filter("start = 0").select("doc_id")) == bag(
        docs.select("doc_id")
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    pq.write_table(make_arrow_table([]), tmp_path / "documents.parquet")
    pq.write_table(make_arrow_table([], LABELS_SCHEMA), tmp_path / "labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
