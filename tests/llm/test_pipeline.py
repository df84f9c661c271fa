"""Tests for the corpus pipeline. The injected documents and the email address they contain are synthetic."""

import re

import numpy as np
from pyspark.sql.functions import col

import corpus_pipeline
from starcast.llm.tables import SCHEMAS
from starcast.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_input_rows,
    token_ids,
    with_conflicting_columns,
)
from tests.support import create_df


def test_each_stage_removes_its_target_cases(spark, folders):
    folder = folders["small"]
    texts = {row["doc_id"]: row["text"] for row in read_input_rows(folder, "documents")}
    quality_docs = [
        texts[label["doc_id"]].split(" ")
        for label in read_input_rows(folder, "labels")
        if label["quality"]
    ]
    new_texts = [
        " ".join(reversed(words[:300]))
        for words in quality_docs
        if len(words) > 300 and not re.search("[0-9]", str(words))
    ]
    texts |= {
        1_000: new_texts[0],
        1_001: f"{new_texts[0]} and so on",
        1_002: f"{new_texts[1]} {read_input_rows(folder, 'benchmark')[0]['text']}",
        1_003: f"{new_texts[2]} someone@example.org",
        1_004: " ".join(f"{word}###" for word in new_texts[3].split()),
        1_005: None,
    }
    rows = [
        (doc_id, text, None, "test", len(text or "")) for doc_id, text in texts.items()
    ]
    docs_df, remaining_by_stage = (
        with_conflicting_columns(
            create_df(spark, rows + rows[-6:], SCHEMAS["documents"])
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, folder))
        assert output_df.dtypes == docs_df.dtypes
        docs_df = output_df
        remaining_by_stage.append(
            sorted(
                row.doc_id - 1_000 for row in docs_df.filter("doc_id >= 1000").collect()
            )
        )
    assert remaining_by_stage == [[0, 0, 1, 1, 2, 2, 3, 3], [0, 2, 3], [0, 3], [0, 3]]

    final_docs = {row.doc_id: row for row in docs_df.collect()}
    assert len(final_docs) > 0.7 * len(texts) and final_docs[1_000].text == new_texts[0]
    assert final_docs[1_003].text == f"{new_texts[2]} [EMAIL]" and all(
        row.n_chars == len(row.text) for row in final_docs.values()
    )
    segments = sorted(corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).collect())
    expected = token_ids([final_docs[doc_id].text for doc_id in sorted(final_docs)])
    assert np.frombuffer(
        b"".join(segment.ids for segment in segments), "<u4"
    ).tolist() == sum(expected, [])


def test_each_stage_handles_edge_cases_in_isolation(spark, folders):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (3, "one")]
    ]
    docs_df = with_conflicting_columns(create_df(spark, rows, SCHEMAS["documents"]))
    outputs = {
        name: stage(spark, docs_df, folders["small"])
        for name, stage in corpus_pipeline.STAGES
    }
    assert outputs["quality"].filter("doc_id < 3").collect() == []
    assert [
        len(outputs[name].collect()) for name in ("near_dedup", "decontamination")
    ] == [len(rows) - 1, len(rows)]
    assert outputs["pii"].exceptAll(docs_df).collect() == []
    assert outputs["packing"].filter(col("start") == 0).count() == len(rows)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        create_df(spark, [], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
