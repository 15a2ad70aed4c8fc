"""End-to-end corpus pipeline tests. All texts, including toxic content and PII, are synthetic."""

from pathlib import Path

import corpus_pipeline
from tallyhouse.llm.tables import DOCUMENTS, LABELS
from tallyhouse.sources.workspace import materialize, shared_dir
from tests.llm.corpora import (
    make_long_text,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.llm.plain import reference_token_ids
from tests.support import append_parquet_file


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {doc_id: make_long_text(60, doc_id) for doc_id in range(1000, 1150)}
    toxic = {
        doc_id: f"{make_long_text(40, doc_id)} you nitwit"
        for doc_id in range(2000, 2050)
    }
    duplicates_and_pii = {
        3000: clean[1000].encode().upper().decode(),
        3001: clean[1001] + " at last",
        3002: "write to someone@example.org soon",
    }
    texts = clean | toxic | duplicates_and_pii
    append_parquet_file(
        tmp_path,
        DOCUMENTS,
        make_edge_case_rows()
        + [(doc_id, text, "en") for doc_id, text in texts.items()],
    )
    append_parquet_file(
        tmp_path,
        LABELS,
        [(doc_id, None, int(doc_id in toxic)) for doc_id in clean | toxic],
    )

    docs = with_conflicting_columns(DOCUMENTS.read(spark, str(tmp_path)))
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    dropped_ids = {}
    for name, stage in cleaning_stages:
        output_df = materialize(stage(spark, docs, str(tmp_path)))
        assert output_df.dtypes == docs.dtypes
        before, after = (
            {doc_id for (doc_id,) in df.select("doc_id").collect()}
            for df in (docs, output_df)
        )
        dropped_ids[name], docs = before - after, output_df
    assert dropped_ids == {
        "toxicity": set(toxic),
        "exact_dedup": {0, 4, 1000},
        "near_dedup": {3001},
        "pii": set(),
    }

    masked = docs.where("doc_id = 3002").first()
    assert (masked.text, masked.n_chars) == ("write to <EMAIL> soon", 21)
    pieces = (
        pack(spark, docs, str(tmp_path))
        .where("doc_id = 3002")
        .orderBy("start")
        .collect()
    )
    expected = reference_token_ids(
        corpus_pipeline.TOKENIZER, masked.text, corpus_pipeline.END_ID
    )
    assert b"".join(piece.ids for piece in pieces) == expected


def test_pipeline_handles_empty_input_and_deletes_intermediate_outputs(spark, tmp_path):
    append_parquet_file(tmp_path, DOCUMENTS, [])
    append_parquet_file(tmp_path, LABELS, [])
    shared_path = Path(shared_dir(spark))
    existing_dirs = set(shared_path.glob("tallyhouse-*/"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert len(set(shared_path.glob("tallyhouse-*/")) - existing_dirs) == 1
