import pyarrow.parquet as pq

import corpus_pipeline
from hailyard.llm.__main__ import main
from hailyard.llm.tables import read_corpus
from hailyard.sources.datasets import table_path
from hailyard.storage.scratch import stored
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    make_text,
    load_training_tokenizer,
    with_conflicting_columns,
)
from tests.samples import make_arrow_table, make_dataframe
from tests.support import collect_sorted_tuples


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    docs_df, stage_outputs = read_corpus(spark, data_dir, "documents"), []
    source = {row.doc_id: row for row in docs_df.collect()}
    source_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_dtypes
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        stage_outputs.append(
            {
                row.doc_id: row
                for row in docs_df.orderBy("doc_id", docs_df.columns[1]).collect()
            }
        )
    filtered, deduplicated, redacted, mixed, last_chunks = stage_outputs

    assert set(source.values()) > set(filtered.values()) > set(deduplicated.values())
    assert len({row.text for row in deduplicated.values()}) == len(deduplicated)
    assert redacted.keys() == deduplicated.keys() and any(
        "[SECRET]" in row.text for row in redacted.values()
    )
    assert all(
        row.n_chars == len(row.text) and "AKIA" not in row.text
        for row in redacted.values()
    )
    assert set(redacted.values()) > set(mixed.values())
    tokenizer = load_training_tokenizer()
    token_counts = {
        doc_id: len(tokenizer.encode(row.text, add_special_tokens=False)) + 1
        for doc_id, row in mixed.items()
    }
    assert {
        doc_id: row.start + row.length for doc_id, row in last_chunks.items()
    } == token_counts


def test_each_stage_handles_edge_case_rows(spark, data_dir):
    valid_text = make_text(80)
    edge_cases = [
        (1, None, None, None, None),
        (2, "", "en", "s", 0),
        (None, make_text(60, 1), "en", None, 5),
    ]
    edge_cases += [
        (3, valid_text, None, "s", 1),
        (3, valid_text, None, "s", 1),
        (4, make_text(50_000, 2), "de", "s", 1),
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, DOCUMENTS_SCHEMA, edge_cases),
        "kept",
        "row",
        "spans",
        "epoch",
        "length",
    )
    filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = (
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        filtered_df.dtypes
        == deduplicated_df.dtypes
        == redacted_df.dtypes
        == mixed_df.dtypes
        == docs_df.dtypes
    )
    assert [row[0] for row in collect_sorted_tuples(filtered_df)] == [3, 3, 4, None]
    assert [row[0] for row in collect_sorted_tuples(deduplicated_df)] == [
        1,
        2,
        3,
        4,
        None,
    ]
    assert collect_sorted_tuples(redacted_df.drop("n_chars")) == collect_sorted_tuples(
        docs_df.drop("n_chars")
    )
    assert collect_sorted_tuples(mixed_df) == collect_sorted_tuples(docs_df)
    assert collect_sorted_tuples(
        packed_df.filter("piece = 0").select("doc_id")
    ) == collect_sorted_tuples(docs_df.select("doc_id"))


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, []), table_path(tmp_path, "documents")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_cli_runs_single_job(spark, data_dir, tmp_path):
    main(["formatted_conversations", data_dir, str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).first().text.startswith("### ")
