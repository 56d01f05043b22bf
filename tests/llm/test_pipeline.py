import corpus_pipeline
from airtally.llm.queries import read_table
from airtally.storage.scratch import materialize_with_cleanup
from tests.llm.corpora import stored_rows, table, with_extra_columns, split_words


def test_each_stage_removes_only_its_injected_documents(spark, small_dir):
    labels = {
        row["doc_id"]: (row["quality"], row["toxic"])
        for row in stored_rows(small_dir, "labels")
    }
    retained_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, small_dir).collect()
    }
    assert all(labels[doc_id][0] for doc_id in retained_ids & labels.keys())

    clean_texts = [
        row["text"]
        for row in stored_rows(small_dir, "documents")
        if row["doc_id"] in retained_ids
        and labels.get(row["doc_id"]) == (1, 0)
        and 150 < len(split_words(row["text"])) < 400
    ][:30]
    # The corrupted copies are synthetic test data.
    injected_by_stage = {
        "toxicity": [(100, f"idiot {clean_texts[0]} stupid worthless trash")],
        "quality_rules": [
            (101, None),
            (102, ""),
            (103, "### ".join(split_words(clean_texts[1]))),
        ],
        "near_duplicates": [
            (104, clean_texts[2]),
            (105, f"{clean_texts[3]} and one more"),
            (4, clean_texts[4]),
        ],
        "packing": [],
    }
    rows = [
        *enumerate(clean_texts),
        *(row for stage_rows in injected_by_stage.values() for row in stage_rows),
    ]
    schema = read_table(spark, small_dir, "documents").schema.toDDL()
    documents_df = with_extra_columns(
        table(spark, ((*row, None, None, None) for row in rows), schema),
        "row",
        "kept",
        "n_tokens",
    )
    input_columns = documents_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.columns == input_columns
        documents_df = materialize_with_cleanup(stage(spark, documents_df, small_dir))
        for row in injected_by_stage[name]:
            rows.remove(row)
        assert sorted(row.doc_id for row in documents_df.collect()) == sorted(
            doc_id for doc_id, _ in rows
        )


def test_empty_tables(spark, tiny_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, tiny_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
