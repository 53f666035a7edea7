"""Tests for the corpus pipeline. The abusive text and the email address are synthetic."""

from random import Random

import corpus_pipeline
from hostlake.session import materialize
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import documents, apply_random_edits, prose, table
from tests.llm.test_packing import expected_pieces, filled_sequences
from tests.llm.test_toxicity import LABELS_SCHEMA, abusive


def write_corpus_dir(spark, corpus_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, LABELS_SCHEMA, labels).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    texts = [(prose if doc_id % 4 else abusive)(rng, 150) for doc_id in range(200)]
    texts += [
        abusive(rng, 150),
        texts[1],
        apply_random_edits(rng, texts[2], 1),
        "mail jo@example.org",
        prose(rng, 40_000),
    ]
    rows = [
        (doc_id, text, "xx", f"s{doc_id % 3}", len(text))
        for doc_id, text in enumerate(texts)
    ]
    rows += [(300, None), (301, ""), (None, "ka lo"), rows[3]]
    corpus_dir = write_corpus_dir(
        spark, tmp_path, rows, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    )

    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == documents(spark, []).dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        stage_outputs[name] = to_tuples(docs_df)

    non_toxic_rows = [row[:2] for row in rows if row[0] not in range(0, 201, 4)]
    assert_same_rows([row[:2] for row in stage_outputs["toxicity"]], non_toxic_rows)
    deduplicated_rows = {row for row in non_toxic_rows if row[0] not in (201, 202, 301)}
    assert_same_rows(
        [row[:2] for row in stage_outputs["near_duplicates"]], deduplicated_rows
    )
    [masked_row] = set(stage_outputs["personal_data"]) - set(
        stage_outputs["near_duplicates"]
    )
    assert (
        masked_row[0] == 203
        and "jo@example" not in masked_row[1]
        and len(stage_outputs["personal_data"]) == len(deduplicated_rows)
    )
    assert set(stage_outputs["mixing"]) <= set(stage_outputs["personal_data"]) and len(
        stage_outputs["mixing"]
    ) > len(deduplicated_rows)
    assert_same_rows(
        [row[:5] for row in stage_outputs["packing"]],
        expected_pieces(stage_outputs["mixing"], 2048),
    )
    assert filled_sequences(docs_df, 2048)


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path):
    duplicate_row = (3, "mail jo@example.org", None, None, 19)
    rows = [
        (1, None),
        (2, ""),
        duplicate_row,
        duplicate_row,
        (None, "ka lo", "xx", "s0"),
    ]
    corpus_dir = str(tmp_path)
    docs_df = documents(spark, rows)

    masked_df = corpus_pipeline.disguise_personal_data(
        spark, docs_df.drop("n_chars"), corpus_dir
    )
    [(text, num_copies)] = to_tuples(
        masked_df.where("doc_id = 3").groupBy("text").count()
    )
    assert (
        masked_df.count() == len(rows) and num_copies == 2 and "jo@example" not in text
    )

    sampled_counts = dict(
        to_tuples(
            corpus_pipeline.mix_sources(spark, docs_df, corpus_dir)
            .groupBy("doc_id")
            .count()
        )
    )
    assert sampled_counts == {None: 2, 3: 3}

    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, corpus_dir)
    assert_same_rows(
        [row[:5] for row in to_tuples(packed_df)], expected_pieces(rows, 2048)
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus_dir(spark, tmp_path, [], [])).count()
        == 0
    )
