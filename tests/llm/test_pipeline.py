from contextlib import contextmanager
from threading import Event, Thread

from barloom.llm.tokens import get_encoder, broadcast_tokenizer
from barloom.session import create_local_df
from corpus_pipeline import STAGES, run
from tests.llm.samples import as_multiset, random_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = random_text(1, 60)
QUESTION = random_text(2, 20)
END_ID = bytes(4)


def write_tables(spark, output_dir, texts):
    rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts]
    create_local_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_local_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_pipeline_applies_every_stage(spark, tmp_path):
    valid_docs = {
        1: random_text(10, 3000),
        2: f"{random_text(11, 60)} {PASSAGE}",
        None: random_text(12, 70),
    }
    invalid_docs = {
        3: "too short",
        4: None,
        5: valid_docs[1].replace(" ", "\t"),
        6: f"{random_text(13, 60)} {QUESTION}",
    }
    write_tables(
        spark,
        tmp_path,
        [
            *valid_docs.items(),
            *invalid_docs.items(),
            (2, valid_docs[2]),
            (7, f"{random_text(14, 60)}!{PASSAGE}"),
        ],
    )
    tokens_by_doc = {}
    for row in run(spark, str(tmp_path)).orderBy("start").collect():
        tokens_by_doc[row.doc_id] = tokens_by_doc.get(row.doc_id, b"") + row.ids
    expected_docs = valid_docs | {7: f"{random_text(14, 60)}!"}
    encoded = get_encoder(broadcast_tokenizer(spark)).encode([*expected_docs.values()])
    assert tokens_by_doc == {
        doc_id: ids + END_ID for doc_id, ids in zip(expected_docs, encoded, strict=True)
    }


def test_stages_preserve_columns_for_edge_case_rows(spark, tmp_path):
    texts = [
        (None, None),
        (1, ""),
        (2, PASSAGE),
        (2, PASSAGE),
        (3, PASSAGE),
        (4, f"{QUESTION}!{PASSAGE}"),
    ]
    extra_columns = "7 AS kept", "7 AS fingerprint", "7 AS _bytes_before", "7 AS n_hit"
    docs_df = write_tables(spark, tmp_path, texts).selectExpr("*", *extra_columns)
    expected_by_stage = [
        texts[2:],
        [texts[1], texts[2], texts[5]],
        [*texts[:4], (4, f"{QUESTION}!")],
        texts[:5],
    ]
    for (_, stage), expected in zip(STAGES, expected_by_stage, strict=False):
        result_df = stage(spark, docs_df, str(tmp_path))
        assert result_df.dtypes == docs_df.dtypes
        assert as_multiset(result_df) == as_multiset(
            (doc_id, text, None, "web", len(text or ""), 7, 7, 7, 7)
            for doc_id, text in expected
        )


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by dropping all shuffle output once per job. Yield the IDs of retried stages."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    disrupted_jobs = set()
    retried_stages = set()
    stop_event = Event()

    def drop_shuffle_output():
        while not stop_event.wait(0.02):
            if new_jobs := set(status_tracker.getActiveJobsIds()) - disrupted_jobs:
                disrupted_jobs.update(new_jobs)
                map_output_tracker.removeOutputsOnExecutor("driver")
            stages = filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            )
            retried_stages.update(
                stage.stageId for stage in stages if stage.currentAttemptId
            )

    (thread := Thread(target=drop_shuffle_output)).start()
    try:
        yield retried_stages
    finally:
        stop_event.set()
        thread.join()


def test_result_is_unchanged_after_shuffle_output_loss(spark, data_dir):
    with losing_shuffle_output(spark) as retried_stages:
        result_with_retries = as_multiset(run(spark, data_dir))
    assert retried_stages
    assert result_with_retries == as_multiset(run(spark, data_dir))


def test_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert run(spark, str(tmp_path)).collect() == []
