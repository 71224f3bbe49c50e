import numpy as np
import pyarrow as pa
import pytest

from barloom.llm import queries, toxicity
from barloom.llm.toxicity import TrainingSettings, train_toxicity_model
from tests.llm.samples import make_documents, random_text, stored

# Synthetic placeholders for insults.
TOXIC_WORDS = ["blorft", "snarvle", "grümpf"]


def text(number):
    """Generate random text, appending a toxic word when ``number`` is a multiple of five."""
    return random_text(number, 40, "abcd") + f" {TOXIC_WORDS[number % 3]}" * (
        number % 5 == 0
    )


def scores(spark, model, texts):
    return [
        row.score
        for row in model.score(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = make_documents(
        spark,
        [(number, text(number)) for number in range(1500)] + [(None, None), (1, "")],
    )
    positives_df = corpus_df.filter("doc_id % 5 = 0 AND doc_id < 600")
    return train_toxicity_model(
        positives_df, corpus_df, 0.2, TrainingSettings(shard_rows=400, max_examples=60)
    )


def test_unlabelled_toxic_texts_are_not_learned_as_negatives(spark, model):
    doc_ids = range(1000, 2000)
    assert [score >= 0.7 for score in scores(spark, model, map(text, doc_ids))] == [
        n % 5 == 0 for n in doc_ids
    ]


def test_vocabulary_includes_all_discriminative_terms(spark):
    # Thirty synthetic abuse categories, each with its own 100-word vocabulary.
    category_texts = [
        random_text(category, 100, "mnopqrstuvwxyz") for category in range(30)
    ]
    rows = [
        (n, f"{random_text(n, 10, 'abcd')} {category_texts[n % 30] if n < 300 else ''}")
        for n in range(3000)
    ]
    corpus_df = make_documents(spark, rows)
    model = train_toxicity_model(corpus_df.filter("doc_id < 300"), corpus_df, 0.1)
    assert np.isin(
        toxicity._term_counts(pa.array(category_texts))[1], model.vocabulary
    ).all()
    assert min(scores(spark, model, category_texts)) >= 0.7


@pytest.mark.parametrize(
    ("is_toxic", "words", "copies"), [(True, 3000, 1000), (False, 20, 30_000)]
)
def test_training_is_robust_to_duplicate_documents(
    spark, either_size, is_toxic, words, copies
):
    duplicate_text = (
        random_text(1, words, "efghijklmnop") + f" {TOXIC_WORDS[0]}" * is_toxic
    )

    def train_with_copies(n_copies):
        corpus_df = make_documents(
            spark,
            [
                (n, text(n) if n >= 0 else duplicate_text)
                for n in range(-n_copies, 1500)
            ],
        )
        positives_df = corpus_df.filter(f"IF(doc_id < 0, {is_toxic}, doc_id % 5 = 0)")
        return train_toxicity_model(
            positives_df, corpus_df, (300 + n_copies * is_toxic) / (1500 + n_copies)
        )

    model_with_duplicates = train_with_copies(copies)
    baseline_model = train_with_copies(1)
    doc_ids = range(1500, 2000)
    assert [
        score >= 0.7
        for score in scores(spark, model_with_duplicates, map(text, doc_ids))
    ] == [n % 5 == 0 for n in doc_ids]
    assert (
        model_with_duplicates.vocabulary.tolist() == baseline_model.vocabulary.tolist()
    )


def test_gradient_matches_finite_differences():
    vectors = pa.array(
        [{"features": [0, 1], "values": [1.0, 0.5]}, {"features": [], "values": []}]
    )
    matrix = toxicity._SparseMatrix(vectors, 2)
    weights = np.array([0.3, -1.0, 0.2])
    numerical_gradient = [
        (matrix.mean_score(weights + step)[0] - matrix.mean_score(weights)[0]) / 1e-6
        for step in np.eye(3) * 1e-6
    ]
    assert matrix.mean_score(weights)[1] == pytest.approx(numerical_gradient, abs=1e-5)


def test_fit_applies_non_negative_risk_correction():
    # Each toxic example has a unique term, so an uncorrected fit would drive the negative-class risk to -prior.
    toxic = toxicity._SparseMatrix(
        pa.array([{"features": [term_id], "values": [1.0]} for term_id in range(10)]),
        11,
    )
    unlabelled = toxicity._SparseMatrix(
        pa.array([{"features": [10], "values": [1.0]}] * 50), 11
    )
    weights = toxicity._fit(toxic, unlabelled, 0.3, np.zeros(12), TrainingSettings())
    assert (
        unlabelled.scores(weights).mean() - 0.3 * toxic.scores(weights).mean() > -0.02
    )


def test_scores_edge_case_rows(spark, model):
    long_text = random_text(1, 20_000, "abcd") + " GRÜMPF!" * 2000
    null_score, empty_score, neutral_score, toxic_suffix_score = scores(
        spark, model, [None, "", "nothing telling", long_text]
    )
    assert (
        0 < null_score == empty_score == neutral_score < 0.5
        and 0.7 < toxic_suffix_score <= 1
    )
    duplicates_df = make_documents(spark, [(None, "blorft")] * 2).selectExpr(
        "*", "'x' AS score", "1 AS vector"
    )
    first, second = model.score(duplicates_df).collect()
    assert first == second and first.score > 0.7 and first.vector == 1


def test_empty_tables(spark, model):
    assert scores(spark, model, []) == []
    prior_only_model = train_toxicity_model(
        make_documents(spark, []), make_documents(spark, [(1, "a")]), 0.2
    )
    assert scores(spark, prior_only_model, ["blorft", None]) == pytest.approx(
        [0.2, 0.2]
    )


def test_held_out_accuracy(spark, data_dir):
    large_data_dir = data_dir.replace("sf0.001", "sf0.1")
    labels = dict(stored(large_data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large_data_dir).collect()
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    for label, min_recall in ((0, 0.99), (1, 0.8)):
        assert (
            np.mean(
                [
                    r.predicted == label
                    for r in rows
                    if r.held_out and labels.get(r.doc_id) == label
                ]
            )
            >= min_recall
        )
