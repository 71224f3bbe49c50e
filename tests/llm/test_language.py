import zlib

import numpy as np
import pytest

from barloom.errors import InputError
from barloom.llm import queries
from barloom.llm.language import FilterSettings, LanguageFilters, train_language_filters
from barloom.session import create_local_df
from tests.llm.samples import make_documents, random_text, stored

# Synthetic languages, enough that the language bitmask needs more than one byte.
ALPHABETS = {
    f"l{index}": "abcdefghijklmnopqrstuvwxyz"[2 * index :][:5] for index in range(9)
} | {"el": "αβγδε"}


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "lang string, text string")


def predictions(spark, filters, texts):
    rows = (
        filters.identify(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    return [(row.lang_pred, row.score) for row in rows]


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (lang, random_text(1, 3000, alphabet)) for lang, alphabet in ALPHABETS.items()
    ]
    return train_language_filters(
        make_labelled_df(
            spark, [*rows, (None, "unlabelled"), ("none", None), ("digits", "1 2")]
        )
    )


def test_identifies_unseen_texts_in_ten_languages(spark, filters):
    assert set(filters.languages) == set(ALPHABETS)
    actual = predictions(
        spark,
        filters,
        [random_text(2, 12, alphabet).upper() for alphabet in ALPHABETS.values()],
    )
    assert [lang for lang, _ in actual] == list(ALPHABETS)
    assert all(0.5 < score <= 1 for _, score in actual)


def test_texts_without_letters_are_undetermined(spark, filters):
    assert (
        predictions(spark, filters, [None, "", " 12 + 3!", "€ ½"]) == [("und", 0.0)] * 4
    )
    (single_letter_lang, _), (unseen_script_lang, _) = predictions(
        spark, filters, ["α", "語"]
    )
    assert single_letter_lang == "el" and unseen_script_lang in ALPHABETS


def test_long_texts_are_not_truncated(spark, filters):
    text = f"{random_text(3, 100_000, ALPHABETS['l0'])} {random_text(3, 150_000, ALPHABETS['el'])}"
    assert predictions(spark, filters, [text])[0][0] == "el"


def test_handles_duplicate_rows_and_extra_columns(spark, filters):
    docs = make_documents(spark, [(None, "αβγ"), (None, "αβγ")]).selectExpr(
        "*", "'l1' AS lang", "'x' AS score", "1 _fields"
    )
    first, second = filters.identify(docs).collect()
    assert (
        first == second
        and (first.lang, first.lang_pred, first._fields) == ("l1", "el", 1)
        and first.score > 0.5
    )


def test_corrects_for_false_positives_of_saturated_filter(spark):
    rows = [
        ("rich", random_text(1, 1500, "ghijklmnopqrstuvwxyz")),
        ("poor", random_text(1, 30, "abcdef")),
    ]
    small_filters = train_language_filters(
        make_labelled_df(spark, rows), FilterSettings(slot_bits=13)
    )
    uncorrected_filters = LanguageFilters(
        small_filters.languages, small_filters.masks, np.zeros(2)
    )
    texts = [random_text(2, 2000, "abcdef")]
    assert predictions(spark, uncorrected_filters, texts)[0][0] == "rich"
    assert predictions(spark, small_filters, texts)[0][0] == "poor"


def test_ties_are_broken_alphabetically(spark):
    identical_filters = train_language_filters(
        make_labelled_df(spark, [("b", "same words"), ("a", "same words")])
    )
    assert predictions(spark, identical_filters, ["same words"]) == [("a", 0.5)]


def test_empty_tables(spark, filters):
    assert predictions(spark, filters, []) == []
    assert predictions(
        spark, train_language_filters(make_labelled_df(spark, [])), ["text"]
    ) == [("und", 0.0)]


def test_rejects_filters_too_large_to_broadcast(spark):
    with pytest.raises(InputError, match="room for 8"):
        train_language_filters(
            make_labelled_df(spark, ALPHABETS.items()),
            FilterSettings(slot_bits=10, max_bytes=1024),
        )


def test_held_out_accuracy(spark, data_dir):
    labels = dict(stored(data_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        key: zlib.crc32(b"%d" % key) % 3 == 1 for key in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.95
    )
