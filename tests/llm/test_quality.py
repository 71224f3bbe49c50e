import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.llm import queries
from barloom.llm.quality import assess_quality, filter_by_quality
from barloom.llm.sketches import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    read_quantiles,
)
from barloom.session import create_local_df
from tests.llm.samples import as_multiset, random_text, stored

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def make_corpus(spark, rows):
    return create_local_df(
        spark, rows, "doc_id long, text string, lang string, source string"
    )


def brute_force_counts(doc_id, text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def text_with_symbols(seed):
    return " ".join(
        word + "#" * (i % 3 == 0)
        for i, word in enumerate(random_text(seed, 90).split())
    )


def test_counts_match_brute_force_for_edge_case_texts(spark):
    repeated_text = random_text(1, 15)
    texts = [
        None,
        "",
        " \n\n \n ",
        "a a a",
        "a a a a",
        "x\r\nx\nx\n\n\ny z\x0b😀 <b>&",
        random_text(2, 49),
        random_text(2, 50),
    ]
    texts += [
        f"{repeated_text} {random_text(3, 30)} {repeated_text}",
        f"{repeated_text} {random_text(3, 29)} {repeated_text}",
        random_text(4, 150_000, "abc"),
    ]
    assessed_df = assess_quality(
        make_corpus(
            spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
        )
    )
    assert as_multiset(assessed_df.select(*COUNT_COLUMNS)) == as_multiset(
        brute_force_counts(*row) for row in enumerate(texts)
    )
    assert assessed_df.filter("base_failed AND kept").isEmpty()


def test_sketches_merge_losslessly_and_stay_within_error_bound(spark):
    rng = random.Random(1)
    values = [0.0] * 100 + [rng.lognormvariate(0, 2) for _ in range(1901)]
    df = create_local_df(
        spark,
        [("all", n % 7, v) for n, v in enumerate(values)],
        "key string, part int, value double",
    )
    merged_df = merge_sketches(
        build_sketches(df, ["key", "part"], F.col("value")), ["key"]
    )
    assert as_multiset(merged_df) == as_multiset(
        build_sketches(df, ["key"], F.col("value"))
    )
    _, count, *actual = read_quantiles(
        merged_df, ["key"], {"low": 0.01, "middle": 0.5, "high": 0.99}
    ).first()
    expected = np.quantile(values, [0.01, 0.5, 0.99], method="inverted_cdf")
    assert count == len(values) and actual == pytest.approx(
        expected, rel=RELATIVE_ERROR, abs=2e-6
    )


def test_thresholds_are_computed_per_language_and_source(spark, either_size):
    rows = [(doc_id, random_text(doc_id, 90), "en", "news") for doc_id in range(300)]
    rows += [
        (doc_id, text_with_symbols(doc_id), "en", "code") for doc_id in range(300, 360)
    ]
    rows += [
        (doc_id, random_text(doc_id, 90), None, None) for doc_id in range(400, 460)
    ]
    # Symbol-heavy text is an outlier everywhere but in "code". The small source falls back to language thresholds.
    groups = [("en", "news"), ("en", "code"), ("en", "small"), (None, None)]
    rows += [(1000 + i, text_with_symbols(0), *group) for i, group in enumerate(groups)]
    rows += [(2000, random_text(0, 90).upper(), "en", "news")]
    rejected_df = (
        assess_quality(make_corpus(spark, rows))
        .filter("NOT kept")
        .select("doc_id", "outliers")
    )
    assert dict(rejected_df.collect()) == dict.fromkeys(
        [1000, 1002, 1003], ["symbols_per_word"]
    ) | {2000: ["capitals"]}


def test_filter_preserves_valid_rows_and_input_columns(spark):
    valid_rows = [
        (1, random_text(1, 60), "en", "a"),
        (1, random_text(1, 60), "en", "a"),
        (None, random_text(2, 60), None, None),
    ]
    invalid_rows = [
        (1, "too short", "en", "a"),
        (None, None, None, None),
        (None, None, None, None),
    ]
    corpus_df = make_corpus(spark, valid_rows + invalid_rows).selectExpr(
        "*", "false AS kept", "7 AS n_words", "'x' AS _document"
    )
    assert as_multiset(filter_by_quality(corpus_df)) == as_multiset(
        (*row, False, 7, "x") for row in valid_rows
    )


def test_empty_table(spark):
    assert filter_by_quality(make_corpus(spark, [])).collect() == []


def test_report_matches_brute_force_and_labels(spark, data_dir):
    report_df = queries.quality_verdicts(spark, data_dir)
    expected = [
        brute_force_counts(*row)
        for row in stored(data_dir, "documents", "doc_id", "text")
    ]
    assert as_multiset(report_df.select(*COUNT_COLUMNS)) == as_multiset(expected)
    labels = dict(stored(data_dir, "labels", "doc_id", "quality"))
    labelled_rows = [
        row
        for row in report_df.collect()
        if row.doc_id in labels and not row.base_failed
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in labelled_rows]) >= 0.97
