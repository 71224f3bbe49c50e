import hashlib
import re

import numpy as np
import pytest

from barloom.llm import decontamination, queries
from barloom.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from barloom.session import create_local_df
from tests.llm.samples import as_multiset, make_documents, random_text, stored

QUESTION = random_text(1, 25).split()
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[:12])),
    (10, " ".join(QUESTION[:12])),
    (3, "Short, item!"),
    (4, "solo"),
    (None, "nameless item"),
    (5, None),
    (6, "?!"),
]
ROWS = [
    (1, "Before: " + ", ".join(QUESTION[3:20]) + ". After"),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[9:12])),
    (4, "a SHORT_item solo b, solos"),
    (4, "a SHORT_item solo b, solos"),
    (None, "one nameless item"),
    (5, None),
    (6, ""),
    (7, f"{random_text(2, 200_000)} {' '.join(QUESTION)}"),
]


def make_benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_overlap(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(
                "" if item_id is None else str(item_id)
            )
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), tuple(sorted(matched_ids))


@pytest.mark.parametrize("set_bytes", [1 << 20, 1000], ids=["one set", "shards"])
def test_edge_case_rows(spark, set_bytes):
    docs = make_documents(spark, ROWS).selectExpr(
        "*", "'stale' AS n_hit", "'mine' AS _found"
    )
    rows = (
        find_contamination(
            docs, make_benchmark(spark, BENCHMARK_ITEMS), set_bytes=set_bytes
        )
        .drop("text")
        .collect()
    )
    assert as_multiset(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in rows
    ) == as_multiset(brute_force_overlap(ROWS, BENCHMARK_ITEMS))
    assert {row._found for row in rows} == {"mine"}
    assert {
        tuple(span) for row in rows if row.doc_id == 4 for span in row.hit_spans
    } == {(2, 17)}


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination, "word_hashes", lambda words: np.zeros(len(words), np.uint64)
    )
    index = decontamination._WindowIndex.build(
        ["a", "b"], [b"one two", b"three four"], 10
    )
    assert list(index.scan([b"two one", b"three four five"])) == [
        (2, 0, [], []),
        (3, 2, ["b"], [(0, 10)]),
    ]


def test_prompt_shared_by_all_items_is_verified_once(monkeypatch):
    prompt = random_text(3, 10)
    item_ids = sorted(map(str, range(300)))
    index = decontamination._WindowIndex.build(
        item_ids, [f"{prompt} {item_id}".encode() for item_id in item_ids], 10
    )
    original_verify = type(index)._items_with
    calls = []
    monkeypatch.setattr(
        type(index),
        "_items_with",
        lambda *args: calls.append(1) or original_verify(*args),
    )
    results = index.scan([f"{prompt} x ".encode() * 20] * 50)
    assert [result[:3] for result in results] == [(220, 200, item_ids)] * 50
    assert len(calls) == 1


def test_removes_contaminated_spans_or_documents(spark):
    docs = make_documents(spark, ROWS[:8])
    benchmark = make_benchmark(spark, BENCHMARK_ITEMS)
    cleaned_texts = {1: "Before: . After", 4: "a  b, solos", None: "one "}
    assert as_multiset(remove_contaminated_spans(docs, benchmark)) == as_multiset(
        (key, cleaned_texts.get(key, text)) for key, text in ROWS[:8]
    )
    assert as_multiset(drop_contaminated(docs, benchmark)) == as_multiset(
        row for row in ROWS[:8] if row[0] not in cleaned_texts
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            make_documents(spark, []), make_benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert as_multiset(
        drop_contaminated(make_documents(spark, ROWS[:8]), make_benchmark(spark, []))
    ) == as_multiset(ROWS[:8])


def test_report_matches_brute_force(spark, data_dir):
    texts = stored(data_dir, "documents", "doc_id", "text")
    items = stored(data_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in brute_force_overlap(texts, items)
    ]
    assert any(row[-1] for row in expected)
    assert as_multiset(queries.benchmark_overlap(spark, data_dir)) == as_multiset(
        expected
    )
