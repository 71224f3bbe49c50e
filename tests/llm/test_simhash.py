import random

import xxhash

from barloom.llm import queries
from barloom.llm.components import connected_components
from barloom.llm.hamming import find_spanning_links
from barloom.llm.scratch import ScratchSpace
from barloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from barloom.session import create_local_df
from tests.llm.samples import as_multiset, make_documents, random_text, stored


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups_of(fingerprints):
    """Return the connected components of the graph linking fingerprints within Hamming distance 3."""
    unvisited, components = set(fingerprints), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {
                other for other in unvisited if (node ^ other).bit_count() <= 3
            }
            unvisited -= neighbors
            component.extend(neighbors)
        components.append(frozenset(component))
    return components


def brute_force_clusters(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    for group in groups_of(value for _, value in fingerprints):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, value, min_doc_id) for doc_id, value in members)


def test_splitting_buckets_preserves_connected_components(spark):
    rng = random.Random(1)
    base_fingerprint, fingerprints = rng.getrandbits(64), {
        rng.getrandbits(64) for _ in range(300)
    }
    variable_bits = rng.sample(range(64), 20)
    fingerprints |= {
        base_fingerprint ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.3)
        for _ in range(500)
    }
    chain_fingerprint = 0
    for _ in range(200):
        chain_fingerprint ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([3, 3, 3, 4]))
        )
        fingerprints.add(chain_fingerprint)

    scratch = ScratchSpace(spark, "test")
    fingerprints_df = create_local_df(
        spark, [[to_signed_int64(v)] for v in fingerprints], "fingerprint long"
    )
    roots_df = connected_components(
        find_spanning_links(fingerprints_df, 3, 30, scratch), scratch
    )
    joined_df = fingerprints_df.selectExpr(
        "fingerprint", "xxhash64(fingerprint) AS node"
    ).join(roots_df, "node", "left")
    components = {}
    for row in joined_df.collect():
        components.setdefault(row.root or row.node, set()).add(row.fingerprint % 2**64)
    assert set(map(frozenset, components.values())) == set(groups_of(fingerprints))


def test_connected_components_of_chain_and_star_without_broadcast(spark, as_large_data):
    chain = random.Random(2).sample(range(12), 12)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(100, 160)),
        (500, 500),
    ]
    roots_df = connected_components(
        create_local_df(spark, edges, "node long, other long"),
        ScratchSpace(spark, "test"),
    )
    assert dict(roots_df.collect()) == dict.fromkeys(chain, 0) | dict.fromkeys(
        [999, *range(100, 160)], 100
    )


LONG_TEXT = random_text(1, 40_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "one\x0btwo"),
    (6, "ONE  TWO"),
    (7, "Äpfel und Birnen"),
    (8, "äpfel und Birnen"),
    (9, LONG_TEXT),
    (-9, LONG_TEXT + " more"),
    (10, random_text(2, 50)),
    (10, random_text(2, 50)),
    (10, random_text(3, 50)),
    (None, random_text(3, 50)),
    (None, random_text(4, 50)),
    (11, "half of these bits"),
]


def test_groups_match_brute_force_for_edge_case_rows(spark):
    expected = [
        (doc_id, to_signed_int64(fingerprint), min_doc_id)
        for doc_id, fingerprint, min_doc_id in brute_force_clusters(EDGE_CASE_ROWS)
    ]
    assert as_multiset(
        find_near_duplicate_groups(make_documents(spark, EDGE_CASE_ROWS))
    ) == as_multiset(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = make_documents(spark, EDGE_CASE_ROWS).selectExpr(
        "*", "'a' AS fingerprint", "'b' AS _identity"
    )
    expected = [EDGE_CASE_ROWS[i] for i in (0, 3, 4, 6, 7, 9, 10, 12, 14, 15)]
    assert as_multiset(drop_near_duplicates(docs_df)) == as_multiset(
        (*row, "a", "b") for row in expected
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, data_dir):
    rows = brute_force_clusters(stored(data_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in rows
    ]
    assert as_multiset(queries.near_duplicates(spark, data_dir)) == as_multiset(
        expected
    )
