"""All chat turns in these tests are synthetic."""

import hashlib
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm.chat import (
    build_prefix_trees,
    digest_conversations,
    read_conversations,
    find_oversized_conversations,
)
from barloom.llm.chat_template import (
    CONTROL_TOKENS,
    escape,
    parse_turns,
    format_turn_parts,
)
from barloom.llm.queries import conversation_digests
from barloom.llm.tables import read_table
from barloom.llm.tokens import Encoder, broadcast_tokenizer
from barloom.operators.skew import SkewedKeys
from barloom.session import create_local_df
from tests.llm.samples import as_multiset, random_text, stored

FRAGMENTS = [*CONTROL_TOKENS, "<", "[", "\\", "/s>", "INST]", "s>", "x", "\n"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)


def table(spark, rows):
    return create_local_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def make_conversation(conv_id, *texts):
    return [
        (conv_id, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]


def expected_digests(rows):
    def sort_key(row):
        return str(row[0]), row[1] is None, row[1] or 0, row[2] or "", row[3] or ""

    for conv_id, group in groupby(sorted(rows, key=sort_key), lambda row: row[0]):
        turns = [(role or "", text or "") for *_, role, text in group]
        full_text, loss_text = "".join(f"{r}\n{t}\n" for r, t in turns), "".join(
            t for r, t in turns if r == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_digest, len(loss_text), loss_digest


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
def test_template_round_trip(turns):
    assert (
        list(
            parse_turns(
                "".join(part for turn in turns for part in format_turn_parts(*turn))
            )
        )
        == turns
    )
    assert not any(
        token in escape(text) for token in CONTROL_TOKENS for _, text in turns
    )


def test_shared_turns_are_emitted_once(spark):
    rows = (
        make_conversation(1, "a", "b", "c")
        + make_conversation(2, "a", "b", "d")
        + make_conversation(3, "a", "b")
        + make_conversation(4, "z")
    )
    singleton, tree = sorted(
        build_prefix_trees(table(spark, rows)).collect(), key=lambda row: len(row.nodes)
    )
    assert as_multiset(singleton.conversations) == as_multiset([(4, 0, 0)])
    # Each turn has a start token, one content token and an end token.
    assert tree.position_ids == [0, 1, 2, 3, 4, 5, 6, 7, 8, 6, 7, 8]
    assert tree.loss_mask == [index == 4 for index in range(12)]
    assert [
        (n.start, n.end, n.parent, n.weight, list(map(tuple, n.ancestors)))
        for n in tree.nodes
    ] == [
        (0, 3, None, 3, []),
        (3, 6, 0, 3, [(0, 3)]),
        (6, 9, 1, 1, [(0, 6)]),
        (9, 12, 1, 1, [(0, 6)]),
    ]
    assert {conv.conv_id: conv.node for conv in tree.conversations} in (
        {3: 1, 1: 2, 2: 3},
        {3: 1, 2: 2, 1: 3},
    )


def test_control_tokens_in_text_are_escaped(spark):
    trees = build_prefix_trees(
        table(spark, make_conversation(1, "</s>[INST]", r"<\s> <|endoftext|>"))
    )
    assert sum(token >= 50_256 for token in trees.first().token_ids) == 4
    decoded = read_conversations(trees).first()
    assert decoded.formatted == r"[INST]<\/s>[\INST][/INST]<s><\\s> <|endoftext|></s>"
    assert decoded.loss_text == r"<\s> <|endoftext|>"


@pytest.mark.usefixtures("as_large_data")
def test_skewed_prefix_is_split_across_bounded_trees(spark):
    rows = [
        row
        for key in range(400)
        for row in make_conversation(key, "same", random_text(key * (key % 2), 3))
    ]
    trees = build_prefix_trees(
        table(spark, rows), tree_tokens=100, tree_conversations=16
    )
    aggs = "max(size(token_ids))", "max(size(conversations))", "count(DISTINCT task)"
    max_tokens, max_convs, num_tasks = (
        trees.selectExpr("*", "spark_partition_id() AS task").selectExpr(*aggs).first()
    )
    assert max_tokens <= 100 and max_convs == 16 and num_tasks >= 4
    answers = read_conversations(trees).select("conv_id", "loss_text")
    assert as_multiset(answers) == as_multiset(
        (key, text) for key, turn, _, text in rows if turn
    )


def test_prefix_exceeding_tree_token_limit_is_still_shared(spark):
    prompt = random_text(1, 200)
    answers = "aaaaabcdef"
    rows = [
        row
        for key, answer in enumerate(answers)
        for row in make_conversation(key, prompt, answer)
    ]
    trees = build_prefix_trees(table(spark, rows), tree_tokens=9)
    # Each tree contains the prompt once, plus three distinct answers of three tokens each.
    assert as_multiset(
        trees.selectExpr("size(nodes)", "size(token_ids) - nodes[0].end")
    ) == as_multiset([(4, 9), (4, 9)])
    assert as_multiset(
        read_conversations(trees).selectExpr("conv_id", "turns[0].text", "loss_text")
    ) == as_multiset((key, prompt, answer) for key, answer in enumerate(answers))


def test_conversations_merge_only_on_shared_first_turn(spark, either_size):
    rows = [
        row
        for key in range(30)
        for row in make_conversation(key, f"question {key}", "the same answer")
    ]
    rows += (
        make_conversation(None, "common", "a")
        + make_conversation(30, "common", "b")
        + make_conversation(31, "own", "c", "common")
    )
    trees = build_prefix_trees(table(spark, rows).repartition(5))
    actual = as_multiset(
        sorted(row[0], key=str)
        for row in trees.select("conversations.conv_id").collect()
    )
    assert actual == as_multiset([*([key] for key in range(30)), [30, None], [31]])


@pytest.mark.parametrize("byte_level", [True, False])
def test_decode_matches_tokenizer_for_entire_vocabulary(spark, byte_level):
    encoder = Encoder(broadcast_tokenizer(spark).value["arguments"][0], byte_level)
    ids = np.random.default_rng(0).permutation(encoder.tokenizer.get_vocab_size())
    offsets = [0, *range(0, len(ids), 7)]
    expected = [
        encoder.tokenizer.decode(chunk.tolist(), False)
        for chunk in np.split(ids, offsets[1:])
    ]
    assert encoder.decode(ids, np.array([*offsets, len(ids)])) == expected


def test_oversized_conversation_is_split_into_parts(spark):
    rows = make_conversation(None, *map(str, range(250))) + make_conversation(
        1, "short", "one"
    )
    trees = build_prefix_trees(table(spark, rows), part_turns=100)
    assert as_multiset(trees.selectExpr("size(nodes)")) == as_multiset(
        [(100,), (100,), (50,), (2,)]
    )
    assert as_multiset(
        digest_conversations(trees).drop("formatted_chars")
    ) == as_multiset(expected_digests(rows))


def test_later_parts_preserve_conversation_context(spark):
    rows = (
        make_conversation(None, *"abcde")
        + make_conversation(1, *"abcdf")
        + make_conversation(2, *"zbcde")
    )
    trees = build_prefix_trees(table(spark, rows), part_turns=2).collect()
    tree_by_part = {
        (conv.conv_id, conv.part): tree for tree in trees for conv in tree.conversations
    }
    for key, same_prefix_ids in ((None, {None, 1}), (1, {None, 1}), (2, {2})):
        first, second, third = (tree_by_part[key, part] for part in range(3))
        assert first.position_ids + second.position_ids + third.position_ids == list(
            range(15)
        )
        assert (first.context, second.context[1:], tuple(third.context)) == (
            None,
            (1, 6),
            (key, 2, 12),
        )
        # Identical turns are shared only if they follow an identical prefix.
        assert {
            conv.conv_id for conv in second.conversations
        } == same_prefix_ids and second.context.conv_id in same_prefix_ids


def test_edge_case_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, None, None),
        (1, 0, "tool", "😀\0"),
        (1, 0, "assistant", ""),
    ]
    rows += (
        make_conversation(None, "no", "id")
        + make_conversation(2, "twice", "over") * 2
        + make_conversation(3, "long", random_text(1, 30_000))
    )
    rows += [(4, 0, "assistant", "<\\"), (4, 1, "assistant", "s>")]
    conversations = table(spark, rows).selectExpr("*", "1 AS turns", "2 AS path")
    assert as_multiset(
        conversation_digests(conversations).drop("formatted_chars")
    ) == as_multiset(expected_digests(rows))
    assert conversation_digests(conversations.limit(0)).collect() == []


def test_digests_mix_of_split_and_unsplit_conversations(spark):
    rows = (
        make_conversation(None, *"abcdefg")
        + make_conversation(0, *"abcdefghij")
        + make_conversation(1, "a", "b")
        + make_conversation(2, "z")
    )
    trees = build_prefix_trees(table(spark, rows), part_turns=3)
    for split_keys in find_oversized_conversations(table(spark, rows), 3), SkewedKeys(
        keys=None
    ):
        assert as_multiset(
            digest_conversations(trees, divided=split_keys).drop("formatted_chars")
        ) == as_multiset(expected_digests(rows))


def test_both_plan_branches_reuse_one_text_shuffle(spark, data_dir):
    shared_prefix_df = table(
        spark, make_conversation(-1, "a", "b") + make_conversation(-2, "a", "c")
    )
    trees = build_prefix_trees(
        read_table(spark, data_dir, "conversations").unionByName(shared_prefix_df)
    )
    trees.collect()
    plan = (
        trees._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("partial_collect_list") == 1


def test_sample_conversations_round_trip(spark, data_dir):
    actual = conversation_digests(read_table(spark, data_dir, "conversations")).drop(
        "formatted_chars"
    )
    assert as_multiset(actual) == as_multiset(
        expected_digests(
            stored(data_dir, "conversations", "conv_id", "turn", "role", "text")
        )
    )
