"""Format conversations as prefix trees, so that turns in a shared prefix are trained on only once.

Conversations are range-partitioned and sorted by their turns. This makes conversations with a shared prefix adjacent,
spreads a very common prefix over many tasks, and yields the depth-first order of the trees. Each task then emits trees
of bounded size in a single pass. A conversation whose first turn is unique forms its own tree and skips the sort.

Turns are ordered by ``turn``, nulls last, with ties broken by role and text; duplicate rows are kept as repeated turns.
A null text or role is treated as empty, and all rows with a null ``conv_id`` form one conversation. Turns are never
truncated, and a tree grows to fit a long prefix or conversation. A conversation with very many turns is split into
parts, each of which continues the position ids of the earlier parts and references them as its context. Other columns
are ignored, and an empty input produces no trees.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.llm.arrays import sizes_to_offsets
from barloom.llm.chat_template import (
    ASSISTANT,
    CONTROL_TOKENS,
    parse_turns,
    format_turn_parts,
    unescape,
)
from barloom.llm.frames import MAX_ID, id_or_max, text_or_empty
from barloom.llm.scratch import ScratchSpace
from barloom.llm.tokens import Encoder, get_encoder, broadcast_tokenizer
from barloom.operators.segments import SEGMENT_ID, SegmentedSeries
from barloom.operators.skew import SkewedKeys, find_skewed_keys, lookup_join

MAX_TREE_TOKENS = 8192
MAX_TREE_CONVERSATIONS = 1024
MAX_PART_TURNS = 4096
# Up to this many conversations with the same first turn always land in the same partition.
_UNSPREAD_CONVERSATIONS = 64

# A (role, text) pair.
Turn = tuple[str, str]

_NODES_TYPE = "array<struct<start: int, end: int, parent: int, weight: int, ancestors: array<struct<start: int, end: int>>>>"
_TREE_SCHEMA = (
    f"token_ids array<int>, position_ids array<long>, loss_mask array<boolean>, nodes {_NODES_TYPE}, "
    "conversations array<struct<conv_id: long, part: long, node: int>>, "
    "context struct<conv_id: long, parts: long, tokens: long>"
)
# The token count and hash of the turns that precede a part. Both are 0 for the first part.
_PREFIX_COLUMNS = "tokens_before", "hash_before"
_DECODE_COLUMNS = "token_ids", "loss_mask", "nodes", "conversations"
_CONVERSATION_SCHEMA = "conv_id long, part long, formatted string, turns array<struct<role: string, text: string>>, loss_text string"
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass
class _PrefixTreeBuilder:
    """Builds one prefix tree. ``path`` holds the (turn, node index) pairs of the most recently added conversation."""

    before: tuple[int, int] = (0, 0)
    token_ids: list[np.ndarray] = field(default_factory=list)
    position_ids: list[np.ndarray] = field(default_factory=list)
    loss_mask: list[np.ndarray] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    path: list[tuple[Turn, int]] = field(default_factory=list)
    size: int = 0

    def shared_turns(self, turns: list[Turn]) -> int:
        matches = [
            turn == path_turn
            for turn, (path_turn, _) in zip(turns, self.path, strict=False)
        ]
        return [*matches, False].index(False)

    def has_room(self, num_shared: int, new_tokens: int, budget: int) -> bool:
        """Return whether ``new_tokens`` more tokens fit after a prefix of ``num_shared`` turns.

        The prefix does not count towards the budget if it takes up more than half of it.
        """
        prefix_tokens = sum(
            len(self.token_ids[node]) for _, node in self.path[:num_shared]
        )
        return (
            self.size
            + new_tokens
            - (prefix_tokens if 2 * prefix_tokens > budget else 0)
            <= budget
        )

    def add(
        self,
        part_key: dict,
        turns: list[Turn],
        encoded: list[tuple[np.ndarray, np.ndarray]],
    ) -> None:
        num_shared = self.shared_turns(turns)
        del self.path[num_shared:]
        for turn, (ids, mask) in zip(
            turns[num_shared:], encoded[num_shared:], strict=True
        ):
            parent = self.path[-1][1] if self.path else None
            ancestors = (
                [] if parent is None else _get_path_intervals(self.nodes[parent])
            )
            self.path.append((turn, len(self.nodes)))
            interval = {"start": self.size, "end": self.size + len(ids)}
            self.nodes.append(
                interval | {"parent": parent, "weight": 0, "ancestors": ancestors}
            )
            self.token_ids.append(ids)
            position = self.before[0] + sum(
                span["end"] - span["start"] for span in ancestors
            )
            self.position_ids.append(
                np.arange(position, position + len(ids), dtype=np.int64)
            )
            self.loss_mask.append(mask)
            self.size += len(ids)
        for _, node in self.path:
            self.nodes[node]["weight"] += 1
        self.conversations.append(part_key | {"node": self.path[-1][1]})

    def row(self) -> dict:
        per_token = {
            name: np.concatenate(getattr(self, name))
            for name in ("token_ids", "position_ids", "loss_mask")
        }
        conv_id, part = itemgetter("conv_id", "part")(self.conversations[0])
        context = (
            {"conv_id": conv_id, "parts": part, "tokens": self.before[0]}
            if part
            else None
        )
        return per_token | {
            "nodes": self.nodes,
            "conversations": self.conversations,
            "context": context,
        }


def _get_path_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node's ancestors and of the node itself, merging adjacent intervals."""
    ancestors = node["ancestors"]
    if ancestors and ancestors[-1]["end"] == node["start"]:
        return [*ancestors[:-1], {"start": ancestors[-1]["start"], "end": node["end"]}]
    return [*ancestors, {"start": node["start"], "end": node["end"]}]


def _encode_turns(
    encoder: Encoder, turns: set[Turn]
) -> dict[Turn, tuple[np.ndarray, np.ndarray]]:
    """Map each turn to its token ids and loss mask."""
    # Also prevent input text from injecting the tokenizer's own special tokens.
    encoder.tokenizer.encode_special_tokens = True
    parts_by_turn = {turn: format_turn_parts(*turn) for turn in turns}
    texts = [text for parts in parts_by_turn.values() for text in parts[1::2]]
    ids_by_text = dict(zip(texts, encoder.encode(texts), strict=True))
    ids_by_text |= {
        text: id_.to_bytes(4, "little")
        for id_, text in enumerate(CONTROL_TOKENS, encoder.tokenizer.get_vocab_size())
    }
    encoded = {}
    for turn, parts in parts_by_turn.items():
        ids = np.frombuffer(b"".join(map(ids_by_text.get, parts)), "<i4")
        mask = np.zeros(len(ids), bool)
        mask[len(ids) - 1 - len(ids_by_text[parts[-2]]) // 4 : -1] = (
            turn[0] == ASSISTANT
        )
        encoded[turn] = ids, mask
    return encoded


def _encode_conversations(
    batches: Iterator[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[dict, tuple, list[Turn], list]]:
    """Yield each conversation's id and part, the part's prefix column values, its turns and its encoded turns."""
    for batch in batches:
        fields = (
            batch["turns"].flatten().field(name).to_numpy(False)
            for name in ("role", "text")
        )
        flat_turns = zip(*fields, strict=True)
        conversations = [
            list(islice(flat_turns, size))
            for size in batch["turns"].value_lengths().to_pylist()
        ]
        encoded = _encode_turns(encoder, set().union(*conversations))
        part_keys = batch.select(["conv_id", "part"]).to_pylist()
        prefixes = zip(
            *(batch[name].to_numpy().tolist() for name in _PREFIX_COLUMNS), strict=True
        )
        for part_key, prefix, turns in zip(
            part_keys, prefixes, conversations, strict=True
        ):
            yield part_key, prefix, turns, [encoded[turn] for turn in turns]


def _map_rows(
    df: DataFrame,
    generate_rows: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema: str,
    size_column: str = "",
) -> DataFrame:
    """Map each partition to rows, emitted in batches of about a million ``size_column`` elements."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 0
        keyed_rows = (
            ((size := size + len(row.get(size_column, ())) + 100) >> 20, row)
            for row in generate_rows(batches)
        )
        for _, group in groupby(keyed_rows, itemgetter(0)):
            yield pa.RecordBatch.from_pylist([row for _, row in group], arrow_schema)

    return df.mapInArrow(map_partition, schema)


def _ensure_broadcast(
    spark: SparkSession, tokenizer: str | Broadcast | None
) -> Broadcast:
    return (
        tokenizer
        if isinstance(tokenizer, Broadcast)
        else broadcast_tokenizer(spark, tokenizer)
    )


def build_prefix_trees(
    conversations: DataFrame,
    tokenizer: str | Broadcast | None = None,
    tree_tokens: int = MAX_TREE_TOKENS,
    tree_conversations: int = MAX_TREE_CONVERSATIONS,
    part_turns: int = MAX_PART_TURNS,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per prefix tree.

    ``token_ids`` lists the turns in depth-first order; the template's control tokens use the ids after the vocabulary.
    ``position_ids`` increase along each conversation, and ``loss_mask`` covers the assistant's text. Each entry of
    ``nodes`` is a turn: its tokens attend to the intervals in ``ancestors`` and causally to the tokens from ``start``
    onwards, and ``weight`` is the number of conversations that pass through it. ``conversations`` gives the last node
    of each conversation, or of each ``part`` of ``part_turns`` turns.

    Conversations are added to a tree until it reaches ``tree_tokens``. A shared prefix longer than half that limit
    does not count towards it, as it would otherwise leave little or no room for the conversations that share it.

    ``context`` is null except in trees of later parts, where all tokens also attend to the first ``parts`` parts of
    conversation ``conv_id``. Those parts hold ``tokens`` tokens and are identical for all conversations in the tree.

    ``tokenizer`` is a file path or a broadcast variable from :func:`barloom.llm.tokens.broadcast_tokenizer`.
    """
    tokenizer_broadcast = _ensure_broadcast(conversations.sparkSession, tokenizer)

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = get_encoder(tokenizer_broadcast)
        tree = _PrefixTreeBuilder()
        for part_key, prefix, turns, encoded in _encode_conversations(batches, encoder):
            num_shared = tree.shared_turns(turns) if prefix == tree.before else 0
            fits = tree.has_room(
                num_shared,
                sum(len(ids) for ids, _ in encoded[num_shared:]),
                tree_tokens,
            )
            if not (
                num_shared and fits and len(tree.conversations) < tree_conversations
            ):
                if tree.nodes:
                    yield tree.row()
                tree = _PrefixTreeBuilder(prefix)
            tree.add(part_key, turns, encoded)
        if tree.nodes:
            yield tree.row()

    return _map_rows(
        _sort_depth_first(conversations, part_turns, tokenizer_broadcast),
        build_trees,
        _TREE_SCHEMA,
        "token_ids",
    )


def _add_prefix_columns(
    parts: DataFrame, divided: DataFrame | None, part: Column, tokenizer: Broadcast
) -> DataFrame:
    """Add the token count and hash of the turns that precede each part.

    ``divided`` holds the turns of the split conversations, which are tokenized and hashed in their current partitions.
    """
    if divided is None:
        return parts.withColumns(dict.fromkeys(_PREFIX_COLUMNS, F.lit(0)))

    @F.arrow_udf("long")
    def count_tokens(roles: pa.Array, texts: pa.Array) -> pa.Array:
        turns = list(zip(roles.to_pylist(), texts.to_pylist(), strict=True))
        encoded = _encode_turns(get_encoder(tokenizer), set(turns))
        return pa.array([len(encoded[turn][0]) for turn in turns], pa.int64())

    turn_columns = "turn.role", "turn.text"
    turn_stats = divided.select(
        "conv_id",
        part,
        count_tokens(*turn_columns),
        F.xxhash64(SEGMENT_ID, *turn_columns),
    )
    part_totals = (
        turn_stats.toDF("conv_id", "part", "tokens", "hash")
        .groupBy("conv_id", "part")
        .agg(F.sum("tokens").alias("tokens"), F.bit_xor("hash").alias("hash"))
    )
    window = Window.partitionBy("conv_id").orderBy("part")
    # Wrapping the join key in a struct makes the join null-safe.
    next_part_key = F.struct("conv_id", (F.col("part") + 1).alias("part"))
    running_totals = part_totals.select(
        next_part_key, F.sum("tokens").over(window), F.bit_xor("hash").over(window)
    )
    prefixes = ScratchSpace(parts.sparkSession, "chat").keep(
        running_totals.toDF("name", *_PREFIX_COLUMNS)
    )
    joined = lookup_join(
        parts.withColumn("name", F.struct("conv_id", "part")),
        prefixes,
        ["name"],
        "left",
    )
    return joined.withColumns(
        {name: F.zeroifnull(name) for name in _PREFIX_COLUMNS}
    ).drop("name")


def _sort_depth_first(
    conversations: DataFrame, part_turns: int, tokenizer: Broadcast
) -> DataFrame:
    """Return ``conv_id``, ``part``, ``turns`` and the prefix columns, with rows that share leading turns adjacent."""

    def hash_turn(turn: Column) -> Column:
        return F.xxhash64(turn["role"], turn["text"])

    turn = F.struct(
        id_or_max("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    columns = F.col("conv_id").cast("long"), id_or_max("conv_id"), turn
    keyed = conversations.select(*columns).toDF("conv_id", "key", "turn")
    # With single-row segments, the segment id is the turn's index within an oversized conversation.
    segmented = SegmentedSeries(
        keyed,
        "key",
        ["turn"],
        heavy=find_oversized_conversations(conversations, part_turns),
        length=1,
    )
    part = F.expr(f"{SEGMENT_ID} div {part_turns}").alias("part")
    rows = segmented.rows.select("conv_id", part, "turn")

    hashes = rows.select("conv_id", "part", hash_turn(F.col("turn")).alias("hash"))
    duplicate_counts = ScratchSpace(rows.sparkSession, "chat").keep(
        hashes.groupBy("hash").count().where("count > 1")
    )
    counts_by_hash = F.map_from_entries(
        F.collect_set(F.when(F.isnotnull("hash"), F.struct("hash", "count")))
    )
    # Union the duplicate turns' hashes in as separate rows, so that no join has to shuffle the texts.
    grouped = (
        rows.unionByName(
            lookup_join(hashes, duplicate_counts, ["hash"]), allowMissingColumns=True
        )
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            counts_by_hash.alias("uses"),
        )
    )
    grouped = _add_prefix_columns(grouped, segmented.long_rows, part, tokenizer)
    first_turn_hash = hash_turn(F.col("turns")[0])
    sort_keys = (*_PREFIX_COLUMNS, "path", "conv_id", "part")
    may_share = F.col("uses")[first_turn_hash].isNotNull()
    is_skewed = F.col("uses")[first_turn_hash] > _UNSPREAD_CONVERSATIONS
    # Both branches need the same columns, so Spark reuses one shuffle for them.
    candidates = grouped.where(may_share).withColumn(
        "path", F.transform("turns", hash_turn)
    )
    ordered = candidates.repartitionByRange(
        first_turn_hash, F.when(is_skewed, F.struct(*sort_keys))
    ).sortWithinPartitions(*sort_keys)
    return (
        grouped.where(~may_share)
        .union(ordered.drop("path"))
        .select("conv_id", "part", "turns", *_PREFIX_COLUMNS)
    )


def find_oversized_conversations(
    conversations: DataFrame, part_turns: int = MAX_PART_TURNS
) -> SkewedKeys:
    """Return the keys of the conversations that are split into parts. The result is falsy if there are none."""
    return find_skewed_keys(conversations, id_or_max("conv_id"), part_turns)


def read_conversations(
    trees: DataFrame, tokenizer: str | Broadcast | None = None
) -> DataFrame:
    """Decode each conversation from the tokens that its last turn attends to. The tokenizer must be lossless.

    Returns one row per ``conv_id`` and ``part`` with the ``formatted`` text, its ``turns``, and ``loss_text``, the
    text covered by the loss mask.
    """
    tokenizer_broadcast = _ensure_broadcast(trees.sparkSession, tokenizer)
    return _map_rows(
        trees.select(*_DECODE_COLUMNS),
        lambda batches: _decode_conversations(batches, tokenizer_broadcast),
        _CONVERSATION_SCHEMA,
        "formatted",
    )


def digest_conversations(
    trees: DataFrame,
    tokenizer: str | Broadcast | None = None,
    divided: SkewedKeys | None = None,
) -> DataFrame:
    """Compute the sizes and SHA-256 digests of each conversation's turns and loss text.

    Only the texts of the split conversations in ``divided`` (see :func:`find_oversized_conversations`) are shuffled,
    and their parts are hashed incrementally in order. If ``divided`` is omitted, an extra scan of the trees finds them.
    """
    tokenizer_broadcast = _ensure_broadcast(trees.sparkSession, tokenizer)
    if divided is None:
        divided = find_skewed_keys(
            trees.select(F.inline("conversations")), id_or_max("conv_id"), 1
        )
    if not divided:
        return _map_rows(
            trees.select(*_DECODE_COLUMNS),
            lambda batches: _compute_digests(
                _decode_conversations(batches, tokenizer_broadcast)
            ),
            _DIGEST_SCHEMA,
        )
    split_keys = divided.keys and frozenset(divided.keys)

    def digest_unsplit(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in _decode_conversations(batches, tokenizer_broadcast):
            is_part = (
                split_keys is None
                or (MAX_ID if row["conv_id"] is None else row["conv_id"]) in split_keys
            )
            yield from [row] if is_part else _compute_digests([row])

    def digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for is_part, group in groupby(rows, lambda row: row["part"] is not None):
            yield from _compute_digests(group) if is_part else group

    combined_schema = _CONVERSATION_SCHEMA + _DIGEST_SCHEMA.removeprefix("conv_id long")
    digests_and_parts = _map_rows(
        trees.select(*_DECODE_COLUMNS), digest_unsplit, combined_schema, "formatted"
    )
    return _map_rows(
        digests_and_parts.repartition("conv_id").sortWithinPartitions(
            "conv_id", "part"
        ),
        digest_parts,
        _DIGEST_SCHEMA,
    )


def _decode_conversations(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast
) -> Iterator[dict]:
    for batch in filter(len, batches):
        ids, mask = (
            batch[name].flatten().to_numpy(False) for name in ("token_ids", "loss_mask")
        )
        bounds, texts = _decode_runs(get_encoder(tokenizer), ids, mask)
        run_by_offset, has_loss = (
            dict(zip(bounds.tolist(), count())),
            mask[bounds[:-1]].tolist(),
        )
        for conversation, intervals in _iter_attended_intervals(batch):
            runs = [
                run
                for start, end in intervals
                for run in range(run_by_offset[start], run_by_offset[end])
            ]
            formatted = "".join(texts[run] for run in runs)
            yield conversation | {
                "formatted": formatted,
                "turns": [
                    {"role": role, "text": text}
                    for role, text in parse_turns(formatted)
                ],
                "loss_text": "".join(
                    unescape(texts[run]) for run in runs if has_loss[run]
                ),
            }


def _iter_attended_intervals(
    trees: pa.RecordBatch,
) -> Iterator[tuple[dict, list[tuple[int, int]]]]:
    """Yield each conversation and the intervals its last turn attends to, as offsets into the flattened token ids."""
    conversations = trees["conversations"].flatten()
    tree_indices = pc.list_parent_indices(trees["conversations"]).to_numpy()
    node_offsets, token_offsets = (
        sizes_to_offsets(trees[name].value_lengths().to_numpy())[tree_indices]
        for name in ("nodes", "token_ids")
    )
    last_nodes = (
        trees["nodes"]
        .flatten()
        .take(node_offsets + conversations.field("node").to_numpy())
    )
    for conversation, node, offset in zip(
        conversations.to_pylist(),
        last_nodes.to_pylist(),
        token_offsets.tolist(),
        strict=True,
    ):
        yield conversation, [
            (offset + span["start"], offset + span["end"])
            for span in _get_path_intervals(node)
        ]


def _decode_runs(
    encoder: Encoder, ids: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, list[str]]:
    """Split the tokens around control tokens and where the mask changes. Return the bounds and text of each run."""
    control_indices = ids - encoder.tokenizer.get_vocab_size()
    is_control = control_indices >= 0
    bounds = np.flatnonzero(
        np.concatenate(
            [[True], is_control[:-1] | is_control[1:] | np.diff(mask), [True]]
        )
    )
    runs = zip(
        encoder.decode(np.where(is_control, 0, ids), bounds),
        control_indices[bounds[:-1]].tolist(),
        strict=True,
    )
    return bounds, [
        text if control_index < 0 else CONTROL_TOKENS[control_index]
        for text, control_index in runs
    ]


def _compute_digests(rows: Iterable[dict]) -> Iterator[dict]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        sizes = Counter()
        for part in parts:
            turns_hash.update(
                "".join(
                    f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
                ).encode()
            )
            loss_hash.update(part["loss_text"].encode())
            sizes.update(n_turns=len(part["turns"]), loss_chars=len(part["loss_text"]))
            sizes.update(formatted_chars=len(part["formatted"]))
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **sizes,
        }
