"""Build a prefix trie over conversations to measure how much text a shared-prefix cache would save.

The implementation is a burst trie (Heinz, Zobel and Williams, 2002). A node is either a *head*, stored as its own row,
or part of a *container*, which holds the suffixes of all conversations that share the same next turn after a head.

1. Identify each turn by a rolling hash of it and all preceding turns. This also identifies the node it leads to.
2. Starting with the root as the only head, burst each container with too many turns: its root becomes a head, and its
   suffixes move to new containers by next turn id. This only needs counts, so a hot prefix is never collected.
3. Partition the remaining containers into shards. Each shard sorts its suffixes and scans them to build nodes.
4. Roll the container totals up through the heads.

No text is shuffled, and a task holds one container at a time, however long or heavily duplicated a conversation is.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    lit,
    min_by,
    shiftright,
    sort_array,
)

from sitecast.llm.batches import bounded_slices, prepare_executors
from sitecast.llm.expressions import normalize_text
from sitecast.llm.prefixes import (
    PREFIX_HASH_COLUMNS,
    previous_prefix_hash,
    message_digests,
    rolling_hashes,
)
from sitecast.operators.joins import broadcast_if_small, lookup_join
from sitecast.session import checkpoint

PARENT_HASH_COLUMNS = ["parent_a", "parent_b"]

_SUBTREE_SUMS = ["n_leaves", "saved_tokens"]
_NODE_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    *_SUBTREE_SUMS,
    "length",
    *PREFIX_HASH_COLUMNS,
    *PARENT_HASH_COLUMNS,
]
_ROWS_PER_BATCH = 10_000
# Ids of conversations ending at the same node are serialized as text in blocks of up to 2 ** 12 consecutive values.
_ID_BLOCK_BITS = 12


@dataclass(frozen=True)
class PrefixTrie:
    """The nodes of a trie and the terminal node of each conversation.

    Attributes:
        nodes: One row per distinct prefix of turns, starting with the root at ``depth`` 0. ``n_convs`` counts the
            conversations with that prefix, and ``conv_id`` is their minimum id. ``length`` is the last turn's text
            length in code points. ``n_leaves`` counts the leaves in the subtree, which includes the node itself, and
            ``saved_tokens`` sums ``(n_convs - 1) * length`` over that subtree. ``PREFIX_HASH_COLUMNS`` identify the
            node; ``PARENT_HASH_COLUMNS`` and ``parent_conv_id`` refer to its parent and are null for the root.
        ends: Each ``conv_id`` with the ``PREFIX_HASH_COLUMNS`` of its last turn.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-separated ids that end at each node.

        SHA-256 cannot be combined from partial hashes, so a node's ids are serialized in parallel and then streamed
        through the hash in a single task.
        """
        joined_ids = array_join(
            sort_array(collect_list("conv_id")).cast("array<string>"), ","
        )
        block = shiftright("conv_id", _ID_BLOCK_BITS).alias("block")
        blocks = self.ends.groupBy(*PREFIX_HASH_COLUMNS, block).agg(
            joined_ids.cast("binary").alias("ids")
        )
        sorted_blocks = (
            blocks.repartition(*PREFIX_HASH_COLUMNS)
            .sortWithinPartitions(*PREFIX_HASH_COLUMNS, "block")
            .drop("block")
        )
        digests = sorted_blocks.mapInArrow(
            _digest_ends,
            f"{_long_columns_ddl(PREFIX_HASH_COLUMNS)}, ends_sha256 string",
        )
        return self.nodes.join(digests, PREFIX_HASH_COLUMNS, "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    container_turns: int = 2**10,
) -> PrefixTrie:
    """Build a prefix trie from conversation turns. Two turns are equal if their role and text match.

    Turns are sorted by ``turn``, nulls first; only their relative order matters. Duplicate rows count as separate
    turns, and ties on ``turn`` are broken by hash. A null role or text is treated as empty, and text is compared in
    full regardless of length. Rows with a null ``conv_id`` are dropped, and extra columns are ignored. If there are
    no conversations, the trie has no nodes, not even a root.

    Args:
        turns: One row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``.
        conversations: Additional ``conv_id`` values. Conversations without turns count only toward the root.
        container_turns: Maximum number of turns in a container before it bursts. Does not affect the result.
    """
    prepare_executors(turns.sparkSession)
    edges = _build_edges(turns)
    ends = edges.filter(col("depth") == col("n_turns")).select(
        "conv_id", *PREFIX_HASH_COLUMNS
    )
    if conversations is not None:
        conv_ids = conversations.select(col("conv_id").cast("long")).dropna().distinct()
        empty_conversations = conv_ids.join(ends, "conv_id", "left_anti")
        ends = checkpoint(
            ends.unionByName(empty_conversations, allowMissingColumns=True).fillna(0)
        )

    heads = _build_head_nodes(edges, _root(ends), container_turns)
    head_conv_ids = broadcast_if_small(heads.select(*PREFIX_HASH_COLUMNS, "conv_id"))
    container_nodes = checkpoint(
        _sorted_suffixes(edges, head_conv_ids).mapInArrow(
            _build_shard_nodes, _long_columns_ddl(_NODE_COLUMNS)
        )
    )

    is_container_root = col("parent_conv_id").isNull()
    container_roots = container_nodes.filter(is_container_root).drop("parent_conv_id")
    unlinked_nodes = _with_subtree_totals(heads, container_roots).unionByName(
        container_roots
    )
    linked_nodes = unlinked_nodes.join(
        head_conv_ids.toDF(*PARENT_HASH_COLUMNS, "parent_conv_id"),
        PARENT_HASH_COLUMNS,
        "left",
    )
    return PrefixTrie(
        container_nodes.filter(~is_container_root).unionByName(linked_nodes), ends
    )


def _build_edges(turns: DataFrame) -> DataFrame:
    """Convert each turn to an edge from a parent node to its child."""
    role = normalize_text("role")
    text = normalize_text("text")
    length = F.length(text).cast("long").alias("length")
    messages = turns.select(
        col("conv_id").cast("long"), "turn", *message_digests(role, text), length
    )
    hashed_messages = rolling_hashes(messages.filter(col("conv_id").isNotNull()))
    parent_hash = (
        half.alias(name)
        for half, name in zip(previous_prefix_hash(), PARENT_HASH_COLUMNS, strict=True)
    )
    return hashed_messages.select(
        "conv_id",
        col("position").alias("depth"),
        "length",
        "n_turns",
        *PREFIX_HASH_COLUMNS,
        *parent_hash,
    )


def _root(ends: DataFrame) -> DataFrame:
    root_stats = ends.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    ).filter(col("n_convs") > 0)
    zero_columns = dict.fromkeys(
        ("depth", "length", *PREFIX_HASH_COLUMNS), lit(0).cast("long")
    )
    return root_stats.withColumns(
        zero_columns | dict.fromkeys(PARENT_HASH_COLUMNS, lit(None).cast("long"))
    )


def _build_head_nodes(
    steps: DataFrame, root: DataFrame, container_turns: int
) -> DataFrame:
    """Build the head nodes. Each pass bursts twice as many levels as the last, so long prefixes need few passes."""
    heads, active_edges, depth = root, steps, 0
    container_size = F.sum(col("n_turns") - col("depth") + 1)
    while True:
        max_depth = 2 * depth + 2
        containers = (
            active_edges.filter(col("depth").between(depth + 1, max_depth))
            .groupBy("depth", "length", *PREFIX_HASH_COLUMNS, *PARENT_HASH_COLUMNS)
            .agg(
                F.min("conv_id").alias("conv_id"),
                count("*").alias("n_convs"),
                container_size.alias("turns_held"),
            )
        )
        new_heads = checkpoint(
            containers.filter(col("turns_held") > container_turns).drop("turns_held")
        )
        heads = heads.unionByName(new_heads)
        frontier = new_heads.filter(col("depth") == max_depth).select(
            PREFIX_HASH_COLUMNS
        )
        if frontier.isEmpty():
            return checkpoint(heads)
        frontier_edges = steps.filter(col("depth") == max_depth).join(
            broadcast_if_small(frontier), PREFIX_HASH_COLUMNS, "left_semi"
        )
        active_edges = steps.join(
            frontier_edges.select("conv_id"), "conv_id", "left_semi"
        )
        depth = max_depth


def _sorted_suffixes(steps: DataFrame, heads: DataFrame) -> DataFrame:
    """Return each conversation's suffix after its last head, partitioned by container and sorted within partitions."""
    suffixes = (
        steps.join(heads, PREFIX_HASH_COLUMNS, "left_anti")
        .groupBy("conv_id")
        .agg(
            sort_array(
                collect_list(array("depth", *PREFIX_HASH_COLUMNS, "length"))
            ).alias("suffix"),
            min_by(array(*PARENT_HASH_COLUMNS), "depth").alias("head"),
            min_by(PREFIX_HASH_COLUMNS[0], "depth").alias("container"),
        )
    )
    return (
        suffixes.repartition("container")
        .sortWithinPartitions("container", "suffix", "conv_id")
        .drop("container")
    )


@dataclass(slots=True)
class _Node:
    depth: int
    prefix_a: int
    prefix_b: int
    length: int
    conv_id: int
    n_convs: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    children: list["_Node"] = field(default_factory=list)

    def close(self, parent: "_Node") -> None:
        """Finalize this node's totals and add them to its parent, once no later suffix can pass through it."""
        self.n_leaves += not self.children
        self.saved_tokens += (self.n_convs - 1) * self.length
        parent.conv_id = min(parent.conv_id, self.conv_id)
        parent.n_convs += self.n_convs
        parent.n_leaves += self.n_leaves
        parent.saved_tokens += self.saved_tokens
        parent.children.append(self)


def _build_shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices = (
        batch[rows]
        for batch in batches
        for rows in bounded_slices(
            batch["suffix"].value_lengths().to_numpy(), _ROWS_PER_BATCH
        )
    )
    containers = groupby(_rows(slices), key=lambda row: row[1][0])
    return _to_record_batches(
        chain.from_iterable(
            _build_container_nodes(list(suffixes)) for _, suffixes in containers
        ),
        _NODE_COLUMNS,
    )


def _build_container_nodes(suffixes: list[tuple]) -> Iterator[tuple]:
    """Yield the nodes of one sorted container. A node is finalized when the next suffix does not share it."""
    conv_id, _, head_prefix = suffixes[0]
    head = _Node(0, *head_prefix, 0, conv_id)
    stack, prev_suffix = [head], []
    for conv_id, suffix, _ in [*suffixes, (None, [], None)]:
        common_prefix_length = sum(
            prev_turn == turn
            for prev_turn, turn in zip(prev_suffix, suffix, strict=False)
        )
        while len(stack) > common_prefix_length + 1:
            stack.pop().close(stack[-1])
        stack.extend(_Node(*turn, conv_id) for turn in suffix[common_prefix_length:])
        stack[-1].n_convs += 1
        prev_suffix = suffix
    while stack:
        parent = stack.pop()
        stack.extend(parent.children)
        # Most of the head's conversations are in other containers, so its minimum conv_id is unknown here.
        parent_conv_id = None if parent is head else parent.conv_id
        for node in parent.children:
            totals = node.n_convs, len(node.children), node.n_leaves, node.saved_tokens
            hashes = node.prefix_a, node.prefix_b, parent.prefix_a, parent.prefix_b
            yield node.conv_id, node.depth, parent_conv_id, *totals, node.length, *hashes


def _with_subtree_totals(heads: DataFrame, container_roots: DataFrame) -> DataFrame:
    """Add child counts and subtree totals to the heads, aggregating up from the container roots.

    Uses pointer jumping: each head adds its running totals to its ancestor 1, 2, 4... levels up, until every head's
    totals cover its entire subtree.
    """
    sum_exprs = [F.sum(name).alias(name) for name in _SUBTREE_SUMS]
    child_totals = (
        container_roots.unionByName(heads, allowMissingColumns=True)
        .groupBy(PARENT_HASH_COLUMNS)
        .agg(count("*"), *sum_exprs)
    )
    joined_heads = heads.join(
        child_totals.toDF(*PREFIX_HASH_COLUMNS, "n_children", *_SUBTREE_SUMS),
        PREFIX_HASH_COLUMNS,
        "left",
    )
    inclusive_totals = {
        "n_leaves": col("n_leaves") + (col("n_children") == 0).cast("long"),
        "saved_tokens": col("saved_tokens") + (col("n_convs") - 1) * col("length"),
    }
    head_stats = checkpoint(
        joined_heads.fillna(0, ["n_children", *_SUBTREE_SUMS]).withColumns(
            inclusive_totals
        )
    )

    ancestor_columns = ["further_a", "further_b"]
    totals = head_stats.select(
        *PREFIX_HASH_COLUMNS, *PARENT_HASH_COLUMNS, *_SUBTREE_SUMS
    )
    for _ in range((head_stats.agg(F.max("depth")).first()[0] or 0).bit_length()):
        propagated_totals = totals.select(*PARENT_HASH_COLUMNS, *_SUBTREE_SUMS).dropna()
        updated_totals = (
            totals.drop(*PARENT_HASH_COLUMNS)
            .union(propagated_totals)
            .groupBy(PREFIX_HASH_COLUMNS)
            .agg(*sum_exprs)
        )
        links = totals.select(*PREFIX_HASH_COLUMNS, *PARENT_HASH_COLUMNS)
        two_hop_links = lookup_join(
            links,
            links.toDF(*PARENT_HASH_COLUMNS, *ancestor_columns),
            PARENT_HASH_COLUMNS,
            "left",
        ).select(*PREFIX_HASH_COLUMNS, *ancestor_columns)
        totals = checkpoint(
            two_hop_links.toDF(*PREFIX_HASH_COLUMNS, *PARENT_HASH_COLUMNS).join(
                updated_totals, PREFIX_HASH_COLUMNS
            )
        )
    return head_stats.drop(*_SUBTREE_SUMS).join(
        totals.drop(*PARENT_HASH_COLUMNS), PREFIX_HASH_COLUMNS
    )


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_id_blocks(blocks: Iterable[tuple]) -> str:
        hasher = hashlib.sha256()
        for index, (*_, ids) in enumerate(blocks):
            hasher.update(b"," + ids if index else ids)
        return hasher.hexdigest()

    blocks_by_node = groupby(_rows(batches), key=itemgetter(0, 1))
    return _to_record_batches(
        ((*node, hash_id_blocks(blocks)) for node, blocks in blocks_by_node),
        [*PREFIX_HASH_COLUMNS, "ends_sha256"],
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _to_record_batches(
    rows: Iterator[tuple], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows, strict=True)), column_names)


def _long_columns_ddl(column_names: list[str]) -> str:
    return ", ".join(f"{name} long" for name in column_names)
