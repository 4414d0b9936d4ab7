"""Test the prefix trie against a brute-force reference. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from sitecast.llm import prefix_trie
from sitecast.llm.prefix_trie import build_prefix_trie
from sitecast.session import small_frame
from tests.support.compare import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
OUTPUT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    rows = []
    for node, ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        num_leaves = sum(not children[prefix] for prefix in subtree)
        saved_tokens = sum(
            (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1])
            for prefix in subtree
            if prefix
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append(
            (
                ids[0],
                len(node),
                parent_id,
                len(ids),
                len(children[node]),
                num_leaves,
                saved_tokens,
                digest,
            )
        )
    return sorted(rows)


def build_test_trie(spark, conversations, **options):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    ids_df = small_frame(
        spark, [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    return build_prefix_trie(
        small_frame(spark, rows[::-1], TURNS_SCHEMA).repartition(3), ids_df, **options
    )


@pytest.mark.parametrize("container_turns", [0, 25, 10_000])
def test_trie_is_independent_of_container_size(spark, container_turns):
    rng = random.Random(1)
    messages = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("", "é😀", "Tell me more")
    ]
    conversations = {}
    for conv_id in rng.sample(range(-10_000, 10_000), 150):
        base_turns = rng.choice([[], *conversations.values()])
        conversations[conv_id] = base_turns[: rng.randint(0, 9)] + rng.choices(
            messages, k=rng.randint(0, 3)
        )
    trie = build_test_trie(spark, conversations, container_turns=container_turns)
    assert collect_sorted_rows(
        trie.with_end_digests(), *OUTPUT_COLUMNS
    ) == brute_force_trie(conversations)


def test_splits_oversized_containers_for_duplicate_and_long_conversations(spark):
    repeated_conv = [("user", "Hi"), ("assistant", "Hello")]
    long_conv = [("user", str(i % 7)) for i in range(70)]
    conversations = {1000 * i: repeated_conv for i in range(300)} | {
        1: long_conv,
        2: long_conv[:40],
        3: repeated_conv[:1],
    }
    with patch.object(
        prefix_trie, "_sorted_suffixes", wraps=prefix_trie._sorted_suffixes
    ) as sorted_suffixes_spy:
        trie = build_test_trie(spark, conversations, container_turns=45)
    assert collect_sorted_rows(
        trie.with_end_digests(), *OUTPUT_COLUMNS
    ) == brute_force_trie(conversations)
    suffixes_df = prefix_trie._sorted_suffixes(*sorted_suffixes_spy.call_args.args)
    container_sizes_df = suffixes_df.groupBy(col("suffix")[0]).agg(
        F.sum(size("suffix")).alias("turns")
    )
    assert 0 < container_sizes_df.agg(F.max("turns")).first()[0] <= 45


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(spark):
    long_text = "x" * 300_000
    rows = [
        *(
            (1, None, None, None),
            (1, -5, "user", long_text + "a"),
            (2, 0, "", ""),
            (2, 1, "user", long_text + "b"),
        ),
        *(
            (3, 0, "user", "a"),
            (3, 0, "user", "a"),
            (None, 0, "user", "lost"),
            (4, 0, "use", "ra"),
        ),
    ]
    colliding_columns = ("1 AS depth", "'x' AS length", "0 AS prefix_a", "2 AS range")
    turns_df = small_frame(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", *colliding_columns
    )
    expected = {
        1: [("", ""), ("user", long_text + "a")],
        2: [("", ""), ("user", long_text + "b")],
        3: [("user", "a")] * 2,
        4: [("use", "ra")],
    }
    assert collect_sorted_rows(
        build_prefix_trie(turns_df).with_end_digests(), *OUTPUT_COLUMNS
    ) == brute_force_trie(expected)

    tied_rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 7, "user", "b"),
        (2, 7, "user", "a"),
    ]
    nodes_df = build_prefix_trie(small_frame(spark, tied_rows, TURNS_SCHEMA)).nodes
    assert collect_sorted_rows(nodes_df, "depth", "n_convs") == [(0, 2), (1, 2), (2, 2)]


@pytest.mark.parametrize(
    "conversations", [{}, {7: [], 5: []}], ids=["empty", "turnless"]
)
def test_handles_input_without_turns(spark, conversations):
    assert collect_sorted_rows(
        build_test_trie(spark, conversations).with_end_digests(), *OUTPUT_COLUMNS
    ) == brute_force_trie(conversations)
