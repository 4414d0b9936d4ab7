"""All conversations in these tests are synthetic."""

import random
from collections import defaultdict

from sitecast.llm.chat import (
    PLAIN,
    _apply_bloom_filter,
    format_conversations,
    find_maximal_conversations,
)
from sitecast.session import small_frame


def turns(spark, rows):
    df = small_frame(
        spark, rows, "conv_id long, turn long, role string, text string"
    ).repartition(3)
    return df.selectExpr(
        "*", "1 AS part", "2 AS position", "3 AS range", "4 AS count", "5 AS digest_a"
    )


def test_keeps_only_maximal_conversations_regardless_of_partitioning(spark):
    rng = random.Random(1)
    chats = [
        [(rng.choice("uu a"), rng.choice("xxxy")) for _ in range(rng.randint(1, 5))]
        for _ in range(300)
    ]
    long_chat = [("u", str(turn % 2)) for turn in range(900)]
    chats += [long_chat[:700], long_chat, long_chat[:500] + [("a", "0")], long_chat[1:]]
    rows = [
        (conv_id, conv_id + 3 * turn, *message)
        for conv_id, messages in enumerate(chats)
        for turn, message in enumerate(messages)
    ]
    expected = {
        chats.index(messages): chats.count(messages)
        for messages in chats
        if not any(
            len(other) > len(messages) and other[: len(messages)] == messages
            for other in chats
        )
    }

    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "13")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts, copy_counts = defaultdict(str), {}
    for row in sorted(
        format_conversations(
            turns(session, rows + rows[::7]), PLAIN, turns_per_part=64
        ).collect()
    ):
        assert row.n_turns <= 64
        texts[row.conv_id] += row.text
        copy_counts[row.conv_id] = row.n_copies
    assert copy_counts == expected
    assert texts == {
        conv_id: "".join(f"{role}: {text}\n\n" for role, text in chats[conv_id])
        for conv_id in expected
    }


def test_trained_spans_cover_assistant_messages(spark):
    messages = [
        ("system", "Be brief"),
        ("user", "Hé 😀"),
        ("assistant", "Hi"),
        ("user", "More"),
        ("assistant", "ß" * 10**6),
    ]
    (row,) = format_conversations(
        turns(spark, [(1, turn, *message) for turn, message in enumerate(messages)])
    ).collect()
    assert row.text == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
    )
    assert [row.text[start:end] for start, end in row.trained_spans] == [
        "Hi<|im_end|>\n",
        "ß" * 10**6 + "<|im_end|>\n",
    ]


def test_long_conversation_is_formatted_as_single_row(spark):
    messages = [
        ("assistant" if turn % 2 else "user", f"message {turn}") for turn in range(5000)
    ]
    rows = [
        (size, turn, *message)
        for size in (1025, 5000)
        for turn, message in enumerate(messages[:size])
    ]
    (row,) = format_conversations(turns(spark, rows), PLAIN).collect()
    assert (row.conv_id, row.part, row.n_turns, len(row.trained_spans)) == (
        5000,
        0,
        5000,
        2500,
    )
    assert row.text == "".join(f"{role}: {text}\n\n" for role, text in messages)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    messages = spark.range(1_000_000).toDF("conv_id")
    filtered = _apply_bloom_filter(
        messages, messages.filter("conv_id % 10 = 0")
    ).selectExpr("conv_id % 10 = 0 AS is_kept")
    counts = dict(filtered.groupBy("is_kept").count().collect())
    assert counts[True] == 100_000 and counts.get(False, 0) < 100


def test_handles_nulls_and_duplicate_turn_numbers(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (1, -2, "user", "first"),
        (None, 0, "user", "stray"),
    ]
    rows += [
        (2, 0, "user", "one"),
        (2, 0, "user", "two"),
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        (4, 1, "a", ""),
    ]
    texts = {
        row.conv_id: row.text
        for row in format_conversations(turns(spark, rows), PLAIN).collect()
    }
    assert texts.keys() == {1, 2, 3, 4}
    assert texts[1] == "user: first\n\nunknown: \n\nuser: last\n\n"
    assert sorted(texts[2].split("\n\n")) == ["", "user: one", "user: two"]


def test_empty_input_returns_no_rows(spark):
    assert (
        format_conversations(turns(spark, [])).collect()
        == find_maximal_conversations(turns(spark, [])).collect()
        == []
    )
