"""Deduplicate logged conversations by prefix and render them as training text.

A service that logs every request stores the conversation again after each turn, so most logged conversations are a
prefix of a longer one. A rolling hash is computed over each conversation's turns. Anti-joining the full-conversation
hashes against the hashes of all proper prefixes leaves the maximal conversations, and only these are rendered.

Only built-in Spark functions are used. Before rendering, only digests are shuffled, and no step needs a whole
conversation, or all conversations sharing a prefix, in a single task. A Bloom filter of the maximal conversations
prunes the text of the others before aggregation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    floor,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sitecast.llm.expressions import let, running_sum, normalize_text
from sitecast.llm.prefixes import (
    DIGEST_COLUMNS,
    PREFIX_HASH_COLUMNS,
    message_digests,
    rolling_hashes,
)
from sitecast.operators.joins import broadcast_if_small
from sitecast.session import checkpoint

UNKNOWN_ROLE = "unknown"

_MAX_TURN = 2**63 - 1
_MESSAGE_KEY = ["conv_id", "turn", *DIGEST_COLUMNS]
# Only non-zero words of the Bloom filter are stored, and even a full filter is small enough to broadcast.
_BLOOM_WORDS = 2**21
_BLOOM_BITS_PER_ID = 3


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters placed before the role name, between the role and the message, and after the message."""

    before_role: str
    after_role: str
    after_text: str


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")
PLAIN = ChatTemplate("", ": ", "\n\n")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    trained_role: str = "assistant",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render the maximal conversations from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation is dropped if its roles and texts are a prefix of a longer one. Identical conversations are
    deduplicated to the smallest id and counted in ``n_copies``. The result has ``conv_id``, ``part``, ``n_turns``,
    ``n_copies``, ``text``, and ``trained_spans``, the code point ranges of the ``trained_role`` messages including
    their closing delimiter. Each conversation is a single row with part 0, unless ``turns_per_part`` splits it.

    Messages are ordered by ``turn``, nulls last; only the relative order matters. Duplicate rows count once, and
    distinct messages with the same turn are all kept, ordered by hash. A null role becomes ``unknown`` and null text
    is treated as empty. Text is neither truncated nor escaped. Rows with a null ``conv_id`` are dropped.
    Other columns are ignored, and empty input returns no rows.
    """
    messages = _prepare_messages(turns)
    prefixes = _compute_prefix_hashes(messages)
    maximal = checkpoint(_select_maximal(prefixes))
    candidates = _apply_bloom_filter(messages, maximal)
    sorted_messages = sort_array(
        transform(collect_set(struct("turn", "role", "text")), _to_sortable_struct)
    ).alias("messages")
    if turns_per_part is None:
        conversations = candidates.groupBy("conv_id").agg(
            sorted_messages, lit(0).alias("part")
        )
    else:
        parts = prefixes.select(
            *_MESSAGE_KEY,
            floor((col("position") - 1) / turns_per_part).cast("int").alias("part"),
        )
        # Few messages fall beyond the first part, so this join rarely needs to shuffle the text.
        later_parts = broadcast_if_small(checkpoint(parts.filter(col("part") > 0)))
        conversations = (
            candidates.join(later_parts, _MESSAGE_KEY, "left")
            .fillna({"part": 0})
            .groupBy("conv_id", "part")
            .agg(sorted_messages)
        )
    rendered = transform("messages", lambda message: _render_message(message, template))
    return conversations.join(maximal, "conv_id").select(
        "conv_id",
        "part",
        size("messages").cast("long").alias("n_turns"),
        "n_copies",
        array_join(rendered, "").alias("text"),
        _compute_training_spans(
            col("messages"), rendered, template, trained_role
        ).alias("trained_spans"),
    )


def find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_copies`` for the conversations that ``format_conversations`` would render."""
    return _select_maximal(_compute_prefix_hashes(_prepare_messages(turns)))


def _prepare_messages(turns: DataFrame) -> DataFrame:
    messages = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        coalesce(col("role").cast("string"), lit(UNKNOWN_ROLE)).alias("role"),
        normalize_text("text").alias("text"),
    )
    return messages.select("*", *message_digests(col("role"), col("text")))


def _to_sortable_struct(message: Column) -> Column:
    """Build a struct that sorts by turn, then digests. Rehashing is cheaper than shuffling digests with the text."""
    turn, role, text = (message[name] for name in ("turn", "role", "text"))
    return struct(
        turn.alias("turn"),
        *message_digests(role, text),
        role.alias("role"),
        text.alias("text"),
    )


def _compute_prefix_hashes(messages: DataFrame) -> DataFrame:
    """Compute ``rolling_hashes`` over the deduplicated messages, keeping their turn numbers."""
    deduplicated = messages.select(_MESSAGE_KEY).distinct()
    return rolling_hashes(
        deduplicated.withColumn("number", col("turn"))
    ).withColumnRenamed("number", "turn")


def _select_maximal(prefixes: DataFrame) -> DataFrame:
    is_last = col("position") == col("n_turns")
    by_full_hash = prefixes.filter(is_last).groupBy(PREFIX_HASH_COLUMNS)
    deduplicated = by_full_hash.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    proper_prefixes = prefixes.filter(~is_last).select(PREFIX_HASH_COLUMNS).distinct()
    return deduplicated.join(proper_prefixes, PREFIX_HASH_COLUMNS, "left_anti").select(
        "conv_id", "n_copies"
    )


def _apply_bloom_filter(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Filter messages to the given conversations without shuffling them. A few false positives may remain."""
    word_index = pmod(xxhash64("conv_id"), lit(_BLOOM_WORDS))
    mask = lit(0).cast("long")
    for seed in range(_BLOOM_BITS_PER_ID):
        mask = mask.bitwiseOR(expr(f"shiftleft(1L, pmod(hash(conv_id, {seed}), 64))"))
    bloom_filter = broadcast_if_small(
        checkpoint(
            conversations.groupBy(word_index.alias("word")).agg(
                bit_or(mask).alias("bits")
            )
        )
    )
    return messages.join(
        bloom_filter,
        (word_index == col("word")) & (col("bits").bitwiseAND(mask) == mask),
        "left_semi",
    )


def _render_message(message: Column, template: ChatTemplate) -> Column:
    header = concat(
        lit(template.before_role), message["role"], lit(template.after_role)
    )
    return concat(header, message["text"], lit(template.after_text))


def _compute_training_spans(
    messages: Column, rendered: Column, template: ChatTemplate, trained_role: str
) -> Column:
    def build_span(message: Column, end: Column) -> Column:
        start = end - length(message["text"]) - len(template.after_text)
        return when(
            message["role"] == trained_role,
            struct(start.alias("start"), end.alias("end")),
        )

    lengths = transform(rendered, lambda text: length(text))
    return let(
        running_sum(lengths),
        lambda end_offsets: array_compact(zip_with(messages, end_offsets, build_span)),
    )
