"""Queries that run the operators on a folder of corpus tables with production settings.

Each query takes a SparkSession and a folder containing ``documents``, ``embeddings``, ``pages`` or ``conversations``
as ``<name>.parquet``. Any output files are written to a new folder under ``spark.checkpoint.dir``.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from sitecast.llm.bpe import BpeCodec
from sitecast.llm.chat import format_conversations
from sitecast.llm.collocations import mine_collocations
from sitecast.llm.language import LanguageIdentifier, count_contexts
from sitecast.llm.near_duplicates import find_near_duplicates
from sitecast.llm.neighbors import find_nearest_neighbors
from sitecast.llm.packing import pack_documents
from sitecast.llm.pii import find_pii
from sitecast.llm.sentence_pieces import SentencePieceCodec
from sitecast.llm.token_shards import write_token_shards
from sitecast.llm.tokenization import tokenizer_file
from sitecast.llm.warc import read_warc, resolve_revisits, write_warc
from sitecast.session import checkpoint, scratch_folder

log = logging.getLogger(__name__)

BYTE_VOCABULARY = "byte_bpe_50k.json"
BYTE_VOCABULARY_END_ID = 50256
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

_COUNTED_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def embedding_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten nearest neighbors of each vector whose id is divisible by 100, excluding self-matches."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbors(
        embeddings.filter(col("vec_id") % 100 == 0), embeddings, k=10
    )


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, its verified links, and whether deduplication keeps it."""
    clusters = find_near_duplicates(read_table(spark, sf_dir, "documents")).described()
    return clusters.withColumn("keep", col("doc_id") == col("class_id"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    return _summarise_round_trips(
        read_table(spark, sf_dir, "documents"),
        BpeCodec(spark, tokenizer_file(BYTE_VOCABULARY)),
    )


def sentence_piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same as ``bpe_round_trip`` with a SentencePiece model."""
    codec = SentencePieceCodec(spark, tokenizer_file(PIECE_VOCABULARY))
    return _summarise_round_trips(read_table(spark, sf_dir, "documents"), codec)


def _summarise_round_trips(
    docs: DataFrame, codec: BpeCodec | SentencePieceCodec
) -> DataFrame:
    round_trips = docs.select("doc_id", codec.round_trip("text").alias("trip"))
    return round_trips.select("doc_id", "trip.*").select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back, and return each page's record metadata."""
    folder = scratch_folder(spark)
    write_warc(read_table(spark, sf_dir, "pages"), folder)
    records = resolve_revisits(
        checkpoint(read_warc(spark, folder, with_payloads=False))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pii_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the four main kinds.

    ``n_spans`` counts all kinds, so it also flags documents that contain only a credential or a bank account number.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    doc_spans = read_table(spark, sf_dir, "documents").select(
        "doc_id", find_pii("text").alias("found")
    )
    return doc_spans.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in _COUNTED_KINDS
        ),
        sha2(format_spans(filter_by_kind(*_COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
        size("found").cast("long").alias("n_spans"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into as few 2048-token sequences as possible and return the placement of each chunk."""
    return pack_documents(
        read_table(spark, sf_dir, "documents"), tokenizer_file(WORD_VOCABULARY)
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with models trained on an 80% split; the rest are marked ``held_out``."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    identifier = LanguageIdentifier(count_contexts(docs.filter(~col("held_out"))))
    predictions = docs.select(
        "doc_id", "held_out", identifier.identify("text").alias("verdict")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.bits_per_byte",
    )


def rendered_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render conversations as ChatML with their training spans, dropping any that are a prefix of a longer one."""
    return format_conversations(read_table(spark, sf_dir, "conversations"))


def token_shard_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as packed matrices of token ids and return an index of each chunk's location."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_folder(spark)
    log.info("Writing token shards to %s", folder)
    return write_token_shards(
        docs, tokenizer_file(BYTE_VOCABULARY), folder, BYTE_VOCABULARY_END_ID
    )


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations of two to five words that occur at least 100 times."""
    return mine_collocations(read_table(spark, sf_dir, "documents"))
