"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input table directory. Its result is
checkpointed to Parquet, so a lost executor or an interrupted run recomputes at most one stage. Stages never truncate
text and return no rows for empty input. Extra columns pass through all stages but the last.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sitecast.errors import UnsafeWriteError
from sitecast.llm.language import LanguageIdentifier, count_contexts
from sitecast.llm.near_duplicates import drop_near_duplicates
from sitecast.llm.packing import assemble_sequences, pack_documents
from sitecast.llm.pii import redact_pii
from sitecast.llm.queries import WORD_VOCABULARY, read_table
from sitecast.llm.tokenization import tokenizer_file
from sitecast.session import scratch_folder
from sitecast.sources.files import FileSystemClient


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and keep documents with an unambiguous language.

    Unlabelled documents get the predicted label. Documents are dropped if the text is null, contains no letters, or
    ties between two languages. Duplicate rows are either all kept or all dropped.
    """
    return LanguageIdentifier(count_contexts(docs)).keep_accepted(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Null and empty texts count as duplicates of each other. If several rows share the smallest id, only one is kept.
    Rows with a null id are always kept.
    """
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, including duplicates."""
    return docs.withColumn("text", redact_pii("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bin-pack all document chunks into as few 2048-token sequences as possible.

    A null or empty text takes one token, and duplicate rows are packed separately.
    """
    return pack_documents(docs, tokenizer_file(WORD_VOCABULARY))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Stage outputs are written to ``output``, which defaults to a new directory under ``spark.checkpoint.dir``. Its
    ``stages.json`` tracks completed stages, so a rerun with the same directory resumes after them.

    Raises:
        UnsafeWriteError: ``output`` contains checkpoints for a different input directory.
    """
    fs = FileSystemClient(spark)
    output = output or scratch_folder(spark)
    progress = fs.read_json(f"{output}/stages.json") or {
        "input": sf_dir,
        "finished": {},
    }
    if not fs.is_same(progress["input"], sf_dir):
        raise UnsafeWriteError(f"{output} holds the stages of {progress['input']}")
    docs = read_table(spark, sf_dir, "documents")
    completed_stages = progress["finished"]
    for name, stage in STAGES:
        if name not in completed_stages:
            # Use a unique path per attempt to avoid colliding with partial output from an earlier one.
            completed_stages[name] = f"{name}-{uuid.uuid4().hex[:8]}"
            stage(spark, docs, sf_dir).write.parquet(
                f"{output}/{completed_stages[name]}"
            )
            fs.write_json(f"{output}/stages.json", progress)
        docs = spark.read.parquet(f"{output}/{completed_stages[name]}")
    return docs


def read_training_sequences(spark: SparkSession, output: str) -> DataFrame:
    """Return the token ids of a completed run's packed sequences, as built by ``assemble_sequences``."""
    completed_stages = FileSystemClient(spark).read_json(f"{output}/stages.json")[
        "finished"
    ]
    redacted, placements = (
        spark.read.parquet(f"{output}/{completed_stages[name]}")
        for name in ("pii", "packing")
    )
    return assemble_sequences(redacted, placements, tokenizer_file(WORD_VOCABULARY))
