"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from sitecast.session import small_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  leading and trailing  ",
    "It's we'll they'RE I'd 'tis",
    "end. a.b,c!'s x?!\u0338 Y;'t e#\u0301 it's. www.example.com:80/a&b=c%20*$ <|endoftext|>.",
    "tabs\tand\r\nline\n\n\nbreaks \n end ",
    "no  break  wide　 next\u0085 line \n     end",
    "İstanbul ΟΔΟΣ Straße ǅ é ́x ﬁ",
    "日本語のテキスト 한국어 العربية हिन्दी",
    "👩‍👩‍👧 🇩🇪 \U0001f600x ﻿ \x00 \x1c \x7f",
    "1234567 3.14 ½ ٣٤ x² ~ a ~ ~b",
    "a <|endoftext|> b<|endoftext|><|endoftext|>  <|startoftext|> <|ENDOFTEXT|>",
    "a" * 3001 + " " * 300 + "ab" * 700 + "!" * 500,
]


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: str = "th er on an re he in ed nd ha at en es of or",
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with the operators' internal column names."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    colliding_columns = (
        "length",
        "ids",
        "count",
        "row",
        "root",
        "node",
        "class_id",
        "star",
        "offset",
        "shard",
        "score",
    )
    docs_df = small_frame(spark, rows, "doc_id long, text string").repartition(3)
    return docs_df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in colliding_columns)
    )
