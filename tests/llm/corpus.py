"""Small test corpora and plain-Python reference implementations. All texts are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import executed_plan, make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    "ÉCOLE école İstanbul Straße",
    "no\xa0break\x85space\x1fand\x00null",
    "日本語のテキスト、句読点。 🙂🙂 e\N{COMBINING ACUTE ACCENT}",
    "line\r\nline\r\n\nline\n",
    "it's we'll 'quoted' a <|endoftext|> b  <|endoftext|>. 3.14 x²",
]

# Names that the operators use for internal or output columns.
CONFLICTING_COLUMN_NAMES = (
    *"size start position slice digest shard slot count copies key".split(),
    *"line lines line_no words".split(),
    *"id_key text_key other_columns fingerprint component_id kept n_words n_tokens ids".split(),
    *"repeated_lines taken target salt salts block weights payload col".split(),
    "a.b `c`",
)


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from texts or `(doc_id, text[, source])` tuples."""
    tuples = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    with_source = [(*row, "web")[:3] for row in tuples]
    records = [
        (doc_id, text, "en", source, text and len(text) or 0)
        for doc_id, text, source in with_source
    ]
    return make_df(spark, DOCUMENT_SCHEMA, records)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_prose(seed: int, n_words: int, per_line: int = 12) -> str:
    """Generate lines of random words, with enough stop words to pass the quality rules."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.2:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices("abdegiklmnoprstu", k=rng.randint(3, 8)))

    lengths = (min(per_line, n_words - start) for start in range(0, n_words, per_line))
    return "\n".join(
        " ".join(random_word() for _ in range(length)) + "." for length in lengths
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|Arrow", executed_plan(df))
