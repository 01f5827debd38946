"""Small test corpora. All texts, including any PII or secrets, are synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\twords \n",
    "ÄÖÜ äöü İ ΣΑΣ é ́ 梦 🦜🦜     \x85 \x00 \x1c ﻿ �",
    "▁marks ▁▁ of a space▁ <s> </s> <unk> <0x41> <|endoftext|> it's 1234.50",
    "a" + " " * 45 + "b\r\n\r\r",
    "ab" * 3000,
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in on st".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate `n_words` synthetic words from random syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Return `text` with `n_replacements` randomly chosen words replaced."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_replacements):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def make_arrow_table(
    rows: list[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Create a two-partition DataFrame from `(doc_id, text)` rows.

    Each extra column holds its own name as a literal, for detecting column name collisions.
    """
    docs = spark.createDataFrame(make_arrow_table(list(rows))).repartition(2)
    return docs.withColumns({name: lit(name) for name in extra_columns})


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_texts(data_dir: str | Path) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
