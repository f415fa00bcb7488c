"""Builders for small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"
]

# Inputs every operator must handle: null, blank, unusual separators and scripts, a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "?!… ¿¡ —",
    "nul\x00inside and no break\x1cspaces\x85here",
    "İSTANBUL ΣΟΦΟΣ Straße é ́ 日本語のテキスト 🙂🙂",
    "<|endoftext|> It's 2,048 o'clock<|startoftext|>.",
    "x" * 70_000,
    "la " * 3_000,
]


def generate_words(count: int, seed: int) -> list[str]:
    """Generate words from a vocabulary large enough that different seeds share no long n-grams."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed: int) -> str:
    return " ".join(generate_words(count, seed))


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` substitutions, insertions or deletions."""
    rng, words = random.Random(seed), list(words)
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        new_word = f"edit{seed}x{i}"
        words[pos : pos + 1] = rng.choice([[new_word], [words[pos], new_word], []])
    return words


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts: list | dict, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from texts keyed by ID, or from a list (IDs start at 0)."""
    df = spark.createDataFrame(_document_rows(texts), SCHEMAS["documents"])
    return df.repartition(num_partitions)


def with_edge_cases(docs: DataFrame, *conflicting_names: str) -> DataFrame:
    """Duplicate every document, then add an all-null row and extra columns with the given names."""
    null_df = docs.sparkSession.createDataFrame(
        [(None,) * len(docs.columns)], docs.schema
    )
    extra_columns = (
        f"'extra' AS `{name}`" for name in (*conflicting_names, "dotted.name")
    )
    return docs.union(docs).union(null_df).selectExpr("*", *extra_columns)


def write_corpus(
    output_dir: Path, texts: list | dict, labels=(), benchmark_texts=()
) -> str:
    """Write the corpus tables as Parquet. ``labels`` holds ``(doc_id, quality, toxic)`` rows."""
    tables = {
        "documents": _document_rows(texts),
        "labels": labels,
        "benchmark": enumerate(benchmark_texts),
    }
    arrow_types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        fields = dict(field.split() for field in SCHEMAS[name].split(", "))
        schema = pa.schema(
            {column: arrow_types[sql_type] for column, sql_type in fields.items()}
        )
        table = pa.Table.from_pylist([dict(zip(fields, row)) for row in rows], schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_column(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column into a dict keyed by the table's ID (its first column)."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _document_rows(texts: list | dict) -> list[tuple]:
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return [
        (doc_id, text, "en", "web", None if text is None else len(text))
        for doc_id, text in id_text_pairs
    ]
