"""Small synthetic corpora and regex-based reference tokenizers."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderloom.tables import create_local_dataframe
from tests.support import read_rows, get_sample_dir

DOCUMENTS_SCHEMA = "doc_id long, text string"
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
# Synthetic edge cases: no words, unusual whitespace, letters changed by Unicode lowercasing, and one very long word.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "?!",
    "One",
    "\x00 a\xa0b c\x1fd",
    "ÉCOLE İK ΟΔΟΣ 😀 é",
    "x" * 50_001,
)
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "score",
    "words",
    "count",
    "row",
    "node",
    "position",
    "fingerprint",
    "repeats",
    "_metadata",
    "a.b",
)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words, a few of which occur frequently."""
    words, is_sentence_start = [], True
    for _ in range(num_words):
        word = "".join(
            rng.choices(
                ["ta", "ren", "mo", "is", "ul", "ke", "don", "é"],
                k=rng.choice([1, 2, 3, 4]),
            )
        )
        punctuation = rng.choices(["", ",", ".", ".\n"], [80, 8, 9, 3])[0]
        words.append((word.capitalize() if is_sentence_start else word) + punctuation)
        is_sentence_start = "." in punctuation
    return " ".join(words).replace("\n ", "\n")


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).coalesce(2)


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Return each edge-case text three times: with a new ID, as an exact duplicate row, and with a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def read_sample_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    return [
        tuple(row[column] for column in columns)
        for row in read_rows(get_sample_dir(scale), table)
    ]


def write_corpus(
    spark: SparkSession, folder: Path, **tables: Iterable[Sequence]
) -> str:
    """Write all corpus tables to ``folder`` as Parquet and return its path. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_local_dataframe(spark, tables.get(name, []), schema).toArrow(),
            folder / f"{name}.parquet",
        )
    return str(folder)


def find_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null ID in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]


def uses_python_worker(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
