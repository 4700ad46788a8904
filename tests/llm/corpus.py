"""Small test corpora. All texts defined here are synthetic."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.sources.literals import create_literal_table
from tallyhouse.sources.tables import table_path
from tests.support import get_sample_dir

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for their internal and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row found key id position group run digest content count score fingerprint label token bucket piece tokens lot "
    "copy keep_id component _group _band _pieces a.b"
).split()

SYLLABLES = {
    "en": "th he in er an ing tion ed ly wh sh ou".split(),
    "de": "sch ein ung keit ver ü ö ß ie tz pf ge".split(),
    "ru": "пр ов ст ни ть ая ого ко же ся вы да".split(),
}


def generate_text(rng: Random, num_words: int, language: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text, lang, source) tuples; lang and source are optional."""
    full_rows = [
        (*row, "en", "web") if len(row) == 2 else (*row, "web")[:4] for row in rows
    ]
    return create_literal_table(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in full_rows],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    rng = Random(7)
    duplicate_row = (5, generate_text(rng, 40), "en", "web")
    return [
        (1, None, "en", "web"),
        (2, "", None, None),
        (3, " \t\n", "de", None),
        (4, generate_text(rng, 250_000), "en", "books"),
        duplicate_row,
        duplicate_row,
        (5, generate_text(rng, 30, "de"), "de", "web"),
        (None, generate_text(rng, 25, "ru"), "ru", "web"),
        (None, None, None, None),
        (6, "12345 !!! \x00", "en", "web"),
        (-7, "ΟΔΟΣ İstanbul 日本語 😀 é x", None, "web"),
    ]


def read_sample_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(table_path(get_sample_dir(scale), table)).to_pylist()
