"""Build training batches from raw documents: language filtering, exact and near deduplication, redaction and packing.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, including extra columns of any name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm import bpe, exact_dedup, language, packing, secret_scan, simhash
from tallyhouse.llm.jobs import TOKENIZER
from tallyhouse.plans.scratch import materialize
from tallyhouse.sources.tables import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents unlikely to be in a known language.

    Texts that are null or contain no letters are dropped. Documents with a null label are scored like any other.
    """
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest id (nulls last). Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id (nulls last) in each SimHash cluster.

    Fingerprints use three-word shingles and match within a Hamming distance of 3. Texts without words form one cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact keys and credentials and update ``n_chars``. No rows are dropped; rows without secrets are unchanged."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return secret_scan.redact_secrets(
        docs, secret_scan.build_corpus_dictionary(docs), length_column=length_column
    )


def plan_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into batches, returning one row per sequence. Documents without tokens get a null batch."""
    return packing.pack_batches(
        bpe.count_tokens(docs, bpe.read_tokenizer(spark, TOKENIZER))
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", plan_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
