"""Corpus jobs. Each applies one operator to a full table in a data directory and returns results for every row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.llm import (
    bpe,
    exact_dedup,
    language,
    licenses,
    packing,
    secret_scan,
    sharding,
    simhash,
    top_k,
    warc,
)
from tallyhouse.llm.batches import encode_utf8
from tallyhouse.plans.scratch import resolve_output_path
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)


def _sha256(text: Column) -> Column:
    return sha2(text.cast("binary"), 256)


def document_languages(
    spark: SparkSession,
    data_dir: str,
    *,
    texts_per_language: int = language.TEXTS_PER_LANGUAGE,
) -> DataFrame:
    """Predict the language of every document, holding out a third of the documents from training."""
    held_out = coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1, lit(False)
    )
    documents = _table(
        spark, data_dir, "documents", "doc_id", "text", "lang"
    ).withColumn("held_out", held_out)
    model = language.train_language_model(
        documents.filter("not held_out"), texts_per_language=texts_per_language
    )
    return language.identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_archive_round_trip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to new WARC archives, read them back, and return each payload's size and digest."""
    archive_dir = resolve_output_path(spark, output_dir, "archives")
    if Folder(spark, archive_dir).names():
        raise FileExistsError(
            f"{archive_dir} already holds files; choose a new output folder."
        )
    warc.archive_pages(
        _table(spark, data_dir, "pages", "page_id", "url", "html"), archive_dir
    )
    payload_stats = struct(
        length("payload").cast("long").alias("payload_bytes"),
        _sha256(col("payload")).alias("payload_digest"),
    )
    return warc.read_pages(spark, archive_dir, payload_stats).select(
        "page_id", "content.*", "record_type", "refers_to"
    )


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer: str = TOKENIZER,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Encode and decode every document, and report its token count and digests of the ids and the decoded text."""
    definition = bpe.read_tokenizer(spark, tokenizer, tokenizer_dir)
    return bpe.encode_and_decode(
        _table(spark, data_dir, "documents", "doc_id", "text"), definition
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(concat_ws(" ", col("ids").cast("array<string>"))).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def near_duplicate_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    documents = _table(spark, data_dir, "documents", "doc_id", "text")
    groups = simhash.find_near_duplicate_groups(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def document_licenses(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """List the licenses detected in each document by exact phrase match or approximate notice match."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    scanned = licenses.scan_licenses(
        _table(spark, data_dir, "documents", "doc_id", "text"), threshold=threshold
    )
    phrase_matches = F.filter("matches", lambda match: match["is_phrase"])
    return scanned.select(
        "doc_id",
        "n_words",
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches["start"]).alias("first_word"),
        array_max(phrase_matches["start"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    neighbours: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the nearest neighbours by inner product for each embedding whose id is divisible by ``query_every``."""
    embeddings = _table(spark, data_dir, "embeddings", "vec_id", "embedding")
    vectors = embeddings.select(
        "vec_id", top_k.quantise("embedding", scale).alias("vector")
    )
    return top_k.top_k_search(
        vectors.filter(col("vec_id") % query_every == 0), vectors, neighbours
    )


def training_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    max_length: int = packing.MAX_LENGTH,
    buckets: int = packing.NUM_BUCKETS,
    token_budget: int = packing.TOKEN_BUDGET,
    tokenizer: str = TOKENIZER,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Split documents into token sequences and batch them within length buckets that minimise padding."""
    documents = _table(spark, data_dir, "documents", "doc_id", "text")
    token_counts = bpe.count_tokens(
        documents, bpe.read_tokenizer(spark, tokenizer, tokenizer_dir)
    )
    return packing.pack_batches(
        token_counts, max_length=max_length, buckets=buckets, token_budget=token_budget
    )


def document_secrets(
    spark: SparkSession, data_dir: str, *, min_bits: float = secret_scan.MIN_BITS
) -> DataFrame:
    """Locate the keys and hard-to-guess credentials in each document, without exposing their values in the result.

    The span of a format-based secret covers the whole match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_span(secret: Column) -> Column:
        start = when(
            secret.kind.isin(*secret_scan.FORMAT_BASED_KINDS), secret.match_start
        ).otherwise(secret.start)
        rank = array_position(lit(list(secret_scan.KINDS)), secret.kind)
        return struct(
            start.alias("start"),
            rank.alias("rank"),
            secret.end.alias("end"),
            secret.kind.alias("kind"),
        )

    def format_spans(secrets: Column) -> Column:
        spans = sort_array(transform(secrets, to_span))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    documents = _table(spark, data_dir, "documents", "doc_id", "text")
    return secret_scan.scan_secrets(
        documents, secret_scan.build_corpus_dictionary(documents), min_bits=min_bits
    ).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.FORMAT_BASED_KINDS
        ],
        _sha256(format_spans(filter_by_kind(*secret_scan.FORMAT_BASED_KINDS))).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        array_max("secrets.guess_bits").alias("max_guess_bits"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 8, seed: int = 0
) -> DataFrame:
    """Assign documents to shards with equal row counts, stratified by source."""
    document_stats = _table(
        spark, data_dir, "documents", "doc_id", "source", "text"
    ).select(
        "doc_id",
        "source",
        (length(encode_utf8("text")).cast("long") + 1).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
    )
    return sharding.assign_shards(document_stats, shards, seed=seed).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def duplicate_documents(
    spark: SparkSession, data_dir: str, *, keep: str = "largest"
) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    groups = exact_dedup.find_duplicate_groups(
        _table(spark, data_dir, "documents", "doc_id", "text"), keep=keep
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )
