"""Train a language identification model on labelled texts, and predict languages with calibrated probabilities."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, row_number

from tallyhouse.functions.columns import as_column
from tallyhouse.llm import ftrl, ngrams
from tallyhouse.llm.batches import Batches, map_batches, map_values, encode_utf8
from tallyhouse.llm.numbering import seeded_fraction
from tallyhouse.llm.rows import pack_columns, unpack_columns, with_derived_columns
from tallyhouse.plans.scratch import materialize

UNDETERMINED = "und"
TEXTS_PER_LANGUAGE = 2000

_CALIBRATION_INTERVAL = 8
_EXCERPT_WORDS = (2, 8)
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A classifier over TF-IDF character n-grams. Its size depends on the languages, not on the corpus size."""

    languages: Sequence[str]
    idf: np.ndarray
    weights: ftrl.SparseWeights | None = None
    temperature: float = 1.0

    def predict(self, text: bytes) -> tuple[str, float]:
        """Return the most likely language of a full UTF-8 text and its probability."""
        if self.weights is None or not ngrams.has_letter(text):
            return UNDETERMINED, 0.0
        probs = np.exp(
            ftrl.log_softmax(
                self.weights.logits(*ngrams.compute_tf_idf(text, self.idf))
                / self.temperature
            )
        )
        return self.languages[probs.argmax()], float(probs.max())


def _count_labels_and_features(batches: Batches) -> Batches:
    """Count the texts per label and per feature within one partition."""
    label_counts = Counter()
    doc_freqs = np.zeros(ngrams.NUM_FEATURES, np.int64)
    for batch in batches:
        label_counts.update(batch["label"].to_pylist())
        for text in batch["text"].to_pylist():
            doc_freqs[ngrams.count_ngrams(text)[0]] += 1
    features = np.flatnonzero(doc_freqs).tolist()
    yield pa.record_batch(
        {
            "label": pa.array([*label_counts, *[None] * len(features)], pa.string()),
            "feature": pa.array([*[None] * len(label_counts), *features], pa.int64()),
            "texts": pa.array(
                [*label_counts.values(), *doc_freqs[features]], pa.int64()
            ),
        }
    )


def _compute_corpus_stats(labelled: DataFrame) -> tuple[dict[str, int], np.ndarray]:
    """Compute text counts per language and inverse document frequencies over all labelled texts."""
    partial_counts = map_batches(
        labelled, _count_labels_and_features, "label string, feature long, texts long"
    )
    counts = (
        partial_counts.groupBy("label", "feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    label_rows, feature_rows = (
        counts.filter(counts[name].is_valid()) for name in ("label", "feature")
    )
    label_counts = dict(
        sorted(zip(label_rows["label"].to_pylist(), label_rows["texts"].to_pylist()))
    )
    doc_freqs = np.zeros(ngrams.NUM_FEATURES)
    doc_freqs[feature_rows["feature"].to_numpy()] = feature_rows["texts"].to_numpy()
    return label_counts, ngrams.compute_idf(doc_freqs, sum(label_counts.values()))


def _sample_per_language(
    labelled: DataFrame, label_counts: Mapping[str, int], limit: int, seed: int
) -> DataFrame:
    """Sample at most ``limit`` distinct texts per language and flag a subset for calibration."""
    rate = create_map(
        *map(
            lit,
            chain.from_iterable(
                (label, limit / n) for label, n in label_counts.items()
            ),
        )
    )
    sampled = labelled.withColumn("draw", seeded_fraction(seed, "text")).filter(
        col("draw") < rate[col("label")]
    )
    rank = row_number().over(Window.partitionBy("label").orderBy("draw"))
    return (
        sampled.distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= limit)
        .withColumn("calibrates", col("rank") % _CALIBRATION_INTERVAL == 0)
        .repartition("draw")
    )


def _generate_passages(text: bytes, rng: Random) -> Iterator[bytes]:
    """Yield the full text and short excerpts. Long texts alone are too easy to train or calibrate for short inputs."""
    yield text
    words = text.split()
    for length in _EXCERPT_WORDS:
        if len(words) > length:
            start = rng.randrange(len(words) - length + 1)
            yield b" ".join(words[start : start + length])


def _build_examples(
    batches: Batches, languages: Sequence[str], idf: np.ndarray
) -> Batches:
    field_types = (
        pa.int32(),
        pa.list_(pa.int32()),
        pa.list_(pa.float32()),
        pa.int64(),
        pa.bool_(),
    )
    example_type = pa.struct(
        zip(("label", "features", "values", "lot", "calibrates"), field_types)
    )
    for batch in batches:
        examples = []
        for row in batch.to_pylist():
            label = languages.index(row["label"])
            rng = Random(row["draw"])
            for passage in filter(
                ngrams.has_letter, _generate_passages(row["text"], rng)
            ):
                examples.append(
                    (
                        label,
                        *ngrams.compute_tf_idf(passage, idf),
                        rng.getrandbits(63),
                        row["calibrates"],
                    )
                )
        yield pa.RecordBatch.from_struct_array(pa.array(examples, example_type))


def train_language_model(
    documents: DataFrame,
    *,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    training: ftrl.TrainingConfig = ftrl.TrainingConfig(),
    seed: int = 0,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model on the text and label columns only, skipping rows with a null label or no letters.

    Document frequencies are computed over all remaining rows. The weights are fitted on a sample of at most
    ``texts_per_language`` distinct full texts per language, an eighth of which is held out for temperature scaling.
    If there are no usable rows, the returned model has no languages.
    """
    labelled = documents.select(
        as_column(label_column).cast("string").alias("label"),
        encode_utf8(text_column).alias("text"),
    )
    labelled = labelled.filter(
        col("label").isNotNull() & col("text").cast("string").rlike(r"\p{L}")
    )
    label_counts, idf = _compute_corpus_stats(labelled)
    languages = list(label_counts)
    if not languages:
        return LanguageModel(languages, idf)

    sample = _sample_per_language(labelled, label_counts, texts_per_language, seed)
    featurise = partial(_build_examples, languages=languages, idf=idf)
    examples = materialize(
        map_batches(sample, featurise, f"{ftrl.EXAMPLE_COLUMNS}, calibrates boolean")
    )
    weights = ftrl.fit(
        examples.filter("not calibrates"), ngrams.NUM_FEATURES, len(languages), training
    )
    return LanguageModel(
        languages,
        idf,
        weights,
        ftrl.fit_temperature(examples.filter("calibrates"), weights),
    )


def _predict_language(
    documents: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    def predict(texts: pa.Array) -> pa.Array:
        prediction_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        return pa.array(
            [model.predict(text) for text in texts.to_pylist()], prediction_type
        )

    return map_values(
        documents.sparkSession, predict, encode_utf8(text_column), _PREDICTION_SCHEMA
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, computed from the full text without a shuffle.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties resolve to the language that sorts first. Rows are scored independently, so duplicate rows, nulls in other
    columns and empty input need no special handling. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    prediction = _predict_language(documents, model, text_column)
    return with_derived_columns(
        documents,
        prediction,
        lambda pred: {name: pred[name] for name in ("lang_pred", "score")},
    )


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose text is in a known language with probability at least ``min_score``.

    Texts that are null or have no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return documents.filter(as_column(text_column).cast("string").rlike(r"\p{L}"))
    scored = documents.select(
        pack_columns(documents.columns),
        _predict_language(documents, model, text_column).alias("found"),
    )
    return unpack_columns(
        scored.filter((col("found.score") > 0) & (col("found.score") >= min_score))
    )
