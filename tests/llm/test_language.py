import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from tallyhouse.llm import ftrl, jobs, ngrams
from tallyhouse.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tallyhouse.sources.tables import table_path
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, get_sample_dir


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(1)
    languages = [language for language in SYLLABLES for _ in range(80)]
    return create_documents_df(
        spark,
        [
            (doc_id, generate_text(rng, 30, language), language)
            for doc_id, language in enumerate(languages)
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled)


def test_predicts_language_of_held_out_documents(spark):
    true_labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    predictions = jobs.document_languages(spark, get_sample_dir("sf0.01")).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in true_labels
    }
    held_out = [row for row in predictions if row.held_out]
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) > 0.99
    )
    assert all(0.25 <= row.score <= 1 for row in held_out)


def test_held_out_labels_do_not_leak_into_training(spark, labelled, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    relabelled_df = labelled.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    relabelled_df.write.parquet(table_path(tmp_path, "documents"))
    assert collect_sorted_rows(
        jobs.document_languages(spark, str(tmp_path)), "doc_id", "lang_pred"
    ) == collect_sorted_rows(labelled, "doc_id", "lang")


def test_temperature_scaling_reduces_log_loss_on_unseen_short_texts(spark):
    rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_sample_rows("documents")
    ]
    model = train_language_model(create_documents_df(spark, rows[:700]))
    excerpts = [
        (" ".join(text.split()[3:5]).encode(), language)
        for _, text, language in rows[700:]
    ]
    held_out = [
        (text, model.languages.index(language))
        for text, language in excerpts
        if ngrams.has_letter(text)
    ]

    def log_loss(temperature: float) -> float:
        labelled_logits = [
            (model.weights.logits(*ngrams.compute_tf_idf(text, model.idf)), label)
            for text, label in held_out
        ]
        return -np.mean(
            [
                ftrl.log_softmax(logits / temperature)[label]
                for logits, label in labelled_logits
            ]
        )

    assert log_loss(model.temperature) < min(
        log_loss(model.temperature * 3), log_loss(model.temperature / 3)
    )


def test_l1_penalty_produces_sparse_weights(labelled, model):
    sparse_model = train_language_model(labelled, training=ftrl.TrainingConfig(l1=0.5))
    assert len(sparse_model.weights.rows) < len(model.weights.rows) / 2
    assert sparse_model.predict(generate_text(Random(2), 20, "de").encode())[0] == "de"


def test_model_is_independent_of_partitioning(labelled, model):
    retrained_model = train_language_model(labelled.repartition(7))
    assert np.array_equal(retrained_model.weights.rows, model.weights.rows)
    assert retrained_model.temperature == model.temperature


def test_idf_uses_all_texts_regardless_of_sample_size(labelled, model):
    assert np.array_equal(
        train_language_model(labelled, texts_per_language=10).idf, model.idf
    )


def test_counts_all_ngrams_in_very_long_text():
    _, counts = ngrams.count_ngrams(b"ab " * 800_000)
    num_chars = 3 * 800_000 + 1
    assert counts.sum() == num_chars + (num_chars - 1) + (num_chars - 2)
    assert len(counts) == 9


def test_predicts_dominant_language_despite_prefix(model):
    rng = Random(3)
    assert (
        model.predict(
            f"{generate_text(rng, 5)} {generate_text(rng, 3000, 'ru')}".encode()
        )[0]
        == "ru"
    )


def test_returns_prediction_for_each_edge_case_row(spark, model):
    predictions = identify_languages(
        with_conflicting_columns(create_documents_df(spark, make_edge_case_rows())),
        model,
    ).collect()
    assert [row.lang_pred for row in predictions[:10]] == [
        "und",
        "und",
        "und",
        "en",
        "en",
        "en",
        "de",
        "ru",
        "und",
        "und",
    ]
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.found == "own found"
        for row in predictions
    )


def test_filters_out_non_alphabetic_and_unknown_language_texts(spark, model):
    df = create_documents_df(
        spark,
        [
            (1, generate_text(Random(4), 20)),
            (2, "42"),
            (3, None),
            (4, "これは日本語の文章です"),
        ],
    )
    assert collect_sorted_rows(filter_by_language_score(df, model), "doc_id") == [(1,)]


def test_model_without_labels_predicts_und_and_keeps_alphabetic_texts(spark):
    unlabelled_df = create_documents_df(
        spark, [(1, "some words", None), (2, "42", "en")]
    )
    model = train_language_model(unlabelled_df)
    assert (
        collect_sorted_rows(
            identify_languages(unlabelled_df, model), "lang_pred", "score"
        )
        == [("und", 0.0)] * 2
    )
    assert collect_sorted_rows(
        filter_by_language_score(unlabelled_df, model), "doc_id"
    ) == [(1,)]


def test_trains_on_single_labelled_text(spark):
    assert train_language_model(
        create_documents_df(spark, [(1, "hallo", "de")])
    ).predict(b"anything") == ("de", 1.0)
