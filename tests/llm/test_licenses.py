import re
from itertools import pairwise
from random import Random

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.license_templates import NOTICES, PHRASES, LicenseTemplate
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.sources.tables import table_path
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def build_expected_phrase_report(doc_id: int, text: str | None) -> tuple:
    words, matches = split_words(text), []
    for phrase in PHRASES:
        phrase_words = split_words(phrase.text)
        matches += [
            (i, phrase.label)
            for i in range(len(words))
            if words[i : i + len(phrase_words)] == phrase_words
        ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_matches_phrases_as_consecutive_words_at_any_offset(spark, tmp_path):
    texts = [row["text"] for row in read_sample_rows("documents")]
    texts += [
        "x " * offset + "GNU\nGeneral--Public (license)" for offset in range(56, 134)
    ]
    texts += [
        None,
        "",
        "cc by " * 200,
        "mit",
        "MİT license",
        "émit license",
        "mit\xa0license",
        "mit licenses",
    ]
    texts += [
        "public license, general public, gnu general",
        "apache_license mit license",
    ]
    create_documents_df(spark, list(enumerate(texts))).write.parquet(
        table_path(tmp_path, "documents")
    )
    actual = collect_sorted_rows(jobs.document_licenses(spark, str(tmp_path)))
    assert [row[:6] for row in actual] == [
        build_expected_phrase_report(*row) for row in enumerate(texts)
    ]
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0.8 <= score <= 1 if labels else score == 0


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_keep_all_matching_blocks(spark, threshold):
    rng = Random(1)
    templates = [
        LicenseTemplate(str(i), " ".join(rng.choices("abcde", k=rng.randint(2, 8))))
        for i in range(25)
    ]
    texts = [" ".join(rng.choices("aabcdef", k=rng.randint(0, 40))) for _ in range(120)]
    expected = set()
    for doc_id, text in enumerate(texts):
        bigrams = list(enumerate(pairwise(text.split())))
        for block in (
            bigrams[start : start + 16] for start in range(0, len(bigrams), 8)
        ):
            for template in templates:
                template_bigrams = set(pairwise(template.text.split()))
                positions = [
                    position for position, bigram in block if bigram in template_bigrams
                ]
                if (
                    containment := len(
                        template_bigrams & {bigram for _, bigram in block}
                    )
                    / len(template_bigrams)
                ) >= threshold:
                    expected.add(
                        (
                            doc_id,
                            positions[0],
                            positions[-1] + 2,
                            template.label,
                            False,
                            containment,
                        )
                    )
    result_df = scan_licenses(
        create_documents_df(spark, list(enumerate(texts))),
        templates,
        threshold=threshold,
        block_words=16,
    )
    assert (
        {(row.doc_id, *match) for row in result_df.collect() for match in row.matches}
        == expected
        != set()
    )


def test_matches_edited_notice_but_not_truncated_notice(spark):
    [notice] = [template.text for template in NOTICES if template.label == "bsd"]
    edited_notice = notice.replace("permitted", "allowed").replace(" ", "\n * ")
    rows = [
        (1, f"{generate_text(Random(2), 50_000)} {edited_notice}"),
        (2, notice[: len(notice) // 2]),
    ]
    matches_by_id = {
        row.doc_id: row.matches
        for row in scan_licenses(create_documents_df(spark, rows)).collect()
    }
    assert {(match.label, match.start) for match in matches_by_id[1]} == {
        ("bsd", 50_000)
    }
    assert 0.8 < matches_by_id[1][0].containment < 1
    assert matches_by_id[2] == []


def test_returns_result_for_each_edge_case_row(spark):
    rows = [
        *make_edge_case_rows(),
        (5, "MIT License"),
        (None, "cc by"),
        (None, "cc by"),
    ]
    actual = scan_licenses(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert sorted(
        ((row.doc_id, row.n_words, len(row.matches)) for row in actual), key=repr
    ) == sorted((build_expected_phrase_report(*row[:2])[:3] for row in rows), key=repr)


@pytest.mark.parametrize("text", ["word", "word " * 65])
def test_rejects_template_with_invalid_word_count(spark, text):
    with pytest.raises(ValueError, match="2 to 64 words"):
        scan_licenses(create_documents_df(spark, []), [LicenseTemplate("x", text)])
