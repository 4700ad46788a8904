import hashlib
import json
import os
import string
from itertools import pairwise, product
from pathlib import Path
from random import Random

import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import bpe, jobs
from tallyhouse.llm.lockstep import LockstepEncoder
from tallyhouse.llm.merges import MergeTable
from tallyhouse.session import settings
from tallyhouse.sources.literals import create_literal_table
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, get_sample_dir

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")
TEXT_FRAGMENTS = [
    *"aAeéÉßµİıΣσς日😀'.,!?<>/|-_019²Ⅷ \t\n\r\x0b\x0c\x00\x1c\x1f\x85\xa0̧́​ 　﻿Å",
    *(
        "'s",
        "'LL",
        "  ",
        "the",
        "ing",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "가",
    ),
]


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def apply_merges_sequentially(word: str, merges: list[tuple[str, str]]) -> list[str]:
    tokens = list(word)
    while candidates := [
        (merges.index(pair), index)
        for index, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        _, index = min(candidates)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_dynamic_programming_matches_sequential_merges(seed):
    rng, tokens, merges = Random(seed), ["a", "b"], []
    while len(merges) < 14:
        if "".join(pair := (rng.choice(tokens), rng.choice(tokens))) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    table = MergeTable(
        {token: token_id for token_id, token in enumerate(tokens)}, merges
    )
    words = [
        "".join(letters)
        for length in range(1, 10)
        for letters in product("ab", repeat=length)
    ]
    ids, offsets = LockstepEncoder(table).encode("".join(f"{word} " for word in words))
    for word, (start, end) in zip(words, pairwise(offsets), strict=True):
        assert [
            tokens[token_id] for token_id in table.encode(word)
        ] == apply_merges_sequentially(word, merges)
        assert ids[start:end].tolist() == table.encode(word)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encode_and_decode_match_reference_on_edge_cases(spark, name):
    rng = Random(1)
    reference = load_reference_tokenizer(name)
    texts = [text for _, text, *_ in make_edge_case_rows()] + [
        "a" * 100_001,
        "=" * 5000,
        "".join(map(chr, range(0x3000))),
    ]
    texts += [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(5000)
    ]
    texts += [" ".join(char * length for length in range(1, 70)) for char in "aé=日"]
    texts += [
        " ".join(
            f"Café{first}{second}"
            for first, second in product(string.punctuation, repeat=2)
        )
    ]
    tokenizer = bpe.read_tokenizer(spark, name)
    encoded_df = bpe.encode(
        with_conflicting_columns(
            create_documents_df(spark, [(1, text) for text in texts])
        ),
        tokenizer,
    )
    result_df = bpe.count_tokens(
        bpe.decode(encoded_df, tokenizer, text_column="decoded"), tokenizer
    )
    assert "Exchange" not in get_physical_plan(result_df)
    rows = result_df.select("text", "ids", "decoded", "n_tokens").toArrow().to_pylist()
    assert [row["text"] for row in rows] == texts
    for row in rows:
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["ids"], row["n_tokens"]) == (ids, len(ids))
        assert row["decoded"] == reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_handles_batches_with_single_chunk_type(spark, name):
    # The last text is deliberately invalid UTF-8.
    texts = [b"", b" ", b"plain", "日本".encode(), b"<|endoftext|>", b"caf\xe9 \xff"]
    reference = load_reference_tokenizer(name)
    df = create_literal_table(spark, [(text,) for text in texts], "text binary")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        rows = bpe.encode_and_decode(df, bpe.read_tokenizer(spark, name)).collect()
    for text, row in zip(texts, rows, strict=True):
        ids = reference.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids
        assert (row.ids, row.decoded) == (
            ids,
            reference.decode(ids, skip_special_tokens=False),
        )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_decodes_arbitrary_token_ids(spark, name):
    rng = Random(2)
    reference = load_reference_tokenizer(name)
    id_lists = [
        None,
        [],
        [None],
        [5, None, 999_999, 7],
        *(rng.choices(range(300), k=6) for _ in range(500)),
    ]
    df = create_literal_table(spark, [(ids,) for ids in id_lists], "ids array<int>")
    actual = [
        row.text for row in bpe.decode(df, bpe.read_tokenizer(spark, name)).collect()
    ]
    assert actual == [
        reference.decode([n for n in ids or () if n is not None], False)
        for ids in id_lists
    ]


@pytest.mark.parametrize("content", ["STOP", "##", "end!"])
def test_matches_added_token_inside_word(spark, content):
    definition = bpe.read_tokenizer(spark, TOKENIZER_FILES[0])
    token_id = definition["model"]["vocab"].get(
        content, definition["added_tokens"][-1]["id"] + 1
    )
    definition["added_tokens"].append(
        {**definition["added_tokens"][-1], "id": token_id, "content": content}
    )
    text = f"non{content} {content} weekend"
    expected = (
        Tokenizer.from_str(json.dumps(definition))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert expected.count(token_id) == 2
    assert (
        bpe.encode(create_documents_df(spark, [(1, text)]), definition).first().ids
        == expected
    )


def test_unsupported_or_missing_tokenizer_raises(spark, tmp_path):
    definition = bpe.read_tokenizer(spark, TOKENIZER_FILES[0])
    definition["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="dropout"):
        bpe.read_tokenizer(spark, "random.json", str(tmp_path))
    with pytest.raises(FileNotFoundError):
        bpe.read_tokenizer(spark, "missing.json", str(tmp_path))


def test_job_digests_match_reference_tokenizer(spark):
    reference = load_reference_tokenizer(jobs.TOKENIZER)
    expected = []
    for row in read_sample_rows("documents", "sf0.001"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
            )
        )
    assert collect_sorted_rows(
        jobs.document_tokens(spark, get_sample_dir("sf0.001"))
    ) == sorted(expected)
