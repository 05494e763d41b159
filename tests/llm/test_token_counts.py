import os
import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from octgrove.llm import queries
from octgrove.llm.documents import read_table
from octgrove.llm.token_counts import count_tokens
from tests.llm.made_up import collect_row_counts, documents, make_edge_case_documents


@pytest.fixture(scope="module")
def model_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def expected_token_counts(rows, model_file):
    encode = SentencePieceProcessor(model_file=str(model_file)).encode
    return [
        (n, len((text or "").encode()), len(encode(text or ""))) for n, text in rows
    ]


def make_tokenizer_edge_cases(*extra_parts):
    parts = [
        *"    \n\t\r▁.;é😀\x00 ",
        " " * 19,
        "the",
        "ing",
        "<s>",
        "</s>",
        "<unk>",
        "123",
    ]
    parts += extra_parts
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randrange(n % 40 + 2))))
        for n in range(800)
    ]
    return rows + make_edge_case_documents()


def test_counts_match_full_text_encoding(spark, either_limits, model_file):
    rows = make_tokenizer_edge_cases()
    counts = count_tokens(documents(spark, rows), model_file)
    assert collect_row_counts(counts) == Counter(
        expected_token_counts(rows, model_file)
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_json_tokenizer_counts_match_tokenizers_library(spark, model_file, name):
    rows = make_tokenizer_edge_cases(
        "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "'s", "E\u0301"
    )
    tokenizer = Tokenizer.from_file(str(model_file.with_name(name)))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected = Counter((n, len(encoding)) for (n, _), encoding in zip(rows, encodings))
    counts = count_tokens(documents(spark, rows), model_file.with_name(name))
    assert collect_row_counts(counts.drop("n_bytes")) == expected


@pytest.mark.parametrize(
    "pre_tokenizer, added, reason",
    [
        (None, [], "must have a pre-tokenizer"),
        (pre_tokenizers.Metaspace(prepend_scheme="first"), [], "position in the text"),
        (
            pre_tokenizers.Whitespace(),
            [AddedToken("<mask>", lstrip=True)],
            "only as written",
        ),
    ],
)
def test_rejects_tokenizers_that_would_give_incorrect_counts(
    spark, tmp_path, pre_tokenizer, added, reason
):
    tokenizer = Tokenizer(models.BPE())
    tokenizer.pre_tokenizer = pre_tokenizer
    tokenizer.add_special_tokens(added)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    with pytest.raises(ValueError, match=reason):
        count_tokens(documents(spark, []), tmp_path / "tokenizer.json")


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input(spark, model_file, rows):
    assert count_tokens(documents(spark, rows), model_file).collect() == [
        (1, 0, 0)
    ] * len(rows)


def test_counts_match_reference_on_sample_data(spark, data_dir, model_file):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    expected = Counter(
        (*row, row[2] > 4096) for row in expected_token_counts(rows, model_file)
    )
    assert (
        collect_row_counts(queries.document_token_counts(spark, data_dir)) == expected
    )
