"""Tests for power-of-two sequence packing, using exact round trips against the reference tokenizer."""

import itertools
import os
import random
import struct
import zlib
from collections import defaultdict
from unittest import mock

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from brocante.llm import queries
from brocante.llm.packing import (
    _CachingEncoder,
    bucket_by_length,
    decompose_documents,
    write_buckets,
)
from brocante.sources.tables import read_table
from tests.compare import assert_same, collect_sorted_rows
from tests.llm.corpus import documents, generate_text

# Synthetic texts with control characters, special tokens, combining marks and unusual whitespace.
EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " \t\n",
        "Don't  STOP,it's\r\nΟΔΟΣ 42",
        "a\x01 \x01 b",
        "x<|endoftext|> <|ENDOFTEXT|>",
    ),
    *(
        "e\u0301 \u0301e \xa0no\u2003break\x1c 😀",
        generate_text(1, 30_000),
        "z" * 20_000,
    ),
)


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_packed_ids(tokenizer, text):
    token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_splits_documents_into_power_of_two_chunks_that_round_trip(spark, name):
    chunks_by_doc = defaultdict(list)
    rows = decompose_documents(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), get_tokenizer_path(name), 2, 64
    ).collect()
    for row in sorted(rows):
        chunks_by_doc[row.doc_id].append(row)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        expected, chunks = encode_packed_ids(tokenizer, text), chunks_by_doc[doc_id]
        num_tokens, lengths = len(expected) // 4, [row.length for row in chunks]
        assert b"".join(row.token_ids for row in chunks) == expected
        assert lengths == [64] * (num_tokens // 64) + [
            n for n in (32, 16, 8, 4, 2, 1) if num_tokens & n
        ]
        assert [row.start for row in chunks] == [
            sum(lengths[:n]) for n in range(len(chunks))
        ]
        assert {row.doc_tokens for row in chunks} == {num_tokens}


def encode_without_eos(tokenizer, text):
    return encode_packed_ids(tokenizer, text)[:-4]


def assert_encoding_matches_reference(tokenizer, texts):
    actual = _CachingEncoder(tokenizer.to_str()).encode(pa.array(texts)).to_pylist()
    assert actual == [encode_without_eos(tokenizer, text) for text in texts]


def test_plain_words_skip_per_word_normalization_and_pre_tokenization():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    word_parts = itertools.product(
        ["The", "ré", "Über", "при", "漢"],
        "abcdeñß",
        "fghijklmno",
        ["", ".", ",", '?"'],
    )
    text = " ".join(map("".join, word_parts))
    encoder = _CachingEncoder(tokenizer.to_str())
    with mock.patch.object(encoder, "_ids", wraps=encoder._ids) as slow_path_spy:
        assert encoder.encode(pa.array([text])).to_pylist() == [
            encode_without_eos(tokenizer, text)
        ]
    assert (
        sum(len(call.args[0]) for call in slow_path_spy.call_args_list)
        < len(text) / 100
    )


def test_encoding_matches_tokenizer_across_unicode_code_points():
    chars = [
        chr(code_point)
        for code_point in range(0x17000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    words = [f"{char}e{char}{char}." for char in chars]
    texts = [
        " ".join(words[start : start + 500]) for start in range(0, len(words), 500)
    ]
    assert_encoding_matches_reference(Tokenizer.from_file(get_tokenizer_path()), texts)


def test_encoding_matches_tokenizer_for_context_sensitive_characters():
    # Synthetic texts mixing letters that compose or change length, punctuation and special tokens.
    letters = "aEsΣİẞǅǺ각가Åक़́"
    fragments = [*letters, *"'.,)\"<1\x01\xa0    ", "'ll", "<|endoftext|>"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(2000)]
    assert_encoding_matches_reference(Tokenizer.from_file(get_tokenizer_path()), texts)


def test_respects_added_tokens_and_custom_normalizers():
    with_added_tokens, with_custom_normalizer = (
        Tokenizer.from_file(get_tokenizer_path()) for _ in range(2)
    )
    with_added_tokens.add_tokens(["ocant", "qz."])
    with_custom_normalizer.normalizer = normalizers.Sequence(
        [normalizers.Lowercase(), normalizers.Replace("ca", "k")]
    )
    for tokenizer in (with_added_tokens, with_custom_normalizer):
        assert_encoding_matches_reference(tokenizer, ["Brocante, aqz. cat"])


def test_duplicate_rows_get_unique_sequence_ids_regardless_of_partitioning(
    spark, tmp_path
):
    docs_df = documents(
        spark, [(1, "a b"), (1, "a b"), (None, ""), (2, generate_text(2, 99))]
    )
    sequences_df = bucket_by_length(
        decompose_documents(docs_df, get_tokenizer_path(), 2)
    )
    assert (
        sequences_df.count()
        == sequences_df.select("sequence_id").distinct().count()
        > 5
    )
    assert_same(
        sequences_df,
        bucket_by_length(
            decompose_documents(docs_df.coalesce(1), get_tokenizer_path(), 2)
        ),
    )
    write_buckets(sequences_df, f"{tmp_path}/out")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/bucket=1").select("length").distinct()
    ) == [(2,)]


def test_handles_empty_input_and_rejects_non_power_of_two_length(spark):
    assert queries.pack_documents(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        decompose_documents(documents(spark, []), get_tokenizer_path(), 2, 100)


def test_job_covers_every_token_exactly_once(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    doc_rows = read_table(spark, small_dir, "documents").collect()
    packed_ids_by_doc = {
        row.doc_id: encode_packed_ids(tokenizer, row.text) for row in doc_rows
    }
    chunks = queries.packed_sequences(spark, small_dir).collect()
    assert 4 * sum(row.length for row in chunks) == sum(
        map(len, packed_ids_by_doc.values())
    )
    for row in chunks:
        assert row.ids_crc32 == zlib.crc32(
            packed_ids_by_doc[row.doc_id][4 * row.start :][: 4 * row.length]
        )
        assert row.offset == 0 and row.length == 1 << row.bucket <= 4096
