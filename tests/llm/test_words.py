"""Property-based tests of tokenization, shingling and block compression against plain Python."""

from unittest import mock

import numpy as np
import pyarrow as pa
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from brocante.llm import blocks
from brocante.llm.arrays import IntIndexer
from brocante.llm.words import Words, shingles
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.text("aAbÉé\x00\xa0  \t\n\x0b\x1c😀", max_size=60), min_size=1, max_size=6
)
INTEGERS = (
    st.integers(-(2**63), 2**63 - 1)
    | st.integers(-3, 40)
    | st.integers(2**24 - 3, 2**24 + 1)
)
property_test_settings = settings(deadline=None, database=None, derandomize=True)


def assert_same_partition(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@property_test_settings
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.between_blanks(pa.array(texts))
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert_same_partition(
        words.hashes(), [word for text in texts for word in words_of(text)]
    )


@property_test_settings
@given(TEXTS)
def test_shingles_do_not_cross_document_boundaries(texts):
    words = Words.between_blanks(pa.array(texts))
    doc_indices, hashes = shingles(words.hashes(), words.counts, 3)
    expected = [
        (doc_index, tuple(tokens[start : start + 3]))
        for doc_index, tokens in enumerate(map(words_of, texts))
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    assert doc_indices.tolist() == [doc_index for doc_index, _ in expected]
    assert_same_partition(hashes, [shingle for _, shingle in expected])


def test_long_word_hash_depends_on_every_byte_and_chunk_order():
    variants = ["a" * position + "b" + "a" * (39 - position) for position in range(40)]
    assert len(set(Words.between_blanks(pa.array(variants)).hashes())) == 40


def test_letter_tokenizer_ignores_case_and_punctuation():
    words = Words.of_letters(pa.array(["«Große ÉTÉ»—42!", "GROSSE, été 42"]))
    first, second = words.hashes().reshape(2, 3)
    assert first.tolist() == second.tolist()


@property_test_settings
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(2**24 - 3, 2**24 + 1))
    )
)
def test_block_compression_round_trips(rows):
    columns = np.array(rows, np.int64).reshape(-1, 2).T
    assert (
        blocks.decompress_columns([blocks.compress_columns(columns)] * 2).tolist()
        == np.tile(columns, 2).tolist()
    )


@property_test_settings
@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 7, 70_000]), INTEGERS, INTEGERS), min_size=1
    )
)
def test_partitions_rows_by_shard_preserving_order(rows):
    shards, *columns = np.array(rows, np.int64).T
    shard_blocks = blocks.compress_by_shard(shards, columns)
    assert shard_blocks["shard"].tolist() == sorted(set(shards))
    for shard, size, block in zip(
        shard_blocks["shard"], shard_blocks["size"], shard_blocks["block"]
    ):
        expected = [values for row_shard, *values in rows if row_shard == shard]
        assert (size, blocks.decompress_columns([block]).T.tolist()) == (
            len(expected),
            expected,
        )


def test_many_small_blocks_share_one_compressor():
    with mock.patch.object(
        zstandard, "ZstdCompressor", wraps=zstandard.ZstdCompressor
    ) as compressor:
        shard_blocks = blocks.compress_by_shard(
            np.arange(5000) % 250, [np.arange(5000)]
        )
    assert (len(shard_blocks["block"]), compressor.call_count) == (250, 1)


@property_test_settings
@given(st.lists(INTEGERS), st.lists(INTEGERS), st.sampled_from([0, 3000]))
def test_int_indexer_assigns_indices_in_insertion_order(keys, other_keys, pool_size):
    pool = (
        np.random.default_rng(len(keys))
        .integers(-(2**63), 2**63 - 1, pool_size)
        .tolist()
    )
    keys, lookup_keys = keys + pool[::2] + pool[::3], other_keys + keys + pool
    expected = {key: index for index, key in enumerate(dict.fromkeys(keys))}
    indexer = IntIndexer(np.array(keys, np.int64))
    assert indexer.numbers.tolist() == [expected[key] for key in keys]
    assert indexer.firsts.tolist() == sorted(
        np.unique(np.array(keys, np.int64), return_index=True)[1]
    )
    assert indexer[np.array(lookup_keys, np.int64)].tolist() == [
        expected.get(key, -1) for key in lookup_keys
    ]
