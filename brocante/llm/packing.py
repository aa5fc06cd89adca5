"""Build training sequences by power-of-two decomposition.

Each document is split into maximum-length pieces, and the remainder into one piece per set bit of
its length. Every piece becomes its own sequence, and sequences are bucketed by length. A batch
sampled from one bucket needs no padding, and no sequence crosses a document boundary.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brocante.llm.arrays import build_list_array, sizes_to_row_indices, sizes_to_offsets
from brocante.llm.batches import Columns, map_texts, release_memory

TOKEN_TYPE = np.dtype("<u4")
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)

# Salt values per bucket. Each is numbered independently, so no task sorts a whole bucket.
LANES = 1 << 16
# A task clears its word cache once it exceeds this many entries.
WORD_CACHE_SIZE = 1_000_000

_CHUNK_BYTES = 3 << 20
_WORD_BATCH_SIZE = 512
_WHITESPACE = " \t\n\v\f\r"
_WORD_SEPARATOR = " \x01 "
_NORMALIZED_BATCH_SIZE = 8192
_TRAILING_PUNCTUATION = '.,;:!?)"'
# These steps keep a run of letters as one pre-token and transform each letter independently.
_PER_CHAR_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def decompose_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split the ids into power-of-two pieces.

    Each piece has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens``,
    and ``token_ids`` as little-endian 32-bit integers. Longer pieces come first. Null or empty text
    yields one piece containing only ``end_id``. Duplicate rows and rows with a null id are also
    processed; other columns are ignored. ``tokenizer_path`` is read once, on the driver.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    split_fn = partial(_tokenize_and_split, definition, end_id, max_length)
    return map_texts(
        documents, split_fn, PIECE_SCHEMA, "doc_id", chunk_bytes=_CHUNK_BYTES
    )


def bucket_by_length(pieces: DataFrame) -> DataFrame:
    """Turn each piece into a sequence by adding ``sequence_id``, ``offset`` (0) and ``bucket``.

    The bucket is log2 of the length. Ids are unique but not consecutive, and give the sequences in
    a bucket a pseudorandom order that is independent of the input partitioning.
    """
    piece_hash = F.xxhash64("doc_id", "start")
    bucket = F.bit_count(F.col("length") - 1)
    salt = F.pmod(piece_hash, F.lit(LANES))
    row_number = F.row_number().over(
        Window.partitionBy("length", salt).orderBy(piece_hash, "doc_id", "start")
    )
    sequence_id = ((row_number.cast("bigint") - 1) * LANES + salt) * 32 + bucket
    return pieces.withColumns(
        {
            "sequence_id": sequence_id,
            "offset": F.lit(0).cast("bigint"),
            "bucket": bucket,
        }
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write sequences to a new Parquet directory, partitioned by bucket for the trainer to sample."""
    sequences.sortWithinPartitions("bucket", "sequence_id").write.parquet(
        output_dir, partitionBy="bucket"
    )


def _tokenize_and_split(
    definition: str, end_id: int, max_length: int, chunks: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    encoder = _CachingEncoder(definition)
    for chunk in chunks:
        tokens = pc.binary_join_element_wise(
            encoder.encode(chunk["text"]), _serialize_token_ids([end_id]), b""
        )
        yield _split_into_pieces(chunk["doc_id"], tokens, max_length)
        release_memory()


def _split_into_pieces(doc_ids: pa.Array, tokens: pa.Array, max_length: int) -> Columns:
    token_counts = pc.binary_length(tokens).to_numpy() // TOKEN_TYPE.itemsize
    sizes = max_length >> np.arange(max_length.bit_length())
    piece_counts = token_counts[:, None] // sizes
    piece_counts[:, 1:] %= 2
    doc_indices, size_indices = np.divmod(
        sizes_to_row_indices(piece_counts.ravel()), len(sizes)
    )
    lengths = sizes[size_indices]
    return {
        "doc_id": doc_ids.take(doc_indices),
        "start": sizes_to_offsets(lengths)
        - sizes_to_offsets(token_counts)[doc_indices],
        "length": lengths,
        "doc_tokens": token_counts[doc_indices],
        "token_ids": _split_ids(tokens.buffers()[2], lengths),
    }


def _serialize_token_ids(ids: Sequence[int] | np.ndarray) -> bytes:
    return np.asarray(ids, TOKEN_TYPE).tobytes()


def _iter_slices(words: pa.Array, size: int) -> Iterator[pa.Array]:
    return (words.slice(start, size) for start in range(0, len(words), size))


def _split_ids(ids: pa.Buffer, lengths: np.ndarray) -> pa.Array:
    offsets = (np.append(0, np.cumsum(lengths)) * TOKEN_TYPE.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), ids]
    )


class _CharTranslationTable(dict):
    """A `str.translate` table mapping letters to their pre-tokenised form and all else to a space."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    @staticmethod
    def suits(definition: str) -> bool:
        """Check for BPE with `_PER_CHAR_NORMALIZERS` and no added token that can occur in a plain word."""
        config = json.loads(definition)
        normalizers = (config.get("normalizer") or {}).get("normalizers", [])
        pre_tokenizers = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
        added_token_chars = [
            set(token["content"]) - set(_TRAILING_PUNCTUATION)
            for token in config.get("added_tokens", [])
        ]
        return (
            normalizers + pre_tokenizers == _PER_CHAR_NORMALIZERS
            and config["model"].get("type") == "BPE"
            and all(
                any(char.isascii() and not char.isalpha() for char in chars)
                for chars in added_token_chars
            )
        )

    def __missing__(self, code_point: int) -> str:
        char, translated = chr(code_point), " "
        # Hangul jamo and a few letters outside the BMP compose with the preceding letter.
        may_compose = 0x1100 <= code_point <= 0x11FF or code_point > 0xFFFF
        if (
            char.isalpha()
            and not may_compose
            and unicodedata.is_normalized("NFC", char)
        ):
            normalized = self._tokenizer.normalizer.normalize_str(f"x{char}x")
            (pre_token, _), *rest = self._tokenizer.pre_tokenizer.pre_tokenize_str(
                normalized
            )
            if not rest:
                translated = pre_token[1:-1]
        self[code_point] = translated
        return translated


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per word if the tokenizer discards whitespace.

    Normalisation and pre-tokenisation cost more than the model. If `_CharTranslationTable` applies,
    the letters of a *plain* word (only letters and trailing punctuation) go straight to the model.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        per_word_ids = self._ids("One") + self._ids("two,") + self._ids("3")
        self._by_word = all(
            self._ids(f"One{sep}two,{sep}{sep}3") == per_word_ids for sep in _WHITESPACE
        )
        self._divider = self._ids(_WORD_SEPARATOR)
        self._spelling = (
            _CharTranslationTable(self._tokenizer)
            if _CharTranslationTable.suits(definition)
            else None
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the serialised token ids of each text."""
        if not self._by_word:
            return self._singly(texts.to_pylist())
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _recall(self, distinct_words: pa.Array) -> pa.Array:
        """Look up the serialised token ids of each word, encoding only the cache misses."""
        if len(self._words) > WORD_CACHE_SIZE:
            self._words, self._word_ids = self._words[:0], self._word_ids[:0]
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null()] = np.flatnonzero(
            input_indices.is_valid()
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = [
            self._learn(batch)
            for batch in _iter_slices(new_words, _NORMALIZED_BATCH_SIZE)
        ]
        self._words, self._word_ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._word_ids, *new_ids])
        return self._word_ids.take(cache_indices)

    def _learn(self, words: pa.Array) -> pa.Array:
        """Encode the letters of plain words with the model alone, and the rest with the full pipeline."""
        if self._spelling is None:
            return self._in_full(words)
        tokenize = self._tokenizer.model.tokenize
        ids = []
        lengths = []
        remainders = []
        for word in words.to_numpy(zero_copy_only=False):
            stem = word.rstrip(_TRAILING_PUNCTUATION)
            translated = stem.translate(self._spelling)
            if " " in translated:
                stem = translated = ""
            tokens = tokenize(translated)
            ids += [token.id for token in tokens]
            lengths.append(len(tokens))
            remainders.append(word[len(stem) :])
        stem_ids = _split_ids(
            pa.py_buffer(_serialize_token_ids(ids)), np.array(lengths)
        )
        suffixes = pa.array(remainders).dictionary_encode()
        return pc.binary_join_element_wise(
            stem_ids, self._in_full(suffixes.dictionary).take(suffixes.indices), b""
        )

    def _in_full(self, words: pa.Array) -> pa.Array:
        """Encode words in batches with the full tokenizer pipeline."""
        return pa.concat_arrays(
            [self._together(batch) for batch in _iter_slices(words, _WORD_BATCH_SIZE)]
        )

    def _together(self, words: pa.Array) -> pa.Array:
        """Encode words as one delimited text, or individually if any contains the separator token."""
        (text,) = pc.binary_join(
            build_list_array([len(words)], words),
            pa.scalar(_WORD_SEPARATOR, words.type),
        )
        ids = np.array(self._ids(text.as_py() + _WORD_SEPARATOR), TOKEN_TYPE)
        ends = (
            np.flatnonzero(ids == self._divider[0]) if len(self._divider) == 1 else []
        )
        if len(ends) != len(words):
            return self._singly(words.to_pylist())
        return _split_ids(
            pa.py_buffer(np.delete(ids, ends)), np.diff(ends, prepend=-1) - 1
        )

    def _singly(self, texts: list[str]) -> pa.Array:
        return pa.array(
            [_serialize_token_ids(self._ids(text)) for text in texts], pa.binary()
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids
