"""Tokenize documents and split their token ids into chunks."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from tillwatch.llm.corpus import select_texts
from tillwatch.llm.execution import Columns, map_partitions, slice_text_batches
from tillwatch.llm.words import concatenated_ranges

TOKEN_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
TOKEN_DTYPE = np.dtype("<u4")

VOCABULARY_SLICE_BYTES = 40 << 20
_WORDS_PER_CALL = 128
_TOKENS_PER_BATCH = 1 << 20

# Captures a word's leading ASCII and Latin-1 letters and the remainder, unless another letter or a mark may follow.
_LETTER_PREFIX_PATTERN = (
    r"(?s)^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[ -@\[-`{-~].*|)$"
)
_PROBE_TEXT = (
    " \n".join(f"Ab{chr(code)}c aB{chr(code)} {chr(code)}" for code in range(0x370))
    + " It's 12th,"
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: Path | str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the ids into chunks of at most ``max_tokens``.

    The output has ``TOKEN_CHUNK_SCHEMA``: ``start`` is the chunk's token offset in the document, and ``ids`` holds
    its token ids as little-endian uint32. ``tokenizer_path`` is a ``tokenizers`` library file that only the driver
    needs to be able to read.

    A null or empty text produces the single token ``eos_id``. Document ids are handled by ``deduplicate_by_id``,
    other columns are ignored, and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    encode = (
        _encode_by_word
        if can_encode_by_word(_load_tokenizer(tokenizer_json))
        else _encode_full_text
    )

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer = _load_tokenizer(tokenizer_json)
        rows, buffered_tokens = [], 0
        for batch in slice_text_batches(batches, VOCABULARY_SLICE_BYTES):
            for doc_id, encoded in zip(
                batch["doc_id"].to_pylist(),
                encode(tokenizer, batch["text"]),
                strict=True,
            ):
                ids = np.append(encoded, TOKEN_DTYPE.type(eos_id))
                for chunk_index, start in enumerate(range(0, len(ids), max_tokens)):
                    chunk = ids[start : start + max_tokens]
                    rows.append(
                        (doc_id, chunk_index, start, len(chunk), chunk.tobytes())
                    )
                if (buffered_tokens := buffered_tokens + len(ids)) >= _TOKENS_PER_BATCH:
                    yield list(zip(*rows))
                    rows, buffered_tokens = [], 0
        yield list(zip(*rows))

    return map_partitions(
        select_texts(documents), tokenize_partition, TOKEN_CHUNK_SCHEMA
    )


def can_encode_by_word(tokenizer: Tokenizer) -> bool:
    """Check whether each distinct word can be encoded just once, which gives the same ids several times faster.

    This requires a byte-level BPE that uses an end-of-word suffix, ignores case and whitespace, and splits letters
    from symbols.
    """
    if not getattr(tokenizer.model, "end_of_word_suffix", None):
        return False
    probe = pa.array([_PROBE_TEXT])
    return np.array_equal(
        *_encode_full_text(tokenizer, probe), *_encode_by_word(tokenizer, probe)
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_DTYPE,
    )


def _encode_full_text(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    return (_ids(tokenizer, text.as_py()) for text in texts)


def _encode_by_word(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    word_lists = pc.ascii_split_whitespace(texts)
    text_offsets = word_lists.offsets.to_pylist()
    words = word_lists.flatten().dictionary_encode()
    del word_lists
    parts = pc.extract_regex(words.dictionary, _LETTER_PREFIX_PATTERN)
    prefixes = pc.utf8_lower(pc.struct_field(parts, "letters")).dictionary_encode()
    tails = pc.coalesce(
        pc.struct_field(parts, "rest"), words.dictionary
    ).dictionary_encode()

    # Each word maps to two token id lists in one lookup table. Entry 0 is empty, for words with no letter prefix.
    lookup = pa.concat_arrays(
        [
            pa.array([[]], pa.list_(pa.uint32())),
            _encode_letters(tokenizer, prefixes.dictionary),
            pa.array(
                _encode_full_text(tokenizer, tails.dictionary), pa.list_(pa.uint32())
            ),
        ]
    )
    indices = 1 + np.column_stack(
        [
            prefixes.indices.fill_null(-1),
            len(prefixes.dictionary) + tails.indices.to_numpy(),
        ]
    )
    encoded_parts = lookup.take(indices.ravel())
    ids = encoded_parts.values.to_numpy()
    offsets = encoded_parts.offsets.to_numpy()[::2]
    for start, end in pairwise(text_offsets):
        word_indices = words.indices[start:end].to_numpy()
        yield ids[
            concatenated_ranges(
                offsets[word_indices], offsets[word_indices + 1] - offsets[word_indices]
            )
        ]


def _encode_letters(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """Encode lowercase alphabetic words using only the BPE model, splitting the ids at end-of-word tokens."""
    model_only = Tokenizer(tokenizer.model)
    model_only.normalizer = normalizers.ByteLevel()
    model_only.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(
        model_only.normalizer.normalize_str(" ")
    )
    batches = (
        words[start : start + _WORDS_PER_CALL]
        for start in range(0, len(words) + 1, _WORDS_PER_CALL)
    )
    ids = np.concatenate(
        [
            _ids(model_only, " ".join(batch.to_numpy(zero_copy_only=False)))
            for batch in batches
        ]
    )

    suffix = tokenizer.model.end_of_word_suffix
    end_of_word_ids = [
        token_id
        for token, token_id in model_only.get_vocab().items()
        if token.endswith(suffix)
    ]
    return pa.ListArray.from_arrays(
        np.append(0, np.flatnonzero(np.isin(ids, end_of_word_ids)) + 1), ids
    )
