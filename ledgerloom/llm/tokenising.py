"""Executor-side tokenizers that encode text to token ids and map each id back to its bytes.

Tokenisation costs far more than any downstream processing of the tokens, and most words repeat. When no token crosses
a word boundary, each distinct word is therefore encoded once, and its ids are reused and cached.
"""

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from ledgerloom.llm.text import decode_texts

TOKEN_IDS_TYPE = pa.list_(pa.int32())
SPACE = ord(" ")
WORDS_PER_CALL = 16
CACHE_BYTES = 24 << 20
# Whether a byte can be the lead byte of a UTF-8 whitespace character. The highest whitespace code point is U+3000.
IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[0] for code in range(0x3001) if chr(code).isspace()],
)


@dataclass(frozen=True)
class Tokenizer:
    """A broadcast model and its token bytes (``shared``), with the function that encodes text using it (``runs``)."""

    shared: Broadcast
    runs: Callable[[Any, list[str]], list[list[int]]]
    keeps_words_apart: bool

    @property
    def spellings(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""
        return self.shared.value[1]

    def lengths(self, ids: pa.ListArray) -> np.ndarray:
        """Return the byte length of each token in the flattened ``ids``."""
        return pc.binary_length(self.spellings).take(ids.flatten()).to_numpy()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode space-prefixed UTF-8 ``texts`` to token ids. A text that does not round-trip gets an empty list."""
        ids = pa.array(
            self.runs(self.shared.value[0], decode_texts(texts)), TOKEN_IDS_TYPE
        )
        data, offsets = unpack_binary_array(self.spellings.take(ids.flatten()))
        return pc.if_else(
            pc.equal(pack_binary_array(data, offsets[ids.offsets.to_numpy()]), texts),
            ids,
            pa.scalar([], TOKEN_IDS_TYPE),
        )


class WordTokenCache:
    """A cross-batch cache of each word's token ids for several tokenizers, limited to ``capacity`` bytes.

    When full, it evicts the least frequently used words down to half its capacity. Caching does not affect results.
    """

    def __init__(self, tokenizer_count: int, capacity: int = CACHE_BYTES):
        self.capacity = capacity
        self.uses = np.zeros(0, np.int32)
        self.words = pa.array([], pa.binary())
        self.ids = [pa.array([], TOKEN_IDS_TYPE)] * tokenizer_count

    @property
    def size(self) -> int:
        """The size of the cached words and token ids, in bytes."""
        return sum(column.nbytes for column in (self.words, *self.ids))

    def recall(
        self, words: pa.Array, encode_fn: Callable[[pa.Array], list[pa.ListArray]]
    ) -> list[pa.ListArray]:
        """Return each tokenizer's ids for the distinct ``words``, passing only cache misses to ``encode_fn``."""
        # Build the hash table on the batch, which is the smaller side.
        batch_indices = pc.index_in(self.words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        if len(misses := words.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(misses))
            self.ids = [
                pa.concat_arrays(pair)
                for pair in zip(self.ids, encode_fn(misses), strict=True)
            ]
            self.words, self.uses = pa.concat_arrays([self.words, misses]), np.pad(
                self.uses, (0, len(misses))
            )
        self.uses[cache_indices] += 1
        token_ids = [ids.take(cache_indices) for ids in self.ids]
        if self.size > self.capacity:
            self._forget()
        return token_ids

    def _forget(self) -> None:
        """Evict the least frequently used words, and halve the remaining counts so that stale entries age out."""
        ints_per_word = 1 + sum(1 + np.diff(ids.offsets) for ids in self.ids)
        sizes = (
            pc.binary_length(self.words).to_numpy()
            + ints_per_word * TOKEN_IDS_TYPE.value_type.byte_width
        )
        order = np.argsort(-self.uses, kind="stable")
        retained_indices = np.sort(order[np.cumsum(sizes[order]) <= self.capacity // 2])
        self.words, self.ids = self.words.take(retained_indices), [
            ids.take(retained_indices) for ids in self.ids
        ]
        self.uses = self.uses[retained_indices] // 2


def load_byte_level_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a byte-level BPE model from a ``tokenizers`` JSON file. Special token strings are encoded as plain text."""
    model = tokenizers.Tokenizer.from_file(str(path))
    model.no_truncation()
    model.no_padding()
    # The vocabulary uses one character per byte: printable bytes map to themselves, the rest to U+0100 onwards.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != SPACE
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    to_latin = {256 + i: byte for i, byte in enumerate(non_printable)}
    tokens = (
        model.id_to_token(token_id) or ""
        for token_id in range(max(model.get_vocab().values()) + 1)
    )
    token_bytes = [
        token.translate(to_latin).encode("latin-1", "replace") for token in tokens
    ]
    return _broadcast_tokenizer(spark, model, token_bytes, _encode_byte_level)


def load_sentencepiece_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a SentencePiece model that prepends a space to each text."""
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    token_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(
            model.id_to_piece(list(range(model.get_piece_size())))
        )
    ]
    return _broadcast_tokenizer(spark, model, token_bytes, _encode_sentencepiece)


def tokenise(
    texts: pa.Array, encoders: Sequence[Tokenizer], cache: WordTokenCache | None = None
) -> list[pa.ListArray]:
    """Prefix each text with a space and return its token ids from each tokenizer.

    A text gets an empty list from every tokenizer if it is null or empty, or if any of them fails to round-trip it.
    A ``cache`` must always be used with the same tokenizers.
    """

    def encode(unique_words: pa.Array) -> list[pa.ListArray]:
        return [
            _encode_words(tokenizer, unique_words, WORDS_PER_CALL if split_words else 1)
            for tokenizer in encoders
        ]

    text_bytes = pc.if_else(pc.equal(texts, ""), None, texts).cast(pa.binary())
    data, offsets = unpack_binary_array(
        pc.binary_join_element_wise(b"", text_bytes, b" ").fill_null(b"")
    )
    split_words = all(tokenizer.keeps_words_apart for tokenizer in encoders)
    is_boundary = _word_starts(data) & split_words
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words, row_offsets = pack_binary_array(
        data, word_offsets
    ).dictionary_encode(), word_offsets.searchsorted(offsets)
    encoded = (
        cache.recall(words.dictionary, encode) if cache else encode(words.dictionary)
    )

    is_invalid_word = np.any([np.diff(ids.offsets) == 0 for ids in encoded], axis=0)[
        words.indices.to_numpy()
    ]
    is_valid_text = (
        np.diff(np.flatnonzero(is_invalid_word).searchsorted(row_offsets)) == 0
    )
    valid_indices, row_offsets = words.indices.filter(
        is_valid_text.repeat(np.diff(row_offsets))
    ), lengths_to_offsets(np.diff(row_offsets) * is_valid_text)
    ids_per_word = (ids.take(valid_indices) for ids in encoded)
    return [
        pa.ListArray.from_arrays(ids.offsets.take(row_offsets), ids.values)
        for ids in ids_per_word
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each element, followed by the total length."""
    return np.cumulative_sum(lengths, dtype=np.int32, include_initial=True)


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-copy views of a binary array's data and offsets. The array must not be a slice of another."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(values) + 1)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and ``offsets``. The inverse of ``unpack_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _broadcast_tokenizer(
    spark: SparkSession, model: Any, token_bytes: list[bytes], encode_fn: Callable
) -> Tokenizer:
    """Broadcast the model so executors need no copy of the vocabulary file, whose size bounds the broadcast."""
    broadcast = spark.sparkContext.broadcast(
        (model, pa.array(token_bytes, pa.binary()))
    )
    tokens_with_spaces = (
        np.frombuffer(token + b"x", np.uint8)
        for token in token_bytes
        if SPACE in token[1:]
    )
    return Tokenizer(
        broadcast,
        encode_fn,
        keeps_words_apart=not any(
            _word_starts(token).any() for token in tokens_with_spaces
        ),
    )


def _encode_byte_level(
    model: tokenizers.Tokenizer, texts: list[str]
) -> list[list[int]]:
    # A task has one core, but by default the library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _encode_sentencepiece(
    model: sentencepiece.SentencePieceProcessor, texts: list[str]
) -> list[list[int]]:
    return model.encode([text[1:] for text in texts], num_threads=1)


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking single spaces followed by non-whitespace.

    Longer whitespace runs are not split, because their tokenisation depends on what follows.
    """
    is_word_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[1:-1] == SPACE) + 1
    is_word_start[spaces] = (data[spaces - 1] != SPACE) & ~IS_WHITESPACE_LEAD_BYTE[
        data[spaces + 1]
    ]
    return is_word_start


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array, words_per_call: int
) -> pa.ListArray:
    """Return the token ids of each word. Words are concatenated into chunks to amortise per-call overhead."""
    data, offsets = unpack_binary_array(words)
    word_indices = np.arange(len(words))
    is_chunk_start = ~_word_starts(data)[offsets[:-1]] | (
        word_indices % words_per_call == 0
    )
    encoded_chunks = tokenizer.encode(
        pack_binary_array(data, offsets[np.append(is_chunk_start, True)])
    )
    if words_per_call == 1:
        return encoded_chunks
    is_encoded = (np.diff(encoded_chunks.offsets) > 0)[np.cumsum(is_chunk_start) - 1]
    token_offsets = lengths_to_offsets(tokenizer.lengths(encoded_chunks)).searchsorted(
        lengths_to_offsets(np.diff(offsets) * is_encoded)
    )
    ids = pa.ListArray.from_arrays(token_offsets, encoded_chunks.flatten())
    if is_encoded.all():
        return ids
    # Retry failed chunks word by word, so one word that does not round-trip cannot invalidate the others.
    retried_ids = _encode_words(tokenizer, words.filter(~is_encoded), 1)
    return pa.concat_arrays([ids, retried_ids]).take(
        np.where(is_encoded, word_indices, len(words) + np.cumsum(~is_encoded) - 1)
    )
