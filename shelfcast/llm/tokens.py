"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
import string
from functools import partial
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shelfcast.llm.batches import map_chunks, whole_text

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 4 << 20
_CACHE_BYTES = 48 << 20
_WORDS_PER_CALL = 1024

# Byte lookup tables: UTF-8 leading bytes that never start whitespace, ASCII letters, and common trailing punctuation.
_IS_VISIBLE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?\n"))


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class Encoder:
    """Wraps a ``tokenizers`` tokenizer to return token ids as bytes, caching the result for each distinct word.

    Byte-level BPE tokens never cross the boundary before a word's leading space or between a letter and punctuation,
    so a text's ids are the concatenation of its words' ids. Other tokenizers, and texts that contain a special
    token, fall back to encoding the full text.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        splitter = tokenizer.pre_tokenizer
        is_byte_level = (
            isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        self._by_word = is_byte_level and tokenizer.normalizer is None
        self._special = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def __call__(self, texts: list[str]) -> list[bytes]:
        can_split = [
            self._by_word and not any(token in text for token in self._special)
            for text in texts
        ]
        encoded = iter(
            self._encode_by_word([text.encode() for text in compress(texts, can_split)])
        )
        return [
            next(encoded) if is_split else self._encode(text).tobytes()
            for text, is_split in zip(texts, can_split)
        ]

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def _encode_by_word(self, texts: list[bytes]) -> list[bytes]:
        text_offsets = np.cumsum([0, *map(len, texts)])
        data = np.frombuffer(b"".join(texts) + b" ", np.uint8)
        is_boundary = np.append((data[:-1] == ord(" ")) & _IS_VISIBLE[data[1:]], False)
        is_boundary[1:] |= _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids = self._look_up(_to_binary_array(word_offsets, data))
        ids_per_text = pa.LargeListArray.from_arrays(
            np.searchsorted(word_offsets, text_offsets), ids
        )
        return pc.binary_join(ids_per_text, pa.scalar(b"", ids.type)).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding and caching unseen words. The cache is cleared when full."""
        n_cached = (
            len(self._known_words)
            if self._known_words.nbytes + self._known_ids.nbytes < _CACHE_BYTES
            else 0
        )
        dict_encoded = pa.concat_arrays(
            [self._known_words[:n_cached], words]
        ).dictionary_encode()
        self._known_words = dict_encoded.dictionary
        self._known_ids = pa.concat_arrays(
            [
                self._known_ids[:n_cached],
                self._encode_each(self._known_words[n_cached:]),
            ]
        )
        return self._known_ids.take(dict_encoded.indices[n_cached:])

    def _encode_each(self, words: pa.Array) -> pa.Array:
        """Encode each word, batching those with a leading space.

        Each batch is encoded as one string, then split back into words using token byte lengths.
        """
        texts = words.cast(pa.large_string())
        is_unbatched = ~pc.match_substring_regex(texts, r"^ [\pL\pN\pP]").to_numpy(
            zero_copy_only=False
        )
        batched = texts.filter(~is_unbatched)
        batches = (
            batched[start : start + _WORDS_PER_CALL]
            for start in range(0, len(batched) + 1, _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [
                self._encode("".join(batch.to_numpy(zero_copy_only=False)))
                for batch in batches
            ]
        )
        word_offsets = np.cumsum(np.append(0, pc.binary_length(batched)))
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_offsets, side="right"
        )
        unbatched_ids = pa.array(
            [
                self._encode(text).tobytes()
                for text in texts.filter(is_unbatched).to_pylist()
            ],
            words.type,
        )
        original_order = np.argsort(np.argsort(is_unbatched, kind="stable"))
        return pa.concat_arrays(
            [_to_binary_array(id_offsets * ID_TYPE.itemsize, ids), unbatched_ids]
        ).take(original_order)


class _DocumentSplitter:
    def __init__(self, tokenizer_json: str, max_tokens: int, end_id: int):
        self._encode = Encoder(tokenizer_json)
        self._max_tokens = max_tokens
        self._end = np.array(end_id, ID_TYPE).tobytes()

    def __call__(self, texts: list[str]) -> list[list[tuple]]:
        return [
            self._cut(np.frombuffer(ids + self._end, ID_TYPE))
            for ids in self._encode(texts)
        ]

    def _cut(self, ids: np.ndarray) -> list[tuple]:
        pieces = (
            (start, ids[start : start + self._max_tokens])
            for start in range(0, len(ids), self._max_tokens)
        )
        return [
            (start, len(piece), len(ids), piece.tobytes()) for start, piece in pieces
        ]


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize documents and return one row per piece of at most ``max_tokens`` tokens.

    The output columns are ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (``ID_TYPE`` values as
    bytes); other columns are dropped. ``end_id`` is appended to every document, so a null or empty text yields only
    that id. Only documents longer than ``max_tokens`` are split, into full-length pieces and a remainder.

    The tokenizer file is read on the driver and shipped with the job. It defaults to ``DEFAULT_TOKENIZER`` in
    $TOKENIZER_DIR.
    """
    if max_tokens < 1:
        raise ValueError(f"max_tokens must be at least 1, got {max_tokens}")
    path = (
        Path(tokenizer_file)
        if tokenizer_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    make_splitter = partial(
        _DocumentSplitter, path.read_text(encoding="utf-8"), max_tokens, end_id
    )
    schema = "array<struct<start: long, length: long, doc_tokens: long, ids: binary>>"
    return docs.select(
        "doc_id",
        inline(
            map_chunks(make_splitter, schema, whole_text(), chunk_bytes=_CHUNK_BYTES)
        ),
    )
