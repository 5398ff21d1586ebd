"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clickloom.llm.frames import column, text_column
from clickloom.llm.tasks import Batches, map_batches, text_slices
from clickloom.llm.texts import RaggedArray, byte_set, concat_ranges, text_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

SLICE_BYTES = 2 << 20
CACHE_BYTES = 12 << 20
MAX_CACHED_WORD_BYTES = 48

# The leading UTF-8 bytes of all Unicode whitespace characters.
_MAY_BE_SPACE = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_LETTERS = byte_set(string.ascii_letters.encode())
_PUNCTUATION = byte_set(string.punctuation.encode())


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of frequent words without changing the output.

    A byte-level tokenizer never merges across the last whitespace before a word, or a letter with
    following punctuation, so texts can be split there. Other tokenizers receive unsplit texts.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        can_split = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not (pre_tokenizer.add_prefix_space or self.tokenizer.normalizer)
            and not any(
                token.rstrip or len(token.content.split()) != 1
                for token in added_tokens
            )
        )
        # Added tokens are matched before pre-tokenization, so split points must avoid them.
        special = [token.content.encode() for token in added_tokens]
        self.starts_word = can_split & ~byte_set(
            _MAY_BE_SPACE + bytes(text[0] for text in special)
        )
        self.ends_word = can_split & _PUNCTUATION & ~byte_set(b"".join(special))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, without adding special tokens."""
        data = text_bytes(texts)
        current = data.values[:-1]
        following = data.values[1:]
        is_split = np.zeros(len(data.values) + 1, bool)
        is_split[:-2] = (
            (current == ord(" ")) | (current == ord("\n"))
        ) & self.starts_word[following]
        is_split[1:-1] |= _LETTERS[current] & self.ends_word[following]
        # Ignore the lookahead at a text's last byte, since it reads from the next text.
        is_split[data.bounds - 1] = False
        is_split[data.bounds] = True
        offsets = np.flatnonzero(is_split).astype(np.int32)
        buffers = pa.py_buffer(offsets), pa.py_buffer(data.values)
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, *buffers
        ).dictionary_encode()
        ids = self._look_up(words.dictionary, np.bincount(words.indices)).take(
            words.indices
        )
        first_words = np.searchsorted(offsets, data.bounds)
        return RaggedArray(ids.values.to_numpy(), ids.offsets.to_numpy()[first_words])

    def _look_up(self, words: pa.Array, counts: np.ndarray) -> pa.Array:
        """Return token ids for distinct words, caching short, repeated ones while space remains."""
        indices = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        missing = np.flatnonzero(indices < 0)
        indices[missing] = len(self.words) + np.arange(len(missing))
        new_words = words.take(missing)
        id_arrays = [self.ids]
        for batch in batched(new_words.to_pylist(), 1024):
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], self.ids.type)
            )
        ids = pa.concat_arrays(id_arrays).take(indices)
        if self.words.nbytes + self.ids.nbytes < CACHE_BYTES:
            is_short = pc.binary_length(new_words).to_numpy() <= MAX_CACHED_WORD_BYTES
            to_cache = missing[is_short & (counts[missing] > 1)]
            self.words = pa.concat_arrays([self.words, words.take(to_cache)])
            self.ids = pa.concat_arrays([self.ids, ids.take(to_cache)])
        return ids


def token_pieces(
    documents: DataFrame,
    max_length: int = 2048,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result if it exceeds ``max_length``.

    Each row has the ``doc_id``, its ``piece`` index, the ``start`` and ``length`` within the
    document, and the ``ids`` as little-endian uint32 values. Only the first piece may be shorter
    than ``max_length``. A null or empty text yields only the EOS token, and duplicate rows yield
    duplicate pieces. The tokenizer defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = documents.sparkSession.sparkContext.broadcast(path.read_text("utf-8"))

    def tokenize_partition(batches: Batches) -> Iterator[Sequence]:
        encoder = _get_encoder(definition.value)
        for batch in text_slices(batches, SLICE_BYTES):
            encoded = encoder.encode(batch["text"])
            ids = np.insert(encoded.values, encoded.bounds[1:], eos_id).astype("<u4")
            counts = encoded.sizes // max_length + 1
            doc_idx = np.repeat(np.arange(len(batch)), counts)
            piece_idx = concat_ranges(0, counts)
            ends = (encoded.sizes % max_length + 1)[doc_idx] + piece_idx * max_length
            lengths = np.minimum(ends, max_length)
            offsets = np.concatenate([[0], 4 * lengths.cumsum()]).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            packed = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
            yield batch["doc_id"].take(
                doc_idx
            ), piece_idx, ends - lengths, lengths, packed

    rows = documents.select(column(doc_id).alias("doc_id"), text_column(text))
    schema = (
        f"doc_id {rows.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return map_batches(rows, tokenize_partition, schema)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return CachingEncoder(definition)
