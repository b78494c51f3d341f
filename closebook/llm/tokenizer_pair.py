"""Tokenization of the same bytes with two vocabularies: a byte-level BPE (side A) and a SentencePiece BPE (side B)."""

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from closebook.llm.arrays import sizes_to_bounds, to_lists
from closebook.llm.words import iter_text_chunks

MAX_REMEMBERED_UNITS = 1 << 19
SPACE_MARKER = "▁"
_CHUNK_BYTES = 1 << 20
_UNITS_PER_CALL = 4096
_UNITS_PER_TEXT = 64
_ID_LIST_TYPE = pa.list_(pa.int32())


class TokenizerPair:
    """Two tokenizers for use in Spark tasks. Their files are read once and broadcast; no special tokens are emitted.

    SentencePiece prepends a space to every text, so side A encodes the text with that prefix as well. `byte_lengths`
    maps each side's token ids to their lengths in bytes.
    """

    def __init__(
        self, spark: SparkSession, byte_level_path: str, sentencepiece_path: str
    ):
        files = (
            Path(byte_level_path).read_text(encoding="utf-8"),
            Path(sentencepiece_path).read_bytes(),
        )
        self._files = spark.sparkContext.broadcast(files)
        self.byte_lengths = _Encoder(*files).byte_lengths

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, list[pa.ListArray]]]:
        """Yield each chunk of rows with both tokenizers' ids for its `text` column.

        A text has no ids on either side if it is empty or does not round-trip byte for byte through both tokenizers.
        """
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = _Encoder(*self._files.value)
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            yield chunk, encoder.encode(chunk["text"].cast(pa.string()))
            # The unit cache is copied whenever it grows, and Arrow's pool would otherwise retain the freed memory.
            pa.default_memory_pool().release_unused()


class _Encoder:
    """Splits texts into *units* whose boundaries no token crosses, and caches the encoding of each distinct unit."""

    def __init__(self, byte_level_json: str, model_proto: bytes):
        self._a = Tokenizer.from_str(byte_level_json)
        self._b = SentencePieceProcessor(model_proto=model_proto)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        pieces = self._b.id_to_piece(list(range(len(self._b))))
        self._spellings = [
            _decode_byte_level_vocab(self._a),
            _decode_sentencepiece_vocab(self._b, pieces),
        ]
        self.byte_lengths = [_byte_lengths(vocab) for vocab in self._spellings]
        self._by_word = _splits_at_word_boundaries(self._a) and not any(
            SPACE_MARKER in p.lstrip(SPACE_MARKER) for p in pieces
        )
        self._known = self._encode_singly(pa.array([], pa.string()))

    def encode(self, texts: pa.StringArray) -> list[pa.ListArray]:
        """Return the token ids of the texts from both tokenizers."""
        units, bounds = _split_into_units(texts, self._by_word)
        dict_encoded = units.dictionary_encode()
        indices = self._look_up(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        is_lossless = self._known["faithful"].to_numpy(zero_copy_only=False)[indices]
        is_valid = np.logical_and.reduceat(is_lossless, bounds[:-1]) & (
            _byte_lengths(texts) > 0
        )
        indices, bounds = indices[
            np.repeat(is_valid, np.diff(bounds))
        ], sizes_to_bounds(np.diff(bounds) * is_valid)
        id_lists = (self._known[side].take(indices) for side in "ab")
        return [
            pa.ListArray.from_arrays(ids.offsets.take(bounds), ids.values)
            for ids in id_lists
        ]

    def _look_up(self, units: pa.StringArray) -> np.ndarray:
        """Return the cache row index of each distinct unit, encoding and caching any misses."""
        if len(self._known) > MAX_REMEMBERED_UNITS or not self._by_word:
            # Frequent words tend to be cached early, so keep the older half when evicting.
            self._known = self._known[: self._by_word * MAX_REMEMBERED_UNITS // 2]
        hits = pc.index_in(self._known["unit"], units)
        indices = np.full(len(units), -1)
        indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(indices < 0)
        joinable = _ends_in_word(units.take(misses)) & self._by_word
        batches = np.split(
            misses[joinable],
            np.arange(_UNITS_PER_CALL, joinable.sum(), _UNITS_PER_CALL),
        )
        indices[np.concatenate([*batches, misses[~joinable]])] = len(
            self._known
        ) + np.arange(len(misses))
        encoded = (self._encode_joined(units.take(batch)) for batch in batches)
        self._known = pa.concat_batches(
            [self._known, *encoded, self._encode_singly(units.take(misses[~joinable]))]
        )
        return indices

    def _encode_joined(self, units: pa.StringArray) -> pa.RecordBatch:
        """Encode concatenated units to reduce tokenizer calls, then map tokens back to units by byte offset.

        Falls back to encoding the units individually if any of them fails to round-trip.
        """
        unit_offsets = sizes_to_bounds(_byte_lengths(units))
        texts = _resplit_at_offsets(
            units, np.append(unit_offsets[:-1:_UNITS_PER_TEXT], unit_offsets[-1])
        )
        id_lists = []
        for ids, lengths in zip(self._tokenize(texts), self.byte_lengths):
            token_offsets = sizes_to_bounds(lengths[ids.values.to_numpy()])
            id_lists.append(
                to_lists(ids.values, np.searchsorted(token_offsets[:-1], unit_offsets))
            )
        entries = self._entries(units, *id_lists)
        return (
            self._encode_singly(units) if entries["faithful"].false_count else entries
        )

    def _encode_singly(self, units: pa.StringArray) -> pa.RecordBatch:
        return self._entries(units, *self._tokenize(units))

    def _tokenize(
        self, prefixed_texts: pa.StringArray
    ) -> tuple[pa.ListArray, pa.ListArray]:
        texts = prefixed_texts.to_numpy(zero_copy_only=False).tolist()
        a = [
            encoding.ids
            for encoding in self._a.encode_batch_fast(texts, add_special_tokens=False)
        ]
        return pa.array(a, _ID_LIST_TYPE), pa.array(
            self._b.encode([text[1:] for text in texts], num_threads=1), _ID_LIST_TYPE
        )

    def _entries(
        self, units: pa.StringArray, a: pa.ListArray, b: pa.ListArray
    ) -> pa.RecordBatch:
        decoded = (
            _decode_to_bytes(ids, vocab) for ids, vocab in zip((a, b), self._spellings)
        )
        is_lossless = pc.and_(
            *(pc.equal(side, units.cast(pa.binary())) for side in decoded)
        )
        return pa.record_batch({"unit": units, "a": a, "b": b, "faithful": is_lossless})


def _split_into_units(
    texts: pa.StringArray, by_word: bool
) -> tuple[pa.StringArray, np.ndarray]:
    """Prefix each text with a space and, if `by_word`, split before every non-final space that follows a word."""
    prefixed_texts = pc.binary_join_element_wise("", texts, " ")
    text_offsets = sizes_to_bounds(_byte_lengths(prefixed_texts))
    is_boundary = np.zeros(text_offsets[-1] + 1, bool)
    if by_word:
        spaces = np.flatnonzero(
            np.frombuffer(prefixed_texts.buffers()[2], np.uint8, text_offsets[-1])
            == ord(" ")
        )
        is_boundary[spaces[1:]] = _ends_in_word(
            _resplit_at_offsets(prefixed_texts, spaces)
        )
        is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    unit_offsets = np.flatnonzero(is_boundary)
    return _resplit_at_offsets(prefixed_texts, unit_offsets), np.searchsorted(
        unit_offsets, text_offsets
    )


def _resplit_at_offsets(strings: pa.StringArray, offsets: np.ndarray) -> pa.StringArray:
    """Split the array's data buffer at new byte offsets. The array must be newly built, not a slice."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), strings.buffers()[2]
    )


def _byte_lengths(strings: pa.Array) -> np.ndarray:
    return pc.binary_length(strings).to_numpy()


def _ends_in_word(strings: pa.StringArray) -> np.ndarray:
    return _byte_lengths(pc.utf8_rtrim_whitespace(strings)) == _byte_lengths(strings)


def _splits_at_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_plain = tokenizer.normalizer is None and all(
        token.special for token in added_tokens
    )
    return (
        is_plain
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
    )


def _decode_byte_level_vocab(tokenizer: Tokenizer) -> pa.BinaryArray:
    """Return each token's bytes. Printable bytes are stored as is, and the rest are mapped in order from U+0100."""
    printable = {ord(char) for char in pre_tokenizers.ByteLevel.alphabet()}
    to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in printable), 256)
    )
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return pa.array(
        [token.translate(to_byte).encode("latin-1", "replace") for token in tokens],
        pa.binary(),
    )


def _decode_sentencepiece_vocab(
    model: SentencePieceProcessor, pieces: list[str]
) -> pa.BinaryArray:
    """Return each piece's bytes. Byte-fallback pieces have the form `<0xHH>`."""
    return pa.array(
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(SPACE_MARKER, " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    )


def _decode_to_bytes(ids: pa.ListArray, vocab: pa.BinaryArray) -> pa.BinaryArray:
    return pc.binary_join(
        pa.ListArray.from_arrays(ids.offsets, vocab.take(ids.values)), b""
    )
