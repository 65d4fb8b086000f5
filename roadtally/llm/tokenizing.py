"""Batch tokenization that encodes each distinct word once and caches its token ids."""

import json
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roadtally.llm import arrays
from roadtally.llm.arrays import Texts, byte_class

_GRAPHIC = byte_class(rb"[!-~]")
_ALPHANUMERIC = byte_class(rb"[0-9A-Za-z]")
# ASCII letters and digits, plus the lead bytes of UTF-8 ranges that contain no whitespace.
_WORD_START = byte_class(rb"[0-9A-Za-z\xC3-\xE0\xE4-\xF4]")
_PUNCTUATION = b'.,;:!?)"'
_PIECES_PER_CALL = 256
_PIECES_PER_CHUNK = 1 << 15
# The cache of pieces and their token ids stops growing once it reaches this size.
MEMORY_BYTES = 48 << 20


class BatchEncoder:
    """Encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A byte-level pre-tokenizer splits before every space that has non-whitespace on at least one side, between a word
    and its punctuation, and around a newline that precedes a word. Texts are split into pieces at these boundaries,
    and only distinct, uncached pieces are sent to the tokenizer. Other tokenizer types fall back to whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        self.token_bytes = _token_byte_lengths(config)
        # Added tokens must not be split, so their characters never trigger a split.
        reserved = "".join(
            token["content"] for token in config["added_tokens"]
        ).encode()
        self.punctuation = bytes(
            value in _PUNCTUATION and value not in reserved for value in range(256)
        )
        self.word_start = _WORD_START if reserved.isascii() else _ALPHANUMERIC
        self.cuts_lines = b"\n" not in reserved
        self.known_pieces = pa.chunked_array([[]], pa.binary())
        self.known_ids = pa.chunked_array([[]], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary UTF-8 texts, returning a flat array of token ids and each text's offsets into it."""
        if self.token_bytes is None:
            return self._encode_each(texts)
        flat = Texts.of(texts)
        piece_offsets = self._cuts(flat)
        pieces = arrays.binary_array(flat.raw, piece_offsets).dictionary_encode()
        encoded = self._ids_of(pieces.dictionary).take(pieces.indices)
        text_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(piece_offsets, flat.bounds)
        ]
        return encoded.values.to_numpy(), text_offsets.astype(np.int64)

    def _cuts(self, flat: Texts) -> np.ndarray:
        """Return the byte offsets of the piece boundaries."""
        starts_word = np.append(flat.flags(self.word_start), False)
        is_boundary = np.zeros(len(flat.raw) + 1, bool)
        # Do not treat a text's trailing whitespace as preceding the next text's first word.
        starts_word[flat.bounds] = False
        is_boundary[1:-2] = (flat.data[1:-1] == ord(" ")) & (
            flat.flags(_GRAPHIC)[:-2] | starts_word[2:-1]
        )
        is_boundary[1:-1] |= (
            flat.flags(_ALPHANUMERIC)[:-1] & flat.flags(self.punctuation)[1:]
        )
        if self.cuts_lines:
            newlines = np.flatnonzero(flat.data[:-1] == ord("\n"))
            newlines = newlines[starts_word[newlines + 1]]
            is_boundary[newlines] = is_boundary[newlines + 1] = True
        is_boundary[flat.bounds] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return a list of token ids for each distinct piece, encoding only the cache misses."""
        positions = pc.index_in(self.known_pieces, pieces)
        cached_ids = self.known_ids.filter(positions.is_valid())
        indices = np.full(len(pieces), -1)
        indices[positions.drop_null().to_numpy()] = np.arange(len(cached_ids))
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(cached_ids) + np.arange(len(misses))
        new_pieces = pieces.take(misses)
        new_ids = arrays.list_array(*self._encode_pieces(new_pieces))
        if self.known_pieces.nbytes + self.known_ids.nbytes < MEMORY_BYTES:
            self.known_pieces = _append_chunked(self.known_pieces, new_pieces)
            self.known_ids = _append_chunked(self.known_ids, new_ids)
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(indices)

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [
            np.array(encode([text.decode()])[0].ids, np.uint32)
            for text in texts.to_pylist()
        ]
        return np.concatenate([np.zeros(0, np.uint32), *ids]), arrays.offsets(
            list(map(len, ids))
        )

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces, concatenating those that meet at a safe boundary into a single tokenizer call.

        Token byte lengths are used to map the ids back to their pieces. A word with no leading space is prefixed with
        a newline to create a safe boundary, and the newline token is dropped afterwards.
        """
        flat = Texts.of(pieces)
        starts = flat.bounds[:-1]
        starts_word = np.append(flat.flags(self.word_start), False)
        needs_newline = starts_word[starts] & self.cuts_lines
        is_beside_word = flat.flags(_GRAPHIC)[starts - 1] | (
            starts_word[starts + 1] & (np.diff(flat.bounds) > 1)
        )
        is_call_boundary = np.arange(len(flat.bounds)) % _PIECES_PER_CALL == 0
        is_call_boundary[:-1] |= ~(
            needs_newline | ((flat.data[starts] == ord(" ")) & is_beside_word)
        )
        is_call_boundary[-1] = True
        padded = np.insert(flat.data, starts[needs_newline], ord("\n"))
        bounds = flat.bounds + arrays.offsets(needs_newline)
        ids, _ = self._encode_each(
            arrays.binary_array(padded.tobytes(), bounds[is_call_boundary])
        )
        token_offsets = np.searchsorted(arrays.offsets(self.token_bytes[ids]), bounds)
        return np.delete(
            ids, token_offsets[:-1][needs_newline]
        ), token_offsets - arrays.offsets(needs_newline)


def _append_chunked(values: pa.ChunkedArray, new_values: pa.Array) -> pa.ChunkedArray:
    """Return ``values`` with ``new_values`` appended. Only the last chunk is copied, and only while it is small."""
    *full_chunks, last_chunk = values.chunks
    tail = (
        [pa.concat_arrays([last_chunk, new_values])]
        if len(last_chunk) < _PIECES_PER_CHUNK
        else [last_chunk, new_values]
    )
    return pa.chunked_array(full_chunks + tail)


def _token_byte_lengths(definition: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if the tokenizer is not a plain byte-level BPE."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_plain_bpe = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition.get("normalizer"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            " " in token["content"] or token["content"][0].isalnum()
            for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    lengths |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    table = np.zeros(max(lengths) + 1, np.int32)
    table[list(lengths)] = list(lengths.values())
    return table
