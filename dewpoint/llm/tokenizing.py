"""Token ids of texts, by a tokenizer file of the `tokenizers` library."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dewpoint.llm.words import hash_slices, to_utf8_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 40 << 20
_PIECES_PER_CALL = 4096


class Encoder:
    """Gives the ids that the tokenizer gives, without special tokens added.

    A plain byte-level tokenizer never merges across the end of a word. Its texts are therefore cut
    there, and a piece that was seen lately is not encoded again. Broadcast an encoder, so that
    each worker keeps its tokenizer and that memory from task to task.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._by_word = _preserves_word_boundaries(json.loads(self._definition))
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as the bytes of an array of `ID_TYPE`; a null text has none."""
        data, bounds = to_utf8_bytes(texts)
        cuts = _word_ends(data, bounds) if self._by_word else bounds
        pieces = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, *map(pa.py_buffer, (cuts, data))
        )
        pieces = pieces.dictionary_encode()
        ids = self._look_up(pieces.dictionary.cast(pa.string())).take(pieces.indices)
        firsts = np.searchsorted(cuts, bounds).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(firsts, ids), b"")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _forget(self) -> None:
        """The memory is `_pieces` with their `_ids`, and their `_rows` in order of `_hashes`."""
        self._pieces, self._ids = pa.array([""]), pa.array([b""])
        self._hashes, self._rows = np.zeros(1, np.uint64), np.zeros(1, np.int32)

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        data, bounds = to_utf8_bytes(pieces)
        hashes = hash_slices(data, bounds[:-1], bounds[1:])
        places = np.searchsorted(self._hashes, hashes, "right")
        rows = self._rows[places - 1]

        new = np.flatnonzero(pc.not_equal(self._pieces.take(rows), pieces))
        new = new[np.argsort(hashes[new])]
        rows[new] = len(self._pieces) + np.arange(len(new))
        unseen = list(
            map(pieces.take, np.array_split(new, len(new) // _PIECES_PER_CALL + 1))
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_anew, unseen)])
        self._pieces = pa.concat_arrays([self._pieces, *unseen])
        self._hashes = np.insert(self._hashes, places[new], hashes[new])
        self._rows = np.insert(self._rows, places[new], rows[new])
        return self._ids.take(rows)

    def _encode_anew(self, pieces: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            pieces.to_pylist(), add_special_tokens=False
        )
        lists = pa.array(
            [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
        )
        offsets = pa.py_buffer(lists.offsets.to_numpy() * TOKEN_ID_DTYPE.itemsize)
        ids = pa.py_buffer(lists.values.to_numpy().astype(TOKEN_ID_DTYPE))
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, offsets, ids])


def _preserves_word_boundaries(definition: dict) -> bool:
    splitter = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space", True)
        and not any(
            token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
            for token in definition.get("added_tokens", [])
        )
    )


def _word_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The `bounds`, and each place where a word surely ends before a space, full stop or comma."""
    cuts = np.zeros(len(data) + 1, bool)
    cuts[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # Beyond ASCII, white space has two bytes and starts with C2, or three and starts with E1 to E3.
    cuts[2:] &= data[:-1] != 0xC2
    cuts[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    cuts[1:-1] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & after_letter
    cuts[bounds] = True
    return np.flatnonzero(cuts)
