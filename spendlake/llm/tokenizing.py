"""Batch tokenization using a byte-level BPE file from the `tokenizers` library.

These tokenizers split text into pre-tokens and never merge across them. A space or newline followed
by a visible character always starts a pre-token. The spans between those boundaries, called
segments here, are mostly single words, so each distinct segment is encoded once and cached.
"""

import json
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer, pre_tokenizers

from spendlake.llm.arrays import to_binary_array, lengths_to_offsets, get_string_buffers
from spendlake.llm.words import hash_words

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_TYPE = np.dtype("<u4")

# Number of characters, starting at a position, that determine whether it is a segment boundary.
BOUNDARY_CHARS = 2

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_CACHE_BYTES = 32 * 2**20
# The byte-level pre-tokenization pattern, reduced to the cases needed for short words.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
)
_SHORT_WORD_PATTERN = r"^[ \n][!-~\x{C0}-\x{52F}]{1,64}$"


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return `path` if given, otherwise the default tokenizer file in `TOKENIZER_DIR`."""
    if path:
        return path
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass a tokenizer file, or name its folder in TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class EncodedBatch(NamedTuple):
    """Token ids for a batch of texts. Segment offsets are relative to the start of the batch."""

    ids: np.ndarray
    token_offsets: np.ndarray
    byte_offsets: np.ndarray
    first_segments: np.ndarray


class SegmentEncoder:
    """Caching encoder whose ids match tokenizing whole texts without adding special tokens."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_plain = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if not is_plain or pre_tokenizer.add_prefix_space or self._tokenizer.normalizer:
            raise ValueError(f"{path} is not a plain byte-level tokenizer")

        self._opens_segment = np.arange(256) > ord(" ")
        self._opens_segment[_MULTIBYTE_SPACE_LEAD_BYTES] = False
        # Added tokens are extracted first, which changes how the preceding whitespace is split.
        self._added = list(
            map(str, self._tokenizer.get_added_tokens_decoder().values())
        )
        self._opens_segment[
            [added_token.encode()[0] for added_token in self._added]
        ] = False
        self._short_words = _ShortWordEncoder(path)
        self._cache = _SegmentCache()

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode a batch of texts, which must not contain nulls."""
        data, text_offsets = get_string_buffers(texts)
        is_start = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_start[spaces] = self._opens_segment[data[spaces + 1]]
        # Ignore the lookahead from a text's last character, since it reads into the next text.
        is_start[text_offsets - 1] = False
        is_start[text_offsets] = True
        byte_offsets = np.flatnonzero(is_start)

        segments = to_binary_array(data, byte_offsets).dictionary_encode()
        distinct_encodings = self._look_up(segments.dictionary)
        ids, id_offsets = get_string_buffers(distinct_encodings.take(segments.indices))
        token_offsets = id_offsets // TOKEN_TYPE.itemsize
        first_segments = np.searchsorted(byte_offsets, text_offsets)
        return EncodedBatch(
            ids.view(TOKEN_TYPE), token_offsets, byte_offsets, first_segments
        )

    def _look_up(self, segments: pa.Array) -> pa.Array:
        if self._cache.segments.nbytes + self._cache.ids.nbytes > _CACHE_BYTES:
            self._cache = _SegmentCache()
        entries = self._cache.find(segments)
        misses = np.flatnonzero(entries < 0)
        uncached = segments.take(misses).cast(pa.string())
        is_short = np.array(pc.match_substring_regex(uncached, _SHORT_WORD_PATTERN))
        for added_token in self._added:
            is_short &= ~np.array(pc.match_substring(uncached, added_token))
        for mask, encode in (is_short, self._short_words.encode), (
            ~is_short,
            self._encode_any,
        ):
            subset = uncached.filter(mask)
            entries[misses[mask]] = self._cache.add(
                subset.cast(pa.binary()), encode(subset)
            )
        return self._cache.ids.take(entries)

    def _encode_any(self, segments: pa.Array) -> pa.Array:
        texts = segments.to_pylist()
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return pa.array(
            [np.array(e.ids, TOKEN_TYPE).tobytes() for e in encodings], pa.binary()
        )


class _ShortWordEncoder:
    """Applies the tokenizer file's BPE merges with tiktoken, which is 4x faster on short words."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # Printable bytes map to themselves; the rest map to code points from 256 upward.
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        printable_first = sorted(range(256), key=lambda byte: chr(byte) not in alphabet)
        char_to_byte = dict(zip(alphabet, printable_first))
        merged = ("".join(pair).replace(" ", "") for pair in model["merges"])
        tokens = list(dict.fromkeys([*alphabet, *merged]))
        ranks = {
            bytes(map(char_to_byte.get, token)): rank
            for rank, token in enumerate(tokens)
        }
        self._merger = Encoding(
            path, pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._ids = np.array([model["vocab"][token] for token in tokens], TOKEN_TYPE)
        self._lengths = np.array(list(map(len, tokens)))

    def encode(self, words: pa.Array) -> pa.Array:
        data, offsets = get_string_buffers(words)
        ranks = self._merger.encode_to_numpy(data.tobytes().decode())
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._lengths[ranks]), offsets
        )
        return to_binary_array(self._ids[ranks], token_offsets * TOKEN_TYPE.itemsize)


class _SegmentCache:
    """Cache of token ids by segment. Lookups search by hash, then compare the full segment."""

    def __init__(self):
        self.segments = self.ids = pa.array([b""])
        # Entry 0 is a sentinel with the maximum hash, which keeps every search in bounds.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._entries = np.array([0])

    def find(self, segments: pa.Array) -> np.ndarray:
        entries = self._entries[np.searchsorted(self._hashes, hash_words(segments))]
        return np.where(pc.equal(self.segments.take(entries), segments), entries, -1)

    def add(self, segments: pa.Array, ids: pa.Array) -> np.ndarray:
        entries = len(self.ids) + np.arange(len(ids))
        hashes = hash_words(segments)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, positions, hashes[order])
        self._entries = np.insert(self._entries, positions, entries[order])
        self.segments = pa.concat_arrays([self.segments, segments])
        self.ids = pa.concat_arrays([self.ids, ids])
        return entries
