"""Tokenizer file helpers and an encoder that caches whitespace-delimited chunks per worker."""

import json
import os
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import pre_tokenizers

from riskwatch.llm.batches import to_binary_array, text_bytes
from riskwatch.llm.words import hash_strings

CACHE_BYTES = 12 << 20

_CHUNKS_PER_CALL = 8192

# Normalizers and pre-tokenizers known to process text starting at a space independently of the
# preceding word. These cover the byte-level scheme and the lowercase end-of-word scheme.
_LOCAL_STEPS = {"NFC", "Lowercase"}
_LOCAL_PATTERNS = {r"\s+", r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str | Path) -> str:
    """Return the JSON of a ``tokenizers`` file with truncation and padding disabled."""
    definition = json.loads(Path(path).read_text(encoding="utf-8"))
    return json.dumps(definition | {"truncation": None, "padding": None})


def token_bytes(tokens: Iterable[str]) -> list[bytes]:
    """Convert byte-level tokens to raw bytes.

    Printable bytes represent themselves; the rest are represented by code points from U+0100.
    """
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    unicode_to_byte = dict(
        enumerate([byte for byte in range(256) if chr(byte) not in alphabet], 256)
    )
    return [
        (
            token.translate(unicode_to_byte).encode("latin-1")
            if alphabet.issuperset(token)
            else token.encode()
        )
        for token in tokens
    ]


class ChunkEncoder:
    """Encodes texts in chunks with an LRU cache, calling the encode function only on cache misses.

    Texts are split before each space or line feed that follows a word. If the tokenizer might
    depend on context across those boundaries, each text is treated as a single chunk.
    """

    def __init__(
        self,
        definition: dict,
        encode: Callable[[list[str]], Sequence[Sequence[int]]],
        cache_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode = encode
        self._cache_bytes = cache_bytes
        self._may_cut = _supports_chunking(definition)
        self._chunks = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._hashes = np.empty(0, np.uint64)
        self._idle_for = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = text_bytes(texts)
        is_boundary = (
            _chunk_boundary_mask(data)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(boundaries.searchsorted(offsets)), ids.values
        )

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        """Look up distinct chunks by hash, verify cache hits by text, and encode the misses."""
        hashes = hash_strings(chunks)
        cache_indices = np.full(len(chunks), -1)
        chunk_indices = pc.index_in(self._hashes, pa.array(hashes))
        cache_indices[chunk_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            chunk_indices.is_valid()
        )
        is_cached = pc.equal(
            self._chunks.take(pa.array(cache_indices, mask=cache_indices < 0)), chunks
        )
        misses = pc.indices_nonzero(pc.invert(is_cached.fill_null(False))).to_numpy()

        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        self._add(chunks.take(misses), hashes[misses])
        self._idle_for += 1
        self._idle_for[cache_indices] = 0
        ids = self._ids.take(cache_indices)
        self._evict()
        return ids

    def _add(self, chunks: pa.Array, hashes: np.ndarray) -> None:
        encoded = [
            pa.array(
                self._encode(chunks[start:][:_CHUNKS_PER_CALL].to_pylist()),
                self._ids.type,
            )
            for start in range(0, len(chunks), _CHUNKS_PER_CALL)
        ]
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._hashes = np.append(self._hashes, hashes)
        self._idle_for = np.pad(self._idle_for, (0, len(chunks)))

    def _evict(self) -> None:
        """When the cache overflows, evict least recently used chunks down to 75% of capacity."""
        sizes = pc.binary_length(self._chunks).to_numpy()
        if sizes.sum() > self._cache_bytes:
            order = np.argsort(self._idle_for, kind="stable")
            retained = np.sort(order[sizes[order].cumsum() <= 0.75 * self._cache_bytes])
            self._ids, self._chunks = self._ids.take(retained), self._chunks.take(
                retained
            )
            self._hashes, self._idle_for = (
                self._hashes[retained],
                self._idle_for[retained],
            )


def _chunk_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where a space or line feed follows non-whitespace."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    suffixes = data[multibyte_ends - 1].astype(np.int32) << 8 | data[multibyte_ends]
    is_boundary[multibyte_ends + 1] = ~np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)
    return is_boundary


def _supports_chunking(definition: dict) -> bool:
    def is_local_step(step: dict) -> bool:
        if step["type"] == "Sequence":
            return all(
                map(
                    is_local_step,
                    step.get("normalizers") or step.get("pretokenizers", []),
                )
            )
        if step["type"] == "ByteLevel":
            splits_words = step["use_regex"] or step is not definition["pre_tokenizer"]
            return splits_words and not step["add_prefix_space"]
        pattern = step.get("pattern", {}).get("Regex")
        return step["type"] in _LOCAL_STEPS or pattern in _LOCAL_PATTERNS

    def is_chunk_safe_token(token: dict) -> bool:
        has_space = token["content"].split() != [token["content"]]
        return not (has_space or token["lstrip"] or token["rstrip"])

    steps = [
        definition[name] for name in ("normalizer", "pre_tokenizer") if definition[name]
    ]
    has_pre_tokenizer = definition["pre_tokenizer"] is not None
    return (
        has_pre_tokenizer
        and all(map(is_local_step, steps))
        and all(map(is_chunk_safe_token, definition["added_tokens"]))
    )
