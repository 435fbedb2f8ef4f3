"""Byte-pair encoding and decoding that match the output of the ``tokenizers`` library.

The library only handles normalisation and pre-tokenization, so that its Unicode tables apply. Words
are encoded by ``MergeTable``, and ids are decoded by Arrow kernels. There is no shuffle. The
tokenizer file is read on the driver and sent to each worker once.
"""

import json
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskwatch.llm.batches import map_texts, lengths_to_offsets, cache_per_worker
from riskwatch.llm.chunks import ChunkEncoder, read_tokenizer, token_bytes
from riskwatch.llm.merges import MergeTable
from riskwatch.llm.tables import doc_id, select_id_and_text

_UNSUPPORTED_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def encode(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Encode each document as ``token_ids``, without truncation, padding or added special tokens.

    Special token strings in the text map to their token ids. Null or empty text yields no ids.
    Returns one row per input row, even for null or duplicate document ids, and drops other
    columns. Raises ``ValueError`` unless the file describes a plain byte-level BPE.
    """
    get_codec = _get_worker_codec(docs, tokenizer)
    return map_texts(
        select_id_and_text(docs),
        lambda texts: {"token_ids": get_codec().encode(texts)},
        "token_ids array<int>",
    )


def decode(encoded: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and the ``decoded`` text with special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    get_codec = _get_worker_codec(encoded, tokenizer)

    @F.arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return get_codec().decode(token_ids)

    return encoded.select(doc_id(), decode_udf("token_ids").alias("decoded"))


def round_trip(docs: DataFrame, tokenizer: str | Path) -> DataFrame:
    """Encode and decode in a single Python pass, returning ``token_ids`` and ``decoded``."""
    get_codec = _get_worker_codec(docs, tokenizer)

    def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
        token_ids = get_codec().encode(texts)
        return {"token_ids": token_ids, "decoded": get_codec().decode(token_ids)}

    return map_texts(
        select_id_and_text(docs),
        encode_and_decode,
        "token_ids array<int>, decoded string",
    )


def _get_worker_codec(df: DataFrame, tokenizer: str | Path) -> Callable[[], "Codec"]:
    source = read_tokenizer(tokenizer)
    _validate_tokenizer_options(json.loads(source))
    return cache_per_worker(df.sparkSession, Codec, source)


def _validate_tokenizer_options(definition: dict) -> None:
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        definition["pre_tokenizer"]
    ):
        raise ValueError("The tokenizer is not a byte-level BPE")
    options = [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
    options += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[name] for token in added_tokens)
    ]
    if definition["decoder"] and definition["decoder"]["type"] != "ByteLevel":
        options.append(definition["decoder"]["type"])
    if options:
        raise ValueError(
            f"The tokenizer uses unsupported options: {', '.join(options)}"
        )


class Codec:
    """Encodes and decodes Arrow arrays on a single worker."""

    def __init__(self, source: str) -> None:
        definition = json.loads(source)
        tokenizer = Tokenizer.from_str(source)
        self._normalise = (
            tokenizer.normalizer.normalize_str if definition["normalizer"] else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merges = MergeTable(definition["model"])
        self._chunks = ChunkEncoder(definition, self._encode_chunks)

        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        tokens = definition["model"]["vocab"] | self._special
        self._is_byte_level = definition["decoder"] is not None
        self._known_ids = pa.array(tokens.values(), pa.int64())
        self._pieces = pa.array(
            token_bytes(tokens) if self._is_byte_level else list(tokens)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return self._chunks.encode(texts)

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode token bytes as UTF-8, or join the tokens with spaces if no decoder is defined."""
        indices = pc.index_in(token_ids.flatten().cast(pa.int64()), self._known_ids)
        list_offsets = lengths_to_offsets(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        offsets = lengths_to_offsets(indices.is_valid().to_numpy(zero_copy_only=False))[
            list_offsets
        ]
        pieces = pa.ListArray.from_arrays(
            offsets, self._pieces.take(indices.drop_null())
        )
        if not self._is_byte_level:
            return pc.binary_join(pieces, " ")
        joined = pc.binary_join(pieces, b"").to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    def _encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        parts = [self._parts(chunk) for chunk in chunks]
        words = [
            part for part in set(chain.from_iterable(parts)) if isinstance(part, str)
        ]
        ids = {token: [token] for token in self._special.values()}
        ids.update(zip(words, self._merges.encode(words), strict=True))
        return [
            [token for part in chunk_parts for token in ids[part]]
            for chunk_parts in parts
        ]

    def _parts(self, chunk: str) -> list[str | int]:
        """Split a chunk into words (in the byte-level alphabet) and special token ids."""
        parts = []
        for index, piece in enumerate(self._around_special.split(chunk)):
            if index % 2:
                parts.append(self._special[piece])
            else:
                parts += [word for word, _ in self._split(self._normalise(piece))]
        return parts
