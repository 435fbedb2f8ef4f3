"""Fast encoding that matches the ``tokenizers`` library's ids for any tokenizer file."""

import json
import re
from collections.abc import Callable

import tiktoken
from tokenizers import Tokenizer

from riskwatch.llm.chunks import ChunkEncoder, token_bytes
from riskwatch.llm.merges import MergeTable

# The split pattern used by the byte-level pre-tokenizer.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")

# Limit the chunk length: tiktoken's regex engine overflows its stack on a run of a million spaces.
_MAX_FAST_CHUNK_LENGTH = 1000


def library_encoder(source: str) -> ChunkEncoder:
    """Build an encoder from the JSON of a tokenizer file.

    ``tiktoken`` is several times faster and is used where it is guaranteed to give the same ids:
    with a plain byte-level vocabulary, on chunks that have no special tokens and use only the Latin
    blocks, whose letters are classified consistently across Unicode versions.
    """
    definition = json.loads(source)
    tokenizer = Tokenizer.from_str(source)
    tiktoken_encode = build_tiktoken_encoder(definition)
    special_patterns = [
        re.escape(token["content"]) for token in definition["added_tokens"]
    ]
    needs_fallback = re.compile("|".join([r"[^\x00-\u024f]", *special_patterns])).search

    def encode(chunk: str) -> list[int]:
        if (
            tiktoken_encode
            and len(chunk) <= _MAX_FAST_CHUNK_LENGTH
            and not needs_fallback(chunk)
        ):
            return tiktoken_encode(chunk)
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    return ChunkEncoder(definition, lambda chunks: list(map(encode, chunks)))


def build_tiktoken_encoder(definition: dict) -> Callable[[str], list[int]] | None:
    """Build an equivalent ``tiktoken`` encoder, or return None if its output might differ."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or any(map(model.get, _MODEL_OPTIONS))
        or definition["normalizer"]
    ):
        return None
    if not pre_tokenizer.get("use_regex") or pre_tokenizer["add_prefix_space"]:
        return None
    try:
        if not MergeTable(model).follows_from_vocabulary():
            return None
    except ValueError:
        return None
    ranks = dict(zip(token_bytes(model["vocab"]), model["vocab"].values(), strict=True))
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={},
    ).encode_ordinary
