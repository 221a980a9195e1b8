"""Encode text as token ids using a Hugging Face `tokenizers` JSON file."""

import json
import os
from functools import cached_property
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

# Pre-tokenisation regex used by byte-level BPE tokenizers.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LONG_RUN = 512


def get_tokenizer_path(
    filename: str = "byte_bpe_50k.json", directory: str | None = None
) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / filename


class Encoder:
    """Text encoder that returns the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Plain byte-level BPE tokenizers use `tiktoken`, which is several times faster. Texts fall back
    to `tokenizers` if they contain special tokens, or very long words or whitespace runs, on
    which `tiktoken` takes quadratic time.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        self._special = [token["content"] for token in config["added_tokens"]]
        self._fast = (
            _to_tiktoken_encoding(config["model"]["vocab"])
            if _is_plain_byte_level(config)
            else None
        )

    def encode(self, text: str) -> list[int]:
        if self._fast and self._is_ordinary(text):
            return self._fast.encode_ordinary(text)
        return self._general.encode_batch_fast([text], add_special_tokens=False)[0].ids

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _is_ordinary(self, text: str) -> bool:
        starts = range(0, len(text) - _LONG_RUN, _LONG_RUN)
        chunks = (text[start : start + _LONG_RUN] for start in starts)
        return not any(token in text for token in self._special) and all(
            " " in chunk and not chunk.isspace() for chunk in chunks
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a byte-level BPE that uses only the standard regex and has ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    if (
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or model.get("dropout")
    ):
        return False
    ids = [
        model["vocab"].get("".join(merge).replace(" ", ""), -1)
        for merge in model["merges"]
    ]
    return ids == sorted(set(ids) - {-1})


def _to_tiktoken_encoding(vocabulary: dict[str, int]) -> tiktoken.Encoding:
    """Build a `tiktoken` encoding from a byte-level BPE vocabulary.

    The vocabulary stores unprintable bytes as code points from 256 up, so these are mapped back.
    """
    unprintable = [
        code for code in range(256) if code == 32 or not chr(code).isprintable()
    ]
    byte_decoder = dict(enumerate(unprintable, start=256))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )
