"""Encode text to token ids using a ``tokenizers`` JSON definition.

For a plain byte-level BPE tokenizer, the merges are also loaded into ``tiktoken`` (if installed), which is several
times faster. This fast path is only used for text on which the two libraries agree; everything else falls back to
``tokenizers``.
"""

import json
import re
from collections.abc import Callable, Sequence
from functools import cache
from importlib import import_module
from importlib.util import find_spec

import numpy as np
from tokenizers import Tokenizer

ID_BYTES = 4

# Byte-level pre-tokenization pattern. These tokenizers also split off the last character of a whitespace run; that is
# handled separately because a lookahead would require a much slower regex engine.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
)
_BEFORE_LAST_SPACE = re.compile(r"(?<=\s)(?=\s\S)", re.ASCII)
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = [
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]
_ASCII = bytes(range(128))
_WHITESPACE_MASK_TABLE = bytes(
    32 if bytes([byte]).isspace() else 0 for byte in range(256)
)
_LONG_RUNS = (b" " * 1_000, b"\0" * 1_000)


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return np.asarray(ids, "<u4").tobytes()


def load_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """Return a function that encodes text to packed token ids, without truncating or adding special tokens."""

    @cache
    def get_tokenizer() -> Tokenizer:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    config = json.loads(tokenizer_json)
    fast_encoder = (
        _build_fast_encoder(config["model"])
        if _is_plain_byte_level(config) and find_spec("tiktoken")
        else None
    )
    added_tokens = [token["content"] for token in config["added_tokens"]]

    def encode(text: str) -> bytes:
        if (
            fast_encoder
            and _is_tiktoken_safe(text)
            and not any(token in text for token in added_tokens)
        ):
            return pack_ids(fast_encoder(text))
        return pack_ids(get_tokenizer().encode(text, add_special_tokens=False).ids)

    return encode


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_standard_split = (
        pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
    )
    return (
        is_standard_split
        and model.get("type") == "BPE"
        and not config["normalizer"]
        and not any(map(model.get, unsupported_options))
    )


def _build_fast_encoder(model: dict) -> Callable[[str], np.ndarray]:
    tokens = list(
        dict.fromkeys(
            [
                *_BYTE_TO_UNICODE,
                *("".join(pair).replace(" ", "") for pair in model["merges"]),
            ]
        )
    )
    unicode_to_byte = {ord(char): byte for byte, char in enumerate(_BYTE_TO_UNICODE)}
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for rank, token in enumerate(tokens)
    }
    encoding = import_module("tiktoken").Encoding(
        "merges", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rank_to_id = np.array([model["vocab"][token] for token in tokens], "<u4")

    def encode(text: str) -> np.ndarray:
        chunks = (
            _BEFORE_LAST_SPACE.split(text)
            if b"  " in text.encode().translate(_WHITESPACE_MASK_TABLE)
            else [text]
        )
        return rank_to_id[
            np.concatenate(
                [
                    encoding.encode_to_numpy(chunk, disallowed_special=())
                    for chunk in chunks
                ]
            )
        ]

    return encode


def _is_tiktoken_safe(text: str) -> bool:
    """Check whether the text can use the ``tiktoken`` fast path.

    The libraries may split unassigned code points differently, and ``tiktoken`` can fail on very long runs of
    whitespace or non-whitespace.
    """
    utf8_bytes = text.encode()
    whitespace_mask = utf8_bytes.translate(_WHITESPACE_MASK_TABLE)
    return utf8_bytes.translate(None, _ASCII).decode().isprintable() and not any(
        run in whitespace_mask for run in _LONG_RUNS
    )
