"""Encode text as token ids using a `tokenizers` file."""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Pre-tokenization pattern that a byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"(?:'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Encoder:
    """Encode untruncated text to the ids of `Tokenizer.encode(text, add_special_tokens=False)`.

    The file is read on the driver and broadcast, so executors need no local copy. A plain
    byte-level BPE runs on tiktoken, which produces the same ids in a tenth of the time.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        text = Path(tokenizer_file).read_text("utf-8")
        config = json.loads(text)
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._shared = spark.sparkContext.broadcast((text, _merge_ranks(config)))
        vocabulary = config["model"]["vocab"]
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        self.largest_id = max([*ids, *self._special.values()])

    def __call__(self, text: str) -> np.ndarray:
        if self._quick is not None:
            try:
                return self._quick.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                pass  # tiktoken's regex overflows its stack on about a million consecutive spaces.
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _quick(self) -> tiktoken.Encoding | None:
        if (ranks := self._shared.value[1]) is None:
            return None
        return tiktoken.Encoding(
            "own",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._special,
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._shared.value[0])
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, or return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        and len(added_tokens) <= 1
    )
    if not is_plain_bpe:
        return None
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(0x100 + index): byte for index, byte in enumerate(non_printable)
    }
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"].get(token) for token in (*char_to_byte, *merged)]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        bytes(map(char_to_byte.get, token)): id_
        for token, id_ in zip((*char_to_byte, *merged), ids)
    }
