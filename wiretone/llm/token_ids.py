"""Encode text blocks to token IDs inside Spark tasks, using a `tokenizers` JSON definition."""

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from wiretone.llm.blocks import TextBlock, binary_array
from wiretone.llm.word_split import SPLIT_PATTERN, decoded, find_word_boundaries

TOKEN = np.dtype("<u4")

_PLAIN_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
# A byte-level vocabulary maps these bytes to themselves, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class BlockEncoder:
    """Encodes full texts to token IDs without adding special tokens.

    A plain byte-level BPE encodes each word independently and ranks merges by token ID. For such models, each distinct
    word in a block is encoded once with tiktoken, which produces the same IDs much faster.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        needs_fallback = self._needs_tokenizer(block)
        is_boundary = np.zeros(len(block.data) + 1, bool)
        is_boundary[find_word_boundaries(block)] = True
        is_boundary[:-1] &= np.repeat(~needs_fallback, np.diff(block.offsets))
        is_boundary[block.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = binary_array(block.data, boundaries).dictionary_encode()
        fallback_indices = set(
            chunks.indices.filter(
                needs_fallback[block.owners(boundaries[:-1])]
            ).to_pylist()
        )
        ids = [
            (
                self._tokenizer.encode(text, add_special_tokens=False).ids
                if index in fallback_indices
                else self._merger.encode_ordinary(text)
            )
            for index, text in enumerate(decoded(chunks.dictionary))
        ]
        encoded = pa.array(ids, pa.large_list(pa.uint32())).take(chunks.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, block.offsets)],
        )

    def _needs_tokenizer(self, block: TextBlock) -> np.ndarray:
        """Flag texts that cannot use tiktoken: those containing an added token, or all if the model is unsupported."""
        added = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        return np.array(
            [
                not self._merger or any(token in text for token in added)
                for text in block.array.to_pylist()
            ]
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default because each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding | None:
        config = json.loads(self._definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain_bpe = (
            not config["normalizer"]
            and not any(map(model.get, _MODEL_OPTIONS))
            and "merges" in model
        )
        if not is_plain_bpe or any(
            pre_tokenizer.get(name) != value
            for name, value in _PLAIN_PRE_TOKENIZER.items()
        ):
            return None
        non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
        byte_decoder = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
            enumerate(non_printable, 0x100)
        )
        tokens = [
            *map(chr, byte_decoder),
            *("".join(merge).replace(" ", "") for merge in model["merges"]),
        ]
        ids = [model["vocab"].get(token) for token in tokens]
        if None in ids or ids[len(byte_decoder) :] != sorted(
            set(ids[len(byte_decoder) :])
        ):
            return None
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in zip(tokens, ids)
        }
        return tiktoken.Encoding(
            "words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
