"""Load a byte-level BPE tokenizer file into arrays that can be shipped to Spark tasks."""

from __future__ import annotations

import json
import os
import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from crossfoot.llm.segments import (
    find_sorted,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    slice_by_size,
    to_binary_array,
    to_list_array,
)
from crossfoot.llm.tasks import slice_texts
from crossfoot.llm.words import to_code_points

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Sample text used to detect pre-tokenizers whose words can span a whitespace boundary.
_PROBE_TEXT = "It's  one,\n\n two.\n3 4   é \t!\n"

# Most chunks consist of a space, Latin letters and an optional comma or period.
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_SIMPLE_CHUNK_PATTERN = re.compile(f"( [{_LATIN_LETTERS}]+)([.,])?")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def split_before_whitespace(texts: pa.Array) -> pa.ListArray:
    """Split each text before every space or line feed that ends a word. The chunks can be tokenized independently."""
    data, text_offsets = from_binary_array(texts, np.uint8)
    is_boundary = np.append((data == ord(" ")) | (data == ord("\n")), True)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    is_boundary[1:] &= data > ord(" ")
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        to_binary_array(data, boundaries).view(pa.string()),
        np.searchsorted(boundaries, text_offsets),
    )


class Vocabulary:
    """Tokens and merge rules loaded from a file in the `tokenizers` library format.

    Uses the file's own normalizer, pre-tokenizer and decoder, so Unicode handling matches the library.
    Rejects tokenizers that the pair index cannot encode exactly.
    """

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        model = config["model"]
        token_to_id = tokenizer.get_vocab()
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.decoder = tokenizer.decoder
        self.tokens = pa.array(
            [
                tokenizer.id_to_token(token_id)
                for token_id in range(max(token_to_id.values()) + 1)
            ]
        )

        # Represent each special token as a single placeholder code point outside the byte-level alphabet.
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.stand_ins = {
            token: chr(sys.maxunicode - i) for i, token in enumerate(special_tokens)
        }
        self.special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._check(config)

        # Fast path: pre-tokenize simple chunks with a lookup table (10x faster), provided it matches the library.
        self.spelling = {
            ord(char): "".join(self._words(char)) for char in f"{_LATIN_LETTERS} .,"
        }
        probes = [
            f" {letters}{ending}"
            for letters in (_LATIN_LETTERS, _LATIN_LETTERS[::-1])
            for ending in ("", ".", ",")
        ]
        if any(self._chunk_words(probe) != self._words(probe) for probe in probes):
            self.spelling = None

        suffix = model.get("end_of_word_suffix") or ""
        char_to_ids = {
            char: (token_to_id[char], token_to_id[char + suffix])
            for char in ByteLevel.alphabet()
        }
        char_to_ids |= {
            char: (token_to_id[token], token_to_id[token])
            for token, char in self.stand_ins.items()
        }
        self.letters = np.array(sorted(map(ord, char_to_ids)), np.uint32)
        self.inner_ids, self.final_ids = np.array(
            [char_to_ids[char] for char in sorted(char_to_ids)], np.int32
        ).T

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merges = np.array(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ],
            np.int32,
        )
        left, right, self.merged = merges.reshape(-1, 3).T
        creation_ranks = np.full(len(self.tokens), -1)
        creation_ranks[self.merged] = np.arange(len(pairs))
        if (
            np.maximum(creation_ranks[left], creation_ranks[right])
            >= np.arange(len(pairs))
        ).any():
            raise ValueError(
                "The tokenizer has a merge that uses a token which a later merge makes."
            )
        order = np.argsort(_pack_pair_keys(left, right))
        self.pair_keys = _pack_pair_keys(left, right)[order]
        self.pair_ranks = np.append(order, -1).astype(np.int32)

    def _check(self, config: dict) -> None:
        model = config["model"]
        if model.get("type") != "BPE" or '"ByteLevel"' not in json.dumps(
            config["pre_tokenizer"]
        ):
            raise ValueError("Only byte-level BPE tokenizers are supported.")
        unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
        unsupported += [
            option
            for token in config["added_tokens"]
            for option in _UNSUPPORTED_TOKEN_OPTIONS
            if token[option]
        ]
        if unsupported:
            raise ValueError(
                f"The tokenizer uses options that are not supported: {', '.join(sorted(set(unsupported)))}."
            )
        chunks = split_before_whitespace(pa.array([_PROBE_TEXT])).values.to_pylist()
        if [word for chunk in chunks for word in self._words(chunk)] != self._words(
            _PROBE_TEXT
        ):
            raise ValueError("The tokenizer's words reach across blanks.")

    def _words(self, text: str) -> list[str]:
        if text in self.stand_ins:
            return [self.stand_ins[text]]
        if self.special.search(text):
            return [
                word for part in self.special.split(text) for word in self._words(part)
            ]
        normalized = (
            self.normalizer.normalize_str(text) if self.normalizer is not None else text
        )
        return [word for word, _ in self.splitter.pre_tokenize_str(normalized)]

    def _chunk_words(self, chunk: str) -> list[str]:
        if self.spelling and (match := _SIMPLE_CHUNK_PATTERN.fullmatch(chunk)):
            return [word.translate(self.spelling) for word in match.groups() if word]
        return self._words(chunk)

    def spell(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode chunks as one token id per byte. Return the ids, the word offsets and the chunk offsets."""
        symbols = [np.empty(0, np.int32)]
        word_lengths = [np.empty(0, np.int64)]
        word_counts = []
        for batch_slice in slice_texts(chunks, 1 << 16):
            words_per_chunk = [
                self._chunk_words(chunk) for chunk in chunks[batch_slice].to_pylist()
            ]
            code_points, offsets = to_code_points(
                [word for words in words_per_chunk for word in words], ending=""
            )
            alphabet_indices = np.searchsorted(self.letters, code_points)
            last_positions = offsets[1:] - 1
            token_ids = self.inner_ids[alphabet_indices]
            token_ids[last_positions] = self.final_ids[alphabet_indices[last_positions]]
            symbols.append(token_ids)
            word_lengths.append(np.diff(offsets))
            word_counts += map(len, words_per_chunk)
        word_offsets = lengths_to_offsets(np.concatenate(word_lengths))
        return (
            np.concatenate(symbols),
            word_offsets,
            word_offsets[lengths_to_offsets(word_counts)],
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or -1 if the pair has no merge rule."""
        return self.pair_ranks[
            find_sorted(self.pair_keys, _pack_pair_keys(left, right))
        ]

    def texts_of(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        lengths = token_ids.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                self._decode(token_ids[batch_slice])
                for batch_slice in slice_by_size(lengths, 1 << 19)
            ]
        )

    def _decode(self, token_ids: pa.Array) -> pa.Array:
        ids, offsets = from_list_array(token_ids)
        in_vocab = (ids >= 0) & (ids < len(self.tokens))
        tokens = to_list_array(
            self.tokens.take(ids[in_vocab].astype(np.int32)),
            lengths_to_offsets(in_vocab)[offsets],
        )
        if self.decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(self.decoder.decode, tokens.to_pylist()), pa.string())


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack each pair of token ids into an int64 key, which is negative if either id is negative."""
    return (left.astype(np.int64) << 32) | right
