"""Token counts and ids from byte-pair encoding (BPE), with merges vectorized across pre-tokens.

Each task stores its uncached pre-tokens as one ragged array of symbols. In each pass, every pre-token merges all
occurrences of its lowest-ranked pair. The symbols remaining at the end are the tokens.

Pre-tokens are first split between any two bytes that no merge can join. This doesn't change the tokens, and a very
long word then needs only as many passes as its longest segment, rather than one per distinct rank in the word.
"""

import functools
import itertools
import json
import os
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from inkmill.llm.arrays import (
    from_binaries,
    from_lists,
    lengths_to_offsets,
    row_indices,
    ragged_arange,
    row_sums,
    runs,
    to_lists,
)
from inkmill.llm.batches import map_text_batches, to_valid_utf8
from inkmill.llm.words import WordCache, split_words_with_whitespace
from inkmill.operators.columns import project
from inkmill.operators.parallel import ensure_parallelism

# Default split pattern for byte-level pre-tokenizers, used unless the tokenizer file specifies one.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_NO_MERGE = np.iinfo(np.int32).max


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(directory, name)


def byte_level_alphabet() -> list[str]:
    """Return each byte's character in a byte-level vocabulary: itself if visible, otherwise one from U+0100 onward."""
    substitutes = itertools.count(0x100)
    return [
        chr(byte if chr(byte).isprintable() and byte != 0x20 else next(substitutes))
        for byte in range(256)
    ]


def _mergeable_byte_pairs(merges: list[list[str]]) -> np.ndarray:
    """Return a mask where `[a, b]` is true if a merge joins a symbol ending in byte `a` to one starting with byte `b`."""
    char_to_byte = {char: byte for byte, char in enumerate(byte_level_alphabet())}
    is_mergeable = np.zeros((256, 256), bool)
    is_mergeable[
        [char_to_byte[left[-1]] for left, _ in merges],
        [char_to_byte[right[0]] for _, right in merges],
    ] = True
    return is_mergeable


class MergeTable:
    """The ranked BPE merge rules of a vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self._merged = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )

    def _ranks_at(
        self, indices: np.ndarray, symbols: np.ndarray, row_ids: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each index, or `_NO_MERGE` if there is none."""
        next_indices = np.minimum(indices + 1, len(symbols) - 1)
        ranks = self._pairs.get_indexer(
            symbols[indices].astype(np.int64) << 32 | symbols[next_indices]
        ).astype(np.int32)
        return np.where(
            (ranks >= 0)
            & (row_ids[indices] == row_ids[next_indices])
            & (indices < next_indices),
            ranks,
            _NO_MERGE,
        )

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to a ragged array of symbols. Each pass drops finished rows from the working arrays."""
        result = symbols.copy()
        active_indices = np.arange(len(symbols))
        row_ids = row_indices(lengths)
        ranks = self._ranks_at(active_indices, result, row_ids)
        while len(active_indices):
            starts, sizes = runs(row_ids)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            is_active = min_ranks != _NO_MERGE
            merge_indices = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run such as "aaaa", so merge every other occurrence, starting from the left.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(merge_indices, prepend=-2) > 1, merge_indices, 0)
            )
            merge_indices = merge_indices[(merge_indices - run_starts) % 2 == 0]
            (
                result[active_indices[merge_indices]],
                result[active_indices[merge_indices + 1]],
            ) = (self._merged[ranks[merge_indices]], -1)

            is_active[merge_indices + 1] = False
            ranks[merge_indices] = ranks[merge_indices - 1] = -1
            active_indices = active_indices[is_active]
            row_ids = row_ids[is_active]
            ranks = ranks[is_active]
            stale_indices = np.flatnonzero(ranks < 0)
            ranks[stale_indices] = self._ranks_at(
                stale_indices, result[active_indices], row_ids
            )
        return result[result >= 0], row_sums(result >= 0, lengths)


class BytePairEncoder:
    """A byte-level BPE encoder that matches the `tokenizers` library, without adding special tokens.

    Special token strings in the input are encoded as those tokens. The tokenizer's pre-tokens must not extend from a
    word into the whitespace after it, so that each distinct word only needs to be encoded once.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text("utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        steps = {
            step.get("type"): step
            for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        }
        is_byte_level = (
            model["type"] == "BPE"
            and "ByteLevel" in steps
            and set(steps) <= {"ByteLevel", "Split"}
        )
        if (
            not is_byte_level
            or steps["ByteLevel"]["add_prefix_space"]
            or model.get("ignore_merges")
        ):
            raise ValueError(
                f"{path} doesn't describe a plain byte-level BPE tokenizer."
            )
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._merges = MergeTable(vocabulary, merges)
        self._is_seam = _mergeable_byte_pairs(merges)
        self._inner = np.array(
            [vocabulary[char] for char in byte_level_alphabet()], np.int32
        )
        self._final = np.array(
            [vocabulary[char + suffix] for char in byte_level_alphabet()], np.int32
        )
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._pattern = regex.compile(
            steps["Split"]["pattern"]["Regex"]
            if "Split" in steps
            else BYTE_LEVEL_PATTERN
        )
        self._text_rules = json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        )
        self._ids_of = WordCache(self._encode_words)

    @functools.cached_property
    def _rules(self) -> Tokenizer:
        return Tokenizer.from_str(self._text_rules)

    def _pre_tokens(self, words: list[str]) -> list[list[str]]:
        """Split each word into pre-tokens, keeping special token strings intact."""
        special_pattern = (
            "|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
            or "(?!)"
        )
        normalize = (
            self._rules.normalizer.normalize_str if self._rules.normalizer else str
        )
        find_all = self._pattern.findall
        pre_tokenize = self._rules.pre_tokenizer.pre_tokenize_str
        # All Unicode versions classify Latin, Greek and Cyrillic the same way. Other scripts need the library's own tables.
        needs_fallback = re.compile(f"[^\\x00-\\u052f]|{special_pattern}").search

        def pre_tokenize_fallback(word: str) -> list[str]:
            pre_tokens = []
            for part in re.split(f"({special_pattern})", word):
                normalized = normalize(part)
                pre_tokens += (
                    [part]
                    if part in self._special
                    else [
                        normalized[start:end]
                        for _, (start, end) in pre_tokenize(normalized)
                    ]
                )
            return pre_tokens

        return [
            (
                pre_tokenize_fallback(word)
                if needs_fallback(word)
                else find_all(normalize(word))
            )
            for word in words
        ]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        pre_tokens_by_word = pa.array(
            self._pre_tokens(words.to_pylist()), pa.list_(pa.string())
        )
        pre_tokens = pre_tokens_by_word.flatten()
        data, lengths = from_binaries(pre_tokens)
        symbols = self._inner[data]
        ends = lengths_to_offsets(lengths)[1:] - 1
        symbols[ends] = self._final[data[ends]]

        keep_mask = np.ones(len(symbols), bool)
        is_segment_start = ragged_arange(0, lengths) == 0
        is_segment_start[1:] |= ~self._is_seam[data[:-1], data[1:]]
        for content, token_id in self._special.items():
            is_special = pc.equal(pre_tokens, content).to_numpy(zero_copy_only=False)
            keep_mask &= ~np.repeat(is_special, lengths)
            special_ends = ends[is_special]
            (
                symbols[special_ends],
                keep_mask[special_ends],
                is_segment_start[special_ends],
            ) = (token_id, True, True)
        segment_lengths = np.diff(
            np.flatnonzero(is_segment_start[keep_mask]), append=keep_mask.sum()
        )
        token_ids, token_counts = self._merges.apply(
            symbols[keep_mask], segment_lengths
        )
        segments_per_word = row_sums(
            row_sums(is_segment_start & keep_mask, lengths),
            pre_tokens_by_word.value_lengths().to_numpy(),
        )
        return to_lists(token_ids, row_sums(token_counts, segments_per_word))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        words, word_counts = split_words_with_whitespace(texts)
        token_ids, token_counts = from_lists(self._ids_of(words))
        return to_lists(token_ids, row_sums(token_counts, word_counts))


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Count the bytes and tokens in each document's `text`, returning `doc_id`, `n_bytes` and `n_tokens`.

    No data is shuffled or truncated. Null text is treated as empty, duplicate rows and null ids are preserved, and
    other columns are ignored.
    """
    encoder = BytePairEncoder(tokenizer_file)
    return project(
        ensure_parallelism(documents.select("doc_id", "text")),
        "doc_id",
        n_bytes=octet_length(to_valid_utf8()).cast("bigint"),
        n_tokens=map_text_batches(
            "text", lambda texts: encoder.encode(texts).value_lengths(), "bigint"
        ),
    )
