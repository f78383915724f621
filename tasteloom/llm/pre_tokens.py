"""BPE pre-tokenisation: splits texts into short, frequently repeated chunks, and those chunks into words."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from tasteloom.llm.flat import to_byte_buffer, to_binary_array

# The two common split patterns: the first drops whitespace, the second keeps a word's leading space.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPACED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Supported tokenizer configurations: with these, splitting chunk by chunk gives the same words as the whole text.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    BYTE_LEVEL | {"use_regex": False},
]
SPACED_WORD_STEPS = [BYTE_LEVEL | {"use_regex": True}]

LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Possible first bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

# A word, or an added token with its id. Regular words have id -1.
WORD_TYPE = pa.struct([("text", pa.string()), ("id", pa.int32())])


class PreTokenizer:
    """Splits texts into chunks, and chunks into normalised words, according to a tokenizer configuration."""

    def __init__(self, settings: dict, tokenizer: Tokenizer):
        steps = []
        for stage, steps_key in (
            ("normalizer", "normalizers"),
            ("pre_tokenizer", "pretokenizers"),
        ):
            steps += (
                settings[stage].get(steps_key, [settings[stage]])
                if settings[stage]
                else []
            )
        if steps not in (WORD_STEPS, SPACED_WORD_STEPS):
            raise ValueError(
                f"these normalising and splitting steps are not supported: {steps}"
            )
        self.drops_space = steps == WORD_STEPS
        self.normalizer = tokenizer.normalizer
        self.split = Split(
            Regex(WORD_PATTERN if self.drops_space else SPACED_WORD_PATTERN),
            "removed",
            invert=True,
        )

        for token in settings["added_tokens"]:
            needs_context = token["single_word"] or token["lstrip"] or token["rstrip"]
            if (
                needs_context
                or (token["normalized"] and self.drops_space)
                or re.search(r"\s", token["content"])
            ):
                raise ValueError(f"this added token is not supported: {token}")
        self.added = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = "|".join(
            map(re.escape, sorted(self.added, key=len, reverse=True))
        )
        self.added_pattern = re.compile(f"({longest_first or '(?!)'})")
        self.ends_a_word = _byte_mask(
            map(ord, set(string.punctuation) - set("".join(self.added)))
        )

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into roughly word-sized binary chunks, and return them with each text's offset into the chunks.

        A chunk starts at the whitespace before a word or at punctuation after a letter. No word spans two chunks.
        """
        buffer, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(buffer) + 1, bool)
        is_letter = (buffer | 32) - np.uint8(ord("a")) < 26
        letter_run_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
        is_boundary[letter_run_ends] = self.ends_a_word[buffer[letter_run_ends]]
        if self.drops_space:
            is_boundary[:-1] |= (buffer == ord(" ")) | (buffer == ord("\n"))
        else:
            spaces = np.flatnonzero(buffer[:-1] == ord(" "))
            is_boundary[spaces] = ~_byte_mask(WHITESPACE_LEAD_BYTES)[buffer[spaces + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(buffer, boundaries), np.searchsorted(boundaries, offsets)

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Return a list of ``WORD_TYPE`` per chunk. Most chunks are one Latin-letter word and take a vectorised fast path."""
        texts = chunks.view(pa.string())
        prefix_pattern = r"[ \n]" if self.drops_space else " "
        is_simple = pc.match_substring_regex(
            texts, f"^{prefix_pattern}?[{LATIN_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        simple_words = texts.filter(is_simple)
        if self.drops_space:
            simple_words = pc.utf8_lower(pc.ascii_ltrim_whitespace(simple_words))
        simple_words = pa.StructArray.from_arrays(
            [simple_words, np.full(len(simple_words), -1, np.int32)], type=WORD_TYPE
        )
        simple_lists = pa.ListArray.from_arrays(
            np.arange(len(simple_words) + 1, dtype=np.int32), simple_words
        )
        fallback_lists = [
            self._words_of(chunk.decode(errors="replace"))
            for chunk in chunks.filter(~is_simple).to_pylist()
        ]
        indices = (
            np.where(
                is_simple,
                np.cumsum(is_simple),
                len(simple_words) + np.cumsum(~is_simple),
            )
            - 1
        )
        return pa.concat_arrays(
            [simple_lists, pa.array(fallback_lists, pa.list_(WORD_TYPE))]
        ).take(indices)

    def _words_of(self, chunk: str) -> list[tuple[str, int]]:
        words = []
        for part in self.added_pattern.split(chunk):
            if part in self.added:
                words.append((part, self.added[part]))
            else:
                normalized = (
                    self.normalizer.normalize_str(part) if self.drops_space else part
                )
                words += [
                    (word, -1) for word, _ in self.split.pre_tokenize_str(normalized)
                ]
        return words


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
