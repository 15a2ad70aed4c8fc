"""Text preprocessing fast paths that leave a tokenizer's output unchanged.

Fast paths are inferred from the tokenizer definition, and disabled if it has an unrecognised step.
"""

import re
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.tokens.units import BEFORE_BOTH, BETWEEN, cuts_by_pairs

_SPACES, _PUNCTUATION = " \t\r\n", ".,:;!?"

# Tokenizer steps whose output is unchanged when the text is first split at word boundaries.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_CHARACTER_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


class TokenizerFastPaths:
    """The fast paths that are safe for a given `tokenizers` definition."""

    def __init__(self, definition: dict):
        steps = _steps(definition["normalizer"]) + _steps(definition["pre_tokenizer"])
        step_types = {step["type"] for step in steps}
        added_tokens = definition["added_tokens"]
        safe_steps = (
            _WORD_PRE_TOKENIZERS
            + _CHARACTER_STEPS
            + (_COLLAPSE_WHITESPACE,) * ("Split" in step_types)
        )
        self.by_words = (
            any(_matches_known_step(step, _WORD_PRE_TOKENIZERS) for step in steps)
            and all(_matches_known_step(step, safe_steps) for step in steps)
            and all(map(_is_plain_token, added_tokens))
        )
        self._ignores_case_and_spacing = (
            self.by_words and {"Lowercase", "Split"} <= step_types
        )
        # Case still affects special token matching and how combining marks compose.
        self._case_matters = "|".join(
            [r"\pM", *(re.escape(token["content"]) for token in added_tokens)]
        )

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Find the word boundaries in UTF-8 bytes at which a `UnitEncoder` may split."""
        # Treat U+00C0 to U+00FF as letters, except for the multiplication and division signs.
        trail_idx = np.flatnonzero(data == 0xC3) + 1
        folded = data.copy()
        folded[trail_idx[~np.isin(data[trail_idx], list("×÷".encode()))]] = ord("a")
        return cuts_by_pairs(_build_word_boundary_table() * self.by_words, folded)

    def evened(self, texts: pa.Array) -> pa.Array:
        """Normalise ASCII case and newlines if the tokenizer ignores them, for more cache hits."""
        if not self._ignores_case_and_spacing:
            return texts
        keep_case = pc.match_substring_regex(
            texts, self._case_matters, ignore_case=True
        )
        return pc.replace_substring(
            pc.if_else(keep_case, texts, pc.ascii_lower(texts)), "\n", " "
        )


def _build_word_boundary_table() -> np.ndarray:
    """Build the byte-pair lookup table of word boundaries.

    Boundaries fall before a word's leading space, after its last character, and between a letter
    and punctuation.
    """
    visible_ascii = list(range(0x21, 0x7F))
    # No whitespace character starts with these bytes in UTF-8.
    non_space_lead_bytes = [*visible_ascii, *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
    table = np.zeros((256, 256), np.uint8)
    table[ord(" "), non_space_lead_bytes] = BEFORE_BOTH
    table[np.ix_(visible_ascii, list(_SPACES.encode()))] = BETWEEN
    table[np.ix_(list(ascii_letters.encode()), list(_PUNCTUATION.encode()))] = BETWEEN
    return table


def _steps(stage: dict | None) -> list[dict]:
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]


def _matches_known_step(step: dict, known_steps: tuple[dict, ...]) -> bool:
    return any(settings.items() <= step.items() for settings in known_steps)


def _is_plain_token(token: dict) -> bool:
    is_context_sensitive = any(
        token[flag] for flag in ("single_word", "lstrip", "rstrip")
    )
    return not is_context_sensitive and set(token["content"]).isdisjoint(
        _SPACES + _PUNCTUATION
    )
