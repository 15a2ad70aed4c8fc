"""Naive reference implementations used to verify the operators."""

from collections.abc import Callable, Iterable
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from tallyhouse.llm.tokens.vocabulary import read_tokenizer_file


def find_component_ids(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def slope(
    loss_fn: Callable[[], float], weights: np.ndarray, index: tuple, step: float
) -> float:
    """Estimate the derivative of the loss with respect to one weight by central difference."""
    original = weights[index].copy()
    weights[index] = original + step
    loss_plus = loss_fn()
    weights[index] = original - step
    loss_minus = loss_fn()
    weights[index] = original
    return (loss_plus - loss_minus) / (2 * step)


def argmax_abs(values: np.ndarray) -> tuple:
    return np.unravel_index(np.abs(values).argmax(), values.shape)


def reference_token_ids(tokenizer_name: str, text: str | None, eos_id: int) -> bytes:
    ids = _tokenizer(tokenizer_name).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, eos_id], "<u4").tobytes()


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_file(name).decode())
