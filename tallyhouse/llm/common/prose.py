"""Synthetic words and sentences used as filler text in the built-in models' training data."""

from random import Random

# The most common function words in English, German, French and Spanish.
_FUNCTION_WORDS = (
    "the of and to a in is that it for was with as on by at from this "
    "der die und das mit den nicht von ein ist "
    "de la le et les des en un du que el y los se no para"
).split()
_CONSONANTS = "bcdfghjklmnprstvwz"
_VOWELS = "aaeeiioouéü"


def word(rng: Random) -> str:
    """Generate a random, pronounceable lowercase word."""
    syllables = range(rng.randint(1, 4))
    return "".join(rng.choice(_CONSONANTS) + rng.choice(_VOWELS) for _ in syllables)


def words(rng: Random, min_words: int, max_words: int) -> str:
    """Generate space-separated words, about a third of which are real function words."""
    return " ".join(
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else word(rng)
        for _ in range(rng.randint(min_words, max_words))
    )


def generate_sentences(rng: Random, min_sentences: int, max_sentences: int) -> str:
    """Generate random sentences, each capitalized and ending with a period."""
    num_sentences = rng.randint(min_sentences, max_sentences)
    return " ".join(words(rng, 2, 14).capitalize() + "." for _ in range(num_sentences))
