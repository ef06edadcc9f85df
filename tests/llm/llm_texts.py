"""Made-up texts for the tests of this folder."""

import random


def prose(seed: int, words: int, letters: str = "etaoinshrd") -> str:
    """Made-up words, drawn from a small vocabulary."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(400)]
    return " ".join(rng.choices(vocabulary, k=words))
