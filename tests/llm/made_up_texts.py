"""Invented words for test documents."""

from __future__ import annotations

import random


def prose(seed: int, n: int, letters: str = "abcdefgh") -> str:
    """`n` invented words of one to four syllables."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(letters) + draw.choice("aeiou") for _ in range(draw.randint(1, 4))) for _ in range(n))


def edited(text: str, seed: int, n: int) -> str:
    """A near copy: `n` words in a row replaced."""
    words = text.split()
    at = random.Random(seed).randrange(len(words) - n)
    return " ".join(words[:at] + [f"x{seed}y{k}" for k in range(n)] + words[at + n :])
