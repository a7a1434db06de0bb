"""Made-up corpus rows, and the plain definitions that the operators are compared with."""

from __future__ import annotations

import random
import re

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SYLLABLES = ["ka", "lo", "mi", "ru", "te", "so", "na", "vé"]
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text: str | None) -> str:
    return (text or "").translate({code: code + 32 for code in range(65, 91)})


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(words)]


def texts() -> list[tuple[int, str | None]]:
    """Documents with copies, near copies, shared and repeating passages, odd white space, and nothing at all."""
    shared, base = " ".join(prose(1, 40)), prose(2, 120)
    near = list(base)
    near[60] = "Changed"
    return [
        (7, " ".join(base)),
        (3, " ".join(base)),
        (9, " ".join(near)),
        (4, f"{' '.join(prose(3, 30))}\n{shared}\t{' '.join(prose(4, 15))}"),
        (12, f"{shared} {' '.join(prose(5, 9))}"),
        (5, "la " * 70),
        (6, "la la\x0b\x0cla"),
        (15, "LA la la"),
        (1, None),
        (2, ""),
        (8, " \n\t "),
        (10, " ".join(prose(6, 20))),
        (11, " ".join(prose(6, 20)) + " "),
        (13, "one word\x00only"),
        (14, " ".join(prose(7, 30_000))),
        (16, " ".join(prose(7, 30_000)[10_000:10_100])),
    ]


def rows(pairs) -> list[tuple]:
    return [(key, text, "xx", f"s{key % 3}" if key % 5 else None, len(text or "")) for key, text in pairs]
