"""Synthetic texts and reference implementations shared across tests."""

from __future__ import annotations

import random
import re
from functools import cache

import numpy as np
from hypothesis import strategies
from tokenizers import Tokenizer

from tripyard.llm.corpus import vocabulary_file


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with common stop words."""
    rng = random.Random(seed)
    stop_words = "the of and to in a is it".split()
    syllables = "ka lo mi ne su ta re vo pé ding".split()

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(stop_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    sentences = (
        " ".join(
            generate_word() for _ in range(min(11, num_words - start))
        ).capitalize()
        + rng.choice([". ", ".\n"])
        for start in range(0, num_words, 11)
    )
    return "".join(sentences).strip()


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "Two words"),
    (5, "Two words"),
    (5, "the same id with another text"),
    (None, "a row without an id"),
    (-7, "it's  spaced \n\n out oddly   here \x1c \x85 and ends in a space "),
    (8, "naïve café é ́ ΣΑΣ İ 日本語 🙂🙂 \x00 <|endoftext|> 12345"),
    (9, "x" * 20_000),
    (10, "again and again and " * 400),
    (2**62, generate_prose(0, 30_000)),
]

EDGE_CASE_TEXTS = strategies.lists(
    strategies.none()
    | strategies.lists(
        strategies.sampled_from(
            [*" \n\t\r\x0b\x1c\x85  aB1.'#<é́日🙂", "  ", "'s", "a b "]
        ),
        max_size=30,
    ).map("".join),
    min_size=1,
    max_size=6,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def reference_token_ids(vocabulary: str, text: str | None) -> list[int]:
    return _tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary_file(vocabulary))
    tokenizer.encode_special_tokens = True
    return tokenizer
