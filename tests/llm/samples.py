"""Synthetic text generators for tests."""

import random

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def generate_text(seed: int, word_count: int, vocabulary_size: int = 5_000) -> str:
    rng = random.Random(seed)
    word_ids = (str(rng.randrange(vocabulary_size)) for _ in range(word_count))
    return " ".join(
        "w" + word_id.translate(str.maketrans("0123456789", "abcdefghij"))
        for word_id in word_ids
    )


def replace_random_words(text: str, seed: int, edit_count: int) -> str:
    """Replace ``edit_count`` randomly chosen words with tokens unique to the seed and position."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), edit_count):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)
