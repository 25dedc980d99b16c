"""Turning texts into token ids with the ``tokenizers`` library, asking it only once about each distinct word."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from tokenizers import Tokenizer, models, pre_tokenizers

from hopline.llm.arrays import lengths_to_offsets, to_list_array, pack_records

# The memory of words starts afresh when it has grown this large.
MAX_REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 256


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, with truncation and padding off.

    A byte-level BPE tokenizer splits a text by a pattern and encodes the parts separately. Cutting the text
    beforehand, where that pattern is sure to split, thus changes nothing and lets repeated words be looked up.
    Other tokenizers get whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        splitter = tokenizer.pre_tokenizer
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(tokenizer.model, models.BPE)
            and isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        self._added = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """The ids of each text, which must be valid UTF-8."""
        whole = [
            not self._by_word or any(token in text for token in self._added)
            for text in texts
        ]
        by_word = iter(
            self._encode_by_word(
                [text for text, alone in zip(texts, whole, strict=True) if not alone]
            )
        )
        return [
            self._encode_whole(text) if alone else next(by_word)
            for text, alone in zip(texts, whole, strict=True)
        ]

    def _encode_whole(self, text: bytes) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids,
            np.uint32,
        )

    def _encode_by_word(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_bounds = lengths_to_offsets([len(text) for text in texts])
        cuts = np.zeros(len(data) + 1, bool)
        cuts[1:-1] = _safe_split_mask(data)
        cuts[text_bounds] = True
        word_bounds = np.flatnonzero(cuts)
        words = pack_records(data, word_bounds).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        ends = ids.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds[1:])]
        return np.split(ids.values.to_numpy(), ends)[:-1]

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._words) > MAX_REMEMBERED_WORDS:
            self._words, self._word_ids = self._words[:0], self._word_ids[:0]
        asked = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        places = np.full(len(words), -1)
        places[asked[asked >= 0]] = np.flatnonzero(asked >= 0)
        new = words.filter(places < 0)
        places[places < 0] = len(self._words) + np.arange(len(new))

        encoded = [self._word_ids]
        for first in range(0, len(new), _WORDS_PER_CALL):
            some = (
                new[first : first + _WORDS_PER_CALL]
                .cast(pa.string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            found = self._tokenizer.encode(
                some, is_pretokenized=True, add_special_tokens=False
            )
            encoded.append(
                to_list_array(
                    np.array(found.ids, np.uint32),
                    np.bincount(found.word_ids, minlength=len(some)),
                )
            )
        self._words, self._word_ids = pa.concat_arrays(
            [self._words, new]
        ), pa.concat_arrays(encoded)
        return self._word_ids.take(places)


class SharedEncoder:
    """A tokenizer's definition on its way to the tasks, of which all that one worker runs share an encoder."""

    def __init__(self, context: SparkContext, definition: str):
        self._shared = context.broadcast({"definition": definition})

    def get(self) -> Encoder:
        # A worker unpickles a broadcast value only once, so the words that one task has met are known to the next.
        held = self._shared.value
        if "encoder" not in held:
            held["encoder"] = Encoder(held["definition"])
        return held["encoder"]

    def close(self) -> None:
        self._shared.destroy()


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """For each byte but the first, whether the byte-level pattern splits before it whatever surrounds it.

    It does where ASCII letters end, and before a space that has a visible ASCII character on either side.
    """
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    visible = np.append((data > 0x20) & (data < 0x7F), False)
    letters_end = letter[:-1] & ~letter[1:] & (data[1:] < 0x80)
    return letters_end | (data[1:] == 0x20) & (visible[:-2] | visible[2:])
