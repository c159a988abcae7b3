"""Token ids of whole texts, for use inside tasks."""

from __future__ import annotations

import re
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gramloom.llm.arrays import WordSpans

TOKEN_TYPE = np.dtype("<u4")

_REMEMBERED_WORD_BYTES = 6 << 20

# Latin, Greek and Cyrillic letters never combine with each other under Unicode normalization.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_MARKS = f"[{re.escape(string.punctuation)}]"
_NEVER = re.compile("(?!)")


class Encoder:
    """Encodes texts with a `tokenizers` definition, without special tokens around them."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, text after text, and where each text's ids start, followed by their number."""
        return _flatten_token_ids(
            pa.array(self._ids(texts.to_pylist()), pa.large_binary())
        )

    def _ids(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


class WordEncoder(Encoder):
    """An `Encoder` for tokenizers that drop white space, which encodes each distinct word once.

    Normalizing and splitting a word take three times as long as encoding it. So if the tokenizer
    shows that it spells a run of letters one by one and keeps it whole, such a run goes straight
    to the tokenizer's model, and any punctuation after it is encoded as a word of its own.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())
        sample = " Spaces\tnever  change\r\nit's 42\x0b(words),\x0cdo they? "
        if self._ids([sample])[0] != b"".join(
            self._ids([f"{w} " for w in sample.split()])
        ):
            raise ValueError(
                "this tokenizer encodes white space, so it cannot work word by word"
            )
        self._tokenize = self._tokenizer.model.tokenize
        letters = "".join(
            letter for letter in _LETTERS if len(self._pieces(letter * 2)) == 1
        )
        self._spellings = {
            ord(letter): "".join(self._pieces(letter)) for letter in letters
        }
        self._ids_of_marks = lru_cache(maxsize=4096)(
            lambda marks: self._ids([marks])[0]
        )
        self._plain = (
            re.compile(f"([{letters}]+)({_MARKS}{{,8}}) ") if letters else _NEVER
        )
        if not self._keeps_letters_together(letters):
            self._plain = _NEVER

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordSpans.between_spaces(texts).single_spaced()
        offsets = np.append(words.starts, len(words.units))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.units)]
        spelled = pa.Array.from_buffers(pa.large_string(), len(words.starts), buffers)
        ids, word_starts = _flatten_token_ids(self._recall(spelled))
        # The worker outlives the task, and would keep the memory of the hash table for itself.
        pa.default_memory_pool().release_unused()
        return ids, word_starts[words.bounds()]

    def _recall(self, words: pa.Array) -> pa.Array:
        """The ids of each word, encoding only those that are not remembered from earlier texts."""
        known = len(self._known_words)
        coded = pa.concat_arrays([self._known_words, words]).dictionary_encode()
        fresh = map(
            self._ids_of_word, coded.dictionary[known:].to_numpy(zero_copy_only=False)
        )
        ids = pa.concat_arrays([self._known_ids, pa.array(fresh, pa.large_binary())])
        filled = np.cumsum(pc.binary_length(coded.dictionary).to_numpy())
        kept = np.searchsorted(filled, _REMEMBERED_WORD_BYTES)
        if kept < len(filled):
            # Common words are met early, so it is the newer ones that make room.
            kept -= kept // 4
        self._known_words, self._known_ids = coded.dictionary[:kept], ids[:kept]
        return ids.take(coded.indices[known:])

    def _ids_of_word(self, word: str) -> bytes:
        if not (plain := self._plain.fullmatch(word)):
            return self._ids([word])[0]
        tokens = self._tokenize(plain[1].translate(self._spellings))
        return array(
            "I", [token.id for token in tokens]
        ).tobytes() + self._ids_of_marks(plain[2])

    def _keeps_letters_together(self, letters: str) -> bool:
        run = letters + letters[::-1]
        samples = [f"Wörd{mark} " for mark in ["", *string.punctuation]]
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        return (
            self._pieces(run) == [run.translate(self._spellings)]
            and self._ids(samples) == list(map(self._ids_of_word, samples))
            and not any(content[:1].isalpha() for content in added)
        )

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer would hand to its model for the text."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            text = normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [part for part, _ in splitter.pre_tokenize_str(text)]
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str, by_word: bool) -> Encoder:
    """The worker's encoder, which the tasks that follow one another in it share."""
    return WordEncoder(definition) if by_word else Encoder(definition)


def _flatten_token_ids(pieces: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = pieces.buffers()
    starts = np.frombuffer(offsets, np.int64, len(pieces) + 1) // TOKEN_TYPE.itemsize
    return np.frombuffer(data or b"", TOKEN_TYPE, starts[-1]), starts
