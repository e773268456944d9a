"""Tokenization with a Hugging Face ``tokenizers`` file, for the operators that pack or store token ids."""

import os
import re
import zlib
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from courtform.llm.ragged import Ragged, lengths_to_offsets
from courtform.llm.tasks import broadcast_lazy_singleton
from courtform.llm.words import WordTokenCache, Words, decode_utf8

_WORDS_PER_CALL = 256
_SPACING_PROBE = " It's\t2 words,\n\n or  more\r\n\x0b\x0c. "
# Latin-1 letters, which are unaffected by Unicode normalization, with an optional trailing period or comma.
_SIMPLE_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")
_SIMPLE_WORD_PROBES = ("a", "Straße,", "ÉTÉ.", "camelCase", "mañana")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextTokenizer:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    If the tokenizer treats whitespace only as a word separator, each distinct word is encoded once and cached. If its
    preprocessing of simple words is also limited to lowercasing and splitting off punctuation, those words are passed
    directly to the underlying model, which is three times as fast. Both conditions are checked with probe strings.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        per_word_ids = [
            token
            for word in _SPACING_PROBE.split()
            for token in self._encode_text(word)
        ]
        vocab_size = max(self._tokenizer.get_vocab().values()) + 1
        self._words = (
            WordTokenCache(vocab_size, slot_bits=20)
            if per_word_ids == self._encode_text(_SPACING_PROBE)
            else None
        )

        self._model_only = Tokenizer(self._tokenizer.model)
        self._model_only.pre_tokenizer = ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._stems = WordTokenCache(vocab_size, slot_bits=21)
        probes = [
            *_SIMPLE_WORD_PROBES,
            *(
                token.content
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
        ]
        probe_ids = self._encode_words(Ragged.from_texts(pa.array(probes)))
        if [ids.tolist() for ids in probe_ids] != list(map(self._encode_text, probes)):
            self._stems = None

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text as 32-bit token ids."""
        if self._words:
            return self._words.encode(Words.split(texts), self._encode_words)
        return Ragged.from_rows(
            [self._encode_text(text) for text in decode_utf8(texts)]
        )

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, spellings: Ragged) -> Ragged:
        if not self._stems:
            return _encode_strings(self._tokenizer, spellings)
        matches = map(_SIMPLE_WORD.fullmatch, decode_utf8(spellings))
        normalized = [
            f"{match[1].lower()} {match[2]}" if match else "" for match in matches
        ]
        normalized = Ragged.from_texts(pa.array(normalized, pa.large_string()))
        unmatched = np.flatnonzero(normalized.lengths == 0)
        order = np.arange(len(normalized))
        order[unmatched] = len(normalized) + np.arange(len(unmatched))
        fast_path_ids = self._stems.encode(
            Words.split(normalized), partial(_encode_strings, self._model_only)
        )
        return Ragged.stack(
            [fast_path_ids, _encode_strings(self._tokenizer, spellings.take(unmatched))]
        ).take(order)


def _encode_strings(tokenizer: Tokenizer, spellings: Ragged) -> Ragged:
    words = decode_utf8(spellings)
    ids = []
    counts = np.zeros(len(spellings), np.int64)
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        counts[start : start + len(batch)] = np.bincount(
            np.fromiter(encoding.word_ids, np.int64), minlength=len(batch)
        )
    return Ragged(np.fromiter(ids, np.int32), lengths_to_offsets(counts))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], TextTokenizer]:
    """Read a tokenizer file on the driver, broadcast it, and return a getter for use on executors."""
    return broadcast_lazy_singleton(
        spark, TextTokenizer, Path(path).read_text(encoding="utf-8")
    )


def compute_id_checksums(ids: Ragged) -> np.ndarray:
    """Compute the unsigned CRC-32 of each row's token ids, serialized as little-endian 32-bit integers."""
    return np.fromiter(
        map(zlib.crc32, Ragged(ids.values.astype("<u4"), ids.offsets)),
        np.int64,
        len(ids),
    )
