"""Vectorized SentencePiece BPE encoding and decoding.

All words in a batch are stored in one flat symbol array. Each round finds the lowest-ranked adjacent pair in every
word (leftmost on ties), merges those pairs simultaneously, and compacts the array. A word is finished once it has no
mergeable pairs. The sentencepiece library is only used to load and validate the model file.
"""

import heapq
import re
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from courtform.llm.ragged import Ragged, lengths_to_offsets, find_run_starts
from courtform.llm.tasks import broadcast_lazy_singleton, make_text_udf
from courtform.llm.words import WordTokenCache, Words, decode_utf8, to_code_points

SPACE_MARK = "▁"
NORMAL, BYTE, CONTROL, UNKNOWN = range(4)
NO_PAIR = np.iinfo(np.int32).max
# Each merge costs one round, so longer words use a priority queue, which applies the same merges in the same order.
MAX_ROUND_SYMBOLS = 256

_PROBE_TEXT = "  Unbelievable\tＡ results:  12▁\U0001f9ec "
_SURROGATE_ESCAPE = re.compile("[\udc80-\udcff]")


class SentencePieceCodec:
    """Column functions that encode and decode exactly as the sentencepiece library does, without sampling.

    The model must be BPE with byte fallback, a dummy prefix and no normalization; otherwise ``ValueError`` is raised.
    Both functions are row-wise and shuffle-free, so duplicate rows, other columns and empty DataFrames need no
    special handling.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        processor = SentencePieceProcessor(model_file=model_path)
        self.begin_id = processor.bos_id()
        self.end_id = processor.eos_id()
        vocabulary = read_vocabulary(processor)
        probe_ids = SentencePieceModel(*vocabulary).encode(
            Ragged.from_texts(pa.array([_PROBE_TEXT]))
        )
        if probe_ids.values.tolist() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                f"{model_path} is not a BPE model with a dummy prefix and no normalisation"
            )
        self.model = broadcast_lazy_singleton(spark, SentencePieceModel, *vocabulary)

    def encode(
        self, text: Column | str, add_begin: bool = True, add_end: bool = True
    ) -> Column:
        """Encode text of any length as token ids. Null or empty text yields only the requested BOS and EOS ids."""
        get_model = self.model
        bos = [self.begin_id] * add_begin
        eos = [self.end_id] * add_end
        return make_text_udf(
            lambda texts: get_model().encode(texts).framed(bos, eos).to_lists(),
            "array<int>",
        )(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids. A null array yields an empty string; a null or invalid id raises an error."""
        get_model = self.model

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return get_model().decode(Ragged.from_lists(id_lists))

        return arrow_udf(decode_batch, "string")(ids)


def read_vocabulary(
    processor: SentencePieceProcessor,
) -> tuple[list[str], list[float], list[int]]:
    """Return the piece, score and piece type of every id. The unknown piece is returned in its decoded form."""
    ids = range(processor.get_piece_size())
    type_checks = (
        (BYTE, processor.is_byte),
        (CONTROL, processor.is_control),
        (UNKNOWN, processor.is_unknown),
    )
    piece_types = [
        next((piece_type for piece_type, check in type_checks if check(i)), NORMAL)
        for i in ids
    ]
    pieces = [
        processor.decode([i]) if piece_types[i] == UNKNOWN else processor.id_to_piece(i)
        for i in ids
    ]
    return pieces, [processor.get_score(i) for i in ids], piece_types


class SentencePieceModel:
    """BPE lookup tables. A *symbol* is a piece id, or ``size`` plus the code point for out-of-vocabulary characters."""

    def __init__(
        self, pieces: Sequence[str], scores: Sequence[float], piece_types: Sequence[int]
    ):
        self.size = len(pieces)
        self._kinds = np.array(piece_types, np.int8)
        piece_to_id = {
            piece: index
            for index, piece in enumerate(pieces)
            if piece_types[index] == NORMAL
        }
        byte_ids = {
            int(piece[1:-1], 16): index
            for index, piece in enumerate(pieces)
            if piece_types[index] == BYTE
        }
        if len(byte_ids) != 256 or any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in piece_to_id
        ):
            raise ValueError(
                "The model must have byte fallback, and no piece may span two words"
            )
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)

        self._symbol_of = self.size + np.arange(0x110000, dtype=np.int32)
        char_pieces = [piece for piece in piece_to_id if len(piece) == 1]
        self._symbol_of[[ord(piece) for piece in char_pieces]] = [
            piece_to_id[piece] for piece in char_pieces
        ]
        self._symbol_of[ord(" ")] = self._symbol_of[ord(SPACE_MARK)]
        symbols = {
            char: int(self._symbol_of[ord(char)]) for char in set("".join(piece_to_id))
        } | piece_to_id

        ranks = np.unique(-np.array(scores), return_inverse=True)[1].tolist()
        self._merges = {
            symbols[piece[:split]] << 32 | symbols[piece[split:]]: (ranks[index], index)
            for piece, index in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        merge_table = sorted((self._merges | {1 << 62: (NO_PAIR, 0)}).items())
        self._pair_keys = np.array([key for key, _ in merge_table], np.int64)
        self._pair_ranks, self._pair_results = np.array(
            [merge for _, merge in merge_table], np.int32
        ).T.copy()

        self._surfaces = pa.array(
            [
                _piece_to_bytes(piece, piece_type)
                for piece, piece_type in zip(pieces, piece_types)
            ],
            pa.large_binary(),
        )
        self._opens_word = np.array(
            [piece in piece_to_id and piece.startswith(SPACE_MARK) for piece in pieces]
        )
        self._memo = WordTokenCache(self.size, slot_bits=21)

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text as token ids. A word is a run of spaces plus the characters up to the next space."""
        space_mark = SPACE_MARK.encode()
        prefixed = [
            b" " + text.tobytes().replace(space_mark, b" ") if len(text) else b""
            for text in texts
        ]
        prefixed = Ragged.from_texts(pa.array(prefixed, pa.large_binary()))
        is_word_start = prefixed.values == ord(" ")
        is_word_start[1:] &= prefixed.values[:-1] != ord(" ")
        is_word_start[prefixed.offsets[:-1][prefixed.lengths > 0]] = True
        starts = np.flatnonzero(is_word_start)
        lengths = np.diff(starts, append=len(is_word_start))
        words = Words(
            prefixed.values, starts, lengths, np.searchsorted(starts, prefixed.offsets)
        )
        return self._memo.encode(words, self._encode_words)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row of token ids. Byte pieces that do not form valid UTF-8 are replaced with U+FFFD."""
        if not np.all((ids.values >= 0) & (ids.values < self.size)):
            raise ValueError(f"Piece ids must lie from 0 to {self.size - 1}")
        return pa.array(
            [
                text
                for chunk in ids.chunks(1 << 18)
                for text in self._decode_chunk(chunk)
            ],
            pa.string(),
        )

    def _decode_chunk(self, ids: Ragged) -> list[str]:
        piece_types = self._kinds[ids.values]
        piece_bytes = Ragged.from_texts(self._surfaces.take(ids.values))
        # A control token ends a run of byte pieces, so bytes on either side of it must be decoded separately.
        run_breaks = np.flatnonzero(
            (piece_types[:-1] == CONTROL) & (piece_types[1:] == BYTE)
        )
        rows_with_breaks = set(
            (np.searchsorted(ids.offsets, run_breaks, "right") - 1).tolist()
        )
        rows = zip(
            ids,
            ids.keep(piece_types != CONTROL),
            Ragged(piece_bytes.values, piece_bytes.offsets[ids.offsets]),
        )
        texts = []
        for index, (row, non_control_ids, raw) in enumerate(rows):
            runs = (
                self._runs_of_one_kind(row)
                if index in rows_with_breaks
                else [raw.tobytes()]
            )
            text = "".join(map(_decode_bytes, runs))
            texts.append(
                text[1:]
                if len(non_control_ids) and self._opens_word[non_control_ids[0]]
                else text
            )
        return texts

    def _runs_of_one_kind(self, ids: np.ndarray) -> list[bytes]:
        return [
            b"".join(self._surfaces.take(list(run)).to_pylist())
            for _, run in groupby(ids, self._kinds.item)
        ]

    def _encode_words(self, word_bytes: Ragged) -> Ragged:
        code_points = to_code_points(decode_utf8(word_bytes))
        words = Ragged(self._symbol_of[code_points.values], code_points.offsets)
        is_long = words.lengths > MAX_ROUND_SYMBOLS
        short_indices = np.flatnonzero(~is_long)
        long_indices = np.flatnonzero(is_long)
        merged_long = Ragged.from_rows(
            [self._merge_by_queue(word.tolist()) for word in words.take(long_indices)]
        )
        merged = Ragged.stack(
            [self._merge_in_rounds(words.take(short_indices)), merged_long]
        )
        return self._with_byte_fallback(
            merged.take(np.argsort(np.concatenate([short_indices, long_indices])))
        )

    def _find_pairs(
        self, symbols: np.ndarray, word_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the merge table index of the pair at each position, or -1 (the sentinel row) if it cannot merge."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = symbols[positions].astype(np.int64) << 32 | symbols[next_positions]
        table_indices = np.searchsorted(self._pair_keys, keys)
        in_same_word = (next_positions > positions) & (
            word_indices[next_positions] == word_indices[positions]
        )
        return np.where(
            in_same_word & (self._pair_keys[table_indices] == keys), table_indices, -1
        )

    def _merge_in_rounds(self, words: Ragged) -> Ragged:
        symbols = words.values
        word_indices = words.owners()
        pairs = self._find_pairs(symbols, word_indices, np.arange(len(symbols)))
        finished_symbols = [symbols[:0]]
        finished_word_indices = [word_indices[:0]]
        while len(symbols):
            starts = find_run_starts(word_indices)
            # Pack rank and position into one int64 so a single segmented minimum finds the leftmost lowest-ranked pair.
            best = np.minimum.reduceat(
                self._pair_ranks[pairs].astype(np.int64) << 32 | np.arange(len(pairs)),
                starts,
            )
            is_finished = best >> 32 == NO_PAIR
            drop_mask = np.repeat(is_finished, np.diff(starts, append=len(symbols)))
            finished_symbols.append(symbols[drop_mask])
            finished_word_indices.append(word_indices[drop_mask])

            positions = best[~is_finished] & 0xFFFFFFFF
            symbols[positions] = self._pair_results[pairs[positions]]
            drop_mask[positions + 1] = True
            changed_mask = np.zeros(len(symbols), bool)
            changed_mask[positions] = changed_mask[positions - 1] = True
            remaining = np.flatnonzero(~drop_mask)
            symbols = symbols[remaining]
            word_indices = word_indices[remaining]
            pairs = pairs[remaining]
            positions = np.flatnonzero(changed_mask[remaining])
            pairs[positions] = self._find_pairs(symbols, word_indices, positions)
        word_indices = np.concatenate(finished_word_indices)
        symbols = np.concatenate(finished_symbols)[
            np.argsort(word_indices, kind="stable")
        ]
        return Ragged(
            symbols, lengths_to_offsets(np.bincount(word_indices, minlength=len(words)))
        )

    def _merge_by_queue(self, symbols: list[int]) -> list[int]:
        end, tombstone = len(symbols), -1
        prev_index = list(range(-1, end))
        next_index = list(range(1, end + 1))
        heap = []

        def push_pair(left: int) -> None:
            if left >= 0 and next_index[left] < end:
                key = symbols[left] << 32 | symbols[next_index[left]]
                if key in self._merges:
                    heapq.heappush(heap, (self._merges[key][0], left, key))

        for position in range(end):
            push_pair(position)
        while heap:
            _, left, key = heapq.heappop(heap)
            right = next_index[left]
            if right < end and symbols[left] << 32 | symbols[right] == key:
                symbols[left], symbols[right] = self._merges[key][1], tombstone
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                push_pair(prev_index[left])
                push_pair(left)
        return [symbol for symbol in symbols if symbol != tombstone]

    def _with_byte_fallback(self, words: Ragged) -> Ragged:
        is_unknown = words.values >= self.size
        code_points = (words.values[is_unknown] - self.size).astype("<u4")
        token_counts = np.ones(len(is_unknown), np.int64)
        token_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(words.values, token_counts)
        utf8_bytes = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[np.repeat(is_unknown, token_counts)] = self._byte_ids[utf8_bytes]
        return Ragged(ids, lengths_to_offsets(token_counts)[words.offsets])


def _piece_to_bytes(piece: str, piece_type: int) -> bytes:
    if piece_type == BYTE:
        return bytes([int(piece[1:-1], 16)])
    return b"" if piece_type == CONTROL else piece.replace(SPACE_MARK, " ").encode()


def _decode_bytes(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _SURROGATE_ESCAPE.sub("�", raw.decode(errors="surrogateescape"))
