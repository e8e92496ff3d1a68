"""SentencePiece encoding with backtracking BPE, and decoding.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
compatible, meaning that running BPE on their concatenation gives the same two pieces. The encoder
therefore takes the longest matching piece, falls back to shorter ones while it is incompatible, and
backtracks when none fits. Only one compatible sequence leads to any position, so failed positions
are marked and never revisited, which keeps the running time linear in the text length.

No merge can cross a split point: a boundary between two bytes that are not adjacent in any piece.
Texts are split into words at these points, and a word is encoded only on a cache miss.
"""

from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shiftledger.llm.arrays import sizes_to_offsets, to_binary
from shiftledger.llm.tasks import to_python_strings, with_computed_columns
from shiftledger.llm.word_memo import WordEncodingCache

PAIR_CACHE_SIZE = 1 << 17
WORD_CACHE_SIZE = 1_200_000

_SPACE = "▁".encode()
# Represent the space marker as a byte that UTF-8 never uses, so it gets its own split points.
_SPACE_BYTE = b"\xff"
_CONTINUATION_BYTES = slice(0x80, 0xC0)


def with_piece_ids(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """Add `piece_ids`, matching the sentencepiece library's encoding without BOS or EOS tokens.

    Empty text yields no ids. If `decode` is set, the same pass also adds `decoded_text`. Models
    that do not use plain BPE merges, such as unigram models, are rejected.
    """
    model = _broadcast_model(docs, model_file)
    _get_cached_encoder(model.value).check_model()

    def encode_batch(batch: pa.RecordBatch) -> list:
        encoder = _get_cached_encoder(model.value)
        ids = encoder.encode(to_python_strings(batch["text"]))
        return [ids, _decode_ids(encoder.model, ids)] if decode else [ids]

    return with_computed_columns(
        docs, encode_batch, "piece_ids array<int>" + ", decoded_text string" * decode
    )


def with_decoded_text(df: DataFrame, model_file: str) -> DataFrame:
    """Add `decoded_text` by decoding `piece_ids`. Null decodes to an empty string."""
    model = _broadcast_model(df, model_file)

    def decode_batch(batch: pa.RecordBatch) -> list:
        return [_decode_ids(_load_model(model.value), batch["piece_ids"])]

    return with_computed_columns(df, decode_batch, "decoded_text string")


class BacktrackingEncoder:
    """A BPE encoder that uses sentencepiece only for its vocabulary and text normaliser."""

    def __init__(self, serialized_model: bytes):
        self.model = model = _load_model(serialized_model)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        regular_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        self._scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        self._byte_ids = [i for i in range(len(model)) if model.is_byte(i)]
        self._is_seam = _build_split_table(
            self._scores, has_byte_pieces=bool(self._byte_ids)
        )

        # A piece that BPE merges cannot produce never appears in an encoding.
        reachable = [piece for piece in self._scores if self._merge(piece) == [piece]]
        self._ids = {piece: _packed([model.piece_to_id(piece)]) for piece in reachable}
        self._shorter = {
            piece: self._longest_proper_prefix(piece) for piece in reachable
        }
        self._matcher = ahocorasick.Automaton()
        for piece in reachable:
            self._matcher.add_word(piece, (len(piece) - 1, piece))
        self._matcher.make_automaton()

        self._compatible = lru_cache(PAIR_CACHE_SIZE)(self._survives_merging)
        self._memo = WordEncodingCache(
            lambda words: map(self._packed_ids, words), WORD_CACHE_SIZE
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        packed = self._memo.packed_ids(self._words(texts))
        offsets = sizes_to_offsets([len(ids) // 4 for ids in packed]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def pieces(self, word: str) -> list[str]:
        """Split normalised text into pieces; each out-of-vocabulary character is its own piece."""
        longest_matches = list(word)
        for last_index, (start_delta, piece) in self._matcher.iter(word):
            longest_matches[last_index - start_delta] = piece
        longest_matches.append("")
        failed_bitset = bytearray(len(word) // 8 + 1)
        stack, position, piece = [], 0, longest_matches[0]
        while position < len(word):
            end = position + len(piece)
            if not piece:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = stack.pop()
                position -= len(piece)
            elif not failed_bitset[end >> 3] >> (end & 7) & 1 and (
                not stack or self._compatible(stack[-1], piece)
            ):
                stack.append(piece)
                position, piece = end, longest_matches[end]
                continue
            piece = self._shorter.get(piece, "")
        return stack

    def check_model(self) -> None:
        """Raise ValueError if this encoder and the library disagree on concatenated pieces."""
        pieces = list(self._scores)
        samples = ["".join(pieces[start::4096]) for start in range(4096)]
        if self.encode(samples).to_pylist() != self.model.encode(
            samples, num_threads=1
        ):
            raise ValueError(
                "only BPE models without user-defined or unused pieces are supported"
            )

    def _words(self, texts: list[str]) -> pa.ListArray:
        """Normalise each text and split it into words at its split points."""
        normalised = [_to_bytes(self.model.normalize(text)) for text in texts]
        data = np.frombuffer(b"".join(normalised), np.uint8)
        text_offsets = sizes_to_offsets(list(map(len, normalised)))
        is_split_point = np.ones(len(data) + 1, bool)
        is_split_point[1:-1] = self._is_seam[data[:-1], data[1:]]
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        return pa.ListArray.from_arrays(
            np.searchsorted(split_points, text_offsets), to_binary(data, split_points)
        )

    def _packed_ids(self, word: bytes) -> bytes:
        pieces = self.pieces(word.replace(_SPACE_BYTE, _SPACE).decode())
        if not self._byte_ids:
            pieces = self._without_unknown_runs(pieces)
        return b"".join(
            [self._ids.get(piece) or self._fallback(piece) for piece in pieces]
        )

    def _without_unknown_runs(self, pieces: list[str]) -> list[str]:
        """Collapse each run of unknown characters to one, as models without byte fallback do."""
        return pieces[:1] + [
            b for a, b in pairwise(pieces) if a in self._ids or b in self._ids
        ]

    def _fallback(self, character: str) -> bytes:
        if not self._byte_ids:
            return _packed([self.model.unk_id()])
        return _packed([self._byte_ids[byte] for byte in character.encode()])

    def _survives_merging(self, left: str, right: str) -> bool:
        return self._merge(left + right) == [left, right]

    def _merge(self, text: str) -> list[str]:
        """Run naive BPE on a text of one or two pieces: highest score first, leftmost on ties."""
        symbols = list(text)
        while candidates := [
            (-self._scores[left + right], index)
            for index, (left, right) in enumerate(pairwise(symbols))
            if left + right in self._scores
        ]:
            _, index = min(candidates)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols

    def _longest_proper_prefix(self, piece: str) -> str:
        prefixes = (piece[:length] for length in range(len(piece) - 1, 0, -1))
        return next(
            (prefix for prefix in prefixes if prefix in self._ids or len(prefix) == 1),
            "",
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(serialized_model: bytes) -> BacktrackingEncoder:
    """Return one encoder per Python process so that its caches are reused across tasks."""
    return BacktrackingEncoder(serialized_model)


@lru_cache(maxsize=1)
def _load_model(serialized_model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=serialized_model)


def _broadcast_model(df: DataFrame, model_file: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())


def _decode_ids(model: SentencePieceProcessor, ids: pa.ListArray) -> list[str]:
    return [
        model.decode(row.values.to_numpy().tolist()) if row.values else ""
        for row in ids
    ]


def _build_split_table(pieces: Iterable[str], has_byte_pieces: bool) -> np.ndarray:
    """Build a lookup table of whether text can be split between each pair of bytes.

    Without byte fallback, runs of unknown characters must stay intact, so only spaces start a word.
    """
    can_split = np.full((256, 256), has_byte_pieces)
    can_split[:, ord(_SPACE_BYTE)] = True
    can_split[:, _CONTINUATION_BYTES] = False
    for byte_pair in {pair for piece in pieces for pair in pairwise(_to_bytes(piece))}:
        can_split[byte_pair] = False
    return can_split


def _to_bytes(normalised: str) -> bytes:
    return normalised.encode().replace(_SPACE, _SPACE_BYTE)


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()
