"""SentencePiece encoding and decoding with a given byte-pair model, in NumPy.

Greedy pair merging has one result for every beginning of a word, and neighbouring pieces
of a result would also be the result for the two of them alone. So the last piece of each
beginning can be found from left to right, as in the Viterbi algorithm: of the pieces that
end at a position, take the longest that its predecessor's last piece can stand before.
All words of the same length advance together. Their substrings are looked up by hash
among the model's sorted pieces, and the choice of every word is stored as a back pointer.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from threadlens.llm.batches import free_memory

SPACE = "▁"
CACHED_WORDS = 300_000
CACHED_PAIRS = 400_000
BATCH_TEXTS = 400
BATCH_CELLS = 1 << 18  # words times length handled together
_BASE = np.uint64(0x9E3779B97F4A7C15)
# No piece goes on behind a space, so these parts can be encoded on their own.
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class Vocabulary:
    """The pieces of a SentencePiece byte-pair model with byte fallback.

    Plain data, read once from the model file and sent to the tasks.
    """

    def __init__(self, pieces: list[str], scores: list[float], plain: list[bool], byte_ids: list[int]):
        self.pieces, self.byte_ids = pieces, byte_ids
        self.scores = {p: s for p, s, ok in zip(pieces, scores, plain) if ok}
        self.ids = {p: i for i, (p, ok) in enumerate(zip(pieces, plain)) if ok}
        shown = [p.replace(SPACE, " ").encode() if ok else b"" for p, ok in zip(pieces, plain)]
        for byte, piece in enumerate(byte_ids):
            shown[piece] = bytes([byte])
        self.shown = shown
        # Pieces that merging can produce. Found here once, so that not every task has to.
        self.own = [(p, i) for p, i in self.ids.items() if self.merged(p) == [p]]

    def merged(self, text: str) -> list[str]:
        """Merge the best neighbouring pair, the leftmost of equal ones, until none is left."""
        parts, scores = list(text), self.scores
        while True:
            found = [(scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
            if not found:
                return parts
            at = -max(found)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Read a model file. Models that normalise text or split it otherwise than at
        spaces are refused, since their results would differ."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in size]
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in size]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if model.normalize(" ﬁ  A\t") != f"{SPACE}{SPACE}ﬁ{SPACE}{SPACE}A\t" or not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_file} is not a byte-pair model with byte fallback and no normalisation")
        return cls(pieces, [model.get_score(i) for i in size], [not s for s in special], byte_ids)


class Encoder:
    """Encodes words with one vocabulary and remembers what it has found."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pairs: dict[int, bool] = {}
        self.pair_keys, self.pair_stands = np.full(1 << 21, -1, np.int64), np.zeros(1 << 21, bool)
        self._forget()
        own = vocabulary.own
        self.longest = max((len(p) for p, _ in own), default=1)
        hashes = np.array([self._hashes(np.array([list(map(ord, p))], np.uint64))[0, -1] for p, _ in own], np.uint64)
        order = np.argsort(hashes)
        self.keys, self.key_ids = hashes[order], np.array([i for _, i in own], np.int64)[order]
        self.begins = np.zeros(1 << 20, bool)  # the first 20 bits of all keys, to rule out most others
        self.begins[self.keys >> np.uint64(44)] = True

    def _forget(self) -> None:
        """Drop the words found so far: their row numbers, and the pieces of all rows."""
        self.words: dict[str, int] = {}
        self.flat, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    @staticmethod
    def _hashes(codes: np.ndarray) -> np.ndarray:
        """Hash of every beginning, row by row; column k covers k characters."""
        sums = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        for k in range(codes.shape[1]):
            sums[:, k + 1] = sums[:, k] * _BASE + codes[:, k] + np.uint64(1)
        return sums

    def _stand(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Whether each pair of pieces stays apart when both are merged as one text."""
        names, size = self.vocabulary.pieces, len(self.vocabulary.pieces)
        keys = before * size + after
        slots = (keys.view(np.uint64) * _BASE) >> np.uint64(43)
        for key in np.unique(keys[self.pair_keys[slots] != keys]).tolist():
            stands = self.pairs.get(key)
            if stands is None:
                if len(self.pairs) > CACHED_PAIRS:
                    self.pairs.clear()
                a, b = names[key // size], names[key % size]
                stands = self.pairs[key] = self.vocabulary.merged(a + b) == [a, b]
            slot = (key * int(_BASE) & (1 << 64) - 1) >> 43
            self.pair_keys[slot], self.pair_stands[slot] = key, stands
        stands, odd = self.pair_stands[slots], np.flatnonzero(self.pair_keys[slots] != keys)
        stands[odd] = [self.vocabulary.merged(names[k // size] + names[k % size]) == [names[k // size], names[k % size]]
                       if k not in self.pairs else self.pairs[k] for k in keys[odd].tolist()]
        return stands

    def _same_length(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids, end to end, and their number for words that have the same length."""
        length, count = len(words[0]), len(words)
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(count, length)
        sums = np.ascontiguousarray(self._hashes(codes.astype(np.uint64)).T)
        powers = np.cumprod(np.array([1, *[_BASE] * self.longest], np.uint64), dtype=np.uint64)
        last = np.full((length + 1, count), -1, np.int64)  # -1: the start, or a character without a piece
        back = np.ones((length + 1, count), np.int64)
        for end in range(1, length + 1):
            found = []
            for size in range(1, min(end, self.longest) + 1):
                hashes = sums[end] - sums[end - size] * powers[size]
                rows = np.flatnonzero(self.begins[hashes >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.keys, hashes[rows]), len(self.keys) - 1)
                same = self.keys[at] == hashes[rows]
                rows = rows[same]
                found.append((rows, self.key_ids[at[same]], last[end - size, rows], np.full(len(rows), size)))
            rows, ids, before, sizes = map(np.concatenate, zip(*found))
            fits = before < 0
            fits[~fits] = self._stand(before[~fits], ids[~fits])
            last[end, rows[fits]], back[end, rows[fits]] = ids[fits], sizes[fits]
        return self._followed(codes, last, back)

    def _followed(self, codes: np.ndarray, last: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Follow the back pointers of all words at once, from their ends."""
        rows, end, steps = np.arange(len(codes)), np.full(len(codes), codes.shape[1]), []
        while len(rows):
            ids = last[end, rows]
            for row in np.flatnonzero(ids < 0).tolist():
                spelt = chr(codes[rows[row], end[row] - 1]).encode("utf-8", "replace")
                steps.extend((rows[row:row + 1], np.array([self.vocabulary.byte_ids[b]])) for b in reversed(spelt))
            known = ids >= 0
            steps.append((rows[known], ids[known]))
            end = end - back[end, rows]
            rows, end = rows[end > 0], end[end > 0]
        rows, ids = map(np.concatenate, zip(*reversed(steps)))
        return ids[np.argsort(rows, kind="stable")].astype(np.int32), np.bincount(rows, minlength=len(codes))

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words not seen before, those of equal length together."""
        by_length: dict[int, list[str]] = {}
        for word in words:
            by_length.setdefault(len(word), []).append(word)
        flat, sizes = [self.flat], []
        for length, same in by_length.items():
            step = max(1, BATCH_CELLS // length)
            for at in range(0, len(same), step):
                ids, counts = self._same_length(same[at:at + step])
                flat.append(ids)
                sizes.append(counts)
                self.words.update(zip(same[at:at + step], range(len(self.words), len(self.words) + len(counts))))
        if sizes:
            self.flat = np.concatenate(flat)
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate(sizes))])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, end to end, and where each text's ids end."""
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.words) > CACHED_WORDS:
            self._forget()
        self.learn(set(chain.from_iterable(split)) - self.words.keys())
        total = sum(map(len, split))
        rows = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int64, total)
        starts, sizes = self.ends[rows], self.ends[rows + 1] - self.ends[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.flat[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        return ids, ends[np.cumsum([len(words) for words in split], dtype=np.int64)]


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> Encoder:
    import pickle

    return Encoder(pickle.loads(model))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Piece ids of a text column; null for a null, no ids for an empty text."""
    import pickle

    model = pickle.dumps(vocabulary)

    @F.arrow_udf("array<int>")
    def of_texts(texts: pa.Array) -> pa.Array:
        encoder, parts = _encoder(model), []
        for at in range(0, len(texts), BATCH_TEXTS):
            part = texts[at:at + BATCH_TEXTS]
            ids, ends = encoder.encode(part.to_pylist())
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            parts.append(pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()), mask=part.is_null()))
        free_memory()
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    # Otherwise Spark would repeat the encoding inside every expression that uses its result.
    return of_texts.asNondeterministic()(text)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Text of a column of piece ids; null for a null. Bytes that are no valid UTF-8 are
    replaced, and the space that encoding puts in front is taken off again."""
    shown = vocabulary.shown

    @F.arrow_udf("string")
    def of_ids(ids: pa.Array) -> pa.Array:
        parts, table = [], pa.array(shown, pa.large_binary())
        for at in range(0, len(ids), BATCH_TEXTS):
            part = ids[at:at + BATCH_TEXTS]
            spelt = table.take(part.flatten())
            edges = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False))])
            ends = np.frombuffer(spelt.buffers()[1], np.int64)[edges] if len(spelt) else edges.astype(np.int64)
            texts = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(ends), spelt.buffers()[2]])
            try:
                texts = texts.cast(pa.large_string())
            except pa.ArrowInvalid:
                texts = pa.array([t.as_py().decode("utf-8", "replace") for t in texts], pa.large_string())
            texts = pc.if_else(pc.starts_with(texts, " "), pc.utf8_slice_codeunits(texts, 1), texts)
            parts.append(pc.if_else(part.is_null(), pa.scalar(None, pa.large_string()), texts).cast(pa.string()))
        free_memory()
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return of_ids(ids)
