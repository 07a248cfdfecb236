"""Pack tokenised documents into training sequences of equal length and similar cost.

A transformer spends time in proportion to the tokens of a piece, and in proportion to
their square on attention within the piece. Documents are taken in descending order of
that cost; each goes to the sequence that costs least so far among those with room for it.
A document without room anywhere is cut to fill the cheapest sequence that has any. A piece
as long as a sequence is one.

Each task packs the documents it reads, about ``GROUP`` tokens at a time, so nothing is
shuffled. Groups hold a whole number of sequences; what is left at the end of a task goes
into shorter sequences whose lengths are powers of two. So no sequence needs padding.
"""

from __future__ import annotations

import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.batches import frugal, slices, text_bytes

GROUP = 1 << 20
CACHED_BYTES = 10_000_000  # of words whose ids a process remembers


def _after_letters() -> np.ndarray:
    """For both of two neighbouring bytes: 1 for an ASCII letter, 2 for any other ASCII
    character that is not white space. Tokens end where a 2 follows a 1."""
    kinds = np.zeros(256, np.uint8)
    for byte in range(128):
        kinds[byte] = 1 if chr(byte).isalpha() else 2 * (not bytes([byte]).isspace())
    return kinds


def _byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it is
    printable in Latin-1, else the next one from U+0100 on."""
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in kept else next(others)) for byte in range(256)]


class Numbering(dict):
    """Numbers keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key: bytes) -> int:
        number = self[key] = len(self)
        return number


class WordTokenizer:
    """Token ids of texts by a tokenizer that drops white space and letter case and splits
    letters from signs, as CLIP's does. Ids are remembered word by word."""

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kinds, self.letters = _after_letters(), _byte_letters()
        self._forget()
        sample = "The \t\n cat's  'ME' (x1)..., 22% e-mail! ÉTÉ naïf: e\u0301"
        if self.encode([sample.encode()])[0].tolist() != self._direct(sample):
            raise ValueError("the tokenizer keeps white space or letter case, or splits words in another way")

    def _direct(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.rows = Numbering()
        self.flat, self.ends, self.held = np.zeros(0, np.uint32), np.zeros(1, np.int64), 0

    def _word_ids(self, word: str) -> list[int]:
        """Ids of one word. Latin letters need no splitting, which saves most of the time."""
        plain = unicodedata.normalize("NFC", word).lower()
        if plain.isalpha() and max(plain) < "\u0250":
            spelt = "".join(map(self.letters.__getitem__, plain.encode()))
            return [token.id for token in self.tokenizer.model.tokenize(spelt)]
        return self._direct(word)

    def _learn(self, words: list[bytes]) -> None:
        found = [self._word_ids(word.decode()) for word in words]
        self.held += sum(map(len, words))
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def _words(self, text: bytes) -> list[bytes]:
        data = np.frombuffer(text, np.uint8)
        kinds = self.kinds[data]
        return np.insert(data, np.flatnonzero((kinds[:-1] == 1) & (kinds[1:] == 2)) + 1, 32).tobytes().split()

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all UTF-8 texts, end to end, and where each text's ids end."""
        if self.held > CACHED_BYTES:
            self._forget()
        lowered = [text.lower() for text in texts]
        if any(name in text for text in lowered for name in self.special):
            found = [self._direct(text.decode()) for text in texts]
            return np.fromiter(chain.from_iterable(found), np.uint32), np.cumsum([len(ids) for ids in found])
        split = [self._words(text) for text in lowered]
        known = len(self.rows)
        rows = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(split)), np.int64, sum(map(len, split)))
        self._learn([*islice(reversed(self.rows), len(self.rows) - known)][::-1])
        starts, sizes = self.ends[rows], self.ends[rows + 1] - self.ends[rows]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.flat[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], sizes)]
        return ids, ends[np.cumsum([len(words) for words in split], dtype=np.int64)]


@lru_cache(maxsize=1)
def _tokenizer(model: str) -> WordTokenizer:
    return WordTokenizer(model)


def attention_cost(length: int, width: int) -> float:
    """Cost of a piece relative to one token's matrix products in a layer of ``width``:
    12 width² weights a token, and 2 width products for each pair of tokens."""
    return length + length * length / (6 * width)


def plan(lengths: list[int], limit: int, width: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths. Yields (document, start, length, sequence,
    offset) for every piece; sequences are numbered from 0 and filled without gaps."""
    whole, rest = divmod(sum(lengths), limit)
    waiting, used = [], 0
    for document, length in enumerate(lengths):
        for start in range(0, length - limit + 1, limit):
            yield document, start, limit, used, 0
            used += 1
        if length % limit:
            waiting.append((-(length % limit), document, length - length % limit))
    shorter = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    sizes = np.array([limit] * (whole - used) + shorter, np.int64)
    room, cost = sizes.copy(), np.zeros(len(sizes))
    heapq.heapify(waiting)
    while waiting:
        length, document, start = heapq.heappop(waiting)
        length = -length
        fits = np.flatnonzero(room >= length)
        if not len(fits):
            fits = np.flatnonzero(room)
        at = fits[cost[fits].argmin()]
        part = min(length, int(room[at]))
        yield document, start, part, used + int(at), int(sizes[at] - room[at])
        room[at] -= part
        cost[at] += attention_cost(part, width)
        if part < length:
            heapq.heappush(waiting, (part - length, document, start + part))


def pack(docs: DataFrame, model: str, end_id: int = 1, limit: int = 2048, width: int = 1024,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise the documents, put ``end_id`` after each, and pack them.

    ``model`` is the JSON of a tokenizer that drops white space, ``limit`` a power of two.
    Returns a row per piece: ``id_col``, ``start`` (the document's ids before it),
    ``length``, ``ids`` (unsigned 32-bit, little-endian), ``doc_tokens`` (the document's
    ids, its end included), ``sequence_id`` and ``offset`` (the place in the sequence).

    A null or empty text has only its end. Repeated rows and ids are packed as separate
    documents, null ids are kept, other columns are ignored, and an empty table gives no
    rows. A sequence's number depends on the task that reads its documents.
    """
    if limit & (limit - 1):
        raise ValueError("the sequence length must be a power of two")
    id_field = docs.select(id_col).schema[0]
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shipped.value)
        number = TaskContext.get().partitionId() << 33  # of the task's next sequence
        group: list[tuple] = []  # id, ids from `start` on, start, number of ids
        total = 0

        def packed() -> pa.RecordBatch:
            nonlocal number
            rows, last = [], -1
            for document, start, length, sequence, offset in plan([len(g[1]) for g in group], limit, width):
                name, ids, before, n_ids = group[document]
                rows.append((name, before + start, length, ids[start:start + length].tobytes(), n_ids,
                             number + sequence, offset))
                last = max(last, sequence)
            number += last + 1
            columns = zip(*rows) if rows else [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            id_type = batch.schema.types[0]
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            data, offsets = text_bytes(batch.column(1))
            for first, stop in slices(offsets):
                texts = [data[offsets[i]:offsets[i + 1]].tobytes() for i in range(first, stop)]
                ids, ends = tokenizer.encode(texts)
                begins = [0, *ends[:-1].tolist()]
                for name, begin, end in zip(batch.column(0)[first:stop].to_pylist(), begins, ends.tolist()):
                    own = np.append(ids[begin:end], np.uint32(end_id)).astype("<u4")
                    group.append((name, own, 0, len(own)))
                    total += len(own)
                if total >= GROUP:
                    later, over = [], total % limit
                    while over:  # the last documents, or the end of one, wait for the next group
                        name, own, start, n_ids = group.pop()
                        kept = max(0, len(own) - over)
                        over -= len(own) - kept
                        later.append((name, own[kept:], start + kept, n_ids))
                        if kept:
                            group.append((name, own[:kept], start, n_ids))
                    yield packed()
                    group, total = later, total % limit
        if group:
            yield packed()

    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = (f"`{id_col}` {id_field.dataType.simpleString()}, start bigint, length bigint, ids binary, "
              "doc_tokens bigint, sequence_id bigint, offset bigint")
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(frugal(pieces), schema)
