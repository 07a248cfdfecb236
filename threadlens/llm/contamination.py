"""Benchmark items that occur in documents, word for word or paraphrased.

Documents are read as overlapping passages. Passages and benchmark items are compared in a
latent semantic space: TF-IDF vectors over the benchmark's terms, projected on the leading
singular vectors of all passages of the corpus, which a randomised singular value
decomposition finds in two passes. Items longer than a passage are also searched for passage
by passage, as no passage resembles the whole of a long item. Passages close to an item by
cosine are then checked against all of the item's own words: enough of them must follow in the same order, and so must
enough of its ending, where the answer stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.batches import frugal, slices, text_bytes, word_hashes

STEP = 12          # words from one passage to the next; a passage has twice as many
RANK = 96          # singular vectors
MAX_SHARE = 1.0    # search by terms of at most this share of passages; 1 means every term
MIN_COSINE = 0.5
MIN_COMMON = 0.7   # share of an item's words found in order
MIN_ANSWER = 0.5   # the same for its last quarter
BLOCK_ITEMS = 5_000
BLOCK_CHARS = 2_000_000  # the same for the length of their texts
_TERM_ROWS = 64    # terms whose sums travel in one row

# ASCII letters (texts are lower-cased first), digits and all bytes of characters beyond ASCII make words.
_TABLE = np.zeros(256, np.uint8)
for _low, _high in ((48, 58), (97, 123), (128, 256)):
    _TABLE[_low:_high] = np.arange(_low, _high)


def _cut(item: np.ndarray) -> list[np.ndarray]:
    """The passages of an item that is longer than one; the last ends where the item does.

    They need not overlap, since those of documents do: wherever a copy begins, each has a
    passage of the document at most half a step away.
    """
    size = 2 * STEP
    if len(item) <= size:
        return []
    return [item[min(at, len(item) - size):][:size] for at in range(0, len(item), size)]


class _Terms:
    """The words of a block of benchmark items, each with a number."""

    def __init__(self, texts: list[str]):
        data, offsets = text_bytes(pc.utf8_lower(pa.array(texts, pa.string())))
        words, ends = word_hashes(data, offsets, _TABLE)
        self.terms = np.unique(words)
        self.items = [self.number(words[a:b]) for a, b in zip([0, *ends[1:-1]], ends[1:])]
        # What is searched for: every item and, of those longer than a passage, their passages.
        parts = [(k, part) for k, own in enumerate(self.items) for part in (own, *_cut(own))]
        self.owners = np.array([k for k, _ in parts])
        self.parts = [part for _, part in parts]
        self.chosen = np.ones(len(self.terms), bool)
        self.begins = np.zeros(1 << 20, bool)
        self.begins[self.terms >> np.uint64(44)] = True

    def number(self, words: np.ndarray) -> np.ndarray:
        """The number of each word, or -1 for words of no item."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def keep(self, counts: np.ndarray, passages: float, max_share: float) -> None:
        """Search only by terms of at most a share ``max_share`` of all passages, and by the eight
        rarest terms of every item and of its passages. Words are still numbered and compared in full."""
        chosen = counts <= max_share * passages
        for own in self.parts:
            different = np.unique(own)
            chosen[different[np.argsort(counts[different], kind="stable")[:8]]] = True
        self.begins[:] = False
        self.begins[self.terms[chosen] >> np.uint64(44)] = True
        self.chosen = chosen

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and numbers of the words that belong to an item."""
        maybe = np.flatnonzero(self.begins[words >> np.uint64(44)])
        numbers = self.number(words[maybe])
        found = (numbers >= 0) & self.chosen[numbers]
        return maybe[found], numbers[found]


class _Passages:
    """The passages of a slice of texts, as sparse rows over the terms.

    ``cell`` numbers the half-passages; each half belongs to the passage that it begins and,
    inside a text, to the one before.
    """

    def __init__(self, terms: _Terms, data: np.ndarray, offsets: np.ndarray):
        self.words, self.ends = word_hashes(data, offsets, _TABLE)
        counts = -(-np.diff(self.ends) // STEP)
        self.first = np.concatenate([[0], np.cumsum(counts)])
        self.at, self.numbers = terms.find(self.words)
        self.rows = np.searchsorted(self.ends, self.at, side="right") - 1
        self.cell = self.first[self.rows] + (self.at - self.ends[self.rows]) // STEP
        self.joined = np.ones(self.first[-1], bool)  # whether the next half is in the same text
        self.joined[self.first[1:][counts > 0] - 1] = False

    def halves(self, table: np.ndarray) -> np.ndarray:
        """Sum of the terms' rows of ``table`` in each half-passage."""
        sums = np.zeros((self.first[-1], table.shape[1]), np.float32)
        if len(self.cell):
            edges = np.flatnonzero(np.diff(self.cell, prepend=-1))
            sizes = np.diff(edges, append=len(self.cell))
            for k in range(sizes.max()):  # the k-th term of every half at once; there are at most STEP
                edges, sizes = edges[sizes > k], sizes[sizes > k]
                sums[self.cell[edges]] += table[self.numbers[edges + k]]
        return sums

    def whole(self, table: np.ndarray) -> np.ndarray:
        sums = self.halves(table)
        sums[:-1][self.joined[:-1]] += sums[1:][self.joined[:-1]]
        return sums


def _each_slice(batches: Iterator[pa.RecordBatch], terms: _Terms) -> Iterator[tuple[pa.RecordBatch, int, _Passages]]:
    for batch in batches:
        data, offsets = text_bytes(pc.utf8_lower(batch.column("text")))
        for first, last in slices(offsets):
            yield batch, first, _Passages(terms, data[offsets[first]:offsets[last]],
                                          offsets[first:last + 1] - offsets[first])


def _summed(texts: DataFrame, width: int, size: int, per_task) -> np.ndarray:
    """Sum over all tasks of a matrix with ``size`` rows and ``width`` columns."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((-(-size // _TERM_ROWS) * _TERM_ROWS, width), np.float32)
        per_task(batches, total)
        blocks = total.reshape(-1, _TERM_ROWS * width)
        filled = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(filled, pa.int64()), pa.array([b.tobytes() for b in blocks[filled]], pa.binary())],
            ["block", "sums"])

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_TERM_ROWS * width, np.float64)
        for part in parts:
            for sums in part.column("sums"):
                total += np.frombuffer(sums.as_py(), np.float32)
        yield pa.RecordBatch.from_pydict({"block": [key[0].as_py()], "sums": [total.astype(np.float32).tobytes()]})

    sums = texts.mapInArrow(frugal(rows), "block long, sums binary").groupBy("block").applyInArrow(add, "block long, sums binary")
    table = np.zeros((-(-size // _TERM_ROWS), _TERM_ROWS * width), np.float32)
    for block, data in sums.collect():  # the size of the benchmark's vocabulary, not of the corpus
        table[block] = np.frombuffer(data, np.float32)
    return table.reshape(-1, width)[:size]


def latent_terms(texts: DataFrame, terms: _Terms, max_share: float = MAX_SHARE, rank: int = RANK,
                 seed: int = 11) -> np.ndarray:
    """For each term, its inverse document frequency times its leading singular vectors."""
    size = len(terms.terms)
    rank = min(rank, size)

    def frequencies(batches: Iterator[pa.RecordBatch], total: np.ndarray) -> None:
        for _, _, passages in _each_slice(batches, terms):
            seen = np.unique(passages.cell * size + passages.numbers) % size
            total[:size, 0] += np.bincount(seen, minlength=size)
            total[:size, 1] += passages.first[-1]

    counts = _summed(texts, 2, size, frequencies)
    # Dividing by the root of the count lets every term vary alike; otherwise the leading
    # vectors would describe the most frequent words, which all passages share.
    weights = np.log((1 + counts[:, 1].max()) / (1 + counts[:, 0])) / np.sqrt(1 + counts[:, 0])
    weights = weights.astype(np.float32)[:, None]
    terms.keep(counts[:, 0], counts[:, 1].max(), max_share)
    weights[~terms.chosen] = 0
    probe = weights * np.random.default_rng(seed).standard_normal((size, rank)).astype(np.float32)

    def images(batches: Iterator[pa.RecordBatch], total: np.ndarray) -> None:
        for _, _, passages in _each_slice(batches, terms):
            if len(passages.numbers):
                seen = passages.whole(probe)
                order = np.argsort(passages.numbers, kind="stable")
                numbers = passages.numbers[order]
                edges = np.flatnonzero(np.diff(numbers, prepend=-1))
                for at in range(0, rank, 16):  # some columns at a time, to bound memory
                    total[numbers[edges], at:at + 16] += np.add.reduceat(
                        seen[:, at:at + 16][passages.cell[order]], edges, axis=0)

    basis, _ = np.linalg.qr(weights * _summed(texts, rank, size, images))
    return weights * basis.astype(np.float32)


def common_in_order(item: list[int], words: list[int]) -> int:
    """Length of the longest common subsequence, with a bit for every word of the item."""
    places: dict[int, int] = {}
    for k, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << k
    free = full = (1 << len(item)) - 1
    for place in filter(None, map(places.get, words)):  # other words change nothing
        hit = free & place
        free = ((free + hit) | (free - hit)) & full
    return len(item) - free.bit_count()


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _search(docs: DataFrame, items: list[tuple[int, str]], max_share: float) -> DataFrame:
    terms = _Terms([text for _, text in items])
    latent = latent_terms(docs.select("text"), terms, max_share)
    centres = _unit(np.stack([latent[own].sum(axis=0) for own in terms.parts]))
    owners = terms.owners
    step = min(1 << 12, max(1, (1 << 24) // len(centres)))  # passages compared at a time, to bound memory
    endings = [own[-max(1, len(own) // 4):].tolist() for own in terms.items]
    item_words = [own.tolist() for own in terms.items]
    kinds = "doc_id long, item_id long, cosine double, common double, answer double"

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, first, passages in _each_slice(batches, terms):
            best: dict[tuple[int, int], tuple] = {}
            vectors = _unit(passages.whole(latent))
            filled = np.flatnonzero(vectors.any(axis=1))
            for at in range(0, len(filled), step):
                cells = filled[at:at + step]
                near = vectors[cells] @ centres.T
                closest: dict[tuple[int, int], float] = {}
                ks, parts = np.nonzero(near >= MIN_COSINE)
                for k, item, cosine in zip(ks.tolist(), owners[parts].tolist(), near[ks, parts].tolist()):
                    closest[k, item] = max(closest.get((k, item), 0.0), cosine)
                for (k, item), cosine in closest.items():
                    cell = int(cells[k])
                    row = int(np.searchsorted(passages.first, cell, side="right")) - 1
                    begin, end = int(passages.ends[row]), int(passages.ends[row + 1])
                    here = begin + (cell - int(passages.first[row])) * STEP
                    own = item_words[item]
                    words = terms.number(passages.words[max(begin, here - len(own)):
                                                        min(end, here + 2 * STEP + len(own))]).tolist()
                    common = common_in_order(own, words) / len(own)
                    if common < MIN_COMMON:
                        continue
                    answer = common_in_order(endings[item], words) / len(endings[item])
                    if answer >= MIN_ANSWER:
                        found = (common, answer, cosine)
                        best[row, item] = max(best.get((row, item), found), found)
            if best:
                ids = batch.column("doc_id")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[first + row].as_py() for row, _ in best], pa.int64()),
                     pa.array([items[item][0] for _, item in best], pa.int64()),
                     *[pa.array([v[k] for v in best.values()], pa.float64()) for k in (2, 0, 1)]],
                    ["doc_id", "item_id", "cosine", "common", "answer"])

    return docs.mapInArrow(frugal(of_batches), kinds)


def contaminated(docs: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS,
                 max_share: float = MAX_SHARE) -> DataFrame:
    """Every document and benchmark item it contains: ``doc_id``, ``item_id``, ``cosine`` of
    the nearest passage, and the shares of the item's words (``common``) and of its ending
    (``answer``) that the document holds in order.

    All documents are searched for ``block_items`` items at a time, or fewer long ones, so what
    tasks receive does not grow with the benchmark. Every term counts in the search; with a
    smaller ``max_share``, only terms of at most that share of all passages do, and each item's
    eight rarest. Items without words match nothing, nor do null or empty texts. Repeated rows of
    a document are reported as often as they occur; columns other than ``doc_id``, ``text`` and
    ``item_id`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, cosine double, common double, answer double")
    block: list[tuple[int, str]] = []
    chars = 0
    rows = benchmark.where(F.regexp_like("text", F.lit(r"[A-Za-z0-9\x{80}-\x{10FFFF}]"))).select("item_id", "text")
    for item in rows.distinct().toLocalIterator():
        block.append(tuple(item))
        chars += len(item.text)
        if len(block) == block_items or chars >= BLOCK_CHARS:
            found, block, chars = found.union(_search(docs, block, max_share)), [], 0
    return found.union(_search(docs, block, max_share)) if block else found
