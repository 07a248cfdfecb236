"""Phrases whose words belong together, mined with weighted acyclic automata.

A ``CountTransducer`` maps word sequences to counts. It is built state by state from sorted
sequences, and states with the same weight and the same arcs are stored once.

1. The words and word pairs of every shard are counted by hash. Those that are frequent
   mark a bit filter of fixed size: a phrase can only be frequent if all its pairs are.
2. Each shard counts its remaining sequences of 1 to ``longest`` words and turns them into
   transducers, one for each range of hashed prefixes (language and first two words).
3. The transducers of a range are united, adding up weights. Infrequent sequences go.
4. The two parts of every cut phrase are looked up by composing a transducer of the parts
   wanted with the counts of their range.

The filter only spares work: it has no false negatives, and counts come from step 3.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.batches import frugal, mix, slices, text_bytes, word_spans
from threadlens.operators.common import bounded_broadcast, materialize

FILTER_BITS = 27
SHARD_WORDS = 1_000_000
RANGE_PAIRS = 10_000  # frequent word pairs in a range, about
MIN_RANGES = 32
FAN_IN = 16  # transducers united at a time
PREFIX = 3  # language and two words
UNKNOWN = "und"
_STEP = np.uint64(0x9E3779B97F4A7C15)

LOWER = {upper: upper + 32 for upper in range(65, 91)}
PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("a", pa.int64())])
PARTS = pa.schema([("lang", pa.string()), ("part", pa.string()), ("n", pa.int64())])

Key = tuple[str, ...]


class CountTransducer:
    """Counts of word sequences as a minimal acyclic automaton.

    A state is its weight and its arcs, each a word and the number of the state it leads to.
    The weight belongs to the sequence that ends there; the last state is where all start.
    """

    def __init__(self, states: list[tuple]):
        self.states = states

    @classmethod
    def build(cls, counts: Iterable[tuple[Key, int]]) -> CountTransducer:
        """From sequences in ascending order, each once. What precedes a new sequence is
        complete where the two differ, and joins an equal state if there is one."""
        numbers: dict[tuple, int] = {}
        words: list[str] = []
        open_: list[list] = [[0, []]]  # weight and arcs of the states along the last sequence

        def close(depth: int) -> None:
            while len(words) > depth:
                weight, arcs = open_.pop()
                number = numbers.setdefault((weight, tuple(arcs)), len(numbers))
                open_[-1][1].append((words.pop(), number))

        for key, weight in counts:
            shared = 0
            while shared < len(words) and shared < len(key) and words[shared] == key[shared]:
                shared += 1
            close(shared)
            for word in key[shared:]:
                words.append(word)
                open_.append([0, []])
            open_[-1][0] = weight
        close(0)
        return cls([*numbers, (0, tuple(open_[0][1]))])

    def items(self, least: int = 1, state: int = -1, key: Key = ()) -> Iterator[tuple[Key, int]]:
        """Sequences with a weight of at least ``least``, in ascending order. Beyond the prefix
        that assigns a range, none weighs more than what it begins with."""
        weight, arcs = self.states[state]
        if weight >= least:
            yield key, weight
        elif len(key) >= PREFIX:
            return
        for word, target in arcs:
            yield from self.items(least, target, (*key, word))

    def composed(self, wanted: CountTransducer, state: int = -1, other: int = -1, key: Key = ()) -> Iterator[tuple[Key, int]]:
        """The sequences that ``wanted`` has too, with the weights they have here."""
        weight, arcs = self.states[state]
        asked, others = wanted.states[other]
        if asked and weight:
            yield key, weight
        if others:
            targets = dict(arcs)
            for word, target in others:
                if word in targets:
                    yield from self.composed(wanted, targets[word], target, (*key, word))


def united(parts: list[CountTransducer]) -> CountTransducer:
    """All sequences of the parts, their weights added up. A branch that only one part has is
    taken over state by state, each once."""
    numbers: dict[tuple, int] = {}
    taken: dict[tuple[int, int], int] = {}

    def store(weight: int, arcs: list[tuple[str, int]]) -> int:
        return numbers.setdefault((weight, tuple(arcs)), len(numbers))

    def take(part: int, state: int) -> int:
        number = taken.get((part, state))
        if number is None:
            weight, arcs = parts[part].states[state]
            number = taken[part, state] = store(weight, [(word, take(part, target)) for word, target in arcs])
        return number

    def arcs_of(places: list[tuple[int, int]]) -> list[tuple[str, int]]:
        targets: dict[str, list[tuple[int, int]]] = {}
        for part, state in places:
            for word, target in parts[part].states[state][1]:
                targets.setdefault(word, []).append((part, target))
        return [(word, take(*targets[word][0]) if len(targets[word]) == 1 else unite(targets[word]))
                for word in sorted(targets)]

    def unite(places: list[tuple[int, int]]) -> int:
        return store(sum(parts[part].states[state][0] for part, state in places), arcs_of(places))

    start = arcs_of([(part, -1) for part in range(len(parts))])
    return CountTransducer([*numbers, (0, tuple(start))])


class WordReader:
    """Finds and hashes the words of whole columns of text. Hashes include the language."""

    def __init__(self):
        self.separators = np.arange(256, dtype=np.uint8)
        self.separators[0] = 255  # no UTF-8 text has this byte, and 0 stands for a separator
        self.separators[65:91] += 32
        self.ends_piece = np.zeros(256, bool)
        self.ends_piece[list(b".,;:!?\n\x0b\x0c\r")] = True
        self.separators[[*b" \t", *np.flatnonzero(self.ends_piece)]] = 0

    def read(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Per slice of texts: the words' hashes, whether each follows the one before it
        within a piece, the row that each is in, the bytes, and where words start and end."""
        data, offsets = text_bytes(batch.column("text"))
        seeds = np.array([zlib.crc32(name.encode()) << 20 for name in batch.column("lang").to_pylist()], np.uint64)
        for first, stop in slices(offsets):
            part, edges = data[offsets[first]:offsets[stop]], offsets[first:stop + 1] - offsets[first]
            hashes, starts, stops = word_spans(part, edges, self.separators)
            pieces = np.concatenate([[0], np.cumsum(self.ends_piece[part])])[starts]
            texts_ = np.searchsorted(edges, starts, side="right") - 1
            follows = np.zeros(len(starts), bool)
            follows[1:] = (pieces[1:] == pieces[:-1]) & (texts_[1:] == texts_[:-1])
            yield mix(hashes ^ seeds[first:stop][texts_]), follows, texts_ + first, part, starts, stops


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each word with the next."""
    return mix(words[:-1] * _STEP + words[1:])


def _frequent_grams(docs: DataFrame, least: int) -> np.ndarray:
    """The bit filter of words and word pairs that occur at least ``least`` times within a
    language. Bits are set where Spark has counted; only the filter reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, held = WordReader(), []

        def counted() -> pa.RecordBatch:
            grams, counts = np.unique(np.concatenate(held or [np.zeros(0, np.uint64)]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "n"])

        for batch in batches:
            for words, follows, *_ in reader.read(batch):
                held += [words, pair_hashes(words)[follows[1:]]]
                if sum(map(len, held)) > 2 * SHARD_WORDS:
                    yield counted()
        yield counted()

    grams = docs.mapInArrow(frugal(count), "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    bit = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    set_bits = (grams.where(F.col("n") >= least)
                .groupBy(F.shiftright(bit, 6).alias("cell"))
                .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")))
    found = set_bits.toArrow()
    cells = np.zeros(1 << FILTER_BITS - 6, np.int64)
    cells[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return cells.view(np.uint64)


def _passes(cells: np.ndarray, grams: np.ndarray) -> np.ndarray:
    bit = grams >> np.uint64(64 - FILTER_BITS)
    return (cells[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def range_of(key: Key, ranges: int) -> int:
    """The range of a sequence's prefix: its language and first two words. Ranges divide the
    prefixes in the order of their hashes, so that no common word fills one."""
    return zlib.crc32(f"{key[0]} {' '.join(key[1:PREFIX])}".encode()) * ranges >> 32


class Shard:
    """Counts the sequences of frequent words in up to about ``SHARD_WORDS`` words."""

    def __init__(self, cells: np.ndarray, longest: int):
        self.cells, self.longest = cells, longest
        self.reader = WordReader()
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[int, int] = {}  # of the frequent words, by hash
        self.names: list[Key] = []
        self.totals: dict[str, int] = {}
        self.words, self.linked, self.size = [], [], 0

    def add(self, batch: pa.RecordBatch) -> None:
        languages = batch.column("lang").to_pylist()
        for hashes, follows, rows, data, starts, stops in self.reader.read(batch):
            met, counts = np.unique(rows, return_counts=True)
            for row, n in zip(met.tolist(), counts.tolist()):
                self.totals[languages[row]] = self.totals.get(languages[row], 0) + n
            known = _passes(self.cells, hashes)
            found, at, which = np.unique(hashes[known], return_index=True, return_inverse=True)
            spots = np.flatnonzero(known)[at].tolist()
            numbers = np.zeros(len(found), np.int64)
            for i, (word, spot) in enumerate(zip(found.tolist(), spots)):
                if word not in self.numbers:
                    self.numbers[word] = len(self.names)
                    text = data[starts[spot]:stops[spot]].tobytes().decode()
                    self.names.append((languages[rows[spot]], text.translate(LOWER)))
                numbers[i] = self.numbers[word]
            words = np.full(len(hashes), -1, np.int32)
            words[known] = numbers[which]
            linked = follows.copy()
            linked[1:] &= _passes(self.cells, pair_hashes(hashes)) & known[1:] & known[:-1]
            self.words.append(words)
            self.linked.append(linked)
            self.size += len(words)

    def _levels(self) -> list[tuple[list[int], list[int], list[int]]]:
        """All sequences as a tree, level by level. Per level: where the children of each node
        of the level above begin, and the last word and the count of every node."""
        order = sorted(range(len(self.names)), key=self.names.__getitem__)
        self.names = [self.names[i] for i in order]
        rank = np.full(len(order) + 1, -1)
        rank[order] = np.arange(len(order))
        words, linked = rank[np.concatenate(self.words or [[]]).astype(np.int64)], np.concatenate(self.linked or [[]]).astype(bool)
        size = max(len(order), 1)
        at = np.flatnonzero(words >= 0)
        node, levels, above = np.zeros(len(at), np.int64), [], 1
        for length in range(self.longest):
            if length:
                on = at + length < len(words)
                at, node = at[on], node[on]
                on = linked[at + length]
                at, node = at[on], node[on]
            keys, node, counts = np.unique(node * size + words[at + length], return_inverse=True, return_counts=True)
            begins = np.searchsorted(keys // size, np.arange(above + 1))
            levels.append((begins.tolist(), (keys % size).tolist(), counts.tolist()))
            above = len(keys)
        return levels

    def transducers(self, ranges: int) -> Iterator[tuple[int, CountTransducer]]:
        """The shard's counts, one transducer for each range that has any. Starts anew."""
        levels = self._levels()

        def below(depth: int, node: int, key: Key) -> Iterator[tuple[Key, int]]:
            begins, words, counts = levels[depth]
            for child in range(begins[node], begins[node + 1]):
                longer = (*key, self.names[words[child]][1])
                yield longer, counts[child]
                if depth + 1 < len(levels):
                    yield from below(depth + 1, child, longer)

        heads: dict[int, list[tuple[Key, int, int]]] = {}  # sequence, count, node of a word pair or -1
        for language, n in self.totals.items():
            heads.setdefault(range_of((language,), ranges), []).append(((language,), n, -1))
        for first, (name, n) in enumerate(zip(self.names, levels[0][2])):
            heads.setdefault(range_of(name, ranges), []).append((name, n, -1))
            if len(levels) > 1:
                begins, words, counts = levels[1]
                for node in range(begins[first], begins[first + 1]):
                    key = (*name, self.names[words[node]][1])
                    heads.setdefault(range_of(key, ranges), []).append((key, counts[node], node))

        def sequences(number: int) -> Iterator[tuple[Key, int]]:
            for key, n, node in sorted(heads.pop(number)):
                yield key, n
                if node >= 0 and len(levels) > 2:
                    yield from below(2, node, key)

        for number in sorted(heads):
            yield number, CountTransducer.build(sequences(number))
        self.clear()


def _sorted_union(least: int):
    """Unites the transducers of each range, which arrive one range after the other. Those of
    similar size are united first, so that each is copied only a few times."""
    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, sizes = None, [[]]

        def finished() -> pa.RecordBatch:
            whole = united([part for parts in sizes for part in parts])
            frequent = CountTransducer.build(whole.items(least))
            return pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int32()), pa.array([pickle.dumps(frequent.states)], pa.binary())], ["range", "counts"])

        for batch in batches:
            for next_, states in zip(batch.column("range").to_pylist(), batch.column("counts")):
                if number is not None and next_ != number:
                    yield finished()
                    sizes = [[]]
                number = next_
                sizes[0].append(CountTransducer(pickle.loads(states.as_py())))
                for size, parts in enumerate(sizes):
                    if len(parts) == FAN_IN:
                        sizes += [[]] * (size + 1 == len(sizes))
                        sizes[size + 1].append(united(parts))
                        sizes[size] = []
        if number is not None:
            yield finished()

    return unite


def phrase_counts(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, int]:
    """Transducers with all sequences of up to ``longest`` words that occur at least
    ``least`` times in a language, one row for each range, and the number of ranges. Their
    first symbol is the language; alone it counts all words."""
    cells = _frequent_grams(docs, least)
    ranges = MIN_RANGES + int(np.bitwise_count(cells).sum()) // RANGE_PAIRS
    shipped = docs.sparkSession.sparkContext.broadcast(cells)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(shipped.value, longest)

        def counted() -> Iterator[pa.RecordBatch]:
            for number, part in shard.transducers(ranges):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int32()), pa.array([pickle.dumps(part.states)], pa.binary())], ["range", "counts"])

        for batch in batches:
            shard.add(batch)
            if shard.size > SHARD_WORDS:
                yield from counted()
        yield from counted()

    schema = "range int, counts binary"
    shards = docs.mapInArrow(frugal(count), schema).repartition(ranges, "range").sortWithinPartitions("range")
    return materialize(shards.mapInArrow(frugal(_sorted_union(least)), schema)), ranges


def _phrases_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for states in batch.column("counts"):
            found = [(key[0], " ".join(key[1:]), n) for key, n in CountTransducer(pickle.loads(states.as_py())).items()
                     if len(key) >= PREFIX]
            yield pa.RecordBatch.from_pylist([dict(zip(("lang", "phrase", "a"), row)) for row in found], PHRASES)


def _look_up(wanted: pa.Table, counts: pa.Table) -> pa.Table:
    """Counts of the wanted phrases of one range."""
    keys = sorted((lang, *part.split(" ")) if part else (lang,)
                  for lang, part in zip(wanted["lang"].to_pylist(), wanted["part"].to_pylist()))
    asked = CountTransducer.build((key, 1) for key in keys)
    rows = [{"lang": key[0], "part": " ".join(key[1:]), "n": n} for states in counts["counts"]
            for key, n in CountTransducer(pickle.loads(states.as_py())).composed(asked)]
    return pa.Table.from_pylist(rows, PARTS)


def part_counts(parts: DataFrame, counts: DataFrame, ranges: int) -> DataFrame:
    """``lang``, ``part`` and ``n`` for every different part that occurs often enough."""
    prefix = F.concat("lang", F.lit(" "), F.substring_index("part", " ", PREFIX - 1))
    number = F.shiftright(F.crc32(prefix.cast("binary")) * ranges, 32).cast("int")
    return (parts.select("lang", "part").distinct().withColumn("range", number).groupBy("range")
            .cogroup(counts.groupBy("range")).applyInArrow(_look_up, "lang string, part string, n bigint"))


def exact(count: str) -> Column:
    return F.col(count).cast("decimal(18,0)")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, per_language: int = 2000,
                 scale: int = 1000, absorbed: int = 100) -> DataFrame:
    """The phrases of 2 to ``longest`` words that stick together most, ranked by language.

    Words are what spaces and tabs separate, with A-Z in lower case; no phrase goes across
    ``.,;:!?`` or a line end. A phrase that occurs a >= ``least`` times, cut in two parts that
    occur l and r times among n words, scores ``floor(scale * a * n / (l * r))`` at its weakest
    cut, the earliest of equal ones. Phrases within a longer frequent one that occurs in at
    least ``absorbed`` percent of their places are left out.

    Returns ``lang``, ``rank`` (by score, then a, both descending, then phrase), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``. A null language counts as ``und``, a null text as
    empty. Repeated rows count each time, other columns are ignored, and an empty table gives
    no rows.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    counts, ranges = phrase_counts(docs, longest, least)
    found = materialize(counts.mapInArrow(_phrases_of, "lang string, phrase string, a bigint"))
    words = F.split("phrase", " ")
    begins = F.sequence(F.lit(1), F.size("w"))
    inner = F.flatten(F.transform(begins, lambda i: F.transform(
        F.sequence(i, F.size("w")), lambda j: F.array_join(F.slice("w", i, j - i + 1), " "))))
    covered = (found.withColumn("w", words).where(F.size("w") > 2)
               .select("lang", F.col("phrase").alias("longer"), "a", F.explode(inner).alias("phrase"))
               .where("phrase <> longer").groupBy("lang", "phrase").agg(F.max("a").alias("most")))
    kept = (found.join(covered, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("most") * 100 < F.col("a") * absorbed, F.lit(True))).drop("most"))

    cuts = kept.withColumn("w", words).select(
        "lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"), "w").select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("right"))
    parts = cuts.select("lang", F.explode(F.array("left", "right", F.lit(""))).alias("part"))
    known = materialize(part_counts(parts, counts, ranges))
    totals = known.where("part = ''").select("lang", "n")
    scored = (cuts.join(known.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
              .join(known.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"])
              .join(bounded_broadcast(totals), "lang")
              .withColumn("over", exact("a") * exact("n") * F.lit(scale)).withColumn("under", exact("l") * exact("r"))
              .withColumn("score", F.expr("`over` div `under`")))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
