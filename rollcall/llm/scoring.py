"""Score documents by masked pseudo-likelihood.

A small network reads the words on both sides of a gap and predicts the one in it.
A document's score is the sum of the log-probabilities of all its words, each given
its neighbours.  The network is trained on every word: each round masks another share
of the words, each task trains a copy on its part, and the copies are averaged.
Texts are cut into words and numbered once; training and scoring read the numbers.

Frequent words have numbers of their own, more of them in a larger corpus.  Others
share numbers; the probability of such a word is that of its number times the
word's share of it, by the full word counts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.llm.common import packed, stored, unpacked, whole_groups

SPACE, LETTER, SIGN = range(3)  # kinds of characters; a word is a run of letters (and digits) or a single sign
CUT = 1 << 19  # characters cut into words together
FREQUENT, RARE = 448, 64  # words with a number of their own, and numbers that all others share by hash, in the smallest network
SIDE = 2  # words read on either side
WIDTH = 24
GAP = FREQUENT + RARE  # numbers of the smallest network; the number after the last stands for what lies beyond the text
DISTINCT = 4096  # distinct words for which the smallest network is made
COUNTED = 1 << 17  # most frequent words, whose counts all tasks know; those of others are looked up in the written table
UNSEEN = 0.5  # occurrences that a word counts for which the corpus does not hold
CLASS = 32  # words of neighbouring frequency form a class: first the class is predicted, then the word in it
CLASSES = GAP // CLASS
AROUND = np.array([i for i in range(2 * SIDE + 1) if i != SIDE])  # from SIDE words before a place
TASK_WORDS = 1 << 19  # words that a copy learns from at least, if the corpus has them
BATCH = 8192
RATE = 0.1  # the most that a step changes a parameter
ROWS = 1024  # rows computed at once
BOUNDS = np.float32(-25), np.float32(60)  # of scores before exp: products with larger ones could exceed the range, smaller chances are slow to compute with
SCORED = 1 << 15  # words scored together
SLICE = 1024  # parameters averaged together


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """The kind of every character, and its bytes in UTF-8 (0 for white space)."""
    every = "".join(map(chr, range(0x110000)))
    kinds = np.full(len(every), SIGN, np.uint8)
    for kind, runs in ((SPACE, r"\s+"), (LETTER, r"\w+")):
        for run in re.finditer(runs, every):
            kinds[run.start():run.end()] = kind
    sizes = np.repeat(np.array([1, 2, 3, 4], np.uint8), np.diff([0, 0x80, 0x800, 0x10000, len(every)]))
    return kinds, np.where(kinds == SPACE, 0, sizes).astype(np.uint8)


def cut(texts: Iterable[str | None]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of ``texts`` in lower case, and where those of each text begin, with the end of the last.

    Works on the characters of all texts at once; a Python object for each word would take most of the time.
    """
    lines = ["\n" + (text or "").lower() for text in texts]
    codes = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    kinds, sizes = (of.take(codes) for of in _characters())
    starts = kinds[1:] != kinds[:-1]
    starts |= kinds[1:] == SIGN
    starts &= kinds[1:] != SPACE
    starts = np.flatnonzero(starts) + 1
    ends = np.cumsum(sizes, dtype=np.int32)
    letters = codes[sizes > 0].tobytes().decode("utf-32-le").encode()
    offsets = np.append(ends.take(starts - 1), np.int32(len(letters)))
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters))
    return words.dictionary_encode(), np.searchsorted(starts, np.cumsum([0, *map(len, lines)]))


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.DictionaryArray, np.ndarray]]:
    """Some rows at a time with what ``cut`` makes of their last column."""
    for batch in batches:
        texts, first, size = [], 0, 0
        for text in batch.column(batch.num_columns - 1):
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= CUT:
                yield batch.slice(first, len(texts)), *cut(texts)
                texts, first, size = [], first + len(texts), 0
        if texts:
            yield batch.slice(first), *cut(texts)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.Table] = []

    def counted() -> list[pa.RecordBatch]:
        return pa.concat_tables(waiting).group_by("word", use_threads=False).aggregate([("n", "sum")]).rename_columns(["word", "n"]).to_batches()

    for _, words, _ in _parts(batches):
        waiting.append(pa.table({"word": words.dictionary, "n": np.bincount(words.indices, minlength=len(words.dictionary))}))
        if sum(map(len, waiting)) > 1_000_000:
            yield from counted()
            waiting.clear()
    if waiting:
        yield from counted()


class Numbers(dict):
    """Numbers of frequent words; other words get one by hash, which is kept for a while."""

    def __init__(self, words: list[str], scale: int):
        super().__init__({w: i for i, w in enumerate(words)})
        self.frequent, self.rare = FREQUENT * scale**2, RARE * scale**2

    def __missing__(self, word: str) -> int:
        number = self.frequent + zlib.crc32(word.encode("utf-8", "replace")) % self.rare
        if len(self) < 200_000:
            self[word] = number
        return number


class Network:
    """All parameters in one array, so that copies can be averaged.

    ``scale`` multiplies both the classes and the words in each.  The last row of weights is the bias.
    """

    def __init__(self, words: list[str], parameters: np.ndarray, scale: int = 1, numbers: Numbers | None = None):
        self.words, self.parameters, self.scale = words, parameters, scale
        self.gap, self.classes, self.class_size = GAP * scale**2, CLASSES * scale, CLASS * scale
        self.offsets = np.arange(2 * SIDE) * (self.gap + 1)
        self.numbers = numbers or Numbers(words, scale)
        shapes = self.shapes(scale)
        cuts = np.cumsum([0, *map(np.prod, shapes)])
        self.reads, self.tops, self.says = (parameters[a:b].reshape(shape) for a, b, shape in zip(cuts, cuts[1:], shapes))

    @staticmethod
    def shapes(scale: int) -> tuple[tuple[int, ...], ...]:
        classes, size = CLASSES * scale, CLASS * scale
        return (2 * SIDE * (GAP * scale**2 + 1), WIDTH), (WIDTH + 1, classes), (classes, WIDTH + 1, size)

    @classmethod
    def new(cls, counts: list[tuple[str, int]], total: int, scale: int = 1) -> Network:
        """Random weights; the bias alone gives each word its frequency."""
        rng = np.random.default_rng(11)
        net = cls([w for w, _ in counts], np.empty(sum(map(np.prod, cls.shapes(scale))), np.float32), scale)
        for weights in (net.reads, net.tops, net.says[:, :-1]):
            weights[:] = rng.normal(0, 0.1, weights.shape)
        share = np.full(net.gap, (total - sum(n for _, n in counts)) / net.numbers.rare + 1.0)
        share[:len(counts)] = [n for _, n in counts]
        share[len(counts):net.numbers.frequent] = 1e-3
        share = share.reshape(net.classes, net.class_size) / share.sum()
        net.tops[-1] = np.log(share.sum(axis=1))
        net.says[:, -1] = np.log(share / share.sum(axis=1, keepdims=True))
        return net

    def with_parameters(self, parameters: np.ndarray) -> Network:
        """A network with what this one knows of the corpus."""
        after = Network(self.words, parameters, self.scale)
        for name in ("total", "counts", "shared", "counted", "counted_numbers", "counted_shares"):
            setattr(after, name, getattr(self, name))
        return after

    def tokens(self, text: str | None) -> np.ndarray:
        words, _ = cut([text])
        return np.array([self.numbers[word] for word in words.to_pylist()], np.int64)

    def contexts(self, tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rows of ``reads`` for the words around each place."""
        stream, places = self.stream([tokens])
        return self.around(stream, places[at])

    def stream(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """All texts in a row with gaps between them, and the places of their words."""
        gap = np.full(SIDE, self.gap)
        stream = np.concatenate([gap, *(part for tokens in texts for part in (tokens, gap))])
        return stream, np.flatnonzero(stream != self.gap)

    def around(self, stream: np.ndarray, places: np.ndarray) -> np.ndarray:
        return stream[places[:, None] + (AROUND - SIDE)] + self.offsets

    def _hidden(self, contexts: np.ndarray) -> np.ndarray:
        """What is known of each gap, with a last column of ones for the bias."""
        first, *others = contexts.T
        found = self.reads.take(first, axis=0)
        for column in others:
            found += self.reads.take(column, axis=0)
        hidden = np.ones((len(found), WIDTH + 1), np.float32)
        np.tanh(found, out=hidden[:, :-1])
        return hidden

    def _choices(self, targets: np.ndarray, other: Network | None = None) -> Iterator[tuple]:
        """Which of the sorted ``targets`` choose, by which weights of this network and ``other``, and where their choices stand in the flat scores.

        First all choose a class, then those of each class a word.
        At most ``ROWS`` come at once, since large new arrays take longer to get than to fill.
        """
        classes, words = np.divmod(targets, self.class_size)
        ends = np.searchsorted(classes, np.arange(self.classes + 1))
        other = other or self
        groups = [(0, len(targets), self.tops, other.tops, classes)]
        groups += [(ends[one], ends[one + 1], self.says[one], other.says[one], words) for one in np.flatnonzero(np.diff(ends))]
        for start, end, weights, others, chosen in groups:
            flat = np.arange(0, min(ROWS, end - start) * weights.shape[1], weights.shape[1])
            for at in range(start, end, ROWS):
                rows = slice(at, min(at + ROWS, end))
                yield rows, weights, others, chosen[rows] + flat[:rows.stop - at]

    def _order(self, numbers: np.ndarray) -> np.ndarray:
        return np.argsort(numbers.astype(np.min_scalar_type(self.gap)), kind="stable")  # small types sort in linear time

    def log_probabilities(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Log-probability of each target in its context."""
        order = self._order(targets)
        hidden, found = self._hidden(contexts.take(order, axis=0)), np.zeros(len(targets))
        for rows, weights, _, chosen in self._choices(targets[order]):
            scores = hidden[rows] @ weights
            np.clip(scores, *BOUNDS, out=scores)
            found[rows] += scores.take(chosen)
            found[rows] -= np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], np.float32))
        out = np.empty_like(found)
        out[order] = found
        return out

    def score(self, texts: Iterable[np.ndarray]) -> Iterator[tuple[int, float]]:
        """For each text, given as word numbers, how many they are and the sum of their log-probabilities."""
        for some in _together(texts):
            stream, places = self.stream(some)
            sizes = np.array([len(t) for t in some], np.int64)
            owner = np.repeat(np.arange(len(some)), sizes)
            sums = np.zeros(len(some))
            for start in range(0, len(places), SCORED):
                at = places[start:start + SCORED]
                sums += np.bincount(owner[start:start + SCORED], self.log_probabilities(self.around(stream, at), stream[at]), len(some))
            yield from zip(sizes.tolist(), sums.tolist())


def _together(texts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Texts in lists of at least ``SCORED`` words, but for the last."""
    waiting: list[np.ndarray] = []
    size = 0
    for tokens in texts:
        waiting.append(tokens)
        size += len(tokens)
        if size >= SCORED:
            yield waiting
            waiting, size = [], 0
    if waiting:
        yield waiting


class Learner:
    """Takes gradient steps on ``net`` in arrays that are made once.

    A parameter moves the less the more it was moved before.  So no step exceeds ``RATE``,
    whatever the texts are, and rare words learn as fast as frequent ones.
    """

    def __init__(self, net: Network):
        self.net = net
        self.slopes = Network(net.words, np.zeros_like(net.parameters), net.scale, net.numbers)
        self.moved, self.step = Network(net.words, np.ones_like(net.parameters), net.scale, net.numbers), np.empty_like(net.parameters)
        self.read = np.empty(0, np.int64)  # rows of ``reads`` in the last step; only these have slopes

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """One step on at most ``BATCH`` targets."""
        net, slopes = self.net, self.slopes
        order = net._order(targets)
        contexts, targets = contexts.take(order, axis=0), targets.take(order)
        hidden = net._hidden(contexts)
        back = np.zeros((len(hidden), WIDTH), np.float32)
        slopes.reads[self.read] = 0
        slopes.parameters[slopes.reads.size:].fill(0)
        for rows, weights, to_weights, chosen in net._choices(targets, slopes):
            inputs = hidden[rows]
            error = inputs @ weights
            np.exp(np.clip(error, *BOUNDS, out=error), out=error)
            total = error @ np.ones(error.shape[1], np.float32)
            error.reshape(-1)[chosen] -= total
            share = (1 / total)[:, None]  # scales the narrow arrays, which is less work than to scale ``error``
            back[rows] += error @ weights[:-1].T * share
            to_weights += (inputs * share).T @ error
        back *= 1 - hidden[:, :-1]**2
        read, sums = [], []
        for place, column in enumerate(contexts.T):
            order = net._order(column - net.offsets[place])
            column = column.take(order)
            starts = np.flatnonzero(np.diff(column, prepend=-1))
            times = np.diff(starts, append=len(column))
            read.append(column.take(starts))
            sums.append(back.take(order.take(starts), axis=0))
            several = times > 1  # most words occur once, and have nothing to add up
            if several.any():
                times, rows = times[several], order[np.repeat(several, times)]
                sums[-1][several] = np.add.reduceat(back.take(rows, axis=0).view(np.complex64), np.cumsum(times) - times).view(np.float32)  # pairs add faster
        self.read, slope = np.concatenate(read), np.concatenate(sums)
        slopes.reads[self.read] = slope
        moved = self.moved.reads.take(self.read, axis=0)
        moved += slope * slope
        self.moved.reads[self.read] = moved
        slope /= np.sqrt(moved, out=moved)
        slope *= RATE
        net.reads[self.read] -= slope
        slope, moved, step = (values[net.reads.size:] for values in (slopes.parameters, self.moved.parameters, self.step))
        moved += np.multiply(slope, slope, out=step)
        np.divide(slope, np.sqrt(moved, out=step), out=step)
        step *= RATE
        net.parameters[net.reads.size:] -= step


class Places(dict):
    """Places of words in tables that hold the ``counted`` words and then the numbers that others share."""

    def __init__(self, counted: list[str], rare: int):
        super().__init__({w: i for i, w in enumerate(counted)})
        self.counted, self.rare = len(counted), rare

    def __missing__(self, word: str) -> int:
        place = self.counted + zlib.crc32(word.encode("utf-8", "replace")) % self.rare
        if len(self) < self.counted + 200_000:
            self[word] = place
        return place


def _numbered(work: DataFrame, net: Network) -> DataFrame:
    """``work`` with new columns in place of its last one, a text.

    ``numbers`` are the word numbers as 32-bit integers, ``known`` is the sum of the log-shares that
    counted words have of their numbers, and ``rare`` are the words that are not counted.
    """
    counted, numbers, shares, rare_numbers = net.counted, net.counted_numbers, net.counted_shares, net.numbers.rare

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Places(counted, rare_numbers)
        for rows, words, ends in _parts(batches):
            every = words.dictionary.to_pylist()
            at = np.fromiter(map(places.__getitem__, every), np.int64, len(every)).take(words.indices)
            found = pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(numbers.take(at))])
            known = np.bincount(np.repeat(np.arange(rows.num_rows), np.diff(ends)), shares.take(at), rows.num_rows)
            uncounted = np.flatnonzero(at >= places.counted)
            rare = pa.ListArray.from_arrays(pa.array(np.searchsorted(uncounted, ends), pa.int32()), words.dictionary.take(words.indices.take(pa.array(uncounted))))
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], found, pa.array(known), rare], [*rows.schema.names[:-1], "numbers", "known", "rare"])

    return work.mapInArrow(scan, T.StructType([*work.schema.fields[:-1], *T.StructType.fromDDL("numbers binary, known double, rare array<string>")]))


def _tokens(numbers: pa.Array) -> Iterator[np.ndarray]:
    for one in numbers:
        yield np.frombuffer(one.as_buffer(), np.uint32).astype(np.int64)


def _train(words: list[str], parameters: np.ndarray, scale: int, turn: int, rounds: int):
    """Learn every word whose place in its text, divided by ``rounds``, leaves ``turn``."""
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, contexts, targets, seen, waiting = Network(words, parameters.copy(), scale), [], [], 0, 0
        learner = Learner(net)

        def learn() -> int:
            """Take steps on all whole batches, or on the remainder if there is none; returns how many targets wait."""
            c, t = np.concatenate(contexts), np.concatenate(targets)
            done = len(t) // BATCH * BATCH or len(t)
            for start in range(0, done, BATCH):
                learner.learn(c[start:start + BATCH], t[start:start + BATCH])
            contexts[:], targets[:] = [c[done:]], [t[done:]]
            return len(t) - done

        for texts in _together(tokens for batch in batches for tokens in _tokens(batch.column(0))):
            stream, places = net.stream(texts)
            within = np.concatenate([np.arange(len(tokens)) for tokens in texts])
            at = places[within % rounds == turn]
            seen += len(places)
            contexts.append(net.around(stream, at))
            targets.append(stream[at])
            waiting += len(at)
            if waiting >= BATCH:
                waiting = learn()
        if waiting:
            learn()
        if seen:
            slices = np.array_split(net.parameters, -(-len(parameters) // SLICE))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int64()), pa.array([seen] * len(slices), pa.int64()),
                                              pa.array(slices, pa.list_(pa.float32()))], ["slice", "weight", "parameters"])

    return scan


def _average(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in whole_groups(batches):
        for number in np.unique(group["slice"].to_numpy()):
            copies = group.filter(pc.equal(group["slice"], number))
            stacked = copies["parameters"].combine_chunks().flatten().to_numpy().reshape(copies.num_rows, -1)
            mean = np.average(stacked, axis=0, weights=copies["weight"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([mean.tolist()], pa.list_(pa.float32()))], ["slice", "parameters"])


def _untrained(texts: DataFrame) -> Network:
    """A network that knows how often the words of ``texts`` occur.

    Its numbers grow with the square root of the number of distinct words.
    """
    counts = texts.mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = stored(counts, "word-counts")
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    scale = max(1, int((distinct / DISTINCT) ** 0.25))
    frequent = FREQUENT * scale**2
    top = counts.orderBy(F.desc("n"), "word").limit(max(frequent, COUNTED)).toArrow()
    words, times = top["word"].to_pylist(), top["n"].to_numpy()
    net = Network.new(list(zip(words[:frequent], times[:frequent].tolist())), total, scale)
    net.total, net.counts = total, counts
    known = texts.sparkSession.createDataFrame([(w,) for w in net.words], "word string")
    net.shared = stored(counts.join(known, "word", "left_anti").groupBy(_shared_number(scale)).agg(F.sum("n").alias("all")), "shared-numbers")
    together = np.full(net.numbers.rare, UNSEEN)
    for number, n in net.shared.collect():
        together[number] += n
    own = np.fromiter(map(net.numbers.__getitem__, words), np.uint32, len(words))
    shares = np.zeros(len(words))
    shares[frequent:] = np.log(times[frequent:]) - np.log(together[own[frequent:] - net.numbers.frequent])
    # Behind the counted words stand the numbers that others share.
    net.counted, net.counted_shares = words, np.r_[shares, np.zeros(net.numbers.rare)]
    net.counted_numbers = np.r_[own, np.arange(net.numbers.frequent, net.gap, dtype=np.uint32)]
    return net


def _shared_number(scale: int) -> Column:
    return (F.crc32(F.col("word").cast("binary")) % (RARE * scale**2)).alias("number")


def _trained(net: Network, numbers: DataFrame, rounds: int) -> Network:
    """``net`` after every word was a target once; each round takes another share of them."""
    numbers = numbers.coalesce(max(1, net.total // TASK_WORDS))
    for turn in range(rounds):
        copies = numbers.mapInArrow(_train(net.words, net.parameters, net.scale, turn, rounds), "slice long, weight long, parameters array<float>")
        mean = copies.repartition("slice").sortWithinPartitions("slice").mapInArrow(_average, "slice long, parameters array<float>")
        averaged = mean.orderBy("slice").toArrow()["parameters"].combine_chunks().flatten().to_numpy()
        if len(averaged):
            net = net.with_parameters(averaged.copy())
    return net


def train_network(docs: DataFrame, rounds: int = 2) -> Network:
    """Train on all words of all texts of ``docs``."""
    texts = docs.select("text")
    net = _untrained(texts)
    return _trained(net, stored(_numbered(texts, net), "word-numbers").select("numbers"), rounds)


def _rare_shares(numbered: DataFrame, net: Network) -> DataFrame:
    """``place``, ``shares``: sum of the log-shares that the ``rare`` words of a text have of their numbers, by the written counts."""
    words = numbered.select("place", F.explode("rare").alias("word")).groupBy("place", "word").agg(F.count("*").alias("times"))
    known = words.join(net.counts, "word", "left").withColumn("number", _shared_number(net.scale)).join(net.shared, "number", "left")
    share = F.log(F.coalesce("n", F.lit(UNSEEN))) - F.log(F.coalesce("all", F.lit(0)) + UNSEEN)
    return known.groupBy("place").agg(F.sum(F.col("times") * share).alias("shares"))


def _scored(numbered: DataFrame, net: Network) -> DataFrame:
    """``row`` of ``numbered``, a written table, with the scores of its ``numbers`` and ``rare`` words."""
    words, parameters, scale = net.words, net.parameters, net.scale

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Network(words, parameters, scale)
        for batch in batches:
            counts, sums = zip(*own.score(_tokens(batch.column("numbers")))) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("place"), batch.column("known"), pa.array(counts, pa.int64()), pa.array(sums, pa.float64())],
                                             ["row", "place", "known", "n_tokens", "of_numbers"])

    work = numbered.select("row", "place", "known", "numbers")
    schema = T.StructType([*work.schema.fields[:3], *T.StructType.fromDDL("n_tokens long, of_numbers double")])
    found = work.mapInArrow(scan, schema).join(_rare_shares(numbered, net), "place", "left").withColumn(
        "log_likelihood", F.col("of_numbers") + F.col("known") + F.coalesce("shares", F.lit(0.0)))
    return found.withColumn("score", F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens")))


def _stored_numbers(work: DataFrame, net: Network) -> DataFrame:
    """``row``, ``numbers``, ``known``, ``rare`` and ``place``, which tells rows apart."""
    return stored(_numbered(work, net).withColumn("place", F.monotonically_increasing_id()), "word-numbers")


def with_pseudo_likelihood(docs: DataFrame, net: Network) -> DataFrame:
    """Rows of ``docs`` with ``n_tokens``, ``log_likelihood`` (0 without words) and ``score``, its mean per word (null without)."""
    scored = _scored(_stored_numbers(packed(docs, text=F.col("text")), net), net)
    return unpacked(scored, docs.columns, "n_tokens", "log_likelihood", "score")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id`` and pseudo-likelihood of every document under a network trained on all of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select(F.struct("doc_id").alias("row"), "text")
    net = _untrained(docs.select("text"))
    numbered = _stored_numbers(docs, net)
    scored = _scored(numbered, _trained(net, numbered.select("numbers"), rounds=2))
    return unpacked(scored, ["doc_id"], "n_tokens", "log_likelihood", "score")
