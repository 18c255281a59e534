"""Toxicity scores from a small convolutional text classifier, trained here in numpy.

A word's vector is the sum of hashed embeddings of the word and of its first
letters. Filters of several widths run over the words; each filter's highest value
in a text (max pooling) goes into a logistic output. Thresholds are calibrated by
language, as told from a text's own function words, and built into the score, so
that 0.5 is the threshold in every language.

The model learns from every labelled text that is not held out. In each round tasks
train copies of it on their shares of the texts, and the averages of their changes go
into the next round's model. A fifth of the texts is set apart for the thresholds.
Every text is learned from and scored whole.

Defined results: null text counts as empty, and empty texts get the score of a text
without any signal; rows with null labels are not learned from; without labels of
both kinds every score is 0; an empty table gives an empty result; other columns
pass through ``without_toxic`` whatever their names.
"""

from __future__ import annotations

import copy
import math
import struct
import zlib
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcheck.llm.batches import text_slices

#: Labelled texts, about, that one task learns from in each round, as long as there are no more than MOST_SHARES.
SHARE = 4000
#: Bounds what the Spark driver merges in a round: about 3 MB a share.
MOST_SHARES = 32

BUCKETS = 1 << 15
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 8
BATCH = 32

#: Frequent function words that tell a text's language.
FUNCTION_WORDS = {
    "en": "the and of to is that it was",
    "de": "der die das und den ist nicht ein",
    "fr": "le les et des est une dans du",
    "es": "el los las que y por una del",
}
LANGUAGES = list(FUNCTION_WORDS)
_LANGUAGE_OF = {w: i for i, words in enumerate(FUNCTION_WORDS.values()) for w in words.split()}


@lru_cache(maxsize=200_000)
def _word_numbers(word: str) -> bytes:
    """Hash buckets of a word and its first four and five letters; its language, if it tells one, or -1."""
    word = word.lower().strip(".,;:!?\"'()[]<>*#&%$-_")
    parts = (word, f"4{word[:4]}", f"5{word[:5]}")
    return struct.pack("4i", *(zlib.crc32(p.encode()) % BUCKETS for p in parts), _LANGUAGE_OF.get(word, -1))


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets (three columns) and language of each word."""
    found = np.frombuffer(b"".join(map(_word_numbers, words)), dtype=np.int32).reshape(-1, 4)
    return found[:, :3], found[:, 3]


@dataclass
class Words:
    """Texts as numbers of distinct words, each text followed by blanks (word 0) so that no filter reaches the next."""

    features: np.ndarray
    languages: np.ndarray
    index: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        counts = np.diff(lists.offsets.to_numpy()).astype(np.int64)
        coded = lists.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        features, languages = word_features(["", *distinct])
        number = np.array([i + 1 if w else 0 for i, w in enumerate(distinct)], np.int64)  # an empty text splits into one empty word: a blank
        return cls(features, languages, *cls._placed(number[coded.indices.to_numpy()], counts), counts)

    @staticmethod
    def _placed(numbers: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts' words one after another with blanks between texts, and where each text starts."""
        gap = max(WIDTHS)  # no filter reaches the next text, not even from an empty one
        index = np.zeros(int(counts.sum()) + gap * len(counts), np.int64)
        index[np.arange(counts.sum()) + np.repeat(np.arange(len(counts)) * gap, counts)] = numbers
        return index, np.cumsum(counts + gap) - counts - gap

    def packed(self) -> list[bytes]:
        """The hash buckets of each text's words, for ``unpacked``."""
        buckets = self.features.astype("<u2")
        texts = (self.index[a : a + n] for a, n in zip(self.starts, self.lengths))
        return [buckets[words[words > 0]].tobytes() for words in texts]

    @classmethod
    def unpacked(cls, texts: list[bytes]) -> Words:
        """Texts from their words' hash buckets, which do not tell a language."""
        features = np.frombuffer(b"".join([bytes(6), *texts]), "<u2").reshape(-1, 3)
        counts = np.array([len(t) // 6 for t in texts], np.int64)
        return cls(features, np.full(len(features), -1), *cls._placed(np.arange(1, len(features)), counts), counts)

    def language(self) -> np.ndarray:
        """Place of each text's language in LANGUAGES, or their number if no function word tells."""
        text = np.repeat(np.arange(len(self.starts)), np.diff(np.append(self.starts, len(self.index))))
        told = self.languages[self.index]
        seen = told >= 0
        counts = np.bincount(text[seen] * len(LANGUAGES) + told[seen], minlength=len(self.starts) * len(LANGUAGES)).reshape(-1, len(LANGUAGES))
        return np.where(counts.any(axis=1), counts.argmax(axis=1), len(LANGUAGES))


@dataclass
class Classifier:
    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    shift: np.ndarray
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES) + 1))
    #: Sums of squared gradients, kept between calls of ``learn``.
    squares: list[np.ndarray] | None = None

    @classmethod
    def new(cls, seed: int = 5) -> Classifier:
        rng = np.random.default_rng(seed)
        n = len(WIDTHS) * FILTERS
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return cls(draw(BUCKETS, SIZE), {w: draw(w, SIZE, FILTERS) for w in WIDTHS}, np.zeros(n, np.float32), np.abs(draw(n)), np.zeros(1, np.float32))

    def pooled(self, words: Words, places: bool = False):
        """Highest value of every filter in each text; with ``places``, also the word where each one starts."""
        vectors = sum(self.embedding.take(column, axis=0) for column in words.features.T)
        vectors[0] = 0
        highest, where = [], []
        blank = np.ones(len(words.index), bool)
        blank[np.arange(words.lengths.sum()) + np.repeat(words.starts - (np.cumsum(words.lengths) - words.lengths), words.lengths)] = False
        blank[words.starts[words.lengths == 0]] = False
        for w in WIDTHS:
            n = len(words.index)
            value = np.zeros((n, FILTERS), np.float32)
            for k in range(w):
                value[: n - k] += (vectors @ self.filters[w][k]).take(words.index[k:], axis=0)
            value[blank] = -np.inf
            highest.append(np.maximum.reduceat(value, words.starts, axis=0))
            if places:
                ends = np.append(words.starts[1:], n)
                where.append(np.array([value[a:b].argmax(axis=0) + a for a, b in zip(words.starts, ends)]))
        out = np.concatenate(highest, axis=1) + self.bias
        return (out, np.concatenate(where, axis=1), vectors) if places else out

    def logits(self, words: Words) -> np.ndarray:
        return np.maximum(self.pooled(words), 0) @ self.output + self.shift[0]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1; 0.5 is the threshold of the text's language."""
        words = Words.of(texts)
        return 1 / (1 + np.exp(-np.clip(self.logits(words).astype(float) - self.thresholds[words.language()], -30, 30)))

    def fit(self, texts: list[str], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 5) -> None:
        """Learn from texts that fit in memory, all of the same weight."""
        packed = Words.of(pa.array(texts, pa.string())).packed()
        for number in range(epochs):
            self.learn(packed, labels, np.ones(len(texts), np.float32), seed + number)

    def learn(self, texts: list[bytes], labels: np.ndarray, weights: np.ndarray, seed: int) -> None:
        """Adagrad steps on the weighted logistic loss, once over ``Words.packed`` texts; only the words where a filter is highest get gradients."""
        self.squares = self.squares or [np.full_like(p, 1e-3) for p in self._parts()]
        seen = {id(p): s for p, s in zip(self._parts(), self.squares)}

        def step(part: np.ndarray, gradient: np.ndarray, rows=slice(None), rate: float = 0.08) -> None:
            total = seen[id(part)]
            total[rows] += gradient * gradient
            part[rows] -= rate * gradient / np.sqrt(total[rows])

        order = np.random.default_rng(seed).permutation(len(texts))
        for at in range(0, len(order), BATCH):
            rows = order[at : at + BATCH]
            words = Words.unpacked([texts[i] for i in rows])
            out, where, vectors = self.pooled(words, places=True)
            active = np.maximum(out, 0)
            error = (1 / (1 + np.exp(-np.clip(active @ self.output + self.shift[0], -30, 30))) - labels[rows]) * weights[rows] / len(rows)
            back = error[:, None] * self.output * (out > 0)
            toward = np.zeros_like(vectors)
            for n, w in enumerate(WIDTHS):
                own = slice(n * FILTERS, (n + 1) * FILTERS)
                g, change = back[:, own], np.zeros_like(self.filters[w])
                for k in range(w):
                    word = words.index[np.minimum(where[:, own] + k, len(words.index) - 1)]
                    change[k] = np.einsum("df,dfs->sf", g, vectors[word])
                    np.add.at(toward, word, g[:, :, None] * self.filters[w][k].T[None])
                step(self.filters[w], change)
            toward[0] = 0
            moved = np.flatnonzero(toward.any(axis=1))
            buckets, place = np.unique(words.features[moved], return_inverse=True)
            change = np.zeros((len(buckets), SIZE), np.float32)
            np.add.at(change, place.reshape(-1, 3), toward[moved][:, None, :])
            step(self.embedding, change, buckets)
            step(self.output, error @ active)
            step(self.bias, back.sum(axis=0))
            step(self.shift, np.array([error.sum()], np.float32))

    def _parts(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters.values(), self.bias, self.output, self.shift]

    def state(self) -> np.ndarray:
        """All numbers that ``learn`` changes, one column for each parameter and its sum of squares."""
        squares = self.squares or [np.full_like(p, 1e-3) for p in self._parts()]
        return np.array([np.concatenate([p.ravel() for p in parts]) for parts in (self._parts(), squares)])

    def move(self, places: np.ndarray, changes: np.ndarray) -> None:
        """Add ``changes`` to the columns ``places`` of ``state``."""
        state = self.state()
        state[:, places] += changes
        self.squares = [np.empty_like(p) for p in self._parts()]
        for row, parts in zip(state, (self._parts(), self.squares)):
            for part, values in zip(parts, np.split(row, np.cumsum([p.size for p in parts])[:-1])):
                part[...] = values.reshape(part.shape)

    def calibrate(self, values: np.ndarray, languages: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> None:
        """Set each language's threshold where the weighted F1 is best; languages with few examples take the overall one."""
        if not (labels * weights).any():
            return
        self.thresholds[:] = _best_threshold(values, labels, weights)
        for i in range(len(LANGUAGES)):
            own = languages == i
            if min((labels * weights)[own].sum(), ((1 - labels) * weights)[own].sum()) >= 20:
                self.thresholds[i] = _best_threshold(values[own], labels[own], weights[own])


def _best_threshold(values: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """Middle of the widest gap among the cuts with the highest F1."""
    order = np.argsort(-values)
    v, hit, w = values[order], labels[order] * weights[order], weights[order]
    f1 = 2 * np.cumsum(hit) / (np.cumsum(w) + hit.sum())
    gap = v - np.append(v[1:], v[-1] - 2)
    f1[gap <= 0] = -1
    best = np.flatnonzero(f1 >= f1.max() - 1e-9)
    i = best[gap[best].argmax()]
    return float(v[i] - gap[i] / 2)


def train(docs: DataFrame, labels: DataFrame) -> Classifier | None:
    """Fit to the texts of all ``labels(doc_id, toxic)`` that are not held out (see ``held_out``)."""
    known = labels.where("toxic in (0, 1)").where(~held_out()).select("doc_id", F.col("toxic").cast("int")).distinct()
    counts = {r["toxic"]: r["count"] for r in docs.select("doc_id").join(known, "doc_id").groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    texts = sum(counts.values())
    labelled = docs.select("doc_id", "text").join(known, "doc_id").withColumn("apart", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0)
    # A fixed order, so that the same tables give the same model.
    shares = _packed(labelled.where("NOT apart")).repartition(min(math.ceil(texts / SHARE), MOST_SHARES), "doc_id")
    shares = shares.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "words", "toxic").persist(StorageLevel.DISK_ONLY)
    # Both classes count alike while the model learns; the thresholds then follow their true numbers.
    weights = np.array([texts / counts[t] / 2 for t in (0, 1)], np.float32)
    model = Classifier.new()
    for number in range(EPOCHS):
        place, *changes = (c.to_numpy() for c in _changes(shares, model, weights, number).toArrow().columns)
        tasks = np.bincount(place)
        moved = np.flatnonzero(tasks)
        model.move(moved, np.array([np.bincount(place, c)[moved] / tasks[moved] for c in changes]))
    shares.unpersist()
    model.squares = None
    found = _logits(labelled.where("apart"), model).groupBy("value", "language", "toxic").count().toArrow()
    model.calibrate(*(c.to_numpy() for c in found.columns))
    return model


def _packed(examples: DataFrame) -> DataFrame:
    """Labelled texts as the hash buckets of their words, so that no round splits them again."""

    def run(batches):
        for part, texts in text_slices(batches):
            yield pa.record_batch([part["doc_id"].cast(pa.int64()), pa.array(Words.of(texts).packed(), pa.binary()), part["toxic"]], ["doc_id", "words", "toxic"])

    return examples.select("doc_id", "text", "toxic").mapInArrow(run, "doc_id long, words binary, toxic int")


def _changes(shares: DataFrame, model: Classifier, weights: np.ndarray, number: int) -> DataFrame:
    """What each task changes in the model when it learns from its share once: columns of ``state``."""
    shared = shares.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        own = copy.deepcopy(shared.value)
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            own.learn(batch["words"].to_pylist(), toxic.astype(np.float32), weights[toxic], number)
        change = own.state() - shared.value.state()
        moved = np.flatnonzero(change.any(axis=0))
        yield pa.record_batch([pa.array(moved.astype(np.int32)), *map(pa.array, change[:, moved])], ["place", "change", "square"])

    return shares.select("words", "toxic").mapInArrow(run, "place int, change float, square float")


def _logits(examples: DataFrame, model: Classifier) -> DataFrame:
    """Value (in steps of 1/256, so that few differ), language and label of every text."""
    shared = examples.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for part, texts in text_slices(batches):
            words = Words.of(texts)
            value = np.round(np.clip(shared.value.logits(words).astype(float), -30, 30) * 256) / 256
            yield pa.record_batch([pa.array(value), pa.array(words.language().astype(np.int64)), part["toxic"]], ["value", "language", "toxic"])

    return examples.select("text", "toxic").mapInArrow(run, "value double, language long, toxic int")


def held_out():
    """Rows never learned from: a fifth, by checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _scored(model, part_texts: pa.Array) -> np.ndarray:
    return model.scores(part_texts) if model else np.zeros(len(part_texts))


def toxicity(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for part, texts in text_slices(batches):
            yield pa.record_batch([part["doc_id"].cast(pa.int64()), pa.array(_scored(shared.value, texts).astype(float))], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: Classifier | None) -> DataFrame:
    """The documents that score below 0.5, with their columns as given."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for part, texts in text_slices(batches):
            yield part.filter(pa.array(_scored(shared.value, texts) < 0.5))

    return docs.mapInArrow(run, docs.schema)
