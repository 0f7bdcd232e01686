"""How likely texts are under a model of the corpus they come from.

A log-bilinear model gives each word class a vector as context and one as the word that follows.
The product of the two, plus how common the word is, tells how likely it is to follow. Frequent
words are a class each; the others fall into classes by their endings, within which the counts of
all training words decide. Tasks train on their own documents by noise-contrastive estimation, which
tells each word from random ones, and their models are averaged between rounds. Scores are
properly normalised: one matrix product gives the probabilities of all classes after each class.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reviewlens.llm.common import mapped, stored, whole_text

# Words that are a class of their own, classes of all others, and words whose counts every task holds.
CLASSES, ENDINGS, FREQUENT = 2_048, 256, 1 << 17
DIMENSIONS, NOISE, BATCH, ROUNDS = 32, 512, 1 << 14, 4
LEARNING_RATE = 0.1
# Added to each count, and once for all words never seen.
SMOOTHING = 0.1
# The token after the last word of a text; no word is empty.
END = b""
_COUNTED_AT_ONCE = 300_000


def words(text: str) -> list[bytes]:
    """The words of a text between ASCII white space, lower-cased in A-Z, in UTF-8."""
    return text.encode().lower().split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: Counter[bytes] = Counter()

    def flushed() -> pa.RecordBatch:
        batch = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                           ["word", "count"])
        found.clear()
        return batch

    for batch in batches:
        for text in batch["text"]:
            found.update(words(text.as_py()))
            found[END] += 1
            if len(found) > _COUNTED_AT_ONCE:
                yield flushed()
    yield flushed()


class _Places(dict):
    """Place of each frequent word; other words follow by the class of their ending, and are noted."""

    def __init__(self, frequent: list[bytes]):
        super().__init__(zip(frequent, range(len(frequent))))
        self.size, self.rare = len(frequent), []

    def __missing__(self, word: bytes) -> int:
        self.rare.append(xxhash.xxh64_intdigest(word, 42))
        return self.size + zlib.crc32(word[-3:]) % ENDINGS


@dataclass
class Vocabulary:
    """What the training documents hold: their tokens and different words, and the most frequent ones."""

    tokens: int
    different: int
    frequent: list[bytes]
    counts: np.ndarray
    # Tokens and different words by ending, without the words that are a class of their own.
    ending_tokens: np.ndarray
    ending_words: np.ndarray

    def __post_init__(self) -> None:
        own = min(len(self.frequent), CLASSES)
        endings = [zlib.crc32(word[-3:]) % ENDINGS for word in self.frequent[own:]]
        # Class of each place, and what a place adds to the logarithms of its class and of the plain share.
        self.classes = np.concatenate([np.arange(own), CLASSES + np.array(endings, int), CLASSES + np.arange(ENDINGS)])
        seen = np.log10(np.concatenate([self.counts + SMOOTHING, np.ones(ENDINGS)]))
        within = np.log10(self.ending_tokens + SMOOTHING * (self.ending_words + 1))
        self.inside = np.where(self.classes < CLASSES, 0.0, seen - within[np.maximum(self.classes - CLASSES, 0)])
        self.plain = seen - np.log10(self.tokens + SMOOTHING * (self.different + 1))
        # How common the classes are; never none, as unseen words have an ending as well.
        common = np.zeros(CLASSES + ENDINGS)
        common[:own], common[CLASSES:] = self.counts[:own], self.ending_tokens + SMOOTHING
        self.common = common / common.sum()


def vocabulary(texts: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """Counts of all words of ``text``, in short for every task and in full as (``word``, ``count``)."""
    counts = stored(mapped(texts, _counted, "word binary, count bigint").groupBy("word")
                    .agg(F.sum("count").alias("count")), "model-words")
    all_words = counts.agg(F.sum("count"), F.count(F.lit(1))).first()
    frequent = counts.orderBy(F.desc("count"), "word").limit(FREQUENT).toArrow()
    found = frequent["word"].to_pylist()
    ending = F.pmod(F.crc32(F.expr("substring(word, greatest(length(word) - 2, 1), 3)")), F.lit(ENDINGS))
    endings = counts.groupBy(ending.alias("ending")).agg(
        F.sum("count").alias("tokens"), F.count(F.lit(1)).alias("words")).toPandas().set_index("ending")
    endings = endings.reindex(range(ENDINGS), fill_value=0)
    tokens, different = endings["tokens"].to_numpy().copy(), endings["words"].to_numpy().copy()
    own = np.array([zlib.crc32(word[-3:]) % ENDINGS for word in found[:CLASSES]], int)
    n = np.asarray(frequent["count"])
    np.subtract.at(tokens, own, n[:CLASSES])
    np.subtract.at(different, own, 1)
    return Vocabulary(all_words[0] or 0, all_words[1], found, n, tokens, different), counts


class Model:
    """Vectors of the classes as context and as what follows, and how common they are."""

    def __init__(self, vectors: np.ndarray, common: np.ndarray):
        self.vectors, self.common = vectors.astype(np.float32), common

    @classmethod
    def new(cls, common: np.ndarray) -> Model:
        size = (len(common), 2 * DIMENSIONS + 1)
        vectors = np.random.default_rng(0).normal(0, 0.1, size)
        vectors[:, -1] = np.log(np.maximum(common, 1e-12))
        return cls(vectors, common)

    def log_probabilities(self) -> np.ndarray:
        """Base-10 logarithm of how likely each class (column) follows each class (row)."""
        before, after, bias = np.split(self.vectors.astype(float), [DIMENSIONS, 2 * DIMENSIONS], axis=1)
        scores = before @ after.T + np.where(self.common > 0, bias[:, 0], -np.inf)
        scores -= scores.max(axis=1, keepdims=True)
        return ((scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32)

    def learn(self, before: np.ndarray, after: np.ndarray, slopes: np.ndarray, random: np.random.Generator) -> None:
        """One pass over pairs of classes that follow each other, in random order.

        Each batch shares its noise, so all of its scores are one matrix product. ``slopes`` holds the
        squared gradients met so far, by which steps get shorter.
        """
        d, vectors = DIMENSIONS, self.vectors
        cumulated = np.cumsum(self.common)
        expected = np.log(NOISE * np.maximum(self.common, 1e-12)).astype(np.float32)
        order = random.permutation(len(before))
        before, after = before[order].astype(np.uint16), after[order].astype(np.uint16)
        for at in range(0, len(order), BATCH):
            h, w = before[at:at + BATCH], after[at:at + BATCH]
            order = np.argsort(h, kind="stable")
            h, w = h[order], w[order]
            first = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]]))
            times = np.diff(first, append=len(h)).astype(np.float32)[:, None]
            noise = np.minimum(np.searchsorted(cumulated, random.random(NOISE) * cumulated[-1]), len(cumulated) - 1)
            context, true, false = vectors[h[first], :d], vectors[w, d:], vectors[noise, d:]
            contexts = np.repeat(context, times[:, 0].astype(int), axis=0)
            right = _chance(expected[w] - true[:, -1] - np.einsum("ij,ij->i", contexts, true[:, :-1]))[:, None]
            wrong = _chance(context @ false[:, :-1].T + (false[:, -1] - expected[noise])) * times
            uphill = np.add.reduceat(right * true[:, :-1], first, axis=0) - wrong @ false[:, :-1]
            ahead = np.empty((len(h) + NOISE, d + 1), np.float32)
            np.multiply(right, contexts, out=ahead[:len(h), :-1])
            ahead[:len(h), -1:] = right
            np.matmul(-wrong.T, context, out=ahead[len(h):, :-1])
            ahead[len(h):, -1] = -wrong.sum(axis=0)
            _climb(vectors[:, :d], slopes[:, :d], h[first], uphill)
            _climb(vectors[:, d:], slopes[:, d:], *_added(np.concatenate([w, noise.astype(np.uint16)]), ahead))


def _chance(x: np.ndarray) -> np.ndarray:
    """Logistic function, in place."""
    np.negative(x, out=x)
    np.exp(np.minimum(x, 80, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _added(places: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different places in order, and the sum of the rows of each."""
    order = np.argsort(places, kind="stable")
    at = places[order]
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    return at[first], np.add.reduceat(rows[order], first, axis=0)


def _climb(vectors: np.ndarray, slopes: np.ndarray, places: np.ndarray, step: np.ndarray) -> None:
    """Move vectors along their gradients, the less the steeper their way was so far."""
    slope = slopes[places] + np.square(step)
    slopes[places] = slope
    vectors[places] += LEARNING_RATE * step / np.sqrt(slope)


def _read(texts: pa.Array, places: _Places) -> tuple[np.ndarray, np.ndarray]:
    """Places of all tokens of some texts, and how many tokens each text has."""
    found, sizes = [], []
    for text in texts:
        own = words(text.as_py())
        own.append(END)
        found += map(places.__getitem__, own)
        sizes.append(len(own))
    return np.array(found, np.int64), np.array(sizes, np.int64)


def _before(classes: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
    """Class before each token; a text starts after an end."""
    found = np.concatenate([[end], classes[:-1]])
    found[np.cumsum(sizes)[:-1]] = end
    return found


def _trained(known: Vocabulary, model: Model, seed: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, places, tokens = Model(model.vectors.copy(), model.common), _Places(known.frequent), 0
        slopes, end = np.ones_like(own.vectors), known.classes[places[END]]
        random = np.random.default_rng((seed, TaskContext.get().partitionId()))
        for batch in batches:
            if batch.num_rows:
                found, sizes = _read(batch["text"], places)
                places.rare.clear()
                classes = known.classes[found]
                own.learn(_before(classes, sizes, end), classes, slopes, random)
                tokens += len(found)
        if tokens:
            yield _weighed(own.vectors * float(tokens), tokens)

    return work


def _weighed(vectors: np.ndarray, tokens: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([vectors.astype(np.float64).tobytes()], pa.binary()), pa.array([tokens], pa.int64())], ["vectors", "tokens"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, tokens = 0, 0
    for batch in batches:
        for vectors, n in zip(batch["vectors"], batch["tokens"]):
            total, tokens = total + np.frombuffer(vectors.as_py()), tokens + n.as_py()
    if tokens:
        yield _weighed(total, tokens)


def trained(texts: DataFrame, known: Vocabulary, rounds: int = ROUNDS) -> Model:
    """A model of the rows of ``text``; ``part`` says in which round each is learned, from 0."""
    model = Model.new(known.common)
    for k in range(rounds):
        kind = "vectors binary, tokens bigint"
        models = stored(mapped(texts.filter(F.col("part") == k).select("text"), _trained(known, model, k), kind), "model-parts")
        left = models.count()
        while left > 32:  # tasks add up a few models each, so that the driver gets a few at last
            left = -(-left // 16)
            models = stored(mapped(models.repartition(left), _summed, kind), "model-parts")
        found = models.collect()
        if found:
            total = sum(np.frombuffer(row["vectors"]) for row in found) / sum(row["tokens"] for row in found)
            model = Model(total.reshape(model.vectors.shape), model.common)
    return model


def _scored(known: Vocabulary, model: Model):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, likely = _Places(known.frequent), model.log_probabilities()
        end, row = known.classes[places[END]], TaskContext.get().partitionId() << 33
        for batch in batches:
            if not batch.num_rows:
                continue
            places.rare.clear()
            found, sizes = _read(batch["text"], places)
            classes, first = known.classes[found], np.concatenate([[0], np.cumsum(sizes)[:-1]])
            score = likely[_before(classes, sizes, end), classes] + known.inside[found]
            rare = np.add.reduceat((found >= len(known.frequent)).astype(np.int64), first)
            hashes = pa.array(np.array(places.rare, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([
                pa.array(row + np.arange(len(sizes))), batch["id"], batch["held_out"], pa.array(sizes),
                pa.array(sizes - rare), pa.array(np.add.reduceat(known.plain[found], first)),
                pa.array(np.add.reduceat(score, first)),
                pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare)]), pa.int32()), hashes)],
                ["row", "id", "held_out", "n_tokens", "n_known", "base", "score", "rare"])
            row += len(sizes)

    return work


def text_scores(docs: DataFrame, held_out: Column, part: Column, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Base-10 log probability of each text, under the model and by word counts alone.

    The model learns from all documents that ``held_out`` doesn't mark; ``part`` deals them out over
    its rounds (0 to 3). Tokens are the words between ASCII white space, lower-cased in A-Z, and an end.
    Null texts count as empty and have that one token. Rows with a null id or repeated ids are scored
    like others. If everything is held out, no word is known and all tokens are equally unlikely.

    Columns: the id, ``held_out``, ``n_tokens``, ``n_known`` (tokens that the training documents hold),
    ``train_tokens``, ``base_score`` and ``score``.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), whole_text(text_column).alias("text"),
                        F.coalesce(held_out, F.lit(True)).alias("held_out"), part.alias("part"))
    training = texts.filter("not held_out")
    known, counts = vocabulary(training.select("text"))
    model = trained(training.select("text", "part"), known)
    rows = stored(mapped(
        texts.select("id", "text", "held_out"), _scored(known, model),
        f"row bigint, id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base double, score double, "
        "rare array<bigint>"), "model-scores")
    # Words that tasks don't know are looked up by their hashes; none of them is frequent.
    others = rows.select("row", F.explode("rare").alias("hash")).join(
        counts.select(F.xxhash64("word").alias("hash"), "count"), "hash", "left").groupBy("row").agg(
        F.count("count").alias("more"),
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("added"))
    added, more = F.coalesce("added", F.lit(0.0)), F.coalesce("more", F.lit(0))
    return rows.drop("rare").join(others, "row", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens", (F.col("n_known") + more).alias("n_known"),
        F.lit(known.tokens).cast("bigint").alias("train_tokens"), (F.col("base") + added).alias("base_score"),
        (F.col("score") + added).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the document table, a tenth of which is held out by a checksum of its ids."""
    mark = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return text_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), mark % 10 == 0,
                       F.floor(mark / 10) % ROUNDS)
