"""Text quality learned without hand-made labels.

Several simple heuristics each vote good, bad or nothing on every document. Expectation-
maximisation works out how far each one can be trusted from where they agree and differ, and so
how likely each document is good. Those posterior labels train a linear scorer over hashed
features, which judges documents by what the heuristics don't look at as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, DoubleType, StringType

from reviewlens.llm.common import small_batches, whole_text

# Different texts that train the scorer: at most about this many, chosen by a hash. All documents
# count when the heuristics are weighed.
TRAINING_DOCUMENTS = 10_000
FEATURES = 512
# Documents that score at least this are good.
GOOD = 0.5

_KINDS = np.full(256, 11, np.uint32)  # by byte: 11 is any part of a character beyond ASCII
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ",
                                b"\n\r", b".", b",;:", b"!?", b"|", b"*#$%&@^~=+<>{}[]_\\/", b"'\"()-`\t")):
    _KINDS[list(_bytes)] = _kind


def _share(low: float, high: float, value: float) -> str:
    """Good up to ``low``, bad from ``high``, no vote between."""
    return "g" if value <= low else "b" if value >= high else "-"


# Each gets the share of each kind of byte and the words of a text.
HEURISTICS: dict[str, Callable[[np.ndarray, list[str]], str]] = {
    "symbols": lambda kinds, words: _share(0.005, 0.03, kinds[9] + kinds[8]),
    "capitals": lambda kinds, words: _share(0.1, 0.25, kinds[1] / max(kinds[0] + kinds[1], 1e-9)),
    "exclamations": lambda kinds, words: _share(0.01, 0.04, kinds[7]),
    "repetition": lambda kinds, words: _share(
        0.02, 0.1, sum(a == b for a, b in zip(words, words[1:])) / max(len(words), 1)),
    "variety": lambda kinds, words: "-" if len(words) < 40 else _share(
        0.5, 0.7, 1 - len(set(words)) / len(words) ** 0.93),
    "endings": lambda kinds, words: _share(
        0.01, 0.1, sum(w[-1] in "*#$%&|!" for w in words) / max(len(words), 1)),
    "columns": lambda kinds, words: _share(0.0, 0.05, words.count("|") / max(len(words), 1)),
    "sentences": lambda kinds, words: "-" if len(words) < 20 else _share(
        1.0, 2.5, 0.03 / max(sum(w[-1] in ".!?" for w in words) / len(words), 1e-9)),
}


def _kinds(text: str) -> np.ndarray:
    return _KINDS[np.frombuffer(text.encode(), np.uint8)]


def _votes(text: str) -> str:
    kinds, words = _kinds(text), text.split()
    if not words:
        return "b" * len(HEURISTICS)
    shares = np.bincount(kinds, minlength=12) / len(kinds)
    return "".join(vote(shares, words) for vote in HEURISTICS.values())


def variety(words: list[str], window: int = 200) -> float:
    """Share of different words, as the mean over windows that cover the whole text, so length doesn't count."""
    starts = [*range(0, len(words) - window, window), max(len(words) - window, 0)]
    return float(np.mean([len(set(words[a:a + window])) / len(words[a:a + window]) for a in starts]))


def _features(text: str) -> np.ndarray:
    """Hashed counts of three-byte shapes and of how words follow each other, to unit length."""
    kinds, words = _kinds(text), text.split()
    shapes = kinds[:-2] * 144 + kinds[1:-1] * 12 + kinds[2:] if len(kinds) > 2 else kinds
    found = np.bincount((shapes * np.uint32(2654435761) >> np.uint32(16)) % (FEATURES - 2), minlength=FEATURES)
    found = np.sqrt(found / max(len(kinds), 1))
    if words:
        found[-2] = sum(a == b for a, b in zip(words, words[1:])) / len(words)
        found[-1] = variety(words)
    return found.astype(np.float32)


@F.pandas_udf(StringType())
def _voted(texts: pd.Series) -> pd.Series:
    return texts.map(_votes)


@F.pandas_udf(BinaryType())
def _featured(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: _features(text).tobytes())


def posteriors(counts: Mapping[str, int], rounds: int = 50) -> dict[str, float]:
    """How likely a document with each pattern of votes is good, by expectation-maximisation."""
    patterns = list(counts)
    n = np.array([counts[p] for p in patterns], float)
    good = np.array([[c == "g" for c in p] for p in patterns], float)
    bad = np.array([[c == "b" for c in p] for p in patterns], float)
    # each heuristic knows one kind of bad text and calls the others good: start from any bad vote
    likely = np.where(bad.any(1), 0.1, 0.9)
    for _ in range(rounds):
        weight, rest = n * likely, n * (1 - likely)
        prior = (weight.sum() + 1) / (n.sum() + 2)
        right = (weight @ good + 2) / (weight @ (good + bad) + 3)  # votes good on good documents
        wrong = (rest @ good + 1) / (rest @ (good + bad) + 3)      # votes good on bad documents
        odds = (np.log(prior / (1 - prior)) + good @ np.log(right / wrong)
                + bad @ np.log((1 - right) / (1 - wrong)))
        likely = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(patterns, likely.tolist()))


def _fitted(rows: np.ndarray, labels: np.ndarray, penalty: float = 1e-4, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)]).astype(float)
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - labels) / len(rows) + penalty * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows / len(rows)
        weights -= np.linalg.solve(curve + penalty * np.eye(len(weights)), slope)
    return weights


def train_scorer(docs: DataFrame, text_column: str = "text",
                 training_documents: int = TRAINING_DOCUMENTS) -> np.ndarray | None:
    """Weights of the quality scorer for this corpus; None if it has no documents."""
    text = docs.select(whole_text(text_column).alias("text"))
    # At most 3 ** heuristics rows, whatever the number of documents.
    found = text.groupBy(_voted("text").alias("votes")).agg(
        F.count(F.lit(1)).alias("count"), F.approx_count_distinct(F.xxhash64("text")).alias("texts")).collect()
    if not found:
        return None
    likely = posteriors({r["votes"]: r["count"] for r in found})
    share = min(1.0, training_documents / sum(r["texts"] for r in found))
    chosen = text.filter(F.pmod(F.xxhash64("text", F.lit("train")), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = chosen.select(
        F.xxhash64("text").alias("same"), _voted("text").alias("votes"), _featured("text").alias("features")
    ).dropDuplicates(["same"]).limit(2 * training_documents).collect()
    if not sample:
        return None
    return _fitted(np.stack([np.frombuffer(r["features"], np.float32) for r in sample]),
                   np.array([likely[r["votes"]] for r in sample]))


def quality_score(text: Column, weights: np.ndarray | None) -> Column:
    """How good a text is, from 0 to 1; without weights everything but an empty text is good."""
    @F.pandas_udf(DoubleType())
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: 0.0 if not t.strip() else 1.0 if weights is None else float(
                1 / (1 + np.exp(-np.clip(_features(t) @ weights[:-1] + weights[-1], -30, 30)))))

    return score(text)


def learned_score(docs: DataFrame, text_column: str = "text") -> Column:
    """Quality score of the documents' texts, by a scorer that is trained on them now; null or blank texts score 0."""
    small_batches(docs.sparkSession)
    return quality_score(whole_text(text_column), train_scorer(docs, text_column))


def scored(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` and ``kept``, which replace columns of these names; blank texts score 0.

    Equal texts score alike. The input's other columns, nulls and repeated rows stay as they are.
    """
    return (docs.withColumn("quality_score", learned_score(docs, text_column))
            .withColumn("kept", F.col("quality_score") >= GOOD))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    return scored(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")).drop("text")
