"""Language identification from character n-grams.

A sparse multinomial logistic regression on TF-IDF weights of hashed
character trigrams.  It is trained one text at a time by
follow-the-regularised-leader with an elastic-net penalty, which keeps the
weights of useless n-grams at exactly zero; a temperature fitted on texts it
has not seen then makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import text as texts

#: Texts that the model is fitted on, about; more are thinned by a hash of their ids.
TRAINING_TEXTS = 3_000
#: Hash buckets of n-grams.
BUCKETS = 1 << 15
NGRAM = 3
#: Follow-the-regularised-leader: step size, its smoothing, and the two penalties.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.02, 0.01
PASSES = 3
#: What a text without any letter gets.
UNDETERMINED = "und"


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of each character trigram, trigrams before each text plus the total), ignoring the case of A-Z."""
    data, starts = texts.joined(column)
    data = texts.lowered(data)
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    before = np.searchsorted(chars, starts)
    ends = np.r_[chars, np.full(NGRAM, len(data))][NGRAM:]
    inside = np.ones(len(chars), bool)
    for back in range(1, NGRAM):  # n-grams that would reach into the next text
        inside[np.maximum(before[1:] - back, before[:-1])[np.diff(before) > 0]] = False
    codes = texts.Hashes(data).of(chars[inside], ends[inside]) % np.uint64(BUCKETS)
    return codes.astype(np.int32), np.searchsorted(np.flatnonzero(inside), before)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(-1, keepdims=True))
    return raised / raised.sum(-1, keepdims=True)


class LanguageModel:
    """Weights (buckets x languages), with the inverse document frequencies multiplied in."""

    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray, temperature: float):
        self.languages, self.weights, self.bias, self.temperature = languages, weights.astype(np.float32), bias, temperature

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(index of the likeliest language, its probability) of each text."""
        codes, before = ngrams(column)
        logits = np.tile(self.bias, (len(column), 1))
        count = np.diff(before)
        full = count > 0
        if full.any():
            sums = np.add.reduceat(self.weights[codes], before[:-1][full], axis=0)
            logits[full] += sums / count[full, None]
        chances = _softmax(logits / self.temperature)
        return chances.argmax(1), chances.max(1)


def _leader(sums: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The weights that minimise all past losses plus the penalties."""
    shrunk = np.sign(sums) * L1 - sums
    return np.where(np.abs(sums) <= L1, 0.0, shrunk / ((BETA + np.sqrt(squares)) / ALPHA + L2))


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit on (buckets, counts) of each text; a fifth is kept for the temperature.

    The examples are a bounded sample, so one machine fits them.
    """
    documents = np.bincount(np.concatenate([b for b, _ in examples]), minlength=BUCKETS)
    idf = np.log((1 + len(examples)) / (1 + documents)) + 1
    rng = np.random.default_rng(0)
    order = rng.permutation(len(examples))
    apart, training = order[: len(order) // 5], order[len(order) // 5 :]
    kinds = len(languages)
    sums, squares = np.zeros((BUCKETS + 1, kinds)), np.zeros((BUCKETS + 1, kinds))

    def features(k: int) -> tuple[np.ndarray, np.ndarray]:
        buckets, counts = examples[k]
        return np.r_[buckets, BUCKETS], np.r_[counts / counts.sum() * idf[buckets], 0.1]

    for _ in range(PASSES):
        for k in rng.permutation(training).tolist():
            rows, x = features(k)
            weights = _leader(sums[rows], squares[rows])
            error = _softmax(x @ weights)
            error[labels[k]] -= 1
            slope = x[:, None] * error
            grown = squares[rows] + slope**2
            sums[rows] += slope - (np.sqrt(grown) - np.sqrt(squares[rows])) / ALPHA * weights
            squares[rows] = grown
    weights = _leader(sums, squares)
    temperature = 1.0
    if len(apart):
        logits = np.stack([x @ weights[rows] for rows, x in map(features, apart.tolist())])
        choices = np.geomspace(0.05, 20, 121)
        own = np.arange(len(apart)), labels[apart]
        temperature = min(choices, key=lambda t: -np.log(_softmax(logits / t)[own] + 1e-9).mean())
    return LanguageModel(languages, weights[:-1] * idf[:, None], weights[-1] * 0.1, float(temperature))


def learn(labelled: DataFrame) -> LanguageModel:
    """Learn from texts (doc_id, text, lang); rows without a text or language are ignored."""
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1)), np.zeros(1), 1.0)
    # As many texts of each language, as far as there are any.
    shares = {lang: max(1, int(1e6 * min(1, TRAINING_TEXTS / len(languages) / n))) for lang, n in sizes.items()}
    share = F.create_map(*[F.lit(x) for item in shares.items() for x in item])[F.col("lang")]
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in texts.slices(batches):
            codes, before = ngrams(block.column("text"))
            found = [np.unique(codes[a:b], return_counts=True) for a, b in zip(before, before[1:])]
            yield pa.RecordBatch.from_pydict({
                "lang": block.column("lang"),
                "buckets": [b.astype("<i4").tobytes() for b, _ in found],
                "counts": [c.astype("<i4").tobytes() for _, c in found],
            })

    found = [r for r in sample.mapInArrow(count, "lang string, buckets binary, counts binary").collect() if r["buckets"]]
    found.sort(key=lambda r: (r["lang"], r["buckets"], r["counts"]))  # the fit doesn't depend on the order of arrival
    examples = [(np.frombuffer(r["buckets"], "<i4"), np.frombuffer(r["counts"], "<i4")) for r in found]
    if not examples:
        return LanguageModel(languages, np.zeros((BUCKETS, len(languages))), np.zeros(len(languages)), 1.0)
    return fit(examples, np.array([languages.index(r["lang"]) for r in found]), languages)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred and score (its probability).

    A null text, or one without any letter, gets ``und`` with score 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for block in texts.slices(batches):
            best, chance = shared.value.predict(block.column("text"))
            lettered = block.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            yield pa.RecordBatch.from_pydict({
                "doc_id": block.column("doc_id"),
                "lang_pred": pa.array(names[np.where(lettered, best, -1)], pa.string()),
                "score": np.where(lettered, chance, 1.0),
            })

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        run, "doc_id long, lang_pred string, score double"
    )
