"""Scoring texts for toxicity after undoing disguises.

Insults are often written with digits for letters, spaces between letters or
letters repeated.  Such words are read as noisy spellings: a lattice holds
what each character may stand for, and the Viterbi path under a character
model of the language restores the word.  Among letters set apart by spaces
the path also places the edges of words, by how common the words are.  Words,
restored words and their first letters are then looked up among signs learned
from labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm import text as texts
from tidemark.sources.workspace import fresh_dir

#: Bytes of text whose words are restored together; the arrays that describe each byte take many times as much memory.
SLICE_BYTES = 512 << 10
#: Standard errors by which a sign's log odds must exceed `LEAST_ODDS`.
MARGIN, LEAST_ODDS = 2.5, 1.0
#: Numbers of first letters that count as signs beside the whole word.
STEMS = (4, 5, 6)

#: Characters of the longest word that is looked for among letters set apart.
LONGEST = 40
#: Spellings whose plain words a task remembers.
REMEMBERED = 200_000

#: What digits and symbols stand for in disguised words.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
#: Marks put between the letters of one word.
SEPARATORS = ".-_*/~'"
_DISGUISE = np.zeros(256, np.int32)
_DISGUISE[[ord(c) for c in STANDS_FOR.keys() | set(SEPARATORS)]] = 1
_STANDS = np.zeros(256, np.int32)
_STANDS[[ord(c) for c in STANDS_FOR]] = 1
_LETTER = np.zeros(256, np.int32)
_LETTER[[*range(97, 123), *range(128, 256)]] = 1
_EDGE = np.zeros(256, bool)
_EDGE[[ord(c) for c in ".,!?;:\"'()[]"]] = True

#: Symbols of the character model: 0 for a word's edge, 1 to 26 for a to z, 27 for any other byte.
SYMBOLS = 28
_SYMBOL = np.full(256, 27, np.int64)
_SYMBOL[97:123] = np.arange(1, 27)


def _options(run: str, length: int) -> list[tuple[str, float]]:
    """(letters, cost) that a run of one repeated character may stand for."""
    choices = [(run, 0.0)] if run.isalpha() else [(c, 1.0) for c in STANDS_FOR.get(run, "")]
    doubled = [(c * 2, cost + (length > 2)) for c, cost in choices if length > 1]
    single = [(c, cost + (length > 1) * 1.5) for c, cost in choices]
    return single + doubled + ([("", 1.0)] if run in SEPARATORS else []) or [(run * length, 0.0)]


def readings(word: str, model: np.ndarray, every: bool = False) -> Iterator[tuple[int, float, str]]:
    """(end, cost, likeliest plain word) for a spelling, or for every beginning of it.

    ``model`` has the negative log probability of each symbol after the two
    before it.  Characters that stand for nothing else stay as they are.
    """
    paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    at = 0
    while at < len(word):
        end = at + 1
        while end < len(word) and word[end] == word[at]:
            end += 1
        for stop in range(at + 1 if every else end, end + 1):
            reached: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, so_far) in paths.items():
                for letters, extra in _options(word[at], stop - at):
                    x, y, total = a, b, cost + extra
                    for letter in letters:
                        symbol = ord(letter) - 96 if "a" <= letter <= "z" else 27
                        total += model[x, y, symbol]
                        x, y = y, symbol
                    if total < reached.get((x, y), (np.inf, ""))[0]:
                        reached[x, y] = total, so_far + letters
            if every or stop == len(word):
                yield stop, *min((cost + model[a, b, 0], plain) for (a, b), (cost, plain) in reached.items())
        paths, at = reached, end


def word_keys(word: str) -> Column:
    """The number that stands for each word of a column, as in `Speller.cost`."""
    return F.conv(F.substring(F.md5(word), 1, 15), 16, 10).cast("long")


class Speller:
    """Finds the plain words behind spellings, by a character model and the counts of known words.

    Words are known by ``keys``, numbers of 60 bits, so that a large vocabulary takes 16 bytes a word.
    """

    def __init__(self, model: np.ndarray, keys: np.ndarray, counts: np.ndarray):
        self.model = model
        self.unknown = float(np.log(counts.sum() + 1))
        order = np.argsort(keys)
        self.keys, self.costs = keys[order], self.unknown - np.log(counts[order])
        self.seen: dict[bytes, list[bytes]] = {}

    def cost(self, word: str) -> float | None:
        """How rare a known word is; nothing for an unknown one."""
        key = int(md5(word.encode(), usedforsecurity=False).hexdigest()[:15], 16)
        at = int(self.keys.searchsorted(key))
        return float(self.costs[at]) if at < len(self.keys) and self.keys[at] == key else None

    def parted(self, letters: str) -> list[str]:
        """The likeliest words behind letters that were set apart, whose edges are unknown."""
        best = [(0.0, 0, "")] + [(np.inf, 0, "")] * len(letters)
        for start in range(len(letters)):
            for length, cost, plain in readings(letters[start : start + LONGEST], self.model, every=True):
                spelt = letters[start : start + length]
                known = self.cost(spelt)
                if known is not None:
                    plain = spelt
                elif plain != spelt:
                    known = self.cost(plain)
                # A character alone is a word as it was written, so it needn't be known.
                total = best[start][0] + (cost + self.unknown * (length > 1) if known is None else known)
                if total < best[start + length][0]:
                    best[start + length] = total, start, plain
        words, end = [], len(letters)
        while end:
            _, end, plain = best[end]
            words.append(plain)
        return words[::-1]

    def plain(self, spelling: bytes) -> list[bytes]:
        """The words behind a spelling; one with spaces holds letters that were set apart."""
        if spelling not in self.seen:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            text = spelling.decode("utf-8", "replace")
            words = self.parted(text.replace(" ", "")) if " " in text else [p for _, _, p in readings(text, self.model)]
            self.seen[spelling] = [w.encode() for w in words]
        return self.seen[spelling]


def character_model(counts: np.ndarray) -> np.ndarray:
    """Negative log probabilities from trigram counts, backed off to bigrams and single symbols."""
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS).astype(float)
    single = (counts.sum((0, 1)) + 1) / (counts.sum() + SYMBOLS)
    pairs = counts.sum(0)
    pairs = (pairs + 5 * single) / (pairs.sum(-1, keepdims=True) + 5)
    return -np.log((counts + 5 * pairs) / (counts.sum(-1, keepdims=True) + 5))


class Words:
    """The words of one block of texts, lower-cased, without marks at their edges."""

    def __init__(self, column: pa.Array):
        data, self.starts = texts.joined(column)
        self.data = texts.lowered(data)
        self.first, self.end, counts = texts.word_bounds(self.data, self.starts)
        self.row = np.repeat(np.arange(len(column)), np.diff(counts))
        for _ in range(3):
            self.end -= (self.end - self.first > 1) & _EDGE[self.data[self.end - 1]]
            self.first += (self.end - self.first > 1) & _EDGE[self.data[self.first]]

    def trigrams(self) -> np.ndarray:
        """How often each three symbols follow one another in plain words."""
        symbols = np.zeros(len(self.data) + 2, np.int64)
        symbols[2:] = _SYMBOL[self.data]
        inside = np.zeros(len(self.data) + 1, np.int64)
        inside[self.first] += 1
        inside[self.end] -= 1
        symbols[2:][np.cumsum(inside)[:-1] == 0] = 0
        codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
        return np.bincount(codes, minlength=SYMBOLS**3)

    def disguised(self) -> tuple[np.ndarray, list[bytes]]:
        """(row, spelling) of words with marks for or among letters, a letter three times, or letters set apart."""
        size = len(self.data)
        marks, letters, stand = (np.r_[0, np.cumsum(kind[self.data])] for kind in (_DISGUISE, _LETTER, _STANDS))
        thrice = np.zeros(size + 1, np.int64)
        if size > 2:
            same = (self.data[2:] == self.data[1:-1]) & (self.data[1:-1] == self.data[:-2]) & (_LETTER[self.data[2:]] > 0)
            thrice[3:] = np.cumsum(same)
        first, end = self.first, self.end
        found = (letters[end] > letters[first]) & (
            (marks[end] > marks[first]) | (thrice[end] > thrice[np.minimum(first + 2, end)])
        )
        found |= (end - first > 1) & (stand[end] - stand[first] == end - first)
        rows = [self.row[found]]
        words = [self.data[a:b].tobytes() for a, b in zip(first[found], end[found])]
        begun = np.r_[0, np.cumsum((self.data & 0xC0) != 0x80)]  # characters, of one byte or more
        alone = np.r_[False, (begun[end] - begun[first] == 1), False].astype(np.int8)
        change = np.diff(alone)
        for a, b in zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1)):
            if b - a >= 3:
                for row in np.unique(self.row[a:b]):
                    own = a + np.flatnonzero(self.row[a:b] == row)
                    if len(own) >= 3:
                        rows.append(np.array([row]))
                        words.append(b" ".join(self.data[first[k] : end[k]].tobytes() for k in own))
        return np.concatenate(rows), words


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts.forget()
    yield from texts.slices(batches, limit=SLICE_BYTES)


def _signs(words: Words, speller: Speller) -> tuple[np.ndarray, np.ndarray]:
    """(row, sign) of every word and its first letters, restored words included."""
    rows, spellings = words.disguised()
    restored = [speller.plain(w) for w in spellings]
    rows = np.repeat(rows, [len(own) for own in restored])
    plain = [w for own in restored for w in own]
    ends = np.cumsum([len(w) for w in plain], dtype=np.int64)
    parts = [(words.data, words.first, words.end, words.row)]
    if plain:
        parts.append((np.frombuffer(b"".join(plain), np.uint8), np.r_[0, ends[:-1]], ends, rows))
    found_rows, signs = [], []
    for data, first, end, row in parts:
        hashes = texts.Hashes(data)
        found_rows.append(row)
        signs.append(hashes.of(first, end))
        for length in STEMS:
            long = end - first > length
            found_rows.append(row[long])
            signs.append(hashes.of(first[long], first[long] + length) ^ np.uint64(length))
    return np.concatenate(found_rows), np.concatenate(signs)


class Scorer:
    """Learned signs with their log odds, and the curve from evidence to probability."""

    def __init__(self, speller: Speller, signs: np.ndarray, odds: np.ndarray):
        order = np.argsort(signs)
        self.speller, self.signs, self.odds = speller, signs[order], odds[order]
        self.slope, self.shift = 1.0, 0.0

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Summed log odds of the distinct signs in each text."""
        if not len(self.signs):
            return np.zeros(len(column))
        rows, signs = _signs(Words(column), self.speller)
        at = np.minimum(np.searchsorted(self.signs, signs), len(self.signs) - 1)
        hit = self.signs[at] == signs
        once = np.unique(rows[hit] * len(self.signs) + at[hit])
        return np.bincount(once // len(self.signs), weights=self.odds[once % len(self.signs)], minlength=len(column))

    def fit_curve(self, evidence: np.ndarray, toxic: np.ndarray, count: np.ndarray) -> None:
        """Logistic regression of the label on the evidence, with a small ridge penalty."""
        x = np.stack([evidence, np.ones_like(evidence)], 1)
        beta = np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            slope = x.T @ (count * (toxic - p)) - 0.01 * beta
            bend = (x * (count * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
            beta += np.clip(np.linalg.solve(bend, slope), -2, 2)
        self.slope, self.shift = beta

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(column) + self.shift, -30, 30)))


def _sums(frame: DataFrame, count, schema: str) -> DataFrame:
    return frame.mapInArrow(count, schema).groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn(labelled: DataFrame, distinct: bool = False) -> Scorer:
    """Learn signs of toxicity from all texts given (text, toxic).

    Equal texts with one label count once, so that copies don't turn their
    own rare words into signs.  With ``distinct`` the caller has seen to that,
    as `labelled_texts` does, and the texts needn't be exchanged to compare
    them.  Rows without a text or a label are ignored.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("toxic").isNotNull())
    rows = rows.select("text", (F.col("toxic") > 0).alias("toxic"))
    # Every step below reads these texts, so they are joined with their labels once.
    spark = labelled.sparkSession
    folder = f"{fresh_dir(spark, 'toxicity')}/examples"
    (rows if distinct else rows.distinct()).write.parquet(folder)
    examples = spark.read.schema("text string, toxic boolean").parquet(folder)
    schema = "key long, toxic long, clean long"

    def trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for block in _blocks(batches):
            total += Words(block.column("text")).trigrams()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"key": used, "toxic": total[used], "clean": np.zeros(len(used), np.int64)})

    counts = np.zeros(SYMBOLS**3)
    for row in _sums(examples, trigrams, schema).collect():
        counts[row["key"]] = row["toxic"]
    # Words seen once are often misspelt, so they count as unknown.
    known = (
        examples.select(F.explode(F.split(F.lower("text"), r"""[\s.,!?;:"'()\[\]]+""")).alias("word"))
        .where(F.length("word").between(1, LONGEST))
        .groupBy("word").count().where("count > 1")
        .select(word_keys("word"), "count").toArrow()
    )
    speller = Speller(character_model(counts), *(c.to_numpy() for c in known.columns))
    shared = labelled.sparkSession.sparkContext.broadcast(speller)

    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            toxic = block.column("toxic").to_numpy(zero_copy_only=False)
            rows, found = _signs(Words(block.column("text")), shared.value)
            order = np.lexsort((rows, found))
            rows, found = rows[order], found[order]
            once = np.r_[True, (np.diff(rows) != 0) | (found[1:] != found[:-1])] if len(rows) else np.empty(0, bool)
            keys, inverse = np.unique(found[once], return_inverse=True)
            bad = np.bincount(inverse, weights=toxic[rows[once]], minlength=len(keys)).astype(np.int64)
            every = np.bincount(inverse, minlength=len(keys))
            yield pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "toxic": bad, "clean": every - bad})

    totals = examples.agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")).first()
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5)) - float(np.log((totals["toxic"] + 1) / (totals["clean"] + 1)))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    found = (
        _sums(examples, signs, schema)
        .where("toxic > 1")
        .where(odds - MARGIN * error > LEAST_ODDS)
        .select("key", odds)
        .toArrow()
    )
    scorer = Scorer(speller, found.column(0).to_numpy().view(np.uint64), found.column(1).to_numpy())

    learned = labelled.sparkSession.sparkContext.broadcast(scorer)

    def curve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            toxic = block.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            yield pa.RecordBatch.from_pydict({
                "key": np.rint(np.minimum(learned.value.evidence(block.column("text")), 500) * 10).astype(np.int64),
                "toxic": toxic, "clean": 1 - toxic,
            })

    points = _sums(examples, curve, schema).collect()
    if points:
        evidence, toxic, clean = np.array([[r["key"] / 10, r["toxic"], r["clean"]] for r in points], float).T
        scorer.fit_curve(evidence, toxic / (toxic + clean), toxic + clean)
    return scorer


def score_toxicity(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """Adds ``score``, the probability that a label would call the text toxic.

    Every input row gives one row; a null or empty text has no evidence and
    gets the score of such texts.  A column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            yield block.append_column("score", pa.array(shared.value.score(block.column("text"))))

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("score", DoubleType())]))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) without the share of documents held out for testing; equal texts with one label come once.

    Digests of the texts meet the labels first and decide which document
    stands for its copies, so that each text is exchanged no more than once.
    """
    training = docs.where(~texts.in_share("doc_id", 5, 0) & F.col("text").isNotNull()).select(
        "doc_id", F.unhex(F.md5("text")).alias("digest"), "text"
    )
    toxic = labels.where(F.col("toxic").isNotNull()).select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    chosen = training.select("doc_id", "digest").join(toxic, "doc_id").groupBy("digest", "toxic").agg(F.min("doc_id").alias("doc_id"))
    # The digest is among the keys since an id may have several texts; repeated rows of one id meet in one task.
    return training.join(chosen.hint("shuffle_hash"), ["doc_id", "digest"]).distinct().select("text", "toxic")
