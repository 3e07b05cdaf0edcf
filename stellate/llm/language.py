"""Language identification: averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its subwords (three letters each, hashed
to a fixed number of rows).  A linear layer turns the average into one logit for each
language.  Both layers are trained by stochastic gradient descent in numpy on a
bounded sample of labelled documents.  Because everything before the softmax is
linear, each word's share of the logits is worked out once and then only added up.

Softmax probabilities only tell learned languages from each other.  Whether a text is in
its best language at all is judged by how usual its subwords are in that language.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 16
DIMENSIONS = 16
#: Labelled documents that training takes of each language at most.
SAMPLE_PER_LANGUAGE = 400
#: Parts that a language's documents are first drawn from.
SAMPLE_PARTS = 64
EPOCHS = 12
#: Of the sample, one document in so many sets the temperature.
CALIBRATION_SHARE = 5
#: A text is rejected if it is stranger than this share of the sample, by this factor.
USUAL_SHARE, MARGIN = 0.98, 6.0
#: Chance matters less in longer texts; from about so many subwords on, texts differ by their topics instead.
STEADY_SUBWORDS = 20
CACHED_WORDS = 400_000


def subwords(word: str) -> list[int]:
    """Hashed rows of a lower-cased word's letter trigrams, its two ends marked."""
    letters = "".join(filter(str.isalpha, word))
    if not letters:
        return []
    marked = f"<{letters}>".encode("utf-32-le", "replace")
    return [zlib.crc32(marked[at : at + 12]) % BUCKETS for at in range(0, len(marked) - 8, 4)]


def subword_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct subword rows of a whole text and their shares; at most BUCKETS of them."""
    counts: Counter[int] = Counter()
    for word, times in Counter((text or "").lower().split()).items():
        for row in subwords(word):
            counts[row] += times
    rows = np.fromiter(counts.keys(), np.int32, len(counts))
    shares = np.fromiter(counts.values(), np.float32, len(counts))
    return rows, shares / max(1.0, shares.sum())


@dataclass
class LanguageModel:
    """Logits and log-frequencies of each subword row, the calibrated temperature and the rejection limit."""

    languages: list[str]
    logits: np.ndarray  # BUCKETS x languages
    bias: np.ndarray
    temperature: float = 1.0
    usual: np.ndarray | None = None  # BUCKETS x languages: log-frequency of a row in a language
    expected: np.ndarray | None = None  # its average over a text of that language
    limit: float = np.inf

    def __post_init__(self) -> None:
        self.clear()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("words", "sums")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.clear()

    def clear(self) -> None:
        """Forget the words met so far."""
        self.words: dict[str, int] = {}
        self.sums = np.zeros((1024, 2 * len(self.languages) + 1), np.float32)

    def word_number(self, word: str) -> int:
        """The row of ``sums`` with a new word's summed logits and log-frequencies and its number of subwords."""
        number = len(self.words)
        if number == len(self.sums):
            self.sums = np.concatenate([self.sums, np.zeros_like(self.sums)])
        rows = subwords(word)
        size = len(self.languages)
        self.sums[number, :size] = self.logits[rows].sum(0)
        self.sums[number, size:-1] = self.usual[rows].sum(0)
        self.sums[number, -1] = len(rows)
        self.words[word] = number
        return number

    def judged(self, text: str | None) -> tuple[np.ndarray, bool] | None:
        """Calibrated probability of each language and whether the best is rejected; None without letters."""
        if len(self.words) > CACHED_WORDS:
            self.clear()
        known = self.words
        numbers = [known[w] if w in known else self.word_number(w) for w in (text or "").lower().split()]
        *total, subword_total = self.sums[numbers].sum(0, np.float64) if numbers else (0,)
        if not subword_total or not self.languages:
            return None
        averages = np.array(total).reshape(2, -1) / subword_total
        chances = softmax((averages[0] + self.bias) / self.temperature)
        best = chances.argmax()
        return chances, bool(strangeness(self.expected[best] - averages[1, best], subword_total) > self.limit)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def strangeness(missing: np.ndarray | float, subword_total: np.ndarray | float) -> np.ndarray | float:
    """How far a text's average log-frequency lies below the expected one, for its length: short texts vary more."""
    return missing / np.sqrt(1 / subword_total + 1 / STEADY_SUBWORDS)


def learn_usual(model: LanguageModel, samples: list[tuple[str, np.ndarray, np.ndarray]], targets: list[int]) -> None:
    """Set a model's log-frequencies and its rejection limit; each sample is judged by the others of its language."""
    sums, members = np.zeros((BUCKETS, len(model.languages))), np.bincount(targets, minlength=len(model.languages))
    for (_, rows, shares), target in zip(samples, targets, strict=True):
        sums[rows, target] += shares
    # One more text, in which every row is equally frequent, stands for what was not met.
    model.usual = np.log((sums + 1 / BUCKETS) / (members + 1)).astype(np.float32)
    averages = np.array([
        shares @ np.log((np.maximum(0, sums[rows, target] - shares) + 1 / BUCKETS) / members[target])
        for (_, rows, shares), target in zip(samples, targets, strict=True)
    ])
    targets = np.array(targets)
    model.expected = np.array([np.median(averages[targets == k]) for k in range(len(model.languages))])
    # The rarest subword of a text mostly stands there once, so its share tells their number.
    totals = np.array([1 / shares.min() for _, _, shares in samples])
    if len(samples):
        model.limit = MARGIN * max(1.0, float(np.quantile(strangeness(model.expected[targets] - averages, totals), USUAL_SHARE)))


def fit(samples: Iterable[tuple[str, np.ndarray, np.ndarray]], epochs: int = EPOCHS, seed: int = 7) -> LanguageModel:
    """Train on (language, subword rows, shares); every CALIBRATION_SHAREth sample only calibrates."""
    samples = [s for s in samples if len(s[1])]
    languages = sorted({language for language, _, _ in samples})
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = random.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    targets = [languages.index(language) for language, _, _ in samples]
    held = set(range(0, len(samples), CALIBRATION_SHARE)) if len(samples) >= 20 * CALIBRATION_SHARE else set()
    trained = [i for i in range(len(samples)) if i not in held]
    steps, step = epochs * len(trained), 0
    for _ in range(epochs):
        for i in random.permutation(trained):
            rate = 2.0 * (1 - step / steps)
            step += 1
            _, rows, shares = samples[i]
            average = shares @ embeddings[rows]
            error = softmax(average @ weights + bias)
            error[targets[i]] -= 1
            # The rows share one gradient; scaled to the size of the average, each moves by its share.
            embeddings[rows] -= rate * np.outer(shares / np.square(shares).sum(), weights @ error) * 0.1
            weights -= rate * np.outer(average, error)
            bias -= rate * 0.1 * error
    model = LanguageModel(languages, (embeddings @ weights).astype(np.float32), bias)
    learn_usual(model, samples, targets)
    if held:
        logits = np.array([samples[i][2] @ model.logits[samples[i][1]] + bias for i in sorted(held)])
        truth = np.array([targets[i] for i in sorted(held)])

        def loss(temperature: float) -> float:
            return -np.log(softmax(logits / temperature)[np.arange(len(truth)), truth] + 1e-12).mean()

        model.temperature = float(min(np.geomspace(1, 20, 40), key=loss))
    return model


def train(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
          per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on at most ``per_language`` documents of each language.

    The sample is drawn by a hash of the key, so it does not depend on the order of rows.
    The driver receives subword shares only, at most BUCKETS for each sampled document.
    Rows with a null language are left out; without any, the model knows no language.
    """

    def counted(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("rows", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))])
        pairs = [subword_counts(t.as_py()) for t in texts]
        return pa.array([{"rows": rows, "shares": shares} for rows, shares in pairs], kind)

    # Most rows may have one language, so each is first drawn from in parts.
    part = F.pmod(F.xxhash64(key), F.lit(SAMPLE_PARTS))
    drawn_in_part = Window.partitionBy(language, part).orderBy(F.xxhash64(key), key)
    drawn = Window.partitionBy(language).orderBy(F.xxhash64(key), key)
    chosen = (
        labelled.where(F.col(language).isNotNull())
        .select(key, language)
        .withColumn("__place", F.row_number().over(drawn_in_part))
        .where(F.col("__place") <= per_language)
        .withColumn("__place", F.row_number().over(drawn))
        .where(F.col("__place") <= per_language)
        .select(key, F.col(language).alias("__language"))
        .distinct()
    )
    counts = F.arrow_udf(counted, "struct<rows:array<int>,shares:array<float>>")(F.col(text))
    rows = labelled.join(F.broadcast(chosen), key).select(key, "__language", counts.alias("__counts"))
    collected = sorted(rows.toLocalIterator(), key=lambda row: (zlib.crc32(str(row[0]).encode()), str(row[0]), row[1]))
    return fit((row[1], np.array(row[2].rows, np.int32), np.array(row[2].shares, np.float32)) for row in collected)


def predicted(model: LanguageModel, text: Column) -> Column:
    """A struct of language, score (0 to 1) and rejected for each whole text.

    A text that is null or has no letter is undetermined with score 0.  ``rejected`` is
    true for those and for texts whose subwords are too unusual in the best language.
    """

    def predict(texts: pa.Array) -> pa.Array:
        rows = []
        for one in texts:
            judged = model.judged(one.as_py())
            if judged is None:
                rows.append({"language": UNDETERMINED, "score": 0.0, "rejected": True})
            else:
                chances, rejected = judged
                best = int(chances.argmax())
                rows.append({"language": model.languages[best], "score": float(chances[best]), "rejected": rejected})
        return pa.array(rows, pa.struct([("language", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]))

    return F.arrow_udf(predict, "struct<language:string,score:double,rejected:boolean>")(text)
