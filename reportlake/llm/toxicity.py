"""Toxicity scores from a support vector machine on a subsequence kernel,
trained on labelled texts.

The kernel compares two words by the letters they share in order, however many
others lie between: each common subsequence of three letters counts, and less
the further it stretches. "i.d.i.o.t" and "idiiot" are thus close to "idiot".
Runs of three words are compared in the same way by the pairs of words they
share, which tells threats made of ordinary words. Both are mapped through
their kernel values with a set of landmarks (Nyström's method), and one linear
machine is trained on that.

A text is as toxic as its worst word or run of words. Only whole texts carry
labels, so training goes in rounds: every labelled text names its worst part
under the machine so far, and the next machine learns from these parts. The
distance of a text from the margin is then turned into a probability.

Words score by one table of weights, since a sum of kernels is linear in the
subsequences; the same holds for runs and their pairs.

Odd rows: a NULL or empty text, or one without letters and digits, scores as
the mildest text. Repeated rows score alike, texts of any length are read
whole, and no documents give no scores. Labels without text, or with a NULL
label, teach nothing; without labels of both kinds, or without any word that toxic
texts use more, every score is the share of toxic labels.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from reportlake.llm.tokens import blocks

DECAY = 0.6
ALPHABET = 48
WORD_CHARS = 16
LANDMARKS = 256
PENALTY = 1e-4
SAMPLE_TEXTS = 3000
# Ordinary words that every round of training learns as clean.
BACKGROUND = 4000
ROUNDS = 4
# Parts that a clean text names in each round.
NAMED = 5
# Words that a task remembers, some 15 MB, and words that it looks at together.
KEPT_WORDS = 100_000
BLOCK_WORDS = 512
MILDEST = -10.0

LETTER_BY_LETTER = re.compile(r"(?<!\S)\S(?:\s\S){2,}(?!\S)")
SEPARATORS = r"[\s\p{Punct}]+"
PLAIN_WORD = re.compile(r"[^\W_]+")


def instances(text: str) -> set[str]:
    """The words of a text without punctuation, with letters that stand apart
    joined and long words as overlapping parts."""
    text = text.lower()
    words = set(text.split())
    words.update("".join(m.split()) for m in LETTER_BY_LETTER.findall(text))
    words = {w if w.isalnum() else "".join(filter(str.isalnum, w)) for w in words} - {""}
    for word in [w for w in words if len(w) > WORD_CHARS]:
        words.remove(word)
        words.update(word[i : i + WORD_CHARS] for i in range(0, len(word) - WORD_CHARS // 2, WORD_CHARS // 2))
    return words


def _codes(words: list[str]) -> np.ndarray:
    """Words of one length as small numbers: a to z are 1 to 26, others share
    the rest; the ends are marked."""
    chars = np.array(words, dtype=f"U{len(words[0])}").view(np.uint32).reshape(len(words), -1).astype(np.int64)
    letter = (chars >= 97) & (chars <= 122)
    inner = np.where(letter, chars - 96, 28 + chars % (ALPHABET - 28))
    return np.pad(inner, ((0, 0), (1, 1)), constant_values=((0, 0), (0, 27)))


class Subsequences:
    """Word vectors over all subsequences of three letters, each weighted by
    the decay to the power of its stretch; of length one."""

    def __init__(self):
        self.places: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def of(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(positions in ``words``, subsequences, weights), by word length."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for n in np.unique(lengths).tolist():
            at = np.flatnonzero(lengths == n)
            for part in np.split(at, range(BLOCK_WORDS, len(at), BLOCK_WORDS)):
                codes = _codes([words[i] for i in part])
                size = codes.shape[1]
                if size not in self.places:
                    places = np.array(list(combinations(range(size), 3)))
                    self.places[size] = places, DECAY ** (places[:, 2] - places[:, 0] - 2.0)
                (a, b, c), weight = self.places[size][0].T, self.places[size][1]
                grams = (codes[:, a] * ALPHABET + codes[:, b]) * ALPHABET + codes[:, c]
                yield part, grams, weight / np.sqrt(self._square(codes))[:, None]

    @staticmethod
    def _square(codes: np.ndarray) -> np.ndarray:
        """The kernel of every word with itself, by dynamic programming over
        the positions of the two copies."""
        same = (codes[:, :, None] == codes[:, None, :]).astype(np.float64)
        # Sums over all earlier positions, decayed by the distance to them.
        back = np.subtract.outer(np.arange(codes.shape[1]), np.arange(codes.shape[1])) - 1
        earlier = np.where(back >= 0, DECAY ** np.maximum(back, 0), 0.0)
        ending = same
        for _ in range(2):
            ending = same * (earlier @ (ending @ earlier.T))
        return ending.sum(axis=(1, 2))


def landmark_table(kernel: Subsequences, landmarks: list[str]) -> np.ndarray:
    """One column per landmark: its weight for every subsequence."""
    table = np.zeros((ALPHABET**3, len(landmarks)))
    for part, grams, weights in kernel.of(landmarks):
        np.add.at(table, (grams, part[:, None]), weights)
    return table


def kernel_values(kernel: Subsequences, words: list[str], table: np.ndarray) -> np.ndarray:
    """Kernel of every word with every column of the table."""
    out = np.zeros((len(words), table.shape[1]))
    for part, grams, weights in kernel.of(words):
        total = np.zeros((len(part), table.shape[1]))
        for k in range(grams.shape[1]):
            total += table[grams[:, k]] * weights[:, k, None]
        out[part] = total
    return out


def train_linear(x: np.ndarray, y: np.ndarray, uses: np.ndarray, penalty: float = PENALTY) -> np.ndarray:
    """A linear machine with squared hinge loss; rows weigh by their uses, and
    both classes the same. Each step solves for the rows inside the margin
    until they stay the same."""
    weight = uses * np.where(y > 0, 0.5 / uses[y > 0].sum(), 0.5 / uses[y < 0].sum())
    active = np.ones(len(y), bool)
    ridge = penalty * np.eye(x.shape[1])
    for _ in range(50):
        rows = x[active] * weight[active, None]
        w = np.linalg.solve(ridge + rows.T @ x[active], rows.T @ y[active])
        inside = y * (x @ w) < 1
        if np.array_equal(inside, active):
            break
        active = inside
    return w


class Runs:
    """Vectors of runs of three words over the pairs of words in them, of
    length one; words that no landmark holds are left out."""

    STEPS = ((0, 1, 1.0), (1, 2, 1.0), (0, 2, DECAY))
    LENGTH = (2 + DECAY**2) ** 0.5

    def __init__(self, landmarks: list[str]):
        self.landmarks = landmarks
        self.code = {w: i + 1 for i, w in enumerate(dict.fromkeys(" ".join(landmarks).split()))}
        self.size = len(self.code) + 1

    def pairs(self, run: str) -> dict[int, float]:
        codes = [self.code.get(w, 0) for w in run.split()]
        found: dict[int, float] = {}
        for i, j, weight in self.STEPS:
            if codes[i] and codes[j]:
                pair = codes[i] * self.size + codes[j]
                found[pair] = found.get(pair, 0.0) + weight / self.LENGTH
        return found

    def kernel_values(self, runs: list[str]) -> np.ndarray:
        """Kernel of every run with every landmark."""
        out = np.zeros((len(runs), len(self.landmarks)))
        holders: dict[int, list[tuple[int, float]]] = {}
        for k, landmark in enumerate(self.landmarks):
            for pair, weight in self.pairs(landmark).items():
                holders.setdefault(pair, []).append((k, weight))
        for i, run in enumerate(runs):
            for pair, weight in self.pairs(run).items():
                for k, other in holders.get(pair, ()):
                    out[i, k] += weight * other
        return out

    def weights(self, alpha: np.ndarray) -> dict[tuple[str, str], float]:
        """The weight of every pair of words, from those of the landmarks."""
        words = ["", *self.code]
        total: dict[tuple[str, str], float] = {}
        for landmark, a in zip(self.landmarks, alpha.tolist()):
            for pair, weight in self.pairs(landmark).items():
                key = words[pair // self.size], words[pair % self.size]
                total[key] = total.get(key, 0.0) + a * weight
        return total


class Model(NamedTuple):
    """Weights of letter subsequences and of pairs of words, and the bias."""

    letters: np.ndarray
    pairs: dict[tuple[str, str], float]
    bias: float


def nystrom(gram: np.ndarray) -> np.ndarray:
    """The map from kernel values with the landmarks to plain coordinates."""
    values, vectors = np.linalg.eigh(gram)
    good = values > 1e-6
    return vectors[:, good] / np.sqrt(values[good])


class Trainer:
    """Fits machines to parts of texts: single words, or runs of three words
    with blanks between."""

    def __init__(self, words: list[str], runs: list[str]):
        self.kernel, self.runs = Subsequences(), Runs(runs)
        self.table = landmark_table(self.kernel, words)
        self.by_letters = nystrom(kernel_values(self.kernel, words, self.table))
        self.by_words = nystrom(self.runs.kernel_values(runs))
        self.known: dict[str, np.ndarray] = {}

    def features(self, parts: list[str]) -> np.ndarray:
        new = [p for p in dict.fromkeys(parts) if p not in self.known]
        words, runs = [p for p in new if " " not in p], [p for p in new if " " in p]
        split = self.by_letters.shape[1]
        x = np.zeros((len(new), split + self.by_words.shape[1] + 1))
        x[: len(words), :split] = kernel_values(self.kernel, words, self.table) @ self.by_letters
        x[len(words) :, split:-1] = self.runs.kernel_values(runs) @ self.by_words
        x[:, -1] = 1
        self.known.update(zip(words + runs, x))
        return np.stack([self.known[p] for p in parts])

    def fit(self, toxic: dict[str, float], clean: dict[str, float]) -> Model:
        """A machine from parts of toxic and of clean texts with their weights."""
        x = self.features([*toxic, *clean])
        y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
        w = train_linear(x, y, np.array([*toxic.values(), *clean.values()], float))
        split = self.by_letters.shape[1]
        pairs = self.runs.weights(self.by_words @ w[split:-1])
        return Model(self.table @ (self.by_letters @ w[:split]), pairs, float(w[-1]))


def word_margins(kernel: Subsequences, words: list[str], weights: np.ndarray, bias: float) -> np.ndarray:
    margins = np.full(len(words), MILDEST)
    for part, grams, values in kernel.of(words):
        margins[part] = (weights[grams] * values).sum(axis=1) + bias
    return margins


class TextScorer:
    """Margins of texts, remembering the words it has met."""

    def __init__(self, model: Model):
        self.model = model
        self.kernel = Subsequences()
        self.known: dict[str, float] = {}
        self.code = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for pair in model.pairs for w in pair))}
        self.pairs = np.zeros((len(self.code) + 1,) * 2)
        for (a, b), weight in model.pairs.items():
            self.pairs[self.code[a], self.code[b]] = weight / Runs.LENGTH

    def worst_parts(self, texts: list[str], count: int = 1) -> list[list[tuple[float, str]]]:
        """The worst parts of each text after their margins, worst first."""
        found = [instances(text) for text in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        new = list(set().union(*found) - self.known.keys())
        self.known.update(zip(new, word_margins(self.kernel, new, self.model.letters, self.model.bias).tolist()))
        worst = []
        for text, words in zip(texts, found):
            parts = [(self.known[w], w) for w in heapq.nlargest(count, words, self.known.__getitem__)] or [(MILDEST, "")]
            worst.append(sorted([*parts, self.worst_run(text)], reverse=True)[:count] if self.code else parts)
        return worst

    def worst_run(self, text: str) -> tuple[float, str]:
        """The worst run of three words, if any is worse than unknown ones."""
        words = PLAIN_WORD.findall(text.lower())
        codes = np.fromiter((self.code.get(w, 0) for w in words), np.int64, len(words))
        if np.count_nonzero(codes) < 2 or len(words) < 3:
            return MILDEST, ""
        total = sum(weight * self.pairs[codes[i : len(codes) - 2 + i], codes[j : len(codes) - 2 + j]] for i, j, weight in Runs.STEPS)
        at = int(total.argmax())
        return (self.model.bias + float(total[at]), " ".join(words[at : at + 3])) if total[at] > 0 else (MILDEST, "")


def fit_probability(margin: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through weighted texts; a small
    ridge keeps the slope finite where the classes don't overlap."""
    x = np.stack([margin, np.ones(len(margin))], axis=1)
    beta = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weight * (toxic - p)) - 1e-3 * beta
        step = np.linalg.solve(x.T @ (x * (weight * p * (1 - p))[:, None]) + 1e-3 * np.eye(2), gradient)
        beta += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def _scorer(model: Model, slope: float, offset: float, spark):
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = TextScorer(shared.value)
        for batch in batches:
            margins = [m for block in blocks(batch) for (m, _), *_ in scorer.worst_parts(block)]
            z = slope * np.array(margins) + offset
            yield pa.array(1 / (1 + np.exp(-np.clip(z, -700, 700))))

    return score.asNondeterministic()


def _worst_parts(sample: DataFrame, model: Model) -> pd.DataFrame:
    """Label, margin and worst parts of every text of the sample."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def worst(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(shared.value)
        for batch in batches:
            found = [parts for block in blocks(batch["text"]) for parts in scorer.worst_parts(block, NAMED)]
            columns = [batch["toxic"], pa.array([p[0][0] for p in found], pa.float64())]
            names = pa.array([[name for _, name in p if name] for p in found], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*columns, names], ["toxic", "margin", "parts"])

    return sample.select("toxic", "text").mapInArrow(worst, "toxic int, margin double, parts array<string>").toPandas()


def _telling_parts(sample: DataFrame) -> tuple[dict[str, float], dict[str, float], list[str]]:
    """First guess: the words and the runs of three words that toxic texts use
    more than chance explains, with weights, and other words of clean texts.

    A use counts once for each three words that follow, so that copies of a
    text don't add up. The weight is the (bounded) logarithm of the chance of so many
    uses, times the share of uses beyond the expected. Of the runs only those
    stay that chance would not bring about among so many.
    """
    words = F.filter(F.split(F.lower("text"), SEPARATORS), lambda w: w != "")
    places = F.arrays_zip(*(F.slice("words", k, F.size("words")).alias(f"w{k}") for k in range(1, 7)))
    uses = sample.select("toxic", words.alias("words")).select("toxic", F.explode(places).alias("at")).select("toxic", "at.*")

    def counted(part: Column, *following: str) -> DataFrame:
        distinct = uses.select("toxic", part.alias("part"), F.xxhash64(*following).alias("following")).distinct()
        return distinct.groupBy("part").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("n"))

    def best(counts: DataFrame) -> list[Row]:
        expected = F.col("n") * share
        chance = F.col("bad") * F.log(F.col("bad") / expected) - (F.col("bad") - expected)
        weight = chance * (F.col("bad") - expected) / F.col("n")
        more = counts.where(F.col("bad") > expected).select("part", chance.alias("chance"), weight.alias("weight"))
        return more.orderBy(F.desc("weight"), "part").limit(LANDMARKS // 2).collect()

    single = counted(F.col("w1"), "w2", "w3", "w4").where(F.length("part") <= WORD_CHARS).persist()
    share = single.agg(F.sum("bad") / F.sum("n")).first()[0] or 0.0
    toxic = {r["part"]: r["weight"] for r in best(single)} if 0 < share < 1 else {}
    # The commonest words of clean texts, then any.
    drawn = [
        r["part"]
        for order, count in ((F.desc("n"), LANDMARKS // 4), (F.xxhash64("part"), BACKGROUND))
        for r in single.where("n > bad").orderBy(order, "part").limit(count).collect()
    ]
    single.unpersist()
    clean = [word for word in dict.fromkeys(drawn) if word not in toxic]
    if not toxic or not clean:
        return {}, {}, []
    seen = Observation()
    runs = best(counted(F.concat_ws(" ", "w1", "w2", "w3"), "w4", "w5", "w6").where("part LIKE '% % %'").observe(seen, F.count(F.lit(1)).alias("n")))
    return toxic, {r["part"]: r["weight"] for r in runs if r["chance"] > np.log(seen.get["n"])}, clean


def toxicity_score(
    docs: DataFrame,
    labels: DataFrame,
    text: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_texts: int = SAMPLE_TEXTS,
) -> Column:
    """Train on the labelled rows of ``docs`` and return the score (0 to 1) of
    a text column.

    At most ``sample_texts`` texts of each label are learned from, the first
    in the order of a hash of their ids.
    """
    spark = docs.sparkSession
    known = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("toxic")).where("toxic IN (0, 1)")
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    drawn = [known.where(f"toxic = {k}").orderBy(F.xxhash64("id"), "id").limit(sample_texts) for k in (0, 1)]
    sample = (
        docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
        .join(F.broadcast(drawn[0].unionByName(drawn[1])), "id")
        .where("text IS NOT NULL")
        .checkpoint()
    )
    words, runs, background = _telling_parts(sample)
    if not words:
        prior = float(np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
        return _scorer(Model(np.zeros(ALPHABET**3), {}, 0.0), 0.0, prior, spark)(text.cast("string"))
    trainer = Trainer([*words, *background[: LANDMARKS // 2]], [*runs])
    clean = dict.fromkeys(background, 1.0)
    model = trainer.fit(words | runs, clean)
    tried = []
    for _ in range(ROUNDS):
        worst = _worst_parts(sample, model)
        y = worst["toxic"].to_numpy(dtype=float)
        short = np.maximum(0, 1 - np.where(y == 1, 1, -1) * worst["margin"].to_numpy()) ** 2
        tried.append((short[y == 1].mean() + short[y == 0].mean(), len(tried), model, worst))
        # Parts that clean texts named before stay, or they would come back.
        clean |= Counter(name for names in worst["parts"][y == 0] for name in names)
        model = trainer.fit(Counter(names[0] for names in worst["parts"][y == 1] if len(names)), clean)
    _, _, model, worst = min(tried, key=lambda t: t[:2])
    y = worst["toxic"].to_numpy(dtype=float)
    # Weights give both labels the shares they have among all labels.
    weight = np.where(y == 1, share / max(y.mean(), 1e-9), (1 - share) / max(1 - y.mean(), 1e-9))
    slope, offset = fit_probability(worst["margin"].to_numpy(), y, weight)
    return _scorer(model, slope, offset, spark)(text.cast("string"))
