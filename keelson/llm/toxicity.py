"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents are labelled. Words and word beginnings that are far more frequent in toxic
than in clean documents label the tokens: inside toxic documents their tokens
count as toxic, all others as clean. On token sequences labelled so, the field learns a weight for each of
these signs and for the change between clean and toxic tokens.

For a text, forward and backward sums give each token's chance of being toxic. Tokens without a
sign all share one potential, so a run of them is a power of one 2 x 2 matrix and costs a single step
whatever its length. Expected number and greatest chance of toxic tokens make the document's
score through a logistic curve fitted on the labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.arrow import map_arrow, plus, with_columns
from keelson.llm.stored import stored

# The fit takes about so many documents of each label, chosen by their id, and at most so many signs.
DOCUMENTS_PER_LABEL = 3_000
MAX_SIGNS = 20_000
BEGINNINGS = (4, 5)
# A sign is so many times as frequent in toxic documents, with so much evidence
# (log-likelihood ratio) that this is no chance.
SIGN_RATIO, SIGN_EVIDENCE = 8.0, 9.0
SEGMENT, SEGMENTS = 64, 6_000
_WORD = re.compile(r"[^\W\d_]+")
_RUNS = 256
_REMEMBERED = 300_000
SPANS = "array<struct<start:int,stop:int,chance:double>>"


def signs_of(word: str) -> list[str]:
    """What a word may show: itself, and how it begins."""
    word = word.lower()
    return ["=" + word, *(word[:n] for n in BEGINNINGS if len(word) > n)]


@dataclass
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -8.0
    change: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    curve: tuple[float, float, float] = (-4.0, 4.0, 1.0)

    def __post_init__(self) -> None:
        """Powers of the step over one token without a sign, each scaled to sum one."""
        self._change = np.exp(self.change)
        step = self._change * np.exp([0.0, self.bias])
        runs = [np.eye(2)]
        for _ in range(_RUNS):
            runs.append(runs[-1] @ step)
            runs[-1] = runs[-1] / runs[-1].sum()
        self._runs = [r.tolist() for r in runs]
        self._known: dict[str, float] = {}

    def weight(self, word: str) -> float:
        found = self._known.get(word)
        if found is None:
            if len(self._known) >= _REMEMBERED:
                self._known.clear()
            found = self._known[word] = sum(self.weights.get(s, 0.0) for s in signs_of(word))
        return found

    def chances(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens that carry a sign, and their chance of being toxic."""
        at = np.flatnonzero(weights)
        gaps = np.minimum(np.diff(at, prepend=-1, append=len(weights)) - 1, _RUNS).tolist()
        (t00, t01), (t10, t11) = self._change.tolist()
        force = np.exp(np.minimum(weights[at] + self.bias, 50.0)).tolist()
        a, b, forward = 1.0, 1.0, []
        for i, (gap, e) in enumerate(zip(gaps, force, strict=False)):
            (r00, r01), (r10, r11) = self._runs[gap]
            a, b = a * r00 + b * r10, a * r01 + b * r11
            if i or gap:
                a, b = a * t00 + b * t10, a * t01 + b * t11
            b *= e
            a, b = a / (a + b), b / (a + b)
            forward.append((a, b))
        a, b, out = 1.0, 1.0, np.empty(len(at))
        for i in range(len(at) - 1, -1, -1):
            (r00, r01), (r10, r11) = self._runs[gaps[i + 1]]
            if i < len(at) - 1:
                b *= force[i + 1]
                a, b = t00 * a + t01 * b, t10 * a + t11 * b
            a, b = r00 * a + r01 * b, r10 * a + r11 * b
            a, b = a / (a + b), b / (a + b)
            clean, toxic = forward[i][0] * a, forward[i][1] * b
            out[i] = toxic / (clean + toxic)
        return at, out

    def read(self, text: str | None) -> tuple[float, float, list[dict[str, float]]]:
        """Greatest chance and expected number of toxic tokens, and the toxic spans by code points."""
        weights = np.fromiter(map(self.weight, _WORD.findall(text or "")), float)
        if not weights.any():
            return 0.0, 0.0, []
        at, chances = self.chances(weights)
        spans = []
        if (chances >= 0.5).any():
            toxic, last = dict(zip(at.tolist(), chances.tolist(), strict=True)), None
            for i, word in enumerate(_WORD.finditer(text)):
                if toxic.get(i, 0.0) >= 0.5:
                    if last == i - 1:
                        spans[-1] |= {"stop": word.end(), "chance": max(spans[-1]["chance"], toxic[i])}
                    else:
                        spans.append({"start": word.start(), "stop": word.end(), "chance": toxic[i]})
                    last = i
        return float(chances.max()), float(chances.sum()), spans

    def score(self, greatest: float, expected: float) -> float:
        c = self.curve
        return float(1 / (1 + np.exp(-(c[0] + c[1] * greatest + c[2] * np.log1p(expected)))))


def _sign_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            counts[toxic].update({s for w in set(_WORD.findall(text)) for s in signs_of(w)})
        signs = list(counts[1])
        rest = [s for s in counts[0] if s not in counts[1]]
        yield pa.RecordBatch.from_pydict(
            {"sign": signs + rest, "toxic": pa.array([counts[1][s] for s in signs + rest], pa.int64()), "clean": pa.array([counts[0][s] for s in signs + rest], pa.int64())}
        )


def _segments(places: dict[str, int], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of ``SEGMENT`` tokens, each token as the places of its signs (0: none)."""
    width = 1 + len(BEGINNINGS)
    for batch in batches:
        rows = []
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            found = [[places.get(s, 0) for s in signs_of(w)] for w in _WORD.findall(text)]
            for at in range(0, len(found), SEGMENT):
                tokens = np.zeros((SEGMENT, width), np.int32)
                for i, signs in enumerate(found[at : at + SEGMENT]):
                    tokens[i, : len(signs)] = signs
                # Pieces without a sign are all alike, so one of a document is enough.
                if tokens.any() or not at:
                    rows.append((tokens.tobytes(), min(SEGMENT, len(found) - at), toxic))
        yield pa.RecordBatch.from_pydict(
            {"tokens": pa.array([r[0] for r in rows], pa.binary()), "n": pa.array([r[1] for r in rows], pa.int32()), "toxic": pa.array([r[2] for r in rows], pa.int32())}
        )


def train_field(tokens: np.ndarray, lengths: np.ndarray, toxic: np.ndarray, signs: int) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights of the field by Adam steps on the likelihood of labelled token sequences."""
    labels = ((tokens > 0).any(axis=2) & (toxic[:, None] == 1)).astype(int)
    n, size = labels.shape
    real = np.arange(size) < lengths[:, None]
    theta = np.zeros(signs + 1 + 1 + 4)
    theta[signs + 1] = -3.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for turn in range(1, 121):
        w, bias, change = theta[: signs + 1], theta[signs + 1], np.exp(theta[signs + 2 :].reshape(2, 2))
        force = np.stack([np.ones((n, size)), np.exp(np.minimum(w[tokens].sum(axis=2) + bias, 30))], axis=2)
        force[~real] = 1.0
        forward, backward = np.empty((size, n, 2)), np.ones((size, n, 2))
        forward[0] = force[:, 0]
        forward[0] /= forward[0].sum(axis=1, keepdims=True)
        for i in range(1, size):
            forward[i] = (forward[i - 1] @ change) * force[:, i]
            forward[i] /= forward[i].sum(axis=1, keepdims=True)
            backward[size - 1 - i] = (backward[size - i] * force[:, size - i]) @ change.T
            backward[size - 1 - i] /= backward[size - 1 - i].sum(axis=1, keepdims=True)
        both = forward * backward
        chance = (both[:, :, 1] / both.sum(axis=2)).T
        error = np.where(real, chance - labels, 0.0)
        gradient = np.zeros_like(theta)
        gradient[: signs + 1] = np.bincount(tokens.ravel(), np.repeat(error.ravel(), tokens.shape[2]), signs + 1)
        gradient[signs + 1] = error.sum()
        ahead = backward[1:] * force.transpose(1, 0, 2)[1:]
        pairs = forward[:-1, :, :, None] * change * ahead[:, :, None, :]
        pairs /= pairs.sum(axis=(2, 3), keepdims=True)
        inside = real[:, 1:].T
        expected = (pairs * inside[:, :, None, None]).sum(axis=(0, 1)).ravel()
        seen = np.bincount((labels[:, :-1] * 2 + labels[:, 1:])[real[:, 1:]], minlength=4)
        gradient[signs + 2 :] = expected - seen
        gradient = gradient / n + 1e-5 * theta
        gradient[0] = 0.0
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        theta -= 0.15 * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
    return theta[: signs + 1], float(theta[signs + 1]), theta[signs + 2 :].reshape(2, 2)


def _fit_curve(x: np.ndarray, y: np.ndarray, counts: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps with a light pull towards zero."""
    x, c = np.column_stack([np.ones(len(x)), x[:, 0], np.log1p(x[:, 1])]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ c, -30, 30)))
        c = c + np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3), x.T @ (counts * (y - p)) - 0.05 * c)
    return tuple(c.tolist())


def _read(model: ToxicityModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("chance", pa.float64())]))
    for batch in batches:
        found = [model.read(t) for t in batch.column("text").to_pylist()]
        yield with_columns(
            batch,
            greatest=pa.array([f[0] for f in found], pa.float64()),
            expected=pa.array([f[1] for f in found], pa.float64()),
            score=pa.array([model.score(*f[:2]) for f in found], pa.float64()),
            spans=pa.array([f[2] for f in found], spans_type),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``spans`` and the two measures behind the score.

    ``spans`` gives start, stop and chance of each toxic passage, in code points of ``text``. ``greatest``
    and ``expected`` are the greatest chance and expected number of toxic tokens. Null and empty texts have
    no token and get the score of a text without any sign. Rows are judged one by one.
    """
    return map_arrow(docs, partial(_read, model), plus(docs, f"greatest double, expected double, score double, spans {SPANS}"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``: 0 or 1).

    The fit is bounded: about ``DOCUMENTS_PER_LABEL`` documents of each label, the ``MAX_SIGNS`` signs in most
    toxic ones, and ``SEGMENTS`` pieces of ``SEGMENT`` tokens for the field. Documents are chosen by a hash of their id
    before any text is read, and only theirs are stored for the passes of the fit. Rows where id, text or label is null are not used.
    Without both labels the model finds no sign and gives every text the same low score.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)").distinct()
    readable = docs.filter("text is not null").select("doc_id")
    rows = known.join(readable, "doc_id", "left_semi")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel()
    place = F.xxhash64("doc_id", F.lit(7)) / 2.0**64 + 0.5
    shares = {label: min(1.0, DOCUMENTS_PER_LABEL / n) for label, n in sizes.items()}
    chosen = rows.filter(place <= F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0]))
    texts = docs.select("doc_id", "text").filter("text is not null")
    sample = stored(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity-sample")
    taken = {label: max(1.0, shares[label] * n) for label, n in sizes.items()}
    ratio = (F.col("toxic") + 0.5) / taken[1] / ((F.col("clean") + 0.5) / taken[0])
    both, even = F.col("toxic") + F.col("clean"), taken[1] / (taken[0] + taken[1])
    evidence = F.col("toxic") * F.log(F.col("toxic") / both / even) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / both / (1 - even))
    ).otherwise(0)
    counts = map_arrow(sample, _sign_counts, "sign string, toxic long, clean long").groupBy("sign")
    signs = (
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter((F.col("toxic") > 0) & (ratio >= SIGN_RATIO) & (evidence >= SIGN_EVIDENCE))
        .orderBy(F.desc("toxic"), "sign")
        .limit(MAX_SIGNS)
    )
    places = {r["sign"]: i + 1 for i, r in enumerate(signs.collect())}
    if not places:
        return ToxicityModel()
    segments = map_arrow(sample, partial(_segments, places), "tokens binary, n int, toxic int")
    pieces = segments.orderBy(F.xxhash64("tokens", "n", "toxic"), "tokens", "n", "toxic").limit(SEGMENTS).collect()
    tokens = np.stack([np.frombuffer(p["tokens"], np.int32).reshape(SEGMENT, -1) for p in pieces])
    # Half the pieces hide whole words, so that beginnings learn to speak for unseen endings.
    tokens[::2, :, 0] *= ~(tokens[::2, :, 1:] > 0).any(axis=2)
    weights, bias, change = train_field(tokens, np.array([p["n"] for p in pieces]), np.array([p["toxic"] for p in pieces]), len(places))
    learned = {sign: float(weights[i]) for sign, i in places.items()}
    model = ToxicityModel(learned, bias, change)
    measured = score_toxicity(sample, model).select("greatest", "expected", "toxic").collect()
    x, y = np.array([r[:2] for r in measured]), np.array([r[2] for r in measured], float)
    # Each document stands for those of its label that the sample left out.
    return ToxicityModel(learned, bias, change, _fit_curve(x, y, np.where(y == 1, 1 / shares[1], 1 / shares[0])))
