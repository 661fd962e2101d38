"""A quality classifier: a factorisation machine over words, structure and metadata.

Besides a weight, every feature has a short vector, and each pair of features in a text adds the
product of their vectors (Rendle, "Factorization machines", 2010). The sum over all pairs is half of
"square of the sum minus sum of the squares", so scoring is linear in the number of features.

The machine is fitted on a bounded sample, whose features executors extract. Its size is fixed, and
scoring is one pass without a shuffle.
"""

import string
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.tasks import hash_all, map_rows
from gridledger.operators.groups import keep_first

# The kinds of byte whose share of a text is measured.
_BYTE_KINDS = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,;:",
    b"!?",
    b"#$%&*+<=>@\\^_`{|}~",
    b"\n",
    bytes(range(128, 256)),
]
_BYTE_MASKS = np.array(
    [[byte in kind for byte in range(256)] for kind in _BYTE_KINDS], float
)
_SENTENCE_ENDS = (b".", b"?", b"!", b'"')

# Features are numbered: first the statistics, then the word buckets, then the metadata buckets.
STATISTICS = len(_BYTE_KINDS) + 8
WORD_BUCKETS = 4096
METADATA_BUCKETS = 256
FEATURES = STATISTICS + WORD_BUCKETS + METADATA_BUCKETS
# The word values of a text add up to this, so that a text longer than any example is no extreme.
WORD_MASS = 4

BATCH_SIZE = 128
LEARNING_RATE = 0.05
# A standardised statistic is cut off this many deviations from its mean.
STATISTIC_LIMIT = 6
# Shares mean little in a very short text. With this many words, they count half.
TRUSTED_WORDS = 10


class QualityModel(NamedTuple):
    # The mean and deviation of each statistic in the sample.
    centre: np.ndarray
    scale: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    # A row per factor, a column per feature.
    factors: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    sample_size: int = 10_000,
    rank: int = 8,
    steps: int = 500,
    penalty: float = 1e-3,
) -> QualityModel:
    """Learn ``labels (doc_id, quality)``, 1 for good and 0 for bad, from ``docs (doc_id, text)``.

    At most ``sample_size`` labelled documents are used, those with the lowest hash of their id.
    Each sends at most 26 KB of features to be fitted, however long it is. ``metadata`` are further
    categorical inputs, given as expressions over ``docs``; no other column is read.

    Null ids and labels other than 0 and 1 are skipped. Repeated labels are averaged, and of rows
    that repeat an id, one is used. Without any example, the model scores every text 0.5.
    """
    known = labels.filter("quality IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    targets = known.groupBy("doc_id").agg(F.avg("quality").alias("target"))
    chosen = targets.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    inputs = docs.select("doc_id", "text", _metadata_buckets(metadata).alias("buckets"))
    sample = keep_first(
        inputs.join(F.broadcast(chosen), "doc_id"), ["doc_id"], ["text", "buckets"]
    )

    def extract(rows):
        for draw, target, text, buckets in rows:
            ids, values = _features(text, buckets)
            yield draw, target, ids.tobytes(), values.tobytes()

    examples = map_rows(
        sample.select(F.xxhash64("doc_id"), "target", "text", "buckets"),
        extract,
        "draw long, target double, ids binary, values binary",
    )
    return _fit(sorted(examples.collect()), rank, steps, penalty)


def quality_score(
    text: Column | str, model: QualityModel, metadata: Sequence[Column] = ()
) -> Column:
    """How likely a whole text is good, from 0 to 1. Pass the ``metadata`` that was fitted on.

    A null text scores like an empty one, and null is a metadata value of its own. No other column
    or row is read, so repeated rows agree and an empty table stays empty.
    """

    def score(text: str | None, buckets: list[int]) -> float:
        ids, values = _features(text, buckets)
        logits, _ = interact(model, ids, _standardised(model, values), np.zeros(1, int))
        return _sigmoid(logits[0])

    @F.arrow_udf("double")
    def score_texts(texts: pa.Array, buckets: pa.Array) -> pa.Array:
        return pa.array(
            [score(a.as_py(), b.as_py()) for a, b in zip(texts, buckets)], pa.float64()
        )

    return score_texts(text, _metadata_buckets(metadata))


def interact(
    model: QualityModel, ids: np.ndarray, values: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The logits of sparse rows that begin at ``starts``, and their sums of factor vectors."""
    terms = model.factors.take(ids, axis=1) * values
    sums = np.add.reduceat(terms, starts, axis=1)
    singles = model.weights[ids] * values - (terms * terms).sum(axis=0) / 2
    return (
        model.bias + np.add.reduceat(singles, starts) + (sums * sums).sum(axis=0) / 2,
        sums,
    )


def _metadata_buckets(metadata: Sequence[Column]) -> Column:
    hashes = [
        F.xxhash64(F.lit(place), item.cast("string"))
        for place, item in enumerate(metadata)
    ]
    return F.array(*(F.pmod(value, F.lit(METADATA_BUCKETS)) for value in hashes)).cast(
        "array<int>"
    )


def _features(text: str | None, metadata: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The ids and values of a text's features."""
    data = (text or "").encode()
    words = hash_all(data.lower().split())
    buckets, counts = np.unique(words % WORD_BUCKETS, return_counts=True)
    tags = np.unique(metadata)
    ids = [
        np.arange(STATISTICS),
        buckets + STATISTICS,
        tags + STATISTICS + WORD_BUCKETS,
    ]
    damped = np.sqrt(counts)
    values = [
        _statistics(data, words),
        WORD_MASS * damped / damped.sum(),
        np.ones(len(tags)),
    ]
    return np.concatenate(ids).astype(np.uint16), np.concatenate(values).astype(
        np.float32
    )


def _statistics(data: bytes, words: np.ndarray) -> np.ndarray:
    """All are shares from 0 to 1, which settle rather than grow as a text gets longer."""
    size = max(len(data), 1)
    word_count = max(len(words), 1)
    byte_shares = (
        _BYTE_MASKS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / size
    )
    _, repeats = np.unique(words, return_counts=True)
    # Unlike single words, phrases of four hardly recur in good prose however long it is.
    phrases = words[:-3] * 27 + words[1:-2] * 9 + words[2:-1] * 3 + words[3:]
    phrases.sort()
    lines = Counter(filter(None, map(bytes.strip, data.splitlines())))
    line_count = max(lines.total(), 1)
    return np.array(
        [
            len(words) / (len(words) + TRUSTED_WORDS),
            *byte_shares,
            len(words) / size,
            lines.total() / word_count,
            np.count_nonzero(phrases[1:] == phrases[:-1]) / word_count,
            (repeats.max(initial=1) - 1) / word_count,
            np.count_nonzero(words[1:] == words[:-1]) / word_count,
            sum(len(line) * (times - 1) for line, times in lines.items()) / size,
            sum(n for line, n in lines.items() if line.endswith(_SENTENCE_ENDS))
            / line_count,
        ]
    )


def _standardised(model: QualityModel, values: np.ndarray) -> np.ndarray:
    """The first statistic stays as it is, and says how far the others are to be trusted."""
    deviations = (values[1:STATISTICS] - model.centre[1:]) / model.scale[1:]
    trusted = values[0] * deviations.clip(-STATISTIC_LIMIT, STATISTIC_LIMIT)
    return np.concatenate([values[:1], trusted, values[STATISTICS:]])


def _sigmoid(logits):
    return (1 + np.tanh(logits / 2)) / 2


def _fit(examples: list, rank: int, steps: int, penalty: float) -> QualityModel:
    """Minimise the penalised logistic loss with Adam, from a fixed seed."""
    model = QualityModel(
        np.zeros(STATISTICS),
        np.ones(STATISTICS),
        np.zeros(1),
        np.zeros(FEATURES),
        np.zeros((rank, FEATURES)),
    )
    if not examples:
        return model
    targets = np.array([row.target for row in examples])
    ids = [np.frombuffer(row.ids, np.uint16) for row in examples]
    values = [np.frombuffer(row["values"], np.float32) for row in examples]
    statistics = np.array([row[:STATISTICS] for row in values])
    model = model._replace(
        centre=statistics.mean(axis=0), scale=statistics.std(axis=0) + 0.02
    )
    values = [_standardised(model, row) for row in values]

    random = np.random.default_rng(0)
    model.factors[:] = random.normal(0, 0.01, model.factors.shape)
    parameters = model.bias, model.weights, model.factors
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, steps + 1):
        batch = random.choice(
            len(targets), min(BATCH_SIZE, len(targets)), replace=False
        )
        slopes = _slopes(
            model, [ids[i] for i in batch], [values[i] for i in batch], targets[batch]
        )
        rate = (
            LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for parameter, slope, (mean, square) in zip(parameters, slopes, moments):
            slope = slope + penalty * parameter
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            parameter -= rate * mean / (np.sqrt(square) + 1e-3)
    return model


def _slopes(model: QualityModel, ids: list, values: list, targets: np.ndarray) -> tuple:
    """The gradient of a batch's mean loss by bias, weights and factors."""
    sizes = np.array([len(row) for row in ids])
    ids, values = np.concatenate(ids, dtype=np.intp), np.concatenate(values)
    logits, sums = interact(model, ids, values, sizes.cumsum() - sizes)
    errors = (_sigmoid(logits) - targets) / len(targets)
    pulls = errors.repeat(sizes) * values
    with_all = np.array(
        [np.bincount(ids, pulls * row.repeat(sizes), FEATURES) for row in sums]
    )
    with_itself = model.factors * np.bincount(ids, pulls * values, FEATURES)
    return errors.sum(), np.bincount(ids, pulls, FEATURES), with_all - with_itself
