"""Text quality from compression with two dictionaries.

One zstandard dictionary is trained on text labelled good, one on text labelled bad.  A text
that resembles the good examples packs into fewer bytes with the first.  The difference of
the two compressed sizes, divided by the text's own size, goes through a logistic curve
fitted on labelled texts that neither dictionary has seen.

Texts are compressed in blocks: inside a long text the compressor would otherwise soon refer
to the text itself instead of the dictionary, and the difference would fade with length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.samples import class_counts, hash_fraction, sample_per_class

BLOCK_BYTES = 1024
LEVEL = 3


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary of at most ``size`` bytes.  The trainer refuses very small
    sample sets; their text itself then serves as the dictionary."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:size]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        dict_data=shared, write_checksum=False, write_content_size=False, write_dict_id=False
    )


def size_difference(text: Column, good: bytes, bad: bytes) -> Column:
    """Bytes that the good dictionary saves over the bad one per byte of each whole text;
    0 for NULL and empty texts."""

    @F.arrow_udf("double")
    def difference(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with_good, with_bad = _compressor(good).compress, _compressor(bad).compress
        for texts in batches:
            found = np.zeros(len(texts))
            for row, value in enumerate(texts.cast(pa.binary())):
                data = value.as_py() or b""
                saved = 0
                for start in range(0, len(data), BLOCK_BYTES):
                    block = data[start : start + BLOCK_BYTES]
                    saved += len(with_bad(block)) - len(with_good(block))
                found[row] = saved / max(1, len(data))
            yield pa.array(found)

    return difference(text)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the likeliest logistic curve through weighted 0/1 labels.

    Labels are drawn in by Platt's correction, so separable samples give a finite slope.
    """
    ones, zeros = weight[y == 1].sum(), weight[y == 0].sum()
    if not ones or not zeros:
        return 0.0, 20.0 if ones else -20.0 if zeros else 0.0
    target = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    scale = x.std() or 1.0
    inputs = np.stack([x / scale, np.ones_like(x)], axis=1)
    theta = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(inputs @ theta, -30, 30)))
        slope = inputs.T @ (weight * (p - target)) + 1e-6 * theta
        curve = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        theta -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(theta[0] / scale), float(theta[1])


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability (0 to 1) that a text is good; NULL and empty texts get the value of a
        size difference of 0."""
        x = size_difference(text, self.good, self.bad)
        return 1 / (1 + F.exp(-(x * F.lit(self.slope) + F.lit(self.intercept))))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    per_class: int = 3000,
    dictionary_bytes: int = 64 << 10,
    seed: int = 29,
    pieces: int = 2,
    piece_chars: int = 1000,
) -> QualityModel:
    """Fit on about ``per_class`` labelled texts of each class.

    Half of the sample gives the dictionaries ``pieces`` pieces per text, of up to
    ``piece_chars`` characters from anywhere in it; this bounds what reaches the driver however
    long the texts are.  The other half, weighted back to the classes' true shares and measured
    over whole texts, sets the curve.  It sends the driver one number per text.  Rows with a NULL label are ignored;
    without any label every score is 0.5.
    """
    rated = labels.select(F.col(key), F.col(label).cast("int").alias("label"))
    rated = rated.filter(F.col("label").isin(0, 1))
    counts = class_counts(rated, "label")
    # at most about 2 x per_class rows of a key and a label
    chosen = F.broadcast(sample_per_class(rated, key, "label", counts, per_class, seed))
    body = docs.select(F.col(key), F.col(text).alias("body")).filter(F.length("body") > 0)
    sample = body.join(chosen, key)
    for_dictionary = hash_fraction(F.col(key), seed + 1) < 0.5

    def piece(n: int) -> Column:
        room = F.greatest(F.length("body") - piece_chars, F.lit(0)) + 1
        return F.substring("body", F.pmod(F.xxhash64(F.col(key), F.lit(n)), room).cast("int") + 1, F.lit(piece_chars))

    cut = F.array(*(piece(n + 1) for n in range(pieces)))
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    for value, parts in sorted(sample.filter(for_dictionary).select("label", cut).collect()):
        texts[value] += [part.encode() for part in parts]
    good = train_dictionary(texts[1], dictionary_bytes)
    bad = train_dictionary(texts[0], dictionary_bytes)
    measured = sample.filter(~for_dictionary).select(
        "label", size_difference(F.col("body"), good, bad).alias("x")
    )
    rows = sorted(measured.collect())
    y = np.array([row["label"] for row in rows], dtype=int)
    x = np.array([row["x"] for row in rows], dtype=float)
    sampled = {value: max(1, int((y == value).sum())) for value in counts}
    total = max(1, sum(counts.values()))
    weight = np.array([counts[v] / sampled[v] / total * len(y) for v in y.tolist()], dtype=float)
    return QualityModel(good, bad, *fit_logistic(x, y, weight))
