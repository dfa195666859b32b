"""Language identification with sparse multinomial logistic regression.

A text is described by its character 1-, 2- and 3-grams, hashed into a fixed number of
buckets and weighted by TF-IDF (relative frequency in the text times inverse document
frequency).  Follow-the-regularised-leader (FTRL-proximal) fits one weight per bucket and
language; its L1 part keeps most weights at zero, its L2 part keeps the others small.  A
temperature fitted on texts the weights have not seen turns scores into probabilities.

The features are linear in the n-gram counts, so a text is scored by summing one table
entry per character position: long texts need no n-gram dictionary and no truncation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.batches import row_slices
from curbside.llm.samples import class_counts, sample_per_class

UNDETERMINED = "und"
BUCKETS = 1 << 16
#: Relative frequencies are tiny; this brings feature vectors near unit length.
FEATURE_SCALE = 10.0
BATCH_BYTES = 1 << 20


def _gram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the 1-, 2- and 3-gram at every character (3 x characters), and where each
    text ends.  Texts are lower-cased and followed by two zeros, which no n-gram of the next
    text crosses."""
    lowered = pc.fill_null(pc.utf8_lower(texts), "")
    joined = "\0\0".join(lowered.to_pylist()) + "\0\0"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum(pc.utf8_length(lowered).to_numpy(zero_copy_only=False).astype(np.int64) + 2)
    first = codes * np.uint32(0x9E3779B1)
    second, third = np.zeros_like(first), np.zeros_like(first)
    second[:-1] = codes[1:]
    third[:-2] = codes[2:]
    pair = (first ^ (second + np.uint32(0x7F4A7C15))) * np.uint32(0x85EBCA6B)
    triple = (pair ^ (third + np.uint32(0x165667B1))) * np.uint32(0xC2B2AE35)
    return np.stack([first >> 16, pair >> 16, triple >> 16]), ends


def _text_spans(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    start = 0
    for end in ends.tolist():
        yield start, end - 2
        start = end


def term_frequencies(texts: pa.Array) -> pa.Array:
    """Distinct buckets of each text with their relative frequency."""
    buckets, frequencies = [], []
    for part in row_slices(texts, BATCH_BYTES):
        grams, ends = _gram_buckets(part)
        for start, end in _text_spans(ends):
            found, counts = np.unique(grams[:, start:end], return_counts=True)
            buckets.append(found.astype(np.int32))
            frequencies.append((counts / max(1, end - start)).astype(np.float32))
    return pa.StructArray.from_arrays(
        [pa.array(buckets, pa.list_(pa.int32())), pa.array(frequencies, pa.list_(pa.float32()))],
        ["bucket", "frequency"],
    )


def _softmax(scores: np.ndarray) -> np.ndarray:
    shifted = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray, int]],
    classes: int,
    buckets: int = BUCKETS,
    epochs: int = 3,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.05,
    l2: float = 0.5,
) -> np.ndarray:
    """Weights (buckets x classes) for sparse rows ``(indices, values, class)``."""
    z = np.zeros((buckets, classes))
    n = np.zeros((buckets, classes))

    def weights(of) -> np.ndarray:
        pull = np.sign(z[of]) * l1 - z[of]
        return np.where(np.abs(z[of]) > l1, pull / ((beta + np.sqrt(n[of])) / alpha + l2), 0.0)

    for _ in range(epochs):
        for index, value, label in rows:
            current = weights(index)
            error = _softmax(value @ current)
            error[label] -= 1.0
            gradient = value[:, None] * error[None, :]
            rate = (np.sqrt(n[index] + gradient**2) - np.sqrt(n[index])) / alpha
            z[index] += gradient - rate * current
            n[index] += gradient**2
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.05, 20.0, 121)
    likely = [
        np.log(np.maximum(_softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).sum()
        for t in choices
    ]
    return float(choices[int(np.argmax(likely))])


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model.  ``weights`` already contain the inverse document frequencies."""

    languages: tuple[str, ...]
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column) -> Column:
        """``struct<lang: string, score: double>``: the likeliest language of each whole text
        and its calibrated probability.  NULL texts and texts without a letter are
        ``und`` with score 0, as is every text if the model was fitted without any row."""
        languages = np.array([*self.languages, UNDETERMINED], dtype=object)
        weights, temperature = self.weights, self.temperature

        @F.arrow_udf("struct<lang:string,score:double>")
        def predict(texts: pa.Array) -> pa.Array:
            names, scores = [], []
            for part in row_slices(texts, BATCH_BYTES):
                lettered = pc.fill_null(pc.match_substring_regex(part, r"\p{L}"), False)
                lettered = lettered.to_numpy(zero_copy_only=False)
                best = np.full(len(part), len(languages) - 1)
                likely = np.zeros(len(part))
                if len(languages) > 1:
                    chances = _softmax(_text_scores(part, weights) / temperature)
                    best = np.where(lettered, chances.argmax(axis=1), best)
                    likely = np.where(lettered, chances.max(axis=1), 0.0)
                names.append(languages[best])
                scores.append(likely)
            return pa.StructArray.from_arrays(
                [
                    pa.array(np.concatenate(names) if names else [], pa.string()),
                    pa.array(np.concatenate(scores) if scores else [], pa.float64()),
                ],
                ["lang", "score"],
            )

        return predict(text)


def _text_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Score of every text for every class: the mean over its characters of the weights of
    the n-grams that start there."""
    grams, ends = _gram_buckets(texts)
    starts = np.concatenate([[0], ends[:-1]])
    lengths = np.maximum(ends - 2 - starts, 1)
    scores = np.empty((len(texts), weights.shape[1]))
    for c in range(weights.shape[1]):
        column = np.ascontiguousarray(weights[:, c])
        at = column[grams[0]]
        at += column[grams[1]]
        at += column[grams[2]]
        sums = np.concatenate([[0.0], np.cumsum(at, dtype=np.float64)])
        scores[:, c] = (sums[ends - 2] - sums[starts]) / lengths
    return scores


def fit(
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    per_language: int = 600,
    seed: int = 17,
) -> LanguageModel:
    """Fit on about ``per_language`` texts of every language in ``labelled``, the bound on
    what reaches the driver; a quarter of them sets the temperature.

    Rows with a NULL language or text, and texts without a letter, teach nothing.  The sample
    follows a hash of ``key``, so a rerun fits the same model.
    """
    usable = labelled.filter(F.col(text).rlike(r"\p{L}"))
    counts = class_counts(labelled, lang)
    languages = tuple(sorted(counts))
    chosen = sample_per_class(usable, key, lang, counts, per_language, seed)
    describe = F.arrow_udf(term_frequencies, "struct<bucket:array<int>,frequency:array<float>>")
    described = chosen.select(
        F.xxhash64(F.col(key).cast("string")).alias("order"),
        F.col(lang).alias("lang"),
        describe(F.col(text)).alias("terms"),
    )
    rows = sorted(described.collect(), key=lambda row: (row["order"], row["lang"]))
    seen_in = np.zeros(BUCKETS)
    for row in rows:
        seen_in[row["terms"]["bucket"]] += 1
    rarity = np.log((1 + len(rows)) / (1 + seen_in)) + 1
    sparse = []
    for row in rows:
        index = np.array(row["terms"]["bucket"])
        value = np.array(row["terms"]["frequency"]) * rarity[index] * FEATURE_SCALE
        sparse.append((index, value, languages.index(row["lang"])))
    held = sparse[::4] if len(sparse) >= 40 else []
    train = [row for i, row in enumerate(sparse) if i % 4] if held else sparse
    weights = fit_ftrl(train, len(languages))
    scores = np.array([value @ weights[index] for index, value, _ in held])
    temperature = fit_temperature(scores, np.array([c for _, _, c in held], dtype=int))
    scaled = weights * rarity[:, None] * FEATURE_SCALE
    return LanguageModel(languages, scaled.astype(np.float32), temperature)
