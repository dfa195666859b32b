"""Draw documents so that together they resemble a target corpus.

Every text is a bag of hashed word runs.  A run's gain is the logarithm of how much commoner
its bucket is in the target than in the documents, and a document's weight is the mean gain of
its runs.  Random noise of the Gumbel distribution is added, so that the highest scores are a
sample without replacement in proportion to the weights.

The lowest score drawn is found without sorting the documents: random pivots split the scores,
exact counts tell between which of them it lies, and the next pivots come from there.  Only the
documents drawn are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.batches import row_slices
from curbside.operators.indexing import number_sorted
from curbside.operators.materialize import stage

BUCKETS = 10_000
BATCH_BYTES = 1 << 20
#: Runs of up to so many bytes are hashed side by side, longer ones one by one.
SIDE_BY_SIDE = 48
#: Random keys that split the remaining scores in each turn of the search.
PIVOTS = 32

_BYTE = np.arange(256)
#: What each byte of a text counts as: lower-case ASCII letters, digits, bytes of other
#: letters; a space for everything else.
_FOLDED = np.where((_BYTE >= ord("A")) & (_BYTE <= ord("Z")), _BYTE + 32, _BYTE)
_FOLDED = np.where((_FOLDED >= 128) | np.isin(_FOLDED, list(b"abcdefghijklmnopqrstuvwxyz0123456789")), _FOLDED, 32)
_FOLDED = _FOLDED.astype(np.uint8)
#: CRC-32 of single bytes, by which that of longer runs proceeds.
_STEP = np.array([zlib.crc32(bytes([b])) ^ 0xFF000000 for b in range(256)], dtype=np.uint32)
_STEP = _STEP[_BYTE ^ 0xFF]


def _checksums(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Unsigned CRC-32 of many stretches of ``data``."""
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = begins[order], sizes[order]
    state = np.full(len(order), 0xFFFFFFFF, dtype=np.uint32)
    long = int(np.searchsorted(-sizes, -SIDE_BY_SIDE, side="left"))
    for step in range(int(sizes[long]) if long < len(sizes) else 0):
        open_ = slice(long, int(np.searchsorted(-sizes, -step, side="left")))
        state[open_] = _STEP[(state[open_] ^ data[begins[open_] + step]) & 0xFF] ^ (state[open_] >> 8)
    state ^= np.uint32(0xFFFFFFFF)
    for i in range(long):
        state[i] = zlib.crc32(data[begins[i] : begins[i] + sizes[i]])
    result = np.empty_like(state)
    result[order] = state
    return result


def run_buckets(texts: pa.Array, longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every run of 1 to ``longest`` words, and the words of each
    text.  NULL has none."""
    encoded = pc.fill_null(texts, "").cast(pa.binary())
    lengths = pc.binary_length(encoded).to_numpy(zero_copy_only=False).astype(np.int64)
    data = _FOLDED[np.frombuffer(b" ".join(encoded.to_pylist()) + b" ", dtype=np.uint8)]
    is_word = data != 32
    ends = np.cumsum(lengths + 1)
    # words a single space apart, so that a run of them is one stretch
    data = data[is_word | np.concatenate([[False], is_word[:-1]])]
    inside = data != 32
    begins = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    stops = np.flatnonzero(~inside)
    first = np.flatnonzero(is_word & ~np.concatenate([[False], is_word[:-1]]))
    text = np.searchsorted(ends, first, side="right")
    buckets, owners = [], []
    for size in range(1, longest + 1):
        whole = np.flatnonzero(text[: len(text) - size + 1] == text[size - 1 :])
        start, stop = begins[whole], stops[whole + size - 1]
        buckets.append(_checksums(data, start, stop - start) % BUCKETS)
        owners.append(text[whole])
    return np.concatenate(buckets), np.concatenate(owners), np.bincount(text, minlength=len(lengths))


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1) -> np.ndarray:
    """Runs of all texts in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in row_slices(batch[0], BATCH_BYTES):
                total += np.bincount(run_buckets(part, longest)[0], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    counted = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    result = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in counted.collect():
        result[bucket] = n
    return result


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed share in the target over that in
    the source, rounded down."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
            for s, t in zip(source.tolist(), target.tolist())
        ],
        dtype=np.int64,
    )


def weigh(text: Column, gains: np.ndarray, longest: int = 1) -> Column:
    """``words``, ``features`` and ``weight`` of each whole text: the mean gain of its runs,
    rounded down; 0 for a text without words."""

    @F.arrow_udf("struct<words:long,features:long,weight:long>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            columns = [[np.empty(0, dtype=np.int64)] for _ in range(3)]
            for part in row_slices(texts, BATCH_BYTES):
                buckets, owners, words = run_buckets(part, longest)
                features = np.bincount(owners, minlength=len(part))
                total = np.zeros(len(part), dtype=np.int64)
                np.add.at(total, owners, gains[buckets])
                for column, values in zip(columns, (words, features, total // np.maximum(features, 1))):
                    column.append(values)
            arrays = [pa.array(np.concatenate(column).astype(np.int64)) for column in columns]
            yield pa.StructArray.from_arrays(arrays, ["words", "features", "weight"])

    return run(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number for each key, rounded down; the same in
    every run."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share)))


def kth_least(rows: DataFrame, columns: list[str], k: int, seed: int = 1) -> tuple | None:
    """The ``k``-th least combination of ``columns`` (numbers without NULL), counted from 1
    with repeats; None if there are fewer rows.

    ``rows`` are read twice a turn, and a turn leaves about one row in ``PIVOTS``.
    """
    kind = rows.select(F.struct(*columns).alias("key")).schema["key"].dataType.simpleString()
    left = rows.select(F.struct(*columns).alias("key"))

    def literal(key: tuple) -> Column:
        return F.struct(*(F.lit(value).alias(name) for name, value in zip(columns, key))).cast(kind)

    while True:
        seed += 1
        drawn = left.orderBy(F.xxhash64(F.lit(seed), "key")).limit(PIVOTS).collect()
        pivots = sorted({tuple(row["key"]) for row in drawn})
        if not pivots:
            return None
        known = F.array(*map(literal, pivots))
        below = F.size(F.filter(known, lambda pivot: pivot < F.col("key")))
        counts = left.groupBy(below.alias("below"), F.array_contains(known, F.col("key")).alias("equal")).count()
        # per pivot: first the rows before it, then those equal to it
        for below, equal, count in sorted(((b, e, n) for b, e, n in counts.collect())):
            if k <= count:
                break
            k -= count
        else:
            return None
        if equal:
            return pivots[below]
        if below:
            left = left.filter(F.col("key") > literal(pivots[below - 1]))
        if below < len(pivots):
            left = left.filter(F.col("key") < literal(pivots[below]))


def resample(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    seed: int = 2024,
) -> DataFrame:
    """``key, n_features, weight, score, rank`` for every document: ``rank`` counts the drawn
    ones from 1, the highest score first and ties by key; it is NULL for the others.

    Drawn are ``percent`` of the documents of at least ``least_words`` words, rounded down.
    Documents with a NULL key cannot be drawn, NULL and empty texts weigh 0, and rows that
    repeat a key are separate documents.  Without target texts all buckets of the target are
    taken as equally common.
    """
    gains = bucket_gains(bucket_counts(docs, text, longest), bucket_counts(target, text, longest))
    weighed = docs.select(F.col(key), weigh(F.col(text), gains, longest).alias("of"))
    scored = stage(
        weighed.select(
            key,
            F.col("of.features").alias("n_features"),
            "of.weight",
            (F.col("of.weight") + gumbel_noise(F.col(key), seed)).alias("score"),
            (F.col("of.words") >= least_words).alias("eligible"),
        ),
        "scored-documents",
    )
    keys = scored.filter(F.col("eligible") & F.col("score").isNotNull()).select(
        (-F.col("score")).alias("order"), F.col(key).alias("key")
    )
    drawn = keys.count() * percent // 100
    last = kth_least(keys, ["order", "key"], drawn) if drawn else None
    columns = [key, "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    order, last_key = (F.lit(value) for value in last)
    ahead = F.col("eligible") & F.col("score").isNotNull()
    ahead &= (-F.col("score") < order) | ((-F.col("score") == order) & (F.col(key) <= last_key))
    winners = number_sorted(scored.filter(ahead).select(*columns), [F.desc("score"), F.col(key)], "_place")
    # rows that repeat the last key drawn may be more than are to be drawn
    rank = F.when(F.col("_place") < drawn, F.col("_place") + 1).cast("long")
    others = scored.filter(~F.coalesce(ahead, F.lit(False))).select(*columns, F.lit(None).cast("long").alias("rank"))
    return winners.select(*columns, rank.alias("rank")).union(others)
