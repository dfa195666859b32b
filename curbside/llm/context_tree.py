"""Score texts with a language model made by context-tree weighting.

A text is a sequence of words with an end.  Each word is spelled byte by byte, each byte bit
by bit, and every bit is predicted from up to ``DEPTH`` symbols before it: the bytes of the word
so far and, before them, a mark for the last very common word, which tells the language and
kind of text.  For each number of context symbols from none to all there is a
Krichevsky-Trofimov estimate; their weights follow from how well each would have coded the
training words, with all ways to cut the context tree mixed (Willems, Shtarkov and Tjalkens,
1995).

The model is a table that grows with the corpus.  Words are counted once and spelled once
however often they occur; the counts climb the tree a level at a time, weights come down the
same way, and the code lengths of words are joined to the texts.  Contexts and words that
occur in very many places are sent to all tasks, up to a fixed number; all others are joined.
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
from curbside.operators.materialize import stage

#: Symbols of context, and common words that have a mark of their own.
DEPTH, MARKS = 5, 16
#: Context symbols that tell the branches apart which tasks work on, and rows worked on at once.
CUT, TREE_ROWS = 2, 200_000
#: Most frequent contexts and words that every task may hold.
SHARED_CONTEXTS, SHARED_WORDS = 1 << 21, 1 << 18
BATCH_BYTES = 4 << 20
#: Stands for the end of a text; no part of UTF-8.
END = b"\xff"

_BYTE = np.arange(256, dtype=np.uint8)
_FOLDED = np.where((_BYTE >= ord("A")) & (_BYTE <= ord("Z")), _BYTE + 32, _BYTE).astype(np.uint8)
_FOLDED[list(b"\t\n\v\f\r")] = ord(" ")


def marked_words(texts: pa.Array, common: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts and their ends, each behind the mark of the last common word
    before it (0 if there is none); the text each belongs to; and the words as numbers.

    ASCII capitals count as lower case.  ``common`` holds words of up to seven bytes as numbers;
    longer words have the number 0.
    """
    encoded = pc.fill_null(texts, "").cast(pa.binary()).to_pylist()
    data = _FOLDED[np.frombuffer(b" " + b"".join(text + b" " + END + b" " for text in encoded), dtype=np.uint8)]
    inside = data != 32
    # one space is kept before each word, and the mark takes its place
    data = np.append(data[inside | np.append(inside[1:], False)], np.zeros(8, dtype=np.uint8))
    gaps = np.flatnonzero(data[:-8] == 32)
    sizes = np.diff(np.append(gaps, len(data) - 8)) - 1
    first = np.lib.stride_tricks.sliding_window_view(data, 8)[gaps + 1] if len(gaps) else np.zeros((0, 8), np.uint8)
    number = np.where(np.arange(8) < sizes[:, None], first, 0).astype(np.uint8).view("<i8").ravel()
    number = np.where(sizes < 8, number, 0)
    is_end = (sizes == 1) & (data[gaps + 1] == END[0])
    text = np.cumsum(is_end) - is_end
    ranked = np.sort(common)
    place = np.searchsorted(ranked, number)
    is_common = np.append(ranked, 0)[place] == number if len(ranked) else np.zeros(len(number), dtype=bool)
    is_common &= number != 0
    # marks carry on from the last common word, but not into the next text
    marks = np.append(np.where(is_common, place + 1, 0), 0)
    last = np.where(is_common | is_end, np.arange(len(gaps)), -1)
    data[gaps] = marks[np.maximum.accumulate(np.append(-1, last)[:-1])][: len(gaps)]
    offsets = np.append(gaps, len(data) - 8).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(gaps), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return words, text, number


def spelled(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the marked words and of the space after each, as a number that holds up
    to ``DEPTH`` symbols before it and the byte itself; and the word that it belongs to."""
    texts = words.to_pylist()
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    sizes = np.array([len(text) + 1 for text in texts])
    word = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    spelling = data.astype(np.int64)
    for back in range(1, DEPTH + 1):
        earlier = np.where(place[back:] >= back, data[:-back], 0).astype(np.int64)
        spelling[back:] |= earlier << (8 * back)
    return spelling[place > 0], word[place > 0]


def _log_gamma_of_half(doubled: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function at half of each whole number from 1 on."""
    result = _LOG_GAMMA[np.minimum(doubled, len(_LOG_GAMMA) - 1)]
    large = doubled >= len(_LOG_GAMMA)
    if large.any():
        x = doubled[large] / 2
        result[large] = (x - 0.5) * np.log(x) - x + np.log(2 * np.pi) / 2 + 1 / (12 * x)
    return result


#: The same for small numbers, from gamma(1/2), gamma(1) and gamma(x + 1) = x * gamma(x).
_LOG_GAMMA = np.zeros(1 << 16)
_LOG_GAMMA[1::2] = np.log(np.pi) / 2
_LOG_GAMMA[3::2] += np.cumsum(np.log(np.arange(1, len(_LOG_GAMMA) - 2, 2) / 2))
_LOG_GAMMA[4::2] = np.cumsum(np.log(np.arange(2, len(_LOG_GAMMA) - 2, 2) / 2))


@dataclass
class Level:
    """Nodes of the tree with equally many context symbols.  A node is a context with the bits
    of a byte so far (a leading one marks how many); ``above`` is the place of the node that
    has one symbol less."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    longer: np.ndarray | None = None  # log probability that all longer contexts give together
    above: np.ndarray | None = None

    def weigh(self) -> np.ndarray:
        """Log probability of the training bits; sets ``share``, the weight of the estimate
        that needs no more context."""
        bits = self.zeros + self.ones
        here = _log_gamma_of_half(2 * self.zeros + 1) + _log_gamma_of_half(2 * self.ones + 1)
        here -= _log_gamma_of_half(2 * bits + 2) + np.log(np.pi)
        self.one = (self.ones + 0.5) / (bits + 1)
        if self.longer is None:
            self.share = np.ones(len(bits))
            return here
        self.share = 1 / (1 + np.exp(np.minimum(self.longer - here, 700)))
        return np.logaddexp(here, self.longer) - np.log(2)

    def shorter(self, depth: int) -> Level:
        """The nodes with ``depth`` symbols above these."""
        node, self.above = np.unique(self.node & _mask(depth), return_inverse=True)
        return self.summed(node, self.above)

    def summed(self, node: np.ndarray, place: np.ndarray) -> Level:
        total = [np.bincount(place, v, minlength=len(node)) for v in (self.zeros, self.ones, self.weigh())]
        return Level(node, total[0].astype(np.int64), total[1].astype(np.int64), total[2])

    def mix(self, mixed: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of a one by all contexts up to these, and the weight left for longer ones."""
        return mixed + left * self.share * self.one, left * (1 - self.share)


def _mask(depth: int) -> int:
    return (1 << (8 * depth + 8)) - 1


def _tree(spelling: np.ndarray, n: np.ndarray) -> tuple[list[Level], np.ndarray, np.ndarray]:
    """Levels from full depth to ``CUT`` symbols; place of the eight nodes of each byte, and
    its bits.  A context that was only seen in texts to be scored counts as zero: it predicts
    as if it were not there."""
    steps = np.arange(8)[:, None]
    byte = spelling & 255
    nodes = (spelling - byte) | ((256 | byte) >> (8 - steps))
    bits = (byte >> (7 - steps)) & 1
    node, place = np.unique(nodes, return_inverse=True)
    place = place.reshape(nodes.shape)
    ones, zeros = (np.bincount(place.ravel(), (v * n).ravel(), minlength=len(node)) for v in (bits, 1 - bits))
    levels = [Level(node, zeros.astype(np.int64), ones.astype(np.int64))]
    for depth in reversed(range(CUT, DEPTH)):
        levels.append(levels[-1].shorter(depth))
    return levels, place, bits


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in parts that keep each ``group`` together.  A group has the same last ``CUT``
    context symbols, so its size depends on the alphabet, not on the corpus."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= TREE_ROWS:
            table = pa.Table.from_batches(held).combine_chunks()
            group = table["group"].to_numpy()
            cut = int(np.searchsorted(group, group[-1]))
            if cut:
                yield table.slice(0, cut)
            held, rows = table.slice(cut).to_batches(), len(table) - cut
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def byte_code(spellings: DataFrame) -> DataFrame:
    """``spelling, places, log10p`` for each ``spelling, n, places``: the log probability of its
    last byte.

    Tasks work on whole branches of the tree.  Where the branches meet, at one and no symbol of
    context, there are at most 65,000 nodes, whose sums go through the driver.
    """
    group = F.shiftright("spelling", 8).bitwiseAND((1 << 8 * CUT) - 1)
    branches = spellings.withColumn("group", group).repartition("group").sortWithinPartitions("group")

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_groups(batches):
            levels, _, _ = _tree(part["spelling"].to_numpy(), part["n"].to_numpy())
            top = levels[-1].shorter(CUT - 1)
            yield pa.record_batch([pa.array(v) for v in (top.node, top.zeros, top.ones, top.longer)], names)

    names = ["node", "zeros", "ones", "longer"]
    sums = branches.mapInArrow(climb, "node long, zeros long, ones long, longer double").groupBy("node")
    top = sums.agg(*(F.sum(name).alias(name) for name in names[1:])).orderBy("node").toArrow()
    levels = [Level(*(top[name].to_numpy() for name in names))]
    for depth in reversed(range(CUT - 1)):
        levels.append(levels[-1].shorter(depth))
    levels[-1].weigh()
    mixed, left = levels[-1].mix(np.zeros(len(levels[-1].node)), np.ones(len(levels[-1].node)))
    for level in reversed(levels[:-1]):
        mixed, left = level.mix(mixed[level.above], left[level.above])
    known = levels[0].node

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_groups(batches):
            levels, place, bits = _tree(part["spelling"].to_numpy(), part["n"].to_numpy())
            levels[-1].weigh()
            start = np.searchsorted(known, levels[-1].node & _mask(CUT - 1))
            chance, rest = levels[-1].mix(mixed[start], left[start])
            for level in reversed(levels[:-1]):
                chance, rest = level.mix(chance[level.above], rest[level.above])
            code = np.log10(np.where(bits == 1, chance[place], 1 - chance[place])).sum(axis=0)
            columns = [part["spelling"].combine_chunks(), part["places"].combine_chunks(), pa.array(code)]
            yield pa.record_batch(columns, ["spelling", "places", "log10p"])

    return branches.mapInArrow(descend, "spelling long, places long, log10p double")


def _most_frequent(rows: DataFrame, count: str, most: int) -> Column:
    """A condition that holds for the rows with the highest ``count``, for at most ``most``."""
    size = F.floor(F.log2(F.col(count) + 1)).cast("int")
    held, least = 0, 64
    for level, n in sorted(rows.groupBy(size).count().collect(), reverse=True):
        held += n
        if held > most:
            break
        least = level
    return size >= least


def word_scores(counted: DataFrame) -> DataFrame:
    """``word, log10p`` by the model for every row of ``word, n``, which has the training count
    of each distinct marked word (0 for words that are only to be scored)."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                spelling, word = spelled(batch["word"])
                distinct, which, places = np.unique(spelling, return_inverse=True, return_counts=True)
                n = np.bincount(which, batch["n"].to_numpy()[word].astype(np.float64)).astype(np.int64)
                yield pa.record_batch([pa.array(a) for a in (distinct, n, places)], ["spelling", "n", "places"])

    spellings = stage(
        counted.select("word", "n")
        .mapInArrow(spell, "spelling long, n long, places long")
        .groupBy("spelling")
        .agg(F.sum("n").alias("n"), F.sum("places").alias("places")),
        "spellings",
    )
    coded = stage(byte_code(spellings), "byte-code")
    shared = coded.filter(_most_frequent(coded, "places", SHARED_CONTEXTS)).select("spelling", "log10p").toArrow()
    known = np.append(shared["spelling"].to_numpy(), np.iinfo(np.int64).max)
    order = np.argsort(known)
    known, lengths = known[order], np.append(shared["log10p"].to_numpy(), 0.0)[order]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            spelling, word = spelled(batch["word"])
            at = np.searchsorted(known, spelling)
            found = known[at] == spelling
            total = np.bincount(word, np.where(found, lengths[at], 0.0), minlength=batch.num_rows)
            rest = np.concatenate([[0], np.cumsum(np.bincount(word[~found], minlength=batch.num_rows))])
            rare = pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(spelling[~found]))
            yield pa.record_batch([batch["word"], pa.array(total), rare], ["word", "log10p", "rare"])

    partly = stage(
        counted.select("word").mapInArrow(add_up, "word binary, log10p double, rare array<long>"), "partial-scores"
    )
    rest = (
        partly.select("word", F.explode("rare").alias("spelling"))
        .join(coded.select("spelling", "log10p"), "spelling")
        .select("word", "log10p")
    )
    return partly.select("word", "log10p").union(rest).groupBy("word").agg(F.sum("log10p").alias("log10p"))


def _common_words(texts: DataFrame) -> np.ndarray:
    """The words of up to seven bytes that occur most often, as numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch["text"], BATCH_BYTES):
                words, n = np.unique(marked_words(part, np.empty(0, dtype=np.int64))[2], return_counts=True)
                yield pa.record_batch([pa.array(words), pa.array(n)], ["word", "n"])

    counted = texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    ends = [0, END[0]]
    top = counted.filter(~F.col("word").isin(ends)).orderBy(F.desc("n"), "word").limit(MARKS).collect()
    return np.array(sorted(row["word"] for row in top), dtype=np.int64)


def score_texts(docs: DataFrame, is_training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every whole text, by a model fitted on the rows that
    ``is_training`` selects.

    Returns ``key, held_out, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte``.  ``base_score`` is that of a smoothed word-frequency model, for
    comparison; ``bits_per_byte`` is the code length that ``score`` stands for.  NULL and
    empty texts have one token, the end.  ``key`` must be a whole number; rows that repeat one
    are scored as one text of all their tokens.
    """
    rows = docs.select(
        F.col(key).cast("long").alias("id"), F.coalesce(is_training, F.lit(False)).alias("training"), F.col(text).alias("text")
    )
    common = _common_words(rows.filter("training"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            training, start = batch["training"].to_numpy(zero_copy_only=False), 0
            for part in row_slices(batch["text"], BATCH_BYTES):
                words, owner, _ = marked_words(part, common)
                distinct = words.dictionary_encode()
                weight = training[start : start + len(part)][owner].astype(np.float64)
                n = np.bincount(distinct.indices.to_numpy(), weight, minlength=len(distinct.dictionary))
                start += len(part)
                yield pa.record_batch([distinct.dictionary, pa.array(n.astype(np.int64))], ["word", "n"])

    counted = rows.select("training", "text").mapInArrow(count, "word binary, n long")
    counted = stage(counted.groupBy("word").agg(F.sum("n").alias("n")), "counted-words")
    plain = F.substring("word", 2, 1 << 30)
    plainly = stage(counted.groupBy(plain.alias("plain")).agg(F.sum("n").alias("n")), "plain-words")
    total, distinct = plainly.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    base = F.log10((F.col("n") + 0.5) / F.lit(total + 0.5 * (distinct + 1)))
    frequency = plainly.select("plain", (F.col("n") > 0).alias("known"), base.alias("base"))
    scores = stage(
        counted.withColumn("plain", plain)
        .join(frequency, "plain")
        .join(word_scores(counted), "word")
        .select("word", "n", "known", "base", "log10p"),
        "scored-words",
    )
    shared = scores.filter(_most_frequent(scores, "n", SHARED_WORDS)).drop("n").toArrow().combine_chunks()
    # a last row of zeros stands for words that are not shared
    columns = [np.append(shared[name].to_numpy().astype(np.float64), 0.0) for name in ("known", "base", "log10p")]
    shared_words = pa.array(shared["word"].to_pylist(), pa.binary())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in row_slices(batch["text"], BATCH_BYTES):
                words, owner, _ = marked_words(part, common)
                distinct = words.dictionary_encode()
                which = distinct.indices.to_numpy()
                found = pc.fill_null(pc.index_in(distinct.dictionary, shared_words), len(shared_words)).to_numpy()[which]
                sums = [np.bincount(owner, column[found], minlength=len(part)) for column in columns]
                rare = found == len(shared_words)
                pairs, n = np.unique(owner[rare] << 32 | which[rare], return_counts=True)
                ends = np.concatenate([[0], np.cumsum(np.bincount(pairs >> 32, minlength=len(part)))])
                others = pa.StructArray.from_arrays(
                    [distinct.dictionary.take(pa.array(pairs & 0xFFFFFFFF)), pa.array(n)], ["word", "times"]
                )
                size = np.bincount(owner, minlength=len(part))
                length = pc.fill_null(pc.binary_length(part), 0).to_numpy(zero_copy_only=False).astype(np.int64)
                arrays = [
                    *(batch[name].slice(start, len(part)) for name in ("id", "training")),
                    *map(pa.array, (size, length + 1, sums[0].astype(np.int64), sums[1], sums[2])),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others),
                ]
                start += len(part)
                yield pa.record_batch(arrays, names)

    names = ["id", "training", "tokens", "bytes", "known", "base", "log10p", "rare"]
    partly = stage(
        rows.mapInArrow(
            add_up,
            "id long, training boolean, tokens long, bytes long, known long, base double, log10p double, "
            "rare array<struct<word:binary,times:long>>",
        ),
        "partly-scored",
    )
    zero = F.lit(0).cast("long")
    rare = (
        partly.select("id", "training", F.inline("rare"))
        .join(scores, "word")
        .select(
            "id",
            "training",
            zero.alias("tokens"),
            zero.alias("bytes"),
            F.when(F.col("known"), F.col("times")).otherwise(0).alias("known"),
            (F.col("base") * F.col("times")).alias("base"),
            (F.col("log10p") * F.col("times")).alias("log10p"),
        )
    )
    return (
        partly.drop("rare")
        .union(rare)
        .groupBy("id", "training")
        .agg(*(F.sum(name).alias(name) for name in names[2:-1]))
        .select(
            F.col("id").alias(key),
            (~F.col("training")).alias("held_out"),
            F.col("tokens").alias("n_tokens"),
            F.col("known").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            F.col("base").alias("base_score"),
            F.col("log10p").alias("score"),
            (F.col("log10p") * -3.321928094887362 / F.col("bytes")).alias("bits_per_byte"),
        )
    )
