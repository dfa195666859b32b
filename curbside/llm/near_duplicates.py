"""Near-duplicate documents by Order MinHash and banded alignment.

A text is a sequence of lower-case words, cut into runs of five and of two.  Repeated runs are told
apart by their occurrence number.  A sketch takes the few runs with the smallest hash values and
keeps them in text order, so two texts agree in it if they share the runs and their order:
the chance grows with their edit similarity, not only with the words they have in common.

Texts that agree in a sketch form a bucket.  Each is first compared with the first texts of its
buckets only, which joins most copies at a cost that grows with the number of texts.  All texts of
buckets where several groups remain meet again by their rarest words, of which similar texts always
share one; word counts rule out most of these pairs.  Narrow sketches of few runs find distant
copies; wide ones of more runs keep texts apart that share just a common passage.  An edit spoils
five runs of five words but only two of two, so sketches of these short runs find copies with edits
all over the text.  A banded alignment of the two word sequences decides, and links are followed
through to whole groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.llm.batches import row_slices
from curbside.llm.components import components
from curbside.operators.materialize import stage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Sketches per text, and the smallest runs that a narrow and a wide one hold.
SKETCHES, NARROW, WIDE = 12, 3, 6
#: Sketches of runs of ``SHORT_WORDS`` words, each of the ``NARROW`` smallest.
SHORT_SKETCHES, SHORT_WORDS = 24, 2
#: Hash values by which words are counted, to tell rare from common ones.
WORD_SLOTS = 1 << 16
#: Counters in a text's word profile, and about how many texts of a bucket form a block.
COUNTERS, BLOCK_TEXTS = 512, 1024
BATCH_BYTES = 1 << 20

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_IN_WORD = np.array([not chr(b).isspace() if b < 128 else True for b in range(256)])
_BYTE_VALUES[[b for b in range(128) if not chr(b).isalnum()]] = 0
_ODD = _random.integers(1, 1 << 62, SKETCHES + SHINGLE_WORDS + WIDE + 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH, _RUN, _ORDER, _BASE, _REPEAT = np.split(
    _ODD, np.cumsum([SKETCHES, SHINGLE_WORDS, WIDE, 1])
)
_SHORT = _random.integers(1, 1 << 62, SHORT_SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _stand_alone(data: np.ndarray) -> np.ndarray:
    """Where UTF-8 text has a character of a script without spaces: Kana and Chinese characters
    (first byte E3 to E9), Thai, Lao and Tibetan (E0 B8 and above).  All take three bytes."""
    wide = np.flatnonzero(data >= 0xE0)
    first = data[wide]
    return wide[((first >= 0xE3) & (first <= 0xE9)) | ((first == 0xE0) & (data[wide + 1] >= 0xB8))]


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """A 64-bit hash of every word of each text.  Words stand between ASCII white space; case
    and ASCII punctuation around them do not count.  Characters of scripts written without spaces
    are words of their own.  NULL has no words."""
    lowered = pc.fill_null(pc.utf8_lower(texts), "").cast(pa.binary()).to_pylist()
    data = np.frombuffer(b" ".join(lowered) + b" ", dtype=np.uint8)
    inside = _IN_WORD[data]
    starts = ~np.concatenate([[False], inside[:-1]])
    alone = _stand_alone(data)
    starts[alone] = True
    starts[alone + 3] = True
    begins = np.flatnonzero(inside & starts)
    ends = np.cumsum([len(text) + 1 for text in lowered])
    if not len(begins):
        return [np.empty(0, dtype=np.uint64) for _ in lowered]
    sizes = np.diff(np.concatenate([begins, [len(data)]]))
    place = np.arange(begins[0], len(data)) - np.repeat(begins, sizes)
    powers = np.ones(int(sizes.max()), dtype=np.uint64)
    powers[1:] = _BASE[0]
    powers = np.multiply.accumulate(powers)
    values = _BYTE_VALUES[data[begins[0] :]] * powers[place]
    words = _mixed(np.add.reduceat(values, begins - begins[0]))
    return np.split(words, np.searchsorted(begins, ends[:-1]))


def labelled_runs(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of every run of ``size`` words together with its occurrence number; a shorter text
    is one run."""
    size = min(size, len(words))
    runs = sum(words[j : len(words) - size + 1 + j] * _RUN[j] for j in range(size))
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    same = np.concatenate([[False], ranked[1:] == ranked[:-1]])
    if same.any():
        place = np.arange(len(runs))
        number = place - np.maximum.accumulate(np.where(same, 0, place))
        runs[order] += number.astype(np.uint64) * _REPEAT[0]
    return _mixed(runs)


def _least_in_order(runs: np.ndarray, factors: np.ndarray, sizes: tuple[int, ...]) -> list[np.ndarray]:
    """For each size, a key per factor of the runs with so many smallest hash values, in text order."""
    values = runs[None, :] * factors[:, None]
    most = min(max(sizes), len(runs))
    least = np.argpartition(values, most - 1, axis=1)[:, :most]
    if len(sizes) > 1:
        order = np.argsort(np.take_along_axis(values, least, axis=1), axis=1)
        least = np.take_along_axis(least, order, axis=1)
    keys = []
    for size in (min(size, most) for size in sizes):
        in_order = runs[np.sort(least[:, :size], axis=1)]
        keys.append(_mixed((in_order * _ORDER[:size]).sum(axis=1) + factors * np.uint64(size)))
    return keys


def sketch(words: np.ndarray) -> np.ndarray:
    """Keys of the short-run, the narrow and the wide sketches of a text with at least one word."""
    narrow, wide = _least_in_order(labelled_runs(words), _SKETCH, (NARROW, WIDE))
    short = _least_in_order(labelled_runs(words, SHORT_WORDS), _SHORT, (NARROW,))
    return np.concatenate([*short, narrow, wide])


def _describe(texts: pa.Array) -> pa.Array:
    """``copy``: equal for texts with equal words, NULL for NULL texts; ``words``: their
    number; ``keys``: sketch keys, none without words."""
    copies, counts, keys = [], [], []
    for part in row_slices(texts, BATCH_BYTES):
        for text, words in zip(part, word_hashes(part)):
            same = words.tobytes() if len(words) else (text.as_py() or "").encode()
            copies.append(blake2b(same, digest_size=16).digest() if text.is_valid else None)
            counts.append(len(words))
            keys.append(sketch(words).view(np.int64) if len(words) else np.empty(0, dtype=np.int64))
    return pa.StructArray.from_arrays(
        [pa.array(copies, pa.binary()), pa.array(counts, pa.int32()), pa.array(keys, pa.list_(pa.int64()))],
        ["copy", "words", "keys"],
    )


def edits_within(first: list[np.ndarray], second: list[np.ndarray], limits: np.ndarray) -> np.ndarray:
    """Whether each pair of word sequences is at most ``limits`` insertions, deletions and
    replacements apart.

    Pairs with too few words in common need no alignment.  The others' is confined to a band
    around the diagonal, which is widened for the pairs that do not settle in it; pairs of like
    length run side by side.
    """
    result = np.zeros(len(first), dtype=bool)
    sizes = np.array([len(words) for words in first])
    possible = [_least_edits(a, b) <= limit for a, b, limit in zip(first, second, limits)]
    waiting, band = np.argsort(sizes, kind="stable"), 8
    waiting = waiting[np.array(possible, dtype=bool)[waiting]]
    while len(waiting):
        undecided = []
        start = 0
        while start < len(waiting):
            room = 2_000_000 // (sizes[waiting[start]] + 2 * band + 1) + 1
            part = waiting[start : start + min(room, 4096)]
            start += len(part)
            edits = _banded(
                [first[i] for i in part], [second[i] for i in part], min(band, int(limits[part].max()))
            )
            result[part] = edits <= np.minimum(limits[part], band)
            undecided.append(part[(edits > band) & (limits[part] > band)])
        waiting = np.concatenate(undecided)
        band *= 4
    return result


def _least_edits(first: np.ndarray, second: np.ndarray) -> int:
    """A lower bound of the edit distance: words without a partner anywhere in the other text."""
    shared = min(np.isin(first, second).sum(), np.isin(second, first).sum())
    return max(len(first), len(second)) - int(shared)


def _banded(first: list[np.ndarray], second: list[np.ndarray], band: int) -> np.ndarray:
    """Edit distance of each pair if it is at most ``band``, else a larger number."""
    far = np.int32(1 << 29)
    rows, columns = (np.array([len(words) for words in side]) for side in (first, second))
    left = np.zeros((len(first), rows.max(initial=0)), dtype=np.uint64)
    right = np.ones((len(first), max(rows.max(initial=0), columns.max(initial=0)) + 2 * band + 1), dtype=np.uint64)
    for i, (a, b) in enumerate(zip(first, second)):
        left[i, : len(a)] = a
        right[i, band : band + len(b)] = b
    steps = np.arange(2 * band + 1, dtype=np.int32)
    cost = np.tile(np.where(steps >= band, steps - band, far), (len(first), 1))
    result = np.full(len(first), far)
    end = np.clip(columns - rows + band, 0, 2 * band)
    reachable = np.abs(columns - rows) <= band
    for row in range(left.shape[1] + 1):
        done = np.flatnonzero(reachable & (rows == row))
        result[done] = cost[done, end[done]]
        if row == left.shape[1] or cost.min(initial=far) > band:
            break
        # cell k of a row stands for column row + k - band of the second text
        deleted = cost[:, 1:] + 1
        cost += left[:, row, None] != right[:, row : row + 2 * band + 1]
        np.minimum(cost[:, :-1], deleted, out=cost[:, :-1])
        cost -= steps
        np.minimum.accumulate(cost, axis=1, out=cost)
        cost += steps
    return result


def is_similar(first: Column, second: Column, similarity: float = SIMILARITY) -> Column:
    """Whether two texts' word sequences need edits for at most ``1 - similarity`` of the
    longer one."""

    @F.arrow_udf("boolean")
    def compare(first: pa.Array, second: pa.Array) -> pa.Array:
        found, start = [], 0
        for part in row_slices(first, BATCH_BYTES):
            left, right = word_hashes(part), word_hashes(second.slice(start, len(part)))
            start += len(part)
            longer = np.array([max(len(a), len(b)) for a, b in zip(left, right)])
            limits = np.floor(longer * (1 - similarity) + 1e-9).astype(np.int64)
            found.append(edits_within(left, right, limits))
        return pa.array(np.concatenate(found) if found else [], pa.bool_())

    return compare(first, second)


def _buckets(sketches: DataFrame, similarity: float) -> DataFrame:
    """``bucket, id, words`` for all sketches.

    Texts of like length share one of two neighbouring length classes; all but the wide buckets are
    split by them, so that short texts do not meet long ones.
    """
    level = F.floor(F.log("words") / F.log(F.lit(1 / similarity)))

    def by_length(start: int, count: int) -> list[Column]:
        keys = F.slice("keys", start + 1, count)
        return [F.transform(keys, lambda key, up=up: F.xxhash64(key, level + up)) for up in (0, 1)]

    narrow, wide = by_length(SHORT_SKETCHES, SKETCHES), F.slice("keys", SHORT_SKETCHES + SKETCHES + 1, SKETCHES)
    every = F.concat(*by_length(0, SHORT_SKETCHES), *narrow, wide)
    return sketches.select(F.explode(every).alias("bucket"), "id", "words")


def _with_first(members: DataFrame) -> DataFrame:
    """The members of every bucket of several texts but its ``first``, the one with the least id.

    The firsts are written before the join, so that Spark can split a bucket that holds a
    large part of all texts over several tasks.
    """
    firsts = members.groupBy("bucket").agg(F.min(F.struct("id", "words")).alias("first"), F.max("id").alias("last"))
    firsts = stage(firsts.filter("first.id < last").select("bucket", "first"), "bucket-firsts")
    return members.join(firsts, "bucket").filter("id <> first.id")


def _with_root(texts: DataFrame, groups: DataFrame, node: str = "id", root: str = "root") -> DataFrame:
    """``texts`` with the ``root`` of each one's group; a text in no group is its own."""
    found = groups.select(F.col("node").alias(node), F.col("root").alias(root))
    return texts.join(found, node, "left").withColumn(root, F.coalesce(root, node))


def _open_ids(met: DataFrame, groups: DataFrame) -> DataFrame:
    """``id, words, root`` of all texts in buckets that still hold several groups."""
    members = stage(_with_root(met.select("bucket", "id", "words"), groups), "buckets")
    several = members.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    return members.join(stage(several.select("bucket"), "open-buckets"), "bucket").select("id", "words", "root").distinct()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts have a word that falls to each of ``WORD_SLOTS`` hash values."""
    counts = np.zeros(WORD_SLOTS, dtype=np.int64)
    for batch in batches:
        for part in row_slices(batch.column("text"), BATCH_BYTES):
            runs = np.concatenate([labelled_runs(words, 1) for words in word_hashes(part)])
            counts += np.bincount((runs % np.uint64(WORD_SLOTS)).astype(np.int64), minlength=WORD_SLOTS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(WORD_SLOTS)), pa.array(counts)], ["slot", "n"])


def rarest_words(words: np.ndarray, counts: np.ndarray, similarity: float) -> np.ndarray:
    """The rarest words of a text, repeated ones told apart, as ``counts`` ranks them: one more
    than the edits that the similarity allows.

    Similar texts have at least one of them in common: the one that ends its rarest words first
    in the common order cannot have lost them all.
    """
    runs = labelled_runs(words, 1)
    order = np.lexsort((runs, counts[(runs % np.uint64(len(counts))).astype(np.int64)]))
    return runs[order[: int(len(runs) * (1 - similarity) + 1e-9) + 1]]


def _by_rare_words(texts: DataFrame, similarity: float) -> DataFrame:
    """``bucket, id, words, root`` of ``texts``: one bucket for each of a text's rarest words."""
    slots = texts.select("text").mapInArrow(_count_words, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    counts = np.zeros(WORD_SLOTS, dtype=np.int64)
    for slot, n in slots.collect():
        counts[slot] = n

    @F.arrow_udf("array<long>")
    def rarest(texts: pa.Array) -> pa.Array:
        found = [
            rarest_words(words, counts, similarity).view(np.int64)
            for part in row_slices(texts, BATCH_BYTES)
            for words in word_hashes(part)
        ]
        return pa.array(found, pa.list_(pa.int64()))

    return texts.select(F.explode(rarest("text")).alias("bucket"), "id", "words", "root")


def _profile(texts: pa.Array) -> pa.Array:
    """How many words of each text fall to each of ``COUNTERS`` hash values, up to 255."""
    profiles = []
    for part in row_slices(texts, BATCH_BYTES):
        for words in word_hashes(part):
            counts = np.bincount((words % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
            profiles.append(np.minimum(counts, 255).astype(np.uint8).tobytes())
    return pa.array(profiles, pa.binary())


def least_edits_by_profile(profiles: np.ndarray) -> np.ndarray:
    """A lower bound of the edit distance of every two texts: an edit takes at most one word
    from a counter and adds at most one to another."""
    peaks = profiles.max(axis=0).astype(np.int64)
    counter = np.repeat(np.arange(len(peaks)), peaks)
    level = np.arange(len(counter)) - np.repeat(np.cumsum(peaks) - peaks, peaks) + 1
    shared = np.zeros((len(profiles), len(profiles)), dtype=np.float32)
    for start in range(0, len(counter), 4096):
        part = slice(start, start + 4096)
        reached = (profiles[:, counter[part]] >= level[part]).astype(np.float32)
        shared += reached @ reached.T
    sizes = profiles.sum(axis=1, dtype=np.int64)
    return np.maximum(sizes[:, None], sizes) - shared.astype(np.int64)


def _possible_pairs(similarity: float):
    """Pairs of each cell's texts that belong to different groups and may be similar."""

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def find(cells: pa.Array) -> pa.Array:
        texts, ends = cells.flatten(), np.cumsum(pc.list_value_length(cells).to_numpy())
        ids, roots, words, blocks = (texts.field(name).to_numpy() for name in ("id", "root", "words", "block"))
        profiles, first, second, sizes = texts.field("profile"), [], [], []
        for start, end in zip([0, *ends[:-1]], ends):
            cell = slice(start, end)
            counts = np.frombuffer(b"".join(profiles[cell].to_pylist()), dtype=np.uint8).reshape(-1, COUNTERS)
            longer = np.maximum(words[cell, None], words[cell])
            possible = least_edits_by_profile(counts) <= np.floor(longer * (1 - similarity) + 1e-9)
            possible &= roots[cell, None] != roots[cell]
            if blocks[cell].min() < blocks[cell].max():
                possible &= blocks[cell, None] != blocks[cell]
            a, b = np.nonzero(possible & (ids[cell, None] < ids[cell]))
            first.append(ids[cell][a])
            second.append(ids[cell][b])
            sizes.append(len(a))
        pairs = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(side) if side else [], pa.int64()) for side in (first, second)], ["a", "b"]
        )
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pairs)

    return find


def _remaining_pairs(members: DataFrame, body: DataFrame, similarity: float) -> DataFrame:
    """All pairs of members of a bucket that belong to different groups and may be similar.

    A large bucket is dealt into blocks, and every two blocks meet in a cell of their own, so
    that no task holds a whole bucket.
    """
    buckets = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"), F.min("root").alias("low"), F.max("root").alias("high")
    )
    buckets = stage(buckets.filter("low < high").select("bucket", "blocks"), "open-buckets")
    members = stage(members.join(buckets, "bucket"), "open-members")
    named = stage(members.select("id").distinct(), "open-ids")
    profile = F.arrow_udf(_profile, "binary")
    profiles = stage(
        body.join(named, "id", "left_semi").dropDuplicates(["id"]).select("id", profile("text").alias("profile")),
        "profiles",
    )
    met = (
        members.withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .join(profiles, "id")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    )
    cells = met.groupBy("bucket", F.least("block", "other"), F.greatest("block", "other")).agg(
        F.collect_list(F.struct("id", "root", "words", "block", "profile")).alias("cell")
    )
    pairs = cells.select(F.explode(_possible_pairs(similarity)("cell")).alias("pair"))
    return pairs.select("pair.a", "pair.b").distinct()


def _similar_pairs(pairs: DataFrame, body: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` of ids whose texts in ``body`` are similar.

    Few pairs fit in one small file but can take long to align, so they are dealt to all cores.
    """
    spread = pairs.repartition(pairs.sparkSession.sparkContext.defaultParallelism)
    named = stage(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "candidate-ids")
    texts = stage(body.join(named, "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")
    return (
        spread.join(texts.select(F.col("id").alias("a"), F.col("text").alias("first")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("second")), "b")
        .filter(is_similar(F.col("first"), F.col("second"), similarity))
        .select("a", "b")
    )


def _linked_groups(sketches: DataFrame, body: DataFrame, similarity: float) -> DataFrame:
    """``node, root`` of all texts that resemble another one.

    Every text is compared with the first texts of its buckets: with one of them at first, which
    joins most copies, then with those of other groups.  A text may resemble members of its buckets
    but not their first texts.  So all texts of buckets that still hold several groups meet again
    by their rarest words, of which similar texts share at least one.  Texts that have just a common
    passage or common phrases share a bucket but hardly any rare word.
    """
    met = stage(_with_first(_buckets(sketches, similarity)), "bucket-members")
    shorter, longer = F.least("words", "first.words"), F.greatest("words", "first.words")
    pairs = met.filter(shorter >= longer * similarity).select(F.col("first.id").alias("a"), F.col("id").alias("b"))
    pairs = stage(pairs.distinct(), "pairs")
    one_each = stage(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "candidates")
    links = stage(_similar_pairs(one_each, body, similarity), "links")
    groups = stage(components(links), "groups")
    others = _with_root(_with_root(pairs, groups, "a", "root_a"), groups, "b", "root_b").filter("root_a <> root_b")
    others = stage(others.join(one_each, ["a", "b"], "left_anti").select("a", "b"), "candidates")
    links = stage(_similar_pairs(others, body, similarity), "links")
    groups = stage(components(links.union(groups)), "groups")
    left = stage(_open_ids(met, groups), "open-ids")
    texts = stage(body.dropDuplicates(["id"]).join(left, "id"), "open-texts")
    rare = stage(_by_rare_words(texts, similarity), "rare-words")
    pairs = stage(_remaining_pairs(rare, texts, similarity), "candidates")
    links = stage(_similar_pairs(pairs, texts, similarity), "links")
    return stage(components(links.union(groups)), "groups")


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """``key, cluster_id`` for every row: the least key among the documents that it equals or
    resembles, directly or through others; its own key if there is none.

    Texts with the same words are copies, as are equal texts without any word.  A NULL text
    is nobody's copy.  Texts of at least ``similarity`` whose runs of five words overlap by as
    much are found with a chance of 0.9998 a pair; where single words all over a text are
    replaced, the chance is 0.99 at a similarity of 0.85 and 0.9 at 0.8.  Rows that repeat a key count as one.
    """
    body = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    describe = F.arrow_udf(_describe, "struct<copy:binary,words:int,keys:array<long>>")
    own_copy = F.concat(F.lit("NULL "), F.col("id").cast("string")).cast("binary")
    about = stage(
        body.select("id", describe("text").alias("about")).select(
            "id", F.coalesce("about.copy", own_copy).alias("copy"), "about.words", "about.keys"
        ),
        "sketches",
    )
    copies = stage(about.groupBy("copy").agg(F.min("id").alias("node")), "copies")
    distinct = about.join(copies.select(F.col("node").alias("id")), "id", "left_semi").filter("words > 0")
    linked = _linked_groups(distinct, body, similarity)
    grouped = copies.join(linked, "node", "left").select(
        "copy", F.coalesce("root", "node").alias("cluster_id")
    )
    return about.select("id", "copy").join(grouped, "copy").select(F.col("id").alias(key), "cluster_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` whose key is the least of their group, with all their columns."""
    groups = near_duplicate_groups(docs, key, **options)
    kept = groups.filter(F.col(key) == F.col("cluster_id")).select(key)
    return docs.join(kept, key, "left_semi")
