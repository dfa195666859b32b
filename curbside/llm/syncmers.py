"""Document fingerprints from closed syncmers, with built-in column functions only.

A text is taken as a sequence of words, and every run of ``K`` words is a candidate.  A run is
kept if the smallest word hash in it lies at its first or last word.  Whether it is kept
depends on its own words alone, so two texts keep the same anchors wherever they share a
passage, whatever stands around it.  Of any ``2 * K - 2`` words in a row, at least one run is kept.

Short texts have too few words for that, so runs of their characters are taken as well.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 5
#: Longer words count as their single characters, as in scripts written without spaces.
LONGEST_WORD = 16
#: Texts of fewer characters get anchors of characters too.  Half of a longer one holds at least
#: 8 whole words of up to ``LONGEST_WORD`` characters, and so an anchor of words.
SHORT_TEXT = 300
#: Neighbouring documents are looked up within ranges of about this many rows.
RANGE_ROWS, MOST_RANGES = 2000, 10_000


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _kept_runs(units: Column) -> Column:
    """Hashes of the runs of ``K`` units whose smallest unit is the first or the last one."""

    def kept(units: Column) -> Column:
        def run(first: Column, i: Column) -> Column:
            inner = [F.get(units, i + j) for j in range(1, K - 1)]
            end = F.get(units, i + (K - 1))
            at_start = reduce(and_, (first <= unit for unit in inner))
            at_end = reduce(and_, (end <= unit for unit in inner))
            return F.when((i <= F.size(units) - K) & (at_start | at_end), F.hash(first, *inner, end))

        return F.array_compact(F.transform(units, run))

    return _with(units, kept)


def _words(text: Column) -> Column:
    """Hashes of what stands between spaces, tabs and line ends, long words by character."""
    words = F.split(F.translate(text, "\n\r\t", "   "), " ")
    parts = F.transform(
        words, lambda word: F.when(F.length(word) > LONGEST_WORD, F.split(word, "")).otherwise(F.array(word))
    )
    return F.transform(F.flatten(parts), lambda word: F.xxhash64(word))


def _characters(text: Column) -> Column:
    """Hashes of every three characters in a row."""

    def threes(letters: Column) -> Column:
        return F.transform(
            F.slice(letters, 1, F.greatest(F.size(letters) - 2, F.lit(0))),
            lambda letter, i: F.xxhash64(letter, F.get(letters, i + 1), F.get(letters, i + 2)),
        )

    return _with(F.split(text, ""), threes)


def anchors(text: Column) -> Column:
    """Hashes (array<int>) of the kept runs of each text, in text order.

    Texts of fewer than ``SHORT_TEXT`` characters have those of their characters first.  A text
    that keeps no run, as one of a few characters may, has a single anchor made of the
    whole text; NULL counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    short = F.when(F.length(text) < SHORT_TEXT, _kept_runs(_characters(text))).otherwise(F.array().cast("array<int>"))
    found = F.concat(short, _kept_runs(_words(text)))
    return _with(found, lambda runs: F.when(F.size(runs) > 0, runs).otherwise(F.array(F.hash(text))))


def likeness(a: Column, b: Column) -> Column:
    """Shared anchors over all anchors of two fingerprints, 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def fingerprint(anchors: Column) -> Column:
    """The anchors as one string."""
    return F.array_join(anchors.cast("array<string>"), " ")


def _range_starts(rows: DataFrame, key: str) -> list[int]:
    """First keys of ranges that split the rows evenly; at most ``MOST_RANGES`` numbers."""
    count = rows.filter(F.col(key).isNotNull()).count()
    ranges = min(MOST_RANGES, count // RANGE_ROWS + 1)
    cuts = [i / ranges for i in range(1, ranges)]
    if not cuts:
        first = rows.agg(F.min(key)).first()[0]
        return [] if first is None else [first]
    near = rows.agg(F.percentile_approx(key, cuts, 10 * ranges)).first()[0]
    firsts = rows.groupBy(_range_of(F.col(key), sorted(set(near)))).agg(F.min(key)).collect()
    return sorted(row[1] for row in firsts if row[1] is not None)


def _range_of(key: Column, starts: list[int]) -> Column:
    """How many of the sorted ``starts`` are at most ``key``, found in two steps."""
    width = max(1, int(len(starts) ** 0.5))
    groups = [starts[i : i + width] for i in range(0, len(starts), width)]

    def at_most(values: Column) -> Column:
        return F.size(F.filter(values, lambda start: start <= key))

    def numbers(values: list[int]) -> Column:
        return F.array(*(F.lit(value).cast("long") for value in values))

    group = at_most(numbers([values[0] for values in groups]))
    inside = F.get(F.array(*map(numbers, groups)), group - 1)
    return F.when(group > 0, (group - 1) * width + at_most(inside)).otherwise(F.lit(0))


def with_next(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the values of the row with the next higher key, and of the
    first row for the last one.

    The rows are dealt into key ranges; the first row of each range is also sent to the end
    of the range before it, so no task needs to see more than one range.
    """
    starts = _range_starts(rows, key)
    if not starts:
        return rows.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    place = _range_of(F.col(key), starts) - 1
    is_first = F.array_contains(F.array(*(F.lit(s).cast("long") for s in starts)), F.col(key))
    # the row's own columns stay in a struct, where no name can clash
    ranged = rows.select(F.struct("*").alias("row"), place.alias("range"), is_first.alias("is_first"))
    before = F.pmod(F.col("range") - 1, F.lit(len(starts)))
    own = F.struct("range", F.lit(False).alias("copied"))
    copied = F.struct(before.alias("range"), F.lit(True).alias("copied"))
    placed = ranged.select(
        "row", F.explode(F.when(F.col("is_first"), F.array(own, copied)).otherwise(F.array(own))).alias("place")
    )
    order = Window.partitionBy("place.range").orderBy("place.copied", f"row.{key}")
    following = placed.select("row", "place", F.lead("row").over(order).alias("next"))
    return following.filter(~F.col("place.copied")).select(
        "row.*", *(F.col(f"next.{c}").alias(f"next_{c}") for c in columns)
    )
