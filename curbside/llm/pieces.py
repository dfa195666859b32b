"""Encode texts to SentencePiece ids and back, many texts at a time.

A piece never runs from a word into the white space after it, so a corpus is encoded word by
word and each distinct word once.  The distinct words of a batch are laid end to end and
indexed by a suffix array; a binary search of every vocabulary piece in it yields all places
where the piece occurs.  These occurrences are edges between character positions.  The
vocabulary is a byte-pair one, so the edges are relaxed in the order of their scores: an
edge that spans exactly two current symbols joins them, the best-scored of a word first,
until none is left.

A text without spaces is one word, and all edges of a long word would take a thousand times
its size.  Long words are therefore joined from a queue of neighbouring symbols, whose memory
and time grow with the word's length only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.llm.batches import row_slices

SPACE = "▁"  # stands for a space in pieces
#: Marks where a word begins, and where one ends in the index; the latter is no part of UTF-8.
BEGIN, END = "\0", b"\xff"
BATCH_BYTES = 1 << 20
#: Bytes of distinct words indexed at once, and of a word that is not indexed but queued.
INDEX_BYTES = 256 << 10
LONG_WORD = 2048
#: Bytes of words and ids that a task remembers, and about what a word takes besides its text.
REMEMBERED_BYTES = 24 << 20
WORD_OVERHEAD = 150
#: Leading bytes by which suffixes are sorted; longer pieces are compared in full.
KEY = 8


@dataclass(frozen=True)
class Vocabulary:
    """Pieces of a byte-pair SentencePiece model with byte fallback and no text normaliser."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    special_ids: frozenset[int]


def read_vocabulary(path: str) -> Vocabulary:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = tuple(model.id_to_piece(i) for i in ids)
    byte_ids = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
    special = frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i))
    return Vocabulary(pieces, tuple(model.get_score(i) for i in ids), byte_ids, special)


def _keys(rows: np.ndarray) -> np.ndarray:
    """The first bytes of each row as one number that sorts like them."""
    return np.ascontiguousarray(rows[:, :KEY]).view(">u8").ravel().astype(np.uint64)


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text with the spaces before them; a text starts with a space."""
    spaced = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
    marked = pc.replace_substring_regex(
        pc.binary_join_element_wise("", spaced, " "), " +", BEGIN + r"\0"
    )
    filled = pc.if_else(pc.equal(spaced, ""), "", marked)
    if not pc.any(pc.match_substring(spaced, BEGIN)).as_py():
        return pc.split_pattern(filled, BEGIN)
    found = [re.findall(" *[^ ]+| +", " " + text) if text else [] for text in spaced.to_pylist()]
    return pa.array(found, pa.list_(pa.string()))


class Encoder:
    """Finds the ids of words; keeps those of the words it has seen."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        other = vocabulary.special_ids | set(vocabulary.byte_ids)
        texts = sorted(
            (piece.replace(SPACE, " ").encode(), i)
            for i, piece in enumerate(vocabulary.pieces)
            if i not in other
        )
        self.width = max(KEY, *(len(text) for text, _ in texts))
        self.length = np.array([len(text) for text, _ in texts])
        padded = b"".join(text.ljust(self.width, b"\0") for text, _ in texts)
        self.bytes = np.frombuffer(padded, dtype=np.uint8).reshape(-1, self.width)
        self.low = _keys(self.bytes)
        self.high = _keys(np.where(np.arange(self.width) < self.length[:, None], self.bytes, 255))
        self.texts = dict(texts)
        self.ids = np.array([i for _, i in texts], dtype=np.int32)
        self.single = np.array([len(vocabulary.pieces[i]) == 1 for _, i in texts])
        _, self.rank, ties = np.unique(
            -np.array(vocabulary.scores)[self.ids], return_inverse=True, return_counts=True
        )
        self.tied = ties > 1
        self.by_rank = np.argsort(self.rank, kind="stable")
        self.place = np.argsort(self.by_rank)
        self.byte_ids = np.array(vocabulary.byte_ids, dtype=np.int32)
        spaces = {text: i for text, i in texts if not text.strip(b" ")}
        self.gap = max(spaces, key=len, default=b" ")
        self.gap_id = spaces.get(self.gap)
        self._forget()

    def _forget(self) -> None:
        self.held = 0
        self.known: dict[bytes, int] = {}
        self.flat = np.empty(0, dtype=np.int32)
        self.ends = np.zeros(1, dtype=np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the offsets where each text begins and ends."""
        split = split_words(texts)
        distinct = split.flatten().dictionary_encode()
        words = distinct.dictionary.cast(pa.binary()).to_pylist()
        if self.held > REMEMBERED_BYTES:
            self._forget()
        fresh = [word for word in words if word not in self.known]
        self._learn(fresh)
        number = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        index = number[distinct.indices.to_numpy(zero_copy_only=False)]
        begins, sizes = self.ends[index], self.ends[index + 1] - self.ends[index]
        done = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(done[-1]) + np.repeat(begins - done[:-1], sizes)
        rows = split.offsets.to_numpy() - split.offsets[0].as_py()
        return self.flat[at], done[rows]

    def _learn(self, words: list[bytes]) -> None:
        """Index the words in parts of equal bytes and keep their ids."""
        if not words:
            return
        # the longest piece of spaces fills a long run of them from the left
        gaps = np.array([self._full_gaps(word) for word in words])
        rest = [word[len(self.gap) * n :] for word, n in zip(words, gaps.tolist())]
        short = [word if len(word) < LONG_WORD else b"" for word in rest]
        found = [self.segment(part.to_pylist()) for part in row_slices(pa.array(short, pa.binary()), INDEX_BYTES)]
        ids = np.concatenate([ids for ids, _ in found])
        sizes = np.concatenate([sizes for _, sizes in found])
        queued = {i: self.join_neighbours(word) for i, word in enumerate(rest) if len(word) >= LONG_WORD}
        if queued:
            parts = np.split(ids, np.cumsum(sizes)[:-1])
            ids = np.concatenate([queued.get(i, part) for i, part in enumerate(parts)])
            sizes[list(queued)] = [len(part) for part in queued.values()]
        if gaps.any():
            ids = np.insert(ids, np.repeat(np.cumsum(sizes) - sizes, gaps), self.gap_id)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.flat = np.concatenate([self.flat, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes + gaps)])
        self.held += sum(map(len, words)) + WORD_OVERHEAD * len(words) + ids.nbytes

    def _full_gaps(self, word: bytes) -> int:
        if self.gap_id is None or not word.startswith(self.gap * 2):
            return 0
        return (len(word) - len(word.lstrip(b" "))) // len(self.gap) - 1

    def _occurrences(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece and position of every occurrence of every piece."""
        windows = np.lib.stride_tricks.sliding_window_view(data, self.width)
        keys = _keys(windows[starts, :KEY])
        order = np.argsort(keys)
        ranked = keys[order]
        low = np.searchsorted(ranked, self.low, side="left")
        count = np.searchsorted(ranked, self.high, side="right") - low
        piece = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count)
        start = starts[order[low[piece] + within]]
        long = np.flatnonzero(self.length[piece] > KEY)
        same = windows[start[long], KEY:] == self.bytes[piece[long], KEY:]
        same |= np.arange(KEY, self.width) >= self.length[piece[long], None]
        wrong = long[~same.all(axis=1)]
        return np.delete(piece, wrong), np.delete(start, wrong)

    def segment(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end and their number for each word."""
        joined = END.join(words)
        size = len(joined) + 1
        data = np.frombuffer(joined + END * (self.width + 1), dtype=np.uint8)
        is_start = (data[:size] & 0xC0) != 0x80
        is_end = data[:size] == END[0]
        word_of = np.cumsum(is_end) - is_end
        starts = np.flatnonzero(is_start & ~is_end)
        piece, start = self._occurrences(data, starts)

        symbol = np.full(size, -1, dtype=np.int32)  # id of the symbol that begins here
        single = self.single[piece]
        symbol[start[single]] = self.ids[piece[single]]
        owner = np.maximum.accumulate(np.where(is_start, np.arange(size), 0))
        unknown = (symbol[owner] < 0) & ~is_end

        begins = is_start.copy()
        after = np.full(size, size)  # where the next symbol begins
        bounds = np.flatnonzero(is_start)
        after[bounds[:-1]] = bounds[1:]
        piece, start = piece[~single], start[~single]
        # one sort of packed integers brings the edges in order of word, score and position
        low, high = size.bit_length(), len(self.ids).bit_length()
        packed = (((word_of[start] << high) | self.place[piece]) << low) | start
        packed.sort()
        start, piece = packed & ((1 << low) - 1), self.by_rank[(packed >> low) & ((1 << high) - 1)]
        self._relax(piece, start, word_of, begins, after, symbol)

        emitted = (begins & ~is_end & ~unknown) | unknown
        ids = np.where(unknown, self.byte_ids[data[:size]], symbol)[emitted]
        return ids, np.bincount(word_of[emitted], minlength=len(words))

    @cached_property
    def _joins(self) -> tuple[np.ndarray, np.ndarray]:
        """Every two pieces that form a third one, as sorted numbers, and the third's place."""
        pairs = []
        for place, text in enumerate(self.texts):
            for cut in range(1, len(text)):
                first, second = self.texts.get(text[:cut]), self.texts.get(text[cut:])
                if first is not None and second is not None:
                    pairs.append((first << 32 | second, place))
        keys, places = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2).T
        return np.ascontiguousarray(keys), places.astype(np.int32)

    def _joined(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Place of the piece that each two symbols form, or -1."""
        keys, places = self._joins
        if not len(keys):
            return np.full(len(first), -1, dtype=np.int32)
        wanted = first.astype(np.int64) << 32 | second
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where((keys[at] == wanted) & (first >= 0) & (second >= 0), places[at], np.int32(-1))

    def join_neighbours(self, word: bytes) -> np.ndarray:
        """Ids of one word of any length.

        The queue holds the scores of pieces that neighbouring symbols can form, each with the
        places where they do.  Places of the best score are joined together, and the new
        neighbours queue up again.
        """
        chars = np.frombuffer(word.decode().encode("utf-32-le"), dtype=np.uint32)
        distinct, which = np.unique(chars, return_inverse=True)
        known = [self.texts.get(chr(char).encode(), -1) for char in distinct.tolist()]
        symbol = np.array(known, dtype=np.int32)[which]
        size = len(symbol)
        del which
        after, before = np.arange(1, size + 1, dtype=np.int32), np.arange(-1, size - 1, dtype=np.int32)
        places: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def offer(first: np.ndarray) -> None:
            first = first[(first >= 0) & (after[first] < size)]
            piece = self._joined(symbol[first], symbol[after[first]])
            first, rank = first[piece >= 0], self.rank[piece[piece >= 0]]
            if not len(first):
                return
            order = np.argsort(rank, kind="stable")
            first, rank = first[order], rank[order]
            cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
            for best, part in zip(rank[np.concatenate([[0], cuts])].tolist(), np.split(first, cuts)):
                if best not in places:
                    places[best] = []
                    heappush(queue, best)
                places[best].append(part)

        offer(np.arange(size, dtype=np.int32))
        while queue:
            best = heappop(queue)
            now = np.unique(np.concatenate(places.pop(best)))
            now = now[(symbol[now] >= 0) & (after[now] < size)]
            piece = self._joined(symbol[now], symbol[after[now]])
            fits = (piece >= 0) & (self.rank[piece] == best)
            now, piece = now[fits], piece[fits]
            if self.tied[best] and len(now) > 1:
                offer(now[1:])
                now, piece = now[:1], piece[:1]
            if not len(now):
                continue
            # of overlapping pairs (aa in aaa) every second one, from the left
            free = np.concatenate([[True], after[now[:-1]] != now[1:]])
            place = np.arange(len(now))
            chosen = (place - np.maximum.accumulate(np.where(free, place, 0))) % 2 == 0
            now, piece = now[chosen], piece[chosen]
            gone = after[now]
            symbol[now], symbol[gone] = self.ids[piece], -2
            after[now] = after[gone]
            follows = after[now] < size
            before[after[now[follows]]] = now[follows]
            offer(np.concatenate([before[now], now]))

        unknown = symbol == -1
        if not unknown.any():
            return symbol[symbol >= 0]
        data = chars[unknown].tobytes().decode("utf-32-le").encode()
        width = 1 + sum((chars >= least).astype(np.int32) for least in (0x80, 0x800, 0x10000))
        ids = np.repeat(symbol, np.where(unknown, width, symbol >= 0))
        ids[ids == -1] = self.byte_ids[np.frombuffer(data, dtype=np.uint8)]
        return ids

    def _relax(self, piece, start, word_of, begins, after, symbol) -> None:
        """Join symbols along edges sorted by word, score and position."""
        end = start + self.length[piece]
        while len(piece):
            alive = begins[start] & begins[end]
            piece, start, end = piece[alive], start[alive], end[alive]
            middle = after[start]
            ready = np.flatnonzero(after[middle] == end)
            if not len(ready):
                return
            word, rank = word_of[start[ready]], self.rank[piece[ready]]
            leads = np.concatenate([[True], word[1:] != word[:-1]])
            best = rank[leads][np.cumsum(leads) - 1]
            # equal pieces of a word join at once, different pieces of one score one by one
            chosen, one = rank == best, self.tied[rank]
            now = ready[chosen & ~one]
            if (chosen & one).any():
                shared = ready[chosen & one]
                shared = shared[np.argsort(start[shared])]
                leftmost = np.unique(word_of[start[shared]], return_index=True)[1]
                now = np.concatenate([now, shared[leftmost]])
                now = now[np.argsort(start[now])]
            # of overlapping occurrences (aa in aaa) every second one, from the left
            free = np.concatenate([[True], start[now[1:]] >= end[now[:-1]]])
            place = np.arange(len(now))
            now = now[(place - np.maximum.accumulate(np.where(free, place, 0))) % 2 == 0]
            begins[middle[now]] = False
            after[start[now]] = end[now]
            symbol[start[now]] = self.ids[piece[now]]


def _encoded(batches: Iterator[pa.Array], vocabulary: Vocabulary) -> Iterator[pa.ListArray]:
    encoder = Encoder(vocabulary)
    for texts in batches:
        ids, ends = [np.empty(0, dtype=np.int32)], [np.zeros(1, dtype=np.int64)]
        for rows in row_slices(texts, BATCH_BYTES):
            found, offsets = encoder.encode(rows)
            ids.append(found)
            ends.append(offsets[1:] + ends[-1][-1])
        offsets = pa.array(np.concatenate(ends).astype(np.int32))
        yield pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids)))


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Ids (array<int>) of each whole text, as the SentencePiece library gives them; an empty
    array for NULL and empty texts."""

    @F.arrow_udf("array<int>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _encoded(batches, vocabulary)

    return run(text)


def encode_and_check(text: Column, vocabulary: Vocabulary) -> Column:
    """``ids`` as ``encode`` gives them, and ``round_trip``: whether they decode to the text
    (to an empty one for NULL).  One function does both, so a task needs one Python worker."""

    @F.arrow_udf("struct<ids:array<int>,round_trip:boolean>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, texts = _piece_bytes(vocabulary), []

        def seen() -> Iterator[pa.Array]:
            for batch in batches:
                texts.append(batch)
                yield batch

        for ids in _encoded(seen(), vocabulary):
            same = [(text.as_py() or "") == _text(row, table) for text, row in zip(texts.pop(), ids)]
            yield pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["ids", "round_trip"])

    return run(text)


def _piece_bytes(vocabulary: Vocabulary) -> list[bytes]:
    """What each id stands for; nothing for special ones."""
    table = [piece.replace(SPACE, " ").encode() for piece in vocabulary.pieces]
    for byte, i in enumerate(vocabulary.byte_ids):
        table[i] = bytes([byte])
    for i in vocabulary.special_ids:
        table[i] = b""
    return table


def _text(ids: pa.ListScalar, table: list[bytes]) -> str:
    data = b"".join(map(table.__getitem__, ids.values.to_numpy(zero_copy_only=False)))
    return data.removeprefix(b" ").decode("utf-8", "replace")


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The text of each array of ids; special ids stand for no text.  NULL gives NULL."""

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _piece_bytes(vocabulary)
        for rows in batches:
            yield pa.array([_text(row, table) if row.is_valid else None for row in rows], pa.string())

    return run(ids)
