"""Allow or block URLs with glob rules, all rules tried at once.

The patterns are packed side by side into the bits of a few machine words.  One shift and two
masks per character move every pattern forward for every URL of a batch (Shift-And with
self-loops for wildcards), so the cost does not depend on which rules come close to matching.

Patterns are matched against a canonical URL: lower-case host and path, without scheme,
query or fragment.  ``*`` stands for any characters but ``/``, ``**`` for any characters,
``?`` for one character but ``/``, and a backslash takes the next character literally.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.llm.batches import row_slices

AFTER_SCHEME = "(?s)^.*?://([^/?#]*)([^?#]*)"
BATCH_BYTES = 1 << 20


def url_host(url: Column) -> Column:
    """Lower-case host between ``://`` and the path; empty for NULL and for other texts."""
    host = F.regexp_extract(url, AFTER_SCHEME, 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Path after the host, up to a query or fragment; empty where the host is."""
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 2), F.lit(""))


class WildcardAutomaton:
    """Runs all patterns over many texts; a pattern must match a whole text."""

    def __init__(self, patterns: Sequence[str]) -> None:
        starts: list[int] = []
        self.accept: list[int] = []
        steps: list[tuple[int, np.ndarray]] = []  # state entered on these bytes
        loops: list[tuple[int, np.ndarray]] = []  # state kept on these bytes
        any_byte = np.ones(256, dtype=bool)
        in_segment = any_byte.copy()
        in_segment[ord("/")] = False
        continued = (np.arange(256) & 0xC0) == 0x80  # inside a character of several bytes
        state = -1
        for pattern in patterns:
            state += 1
            starts.append(state)
            data, at = pattern.encode(), 0
            while at < len(data):
                char, at = data[at : at + 1], at + 1
                if char == b"*":
                    deep = data[at : at + 1] == b"*"
                    at += deep
                    loops.append((state, any_byte if deep else in_segment))
                    continue
                if char == b"\\" and at < len(data):
                    char, at = data[at : at + 1], at + 1
                elif char == b"?":
                    state += 1
                    steps.append((state, in_segment & ~continued))
                    loops.append((state, continued))
                    continue
                state += 1
                steps.append((state, np.arange(256) == char[0]))
            self.accept.append(state)
        self.words = state // 64 + 1
        self.start = np.zeros(self.words, dtype=np.uint64)
        for s in starts:
            self.start[s // 64] |= np.uint64(1 << s % 64)
        self.step, self.loop = self._masks(steps), self._masks(loops)

    def _masks(self, states: list[tuple[int, np.ndarray]]) -> np.ndarray:
        masks = np.zeros((256, self.words), dtype=np.uint64)
        for state, on in states:
            masks[on, state // 64] |= np.uint64(1 << state % 64)
        return masks

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Index of the first pattern that matches each text, or -1."""
        values = texts.cast(pa.binary()).to_pylist()
        sizes = np.array([len(value) for value in values], dtype=np.int64)
        longest_first = np.argsort(-sizes, kind="stable")
        begins = (np.cumsum(sizes) - sizes)[longest_first]
        data = np.frombuffer(b"".join(values), dtype=np.uint8)
        running = np.searchsorted(-sizes[longest_first], -np.arange(sizes.max(initial=0)), side="left")
        states = np.tile(self.start, (len(values), 1))
        for at, rows in enumerate(running.tolist()):
            byte = data[begins[:rows] + at]
            now = states[:rows]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:rows] = (moved & self.step[byte]) | (now & self.loop[byte])
        found = np.full(len(values), -1, dtype=np.int32)
        for pattern in reversed(range(len(self.accept))):
            state = self.accept[pattern]
            hit = (states[:, state // 64] >> np.uint64(state % 64)) & np.uint64(1)
            found[longest_first[hit == 1]] = pattern
        return found


def first_match(canonical_url: Column, patterns: Sequence[str]) -> Column:
    """Index (int) of the first of ``patterns`` that matches the URL; NULL if none does, or
    the URL is NULL."""
    patterns = list(patterns)

    @F.arrow_udf("int")
    def run(urls: pa.Array) -> pa.Array:
        automaton = WildcardAutomaton(patterns)
        found = [automaton.first_match(pc.fill_null(part, "")) for part in row_slices(urls, BATCH_BYTES)]
        index = np.concatenate(found) if found else np.empty(0, dtype=np.int32)
        return pa.array(index, mask=(index < 0) | urls.is_null().to_numpy(zero_copy_only=False))

    return run(canonical_url) if patterns else F.lit(None).cast("int")


def site_patterns(rule: str) -> tuple[str, str]:
    """Patterns of a ``host/path`` rule: the host or a subdomain of it, and every path that
    starts with the rule's."""
    literal = "".join("\\" + c if c in "*?\\" else c for c in rule)
    return f"{literal}**", f"*.{literal}**"


def site_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the ``host/path`` rules that fits, else NULL; of equally long ones the
    first."""
    ordered = sorted(dict.fromkeys(rules), key=len, reverse=True)
    patterns = [pattern for rule in ordered for pattern in site_patterns(rule)]
    index = first_match(F.concat(host, path), patterns)
    return F.get(F.array(*map(F.lit, ordered)).cast("array<string>"), (index / 2).cast("int"))
