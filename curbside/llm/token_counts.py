"""Count the tokens of whole texts with a ``tokenizers`` vocabulary.

The byte-level splitting rule never joins a non-space character with white space after it,
so a text may be cut there and its parts encoded apart with the same tokens as a whole.  Cut
everywhere, a corpus consists of few distinct parts: each is encoded once per task, in
batches of equal bytes, and only its number of tokens is kept.  Special strings such as an
end-of-text mark hold no white space and stay whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.llm.batches import row_slices

#: Unicode white space, as the vocabulary's splitting rule has it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PART = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
BATCH_BYTES = 256 << 10
#: Distinct parts a task remembers before it starts anew.
REMEMBERED = 400_000


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    """The tokenizer of this Python process; Spark runs the tasks side by side, so it uses no
    threads of its own."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def encode_lengths(tokenizer, parts: list[str]) -> Iterator[int]:
    """Tokens of each part, encoded about ``BATCH_BYTES`` at a time."""
    for batch in row_slices(pa.array(parts, pa.string()), BATCH_BYTES):
        encoded = tokenizer.encode_batch_fast(batch.to_pylist(), add_special_tokens=False)
        yield from map(len, encoded)


def count_tokens(text: Column, tokenizer_json: str) -> Column:
    """Number of tokens (long) of each text under the tokenizer whose JSON definition is
    ``tokenizer_json``, without added special tokens; 0 for NULL and empty texts.

    The definition must use the byte-level splitting rule without a normaliser.
    """

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(tokenizer_json)
        known: dict[str, int] = {}
        for texts in batches:
            counts: list[int] = []
            for rows in row_slices(texts, BATCH_BYTES):
                parts = [PART.findall(value or "") for value in rows.to_pylist()]
                fresh = list(set().union(*parts).difference(known))
                if len(known) + len(fresh) > REMEMBERED:
                    known.clear()
                    fresh = list(set().union(*parts))
                known.update(zip(fresh, encode_lengths(tokenizer, fresh)))
                counts += [sum(map(known.__getitem__, row)) for row in parts]
            yield pa.array(counts, pa.int64())

    return count(text)
