"""Cut Arrow batches of texts into runs of rows of about equal bytes.

Text lengths vary by orders of magnitude, so a fixed number of rows can mean kilobytes or
gigabytes of working memory; a fixed number of bytes does not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def row_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` holding at most ``max_bytes`` each; a longer text is
    a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop
