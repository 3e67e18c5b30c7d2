"""Words of texts inside Arrow tasks: runs of anything but ASCII white space."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batch: pa.RecordBatch | pa.Table, column: int, max_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch | pa.Table]:
    """``batch`` in runs of whole rows with about ``max_bytes`` in ``column``, one row at least.

    The column holds texts, bytes or lists of 4-byte numbers.
    """
    values = batch.column(column)
    sizes = pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type) else pc.binary_length(values)
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, end - start)
        start = end


def word_codes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Every text's words as numbers into a list of the distinct words.

    Returns the numbers, the place in them where each text starts (one more than
    texts), and the distinct words.  ``lower`` lower-cases A to Z first.  Null texts
    have no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    found = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = found.flatten()
    starts = found.offsets.to_numpy().astype(np.int64)
    starts -= starts[0]
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    if not real.all():  # white space at an end gives an empty word
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        flat = flat.filter(pa.array(real))
    coded = flat.dictionary_encode()
    return coded.indices.to_numpy(), starts, coded.dictionary
