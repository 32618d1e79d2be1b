"""Words of text columns as numbers, equal for equal words and for no others."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def number_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Number ascending, disjoint byte spans: (a number per span, the strings by number).

    Arrow compares the bytes themselves. The spans and the gaps between them are
    one string array over the given buffer, so no word is copied; the strings of
    the gaps get numbers too, which no span has.
    """
    if not len(starts):
        return np.zeros(0, np.int64), pa.array([], pa.string())
    cuts = np.stack([starts, ends], axis=1).astype(np.int32).ravel()
    spans = pa.Array.from_buffers(pa.string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data))])
    coded = spans.dictionary_encode()
    return coded.indices.to_numpy()[::2].astype(np.int64), coded.dictionary

