"""Word shingles of text columns, as sets of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from granary.llm import textscan


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles of ``size`` words.

    Words are parted by ASCII white space, with A-Z lower-cased. A text of fewer words is
    one shingle; a null text and one without words have none.
    """
    data, offsets = textscan.text_buffer(column)
    for first, last in textscan.slices(offsets):
        own = textscan.LOWER[data[offsets[first] : offsets[last]]]
        starts, ends, rows = textscan.words(own, offsets[first : last + 1] - offsets[first], textscan.NOT_SPACE)
        sequence = textscan.Sequence(textscan.Sequence(textscan.byte_symbols(own)).between(starts, ends))
        windows = sequence.windows(size)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
            if b - a >= size:
                yield np.unique(windows[a : b - size + 1])
            elif b > a:
                yield sequence.between(np.array([a]), np.array([b]))
            else:
                yield windows[:0]
