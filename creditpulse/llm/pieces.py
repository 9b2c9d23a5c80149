"""Texts of Arrow batches, turned into Python strings a few at a time.

A batch holds up to 10,000 texts. As Python strings all at once they take several times the room, and what a worker
keeps from one step to the next grows with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa

#: Texts that a task holds as Python strings, or whose results it holds before it hands them on.
PIECE = 500


def pandas_pieces(batches: Iterator[pa.RecordBatch | pa.Array]) -> Iterator[pd.DataFrame | pd.Series]:
    """The same rows in order, at most PIECE at a time."""
    for batch in batches:
        for first in range(0, len(batch), PIECE):
            yield batch.slice(first, PIECE).to_pandas()
