"""Path compression within each batch of graph edges, applied before the shuffle."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each connected component within a batch as a star rooted at its smallest node."""
    for batch in batches:
        endpoints = pa.concat_arrays(batch.columns)
        nodes = endpoints.unique().sort()
        left, right = (
            pc.index_in(endpoints, nodes).to_numpy().reshape(2, batch.num_rows)
        )
        # Union-find: link each edge's larger root to its smaller root, then compress the paths.
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            low, high = np.sort([root[left], root[right]], axis=0)
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(leaves), nodes.take(root[leaves])], batch.schema.names
        )
