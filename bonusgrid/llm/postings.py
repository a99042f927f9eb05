"""Group fingerprints by hash, at a volume of about one fingerprint every few words.

Stored as individual Spark rows, these records would be several times the size of the corpus. Each
task therefore packs them into one binary value per bucket, which Spark then shuffles and groups.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from bonusgrid.llm.arrays import binary_array, run_start_mask, rechunk_batches

TEXT_BYTES_PER_BUCKET = 8 << 20
TEXT_BYTES_PER_PACK = 8 << 20
MIN_BUCKETS = 128


def bucket_count(docs: DataFrame) -> int:
    """Return the number of buckets needed to keep each small, based on the total size of `text`."""
    (total_bytes,) = docs.agg(F.sum(octet_length("text"))).first()
    return max(MIN_BUCKETS, math.ceil((total_bytes or 0) / TEXT_BYTES_PER_BUCKET))


def group_postings(
    docs: DataFrame,
    num_buckets: int,
    record_dtype: np.dtype,
    map_batch: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    reduce_bucket: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Hash-partition records into buckets and apply `reduce_bucket` to each bucket.

    `map_batch` converts a batch of documents into records and one unsigned hash per record. Records
    with equal hashes share a bucket, so `map_batch` is responsible for salting hot keys.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches, TEXT_BYTES_PER_PACK):
            records, hashes = map_batch(batch)
            bucket_ids = (hashes % np.uint64(num_buckets)).astype(
                np.min_scalar_type(num_buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
            offsets = np.append(starts, len(records)) * record_dtype.itemsize
            packed_records = binary_array(offsets, records.take(order).view(np.uint8))
            unique_bucket_ids = bucket_ids[order[starts]].astype(np.int64)
            yield pa.record_batch(
                {"bucket": unique_bucket_ids, "records": packed_records}
            )

    def unpack_and_reduce(table: pa.Table) -> pa.Table:
        return reduce_bucket(
            np.frombuffer(bytearray().join(table["records"].to_pylist()), record_dtype)
        )

    packed = docs.mapInArrow(pack, "bucket long, records binary")
    return packed.groupBy("bucket").applyInArrow(unpack_and_reduce, schema)
