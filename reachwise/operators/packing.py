"""Serialize equal-length arrays to one compressed blob, far cheaper for Spark to move than rows."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize the columns to an Arrow IPC stream with lossless zstd compression."""
    batch = pa.record_batch(
        {str(index): column for index, column in enumerate(columns)}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(packed: bytes | pa.Buffer) -> list[np.ndarray]:
    """Deserialize the output of ``pack`` into its original columns."""
    stream = pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return [column.to_numpy() for column in stream.read_next_batch().columns]


def find_run_starts(table: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical consecutive columns in a matrix."""
    return np.flatnonzero(np.append(True, (table[:, 1:] != table[:, :-1]).any(axis=0)))


def encode_count_rows(counts: np.ndarray) -> pa.Array:
    """Encode each row of a count matrix as a binary value, using one byte per count."""
    if counts.max() > 255:
        raise OverflowError("A count does not fit into a byte")
    buffer = pa.py_buffer(np.ascontiguousarray(counts, np.uint8))
    row_type = pa.binary(counts.shape[1])
    return pa.Array.from_buffers(row_type, len(counts), [None, buffer]).cast(
        pa.binary()
    )


def decode_count_rows(values: pa.ChunkedArray) -> np.ndarray:
    """Decode the output of ``encode_count_rows`` into a count matrix."""
    return np.frombuffer(b"".join(values.to_numpy()), np.uint8).reshape(len(values), -1)
