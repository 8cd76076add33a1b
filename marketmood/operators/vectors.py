"""Conversions between Arrow columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(np.arange(num_rows + 1) * width, matrix.ravel())


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize a matrix to an Arrow binary array with one value per row."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def unpack_rows(rows: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize a non-empty column produced by :func:`pack_rows` into a read-only matrix."""
    fixed_width_rows = pa.concat_arrays([rows]).cast(pa.binary(len(rows[0].as_py())))
    width = fixed_width_rows.type.byte_width // np.dtype(dtype).itemsize
    return np.frombuffer(
        fixed_width_rows.buffers()[1], dtype, len(rows) * width
    ).reshape(len(rows), width)
