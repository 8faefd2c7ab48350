"""Serialize NumPy integer arrays into one compressed binary value to reduce shuffle size.

Spark would shuffle at least eight bytes per integer. Here each array is split into byte planes (all
first bytes, then all second bytes, and so on), so small values produce long runs of zeros that
compress well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SIZE_HEADER_DTYPE = np.dtype("<i8")


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    shapes = [dim for array in arrays for dim in (array.itemsize, len(array))]
    byte_planes = (
        np.ascontiguousarray(array)[:, None].view(np.uint8).T for array in arrays
    )
    payload = b"".join(
        part.tobytes()
        for part in (np.array([len(arrays), *shapes], _SIZE_HEADER_DTYPE), *byte_planes)
    )
    return np.array(len(payload), _SIZE_HEADER_DTYPE).tobytes() + pa.compress(
        payload, "zstd", asbytes=True
    )


def unpack(parcel: bytes) -> list[np.ndarray]:
    """Deserialize :func:`serialize_arrays` output as signed integers of the original widths."""
    (payload_size,) = np.frombuffer(parcel, _SIZE_HEADER_DTYPE, 1)
    payload = pa.decompress(
        parcel[_SIZE_HEADER_DTYPE.itemsize :], payload_size, "zstd", asbytes=True
    )
    (n_arrays,) = np.frombuffer(payload, _SIZE_HEADER_DTYPE, 1)
    header = np.frombuffer(payload, _SIZE_HEADER_DTYPE, 1 + 2 * n_arrays)
    arrays, offset = [], header.nbytes
    for width, length in header[1:].reshape(-1, 2).tolist():
        byte_planes = np.frombuffer(payload, np.uint8, width * length, offset).reshape(
            width, length
        )
        arrays.append(np.frombuffer(byte_planes.T.tobytes(), f"<i{width}"))
        offset += byte_planes.size
    return arrays
