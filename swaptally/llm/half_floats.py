"""Conversions to and from half precision (float16).

Results match NumPy's casts, which are several times slower for values close to zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

HALF = np.dtype("<f2")

_HALF_TO_FLOAT32 = np.arange(1 << 16, dtype="<u2").view(HALF).astype(np.float32)


def from_half(values: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Convert float16 `values` to float32."""
    return _HALF_TO_FLOAT32.take(values.view("<u2"), mode="clip", out=out)


def to_half(values: np.ndarray) -> np.ndarray:
    """Convert `values` to float16, rounding to the nearest representable value."""
    return pa.array(values.ravel()).cast(pa.float16()).to_numpy().reshape(values.shape)
