"""Decoder for pickled run configs, shipped to Python workers by value.

Only plain data is accepted: text, numbers, booleans, None, lists and dicts.
The unpickler refuses every global, so a pickle naming any class or function
fails instead of running code.  This module depends on the standard library
and pandas only, so it can be pickled into tasks without installing the
package on the workers.
"""

from __future__ import annotations

import io
import json
import math
import pickle

import pandas as pd


class UnsafeConfig(ValueError):
    """A stored config is not a pickle of plain data."""


class _PlainDataUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        raise UnsafeConfig(f"config pickle names a global ({module}.{name}); refused")


def _json_value(value):
    """JSON has no NaN or infinity; they become null."""
    if isinstance(value, float) and not math.isfinite(value):
        return None
    if isinstance(value, dict):
        return {k: _json_value(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [_json_value(v) for v in value]
    return value


def decode_config(raw: bytes | None) -> str | None:
    """One pickled config dict as JSON text; None stays None."""
    if raw is None:
        return None
    try:
        value = _PlainDataUnpickler(io.BytesIO(bytes(raw))).load()
    except UnsafeConfig:
        raise
    except Exception as exc:
        raise UnsafeConfig(f"config is not a readable pickle: {exc}") from exc
    if not isinstance(value, dict):
        raise UnsafeConfig(f"config pickle holds a {type(value).__name__}, not a dict")
    return json.dumps(_json_value(value), ensure_ascii=False, allow_nan=False)


def decode_batch(raw: pd.Series) -> pd.Series:
    """Decode an Arrow batch of configs."""
    return raw.map(lambda b: None if b is None else decode_config(b))
