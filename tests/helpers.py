import datetime as dt
import decimal

from ledgerline.schemas import INPUT_SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """An aware UTC datetime from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame with the declared schema of ``table``; missing columns are NULL."""
    from pyspark.sql import types as T

    schema = INPUT_SCHEMAS[table]

    def cell(f, v):
        if v is not None and isinstance(f.dataType, T.DecimalType):
            return decimal.Decimal(v)
        return v

    return spark.createDataFrame([tuple(cell(f, r.get(f.name)) for f in schema.fields) for r in rows], schema)


def norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        return v.astimezone(UTC).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def _key(row):
    return tuple(f"{v:.5g}" if isinstance(v, float) else repr(v) for v in row)


def same_bag(got, want, rel=1e-9) -> bool:
    """Bag equality with floats compared to a relative tolerance (sums may be added
    in another order)."""
    import math

    a = sorted((tuple(norm(x) for x in r) for r in got), key=_key)
    b = sorted((tuple(norm(x) for x in r) for r in want), key=_key)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-12):
                    return False
            elif x != y:
                return False
    return True
