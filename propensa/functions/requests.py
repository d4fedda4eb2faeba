"""Decoding and validation of scoring-request payloads.

A payload is a JSON object with a text ``customer_unique_id``, twelve numeric
measures and a text ``region``; absent fields (JSON null included) take the
service defaults. Ordinary payloads, with known fields in their usual order and
plain values, are recognised by a pattern and read by Spark. Spark's JSON readers
cannot judge the others: the VARIANT parser rejects the NaN and Infinity tokens
that must be reported as non-finite, and ``from_json`` into strings cannot tell
the number 5 from the text "5". They go to a small vectorised UDF.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensa import config
from propensa.schemas import REQUEST_FIELDS

# Service defaults for absent fields; every other measure defaults to 0.
REQUEST_DEFAULTS = {"total_ordenes": 1, "score_promedio_historico": 3.0, "region": config.UNKNOWN_REGION}
NUMERIC_FIELDS = [n for n, _ in REQUEST_FIELDS if n not in ("customer_unique_id", "region")]

# The whole-number order count crosses the Arrow boundary as text (exact for
# any 64-bit value, null-safe) and is cast back to bigint in Spark.
DECODED_TYPE = T.StructType(
    [T.StructField("reason", T.StringType())]
    + [T.StructField(n, T.StringType() if n == "total_ordenes" else t) for n, t in REQUEST_FIELDS]
)


_TEXT, _WHOLE = r'"[^"\\\x00-\x1F]*"', r"(?:0|[1-9][0-9]{0,14})"
_VALUES = {"customer_unique_id": _TEXT, "region": _TEXT, "total_ordenes": _WHOLE}
#: Known fields in order, each once at most: text without escapes, and numbers that aren't negative and have no exponent.
ORDINARY = r"^\{" + "".join(
    f'{", " if i else ""}"{name}": {_VALUES[name]}' if name == "customer_unique_id" else f'(?:, "{name}": {_VALUES.get(name, _WHOLE + r"(?:[.][0-9]{1,17})?")})?'
    for i, (name, _) in enumerate(REQUEST_FIELDS)) + r"\}$(?!\n)"


def is_ordinary(payload: Column) -> Column:
    """Whether ``decode_ordinary`` reads the payload as ``decode_requests`` does; such payloads are valid."""
    return F.coalesce(payload.rlike(ORDINARY), F.lit(False))


def decode_ordinary(payload: Column) -> Column:
    """The struct of ``decode_requests`` for an ordinary payload, without Python."""
    read = F.from_json(payload, T.StructType([T.StructField(n, t) for n, t in REQUEST_FIELDS]))
    default = lambda name, kind: F.lit(REQUEST_DEFAULTS.get(name, 0)).cast(kind)
    return F.struct(F.lit(None).cast("string").alias("reason"), *[F.coalesce(read[n], default(n, t)).alias(n) for n, t in REQUEST_FIELDS])


def _is_text(value: str) -> bool:
    """False for text with half a surrogate pair, which JSON can spell but UTF-8 can't hold."""
    return not any("\ud800" <= c <= "\udfff" for c in value)


def decode_payload(text: str | None) -> dict:
    """Decode one payload into the typed fields, or ``{'reason': ...}`` when invalid.

    Reasons, first that applies: malformed, missing_id, bad_type, not_finite.
    """
    try:
        obj = json.loads(text) if text is not None else None
    except (ValueError, RecursionError):
        obj = None
    if not isinstance(obj, dict):
        return {"reason": "malformed"}
    cid = obj.get("customer_unique_id")
    if not isinstance(cid, str):
        return {"reason": "missing_id"}
    if not _is_text(cid):
        return {"reason": "malformed"}
    out: dict = {"reason": None, "customer_unique_id": cid}
    not_finite = False
    for name in NUMERIC_FIELDS:
        v = obj.get(name)
        if v is None:
            default = REQUEST_DEFAULTS.get(name, 0)
            out[name] = str(default) if name == "total_ordenes" else float(default)
            continue
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return {"reason": "bad_type"}
        if isinstance(v, float) and not math.isfinite(v):
            not_finite = True
            continue
        if name == "total_ordenes":
            if isinstance(v, float) and not v.is_integer():
                return {"reason": "bad_type"}
            if not -(1 << 63) <= int(v) < (1 << 63):
                return {"reason": "bad_type"}
            out[name] = str(int(v))
        else:
            try:
                out[name] = float(v)
            except OverflowError:  # a whole number beyond the largest double
                not_finite = True
    region = obj.get("region")
    if region is None:
        region = REQUEST_DEFAULTS["region"]
    elif not isinstance(region, str):
        return {"reason": "bad_type"}
    elif not _is_text(region):
        return {"reason": "malformed"}
    if not_finite:
        return {"reason": "not_finite"}
    out["region"] = region
    return out


@F.pandas_udf(DECODED_TYPE)
def _decode(payloads: pd.Series) -> pd.DataFrame:
    rows = [decode_payload(p) for p in payloads]
    cols = {}
    for f in DECODED_TYPE.fields:
        values = [r.get(f.name) for r in rows]
        if isinstance(f.dataType, T.DoubleType):
            cols[f.name] = pd.Series(values, dtype="float64")
        else:
            cols[f.name] = pd.Series(values, dtype="object")
    return pd.DataFrame(cols)


def decode_requests(payload: Column) -> Column:
    """Struct column: ``reason`` (null when valid) and the 14 typed request fields."""
    d = _decode(payload)
    return d.withField("total_ordenes", d.getField("total_ordenes").cast("bigint"))
