"""Enrichment through a caller-supplied resolver, for lookups that have no table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType


def lookup_enrich(df: DataFrame, key: str, resolver: Callable[[Sequence], dict], schema: StructType,
                  fallback: dict, batch_size: int = 500) -> DataFrame:
    """Resolve each distinct non-NULL ``key`` once, in batches on the executors, and join back.

    ``resolver`` takes a list of keys and returns {key: {field: value}} for
    the fields of ``schema``.  A batch whose call raises, or a key it leaves
    out, gets ``fallback``; ``lookup_ok`` tells which.  Keys are deduplicated
    first, so a hot key is resolved once, and calls are batched per Arrow
    batch through ``mapInPandas``.
    """
    import pandas as pd

    key_type = df.schema[key].dataType
    out_schema = StructType([StructField(key, key_type), *schema.fields, StructField("lookup_ok", BooleanType())])
    names = [f.name for f in schema.fields]

    def resolve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            keys = pdf[key].tolist()
            for start in range(0, len(keys), batch_size):
                chunk = keys[start:start + batch_size]
                try:
                    found = resolver(chunk) or {}
                except Exception:
                    found = {}
                rows = []
                for k in chunk:
                    value = found.get(k)
                    ok = value is not None
                    value = value if ok else fallback
                    rows.append({key: k, **{n: value.get(n) for n in names}, "lookup_ok": ok})
                yield pd.DataFrame(rows, columns=[key, *names, "lookup_ok"])

    distinct = df.select(key).filter(F.col(key).isNotNull()).distinct()
    resolved = distinct.mapInPandas(resolve, out_schema)
    return df.join(resolved, key, "left")
