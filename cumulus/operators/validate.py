"""Data contracts: uniqueness checks, constraint counts and array audits."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class ContractViolation(ValueError):
    """Raised when input data breaks a promise a job relies on."""


def require_unique(df: DataFrame, keys: Sequence[str], what: str = "rows") -> DataFrame:
    """Collapse exact repeats, then fail if a key still has differing rows.

    Runs one distributed aggregation; only the number of offending keys (and
    up to five examples) reach the driver.
    """
    distinct = df.distinct()
    dup = distinct.groupBy(*keys).count().filter(F.col("count") > 1)
    examples = dup.limit(5).collect()
    if examples:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in examples)
        raise ContractViolation(f"{what}: differing rows share the key {tuple(keys)}: {shown}")
    return distinct


def constraint_checks(df: DataFrame, table_name: str, key: Sequence[str] = (),
                      not_null: Iterable[str] = (), domains: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """One row per check with its violation count, computed in one pass over ``df``.

    duplicate_key: rows minus distinct key values (NULL is a value).
    null: rows where the column is NULL.  out_of_domain: non-NULL values
    outside the allowed set.
    """
    aggs, labels = [], []
    if key:
        aggs.append((F.count(F.lit(1)) - F.count_distinct(F.struct(*key))).alias("c0"))
        labels.append(("duplicate_key", ",".join(key)))
    for c in not_null:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"c{len(labels)}"))
        labels.append(("null", c))
    for c, allowed in (domains or {}).items():
        aggs.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(list(allowed))).alias(f"c{len(labels)}"))
        labels.append(("out_of_domain", c))
    row = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(check).alias("check_name"), F.lit(col).alias("column_name"),
                 F.col(f"c{i}").cast("bigint").alias("violations"))
        for i, (check, col) in enumerate(labels)]))
    return row.select(stack.alias("s")).select(F.lit(table_name).alias("table_name"), "s.*")


def array_length_audit(df: DataFrame, group: Sequence[str], array_col: str) -> DataFrame:
    """Histogram of array lengths per group; a sound monthly load has one length per month."""
    return (df.groupBy(*group, F.size(array_col).cast("int").alias("array_length"))
            .agg(F.count(F.lit(1)).alias("n_rows")))


def schema_contract(df: DataFrame, schema: StructType, required: Sequence[str] = ()) -> DataFrame:
    """Cast ``df`` to a declared schema and flag each row that breaks it.

    Columns are matched by name and converted with ``try_cast``.  A value
    that is present but does not convert gives ``bad_<column>``; a required
    column that is NULL (or absent from ``df``) gives ``missing_<column>``.
    Adds ``reasons`` (sorted) and ``is_valid``; no row is dropped, so callers
    can route invalid rows to a quarantine.
    """
    cols, checks = [], []
    for f in schema.fields:
        if f.name in df.columns:
            src = F.col(f.name)
            cast = src.try_cast(f.dataType)
            checks.append(F.when(src.isNotNull() & cast.isNull(), F.lit(f"bad_{f.name}")))
        else:
            cast = F.lit(None).cast(f.dataType)
        if f.name in required:
            checks.append(F.when(cast.isNull() & (src.isNull() if f.name in df.columns else F.lit(True)),
                                 F.lit(f"missing_{f.name}")))
        cols.append(cast.alias(f.name))
    reasons = F.array_sort(F.array_compact(F.array(*checks))) if checks else F.array().cast("array<string>")
    return df.select(*cols, reasons.alias("reasons")).withColumn("is_valid", F.size("reasons") == 0)
