"""Credentials in texts, told apart by how many owners share them.

Patterns find candidates in one scan.  The hash of each candidate's value is
then counted over the whole corpus by distinct repositories and owners: a
value that many owners carry was copied from documentation, one that a single
owner has looks live.  Only hashes are shuffled, never the values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.llm.spans import located, matches
from cumulus.workspace import ensure_checkpoint_dir


@dataclass(frozen=True)
class Kind:
    """A pattern, the group that holds the credential itself, and the least length of that group."""

    name: str
    pattern: str
    group: int
    least: int


ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
BASE = (
    Kind("assign", ASSIGN, 2, 8),
    Kind("access", "AKIA[A-Z0-9]+", 0, 16),
    Kind("hex", "[0-9a-f]{32,}", 0, 32),
)
#: A private key up to its last line if it is there.  Line breaks can be written out, as in JSON, and header lines can come first.
BREAK = r"(?:\s|\\[nr])"
PRIVATE_KEY = (rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY-----{BREAK}*+(?:[A-Z][A-Za-z-]{{1,40}}:[^\n\\]{{0,200}}+{BREAK}++)*+"
               r"(?:[A-Za-z0-9+/=\s]++|\\[nr])*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?")
#: Formats that services document for their own tokens, and private keys.
SERVICE = (
    Kind("service_token", r"(?<![A-Za-z0-9])(?:gh[pousr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}"
         r"|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,})", 0, 15),
    Kind("private_key", PRIVATE_KEY, 0, 60),
)
KINDS = BASE + SERVICE
#: A value that this many owners have is an example that was copied around.
EXAMPLE_OWNERS = 3


def _candidates(text: Column, kind: Kind, order: int, found: Column) -> Column:
    value = lambda m: F.regexp_extract(m, kind.pattern, kind.group) if kind.group else m
    kept = F.filter(located(text, kind.pattern, found), lambda s: F.length(value(s["match"])) >= kind.least)
    return F.transform(kept, lambda s: F.struct(
        s["start"], F.lit(order).alias("order"), s["end"], F.lit(kind.name).alias("kind"),
        F.sha2(value(s["match"]), 256).alias("value_hash")))


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct repositories and owners of every value: (value_hash, n_repositories, n_owners).

    Copies are merged before each shuffle, so a value that a third of all rows
    holds leaves each task once per repository at most.  A null owner or
    repository counts as one of its own.  A repository belongs to its owner:
    equal names under two owners are two repositories.
    """
    each = candidates.groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("one"))
    by_owner = each.groupBy("value_hash", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("value_hash").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 repository_col: str = "doc_id") -> DataFrame:
    """Every document with its credentials: (id_col, spans).

    ``spans`` is an array of (start, order, end, kind, value_hash,
    n_repositories, n_owners, live), by start and then by kind in the order
    above.  Positions count code points, ends are exclusive.  ``live`` is
    false for values that ``EXAMPLE_OWNERS`` owners or more have.  A null or
    empty text has no spans; repeated rows each come back, as do null ids;
    other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(owner_col).alias("owner"),
                        F.col(repository_col).cast("string").alias("repository"),
                        *(matches(F.col(text_col), k.pattern).alias(k.name) for k in KINDS))
    spans = F.concat(*(_candidates(F.col("text"), k, i, F.col(k.name)) for i, k in enumerate(KINDS)))
    # Kept in the shared folder: texts are scanned once, and the row numbers stay as they are.
    scanned = found.select("id", "owner", "repository", F.array_sort(spans).alias("spans")).withColumn(
        "row", F.monotonically_increasing_id()).checkpoint()
    each = scanned.select("row", "owner", "repository", F.explode("spans").alias("span")).withColumn(
        "value_hash", F.col("span.value_hash"))
    judged = each.join(ownership(each), "value_hash").groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
        "span.*", "n_repositories", "n_owners", (F.col("n_owners") < EXAMPLE_OWNERS).alias("live")))).alias("judged"))
    none = F.array().cast(judged.schema["judged"].dataType)
    return scanned.join(judged, "row", "left").select(F.col("id").alias(id_col), F.coalesce("judged", none).alias("spans"))
