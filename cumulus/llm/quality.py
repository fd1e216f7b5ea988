"""Quality rules: fixed limits first, then documents unlike the rest of their language and source.

Each text becomes a few counts.  Of the texts that pass the limits, the
minimum-covariance-determinant method estimates centre and scatter per
language and source from the three quarters that lie closest together, so bad
texts do not shape what counts as normal; texts far from their group by
Mahalanobis distance are rejected.  Everything is column expressions; the
texts are read once, all later steps work on the counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.llm.spans import let
from cumulus.workspace import ensure_checkpoint_dir

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5

#: The transformed statistics, and for each a spread so small that it is never unusual.
STATISTICS = {
    "word_length": ("ln((word_chars + 50) / (n_words + 10))", 0.1),  # as if ten words of five letters came first: few words say little
    "symbols": ("ln(1 + 10 * n_symbols / n_words)", 0.3),
    "dup_lines": ("ln(1 + n_dup_lines)", 0.5),
    "repeats": ("n_repeat_words / n_words", 0.05),
}
NAMES = list(STATISTICS)
#: Share of each group that its centre and scatter are taken from, and of normal vectors that are kept.
CORE = 0.75
KEPT = 0.999
STEPS = 4
GROUP = ["lang", "source"]


def _repeated_words(words: Column) -> Column:
    """Words inside windows that occur twice or more, by the windows' hashes."""
    def covered(positions: Column) -> Column:
        gaps = F.transform(positions, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(positions, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda n, g: n + g)

    def count(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = lambda s: F.filter(s, lambda w, i: (w["h"] == F.get(s, i + 1)["h"]) | (w["h"] == F.get(s, i - 1)["h"]))
        positions = let(ordered, lambda s: F.array_sort(F.transform(twins(s), lambda w: w["i"])))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(positions, covered))

    windows = lambda h: F.transform(F.slice(h, F.lit(1), F.size(h) - WINDOW + 1), lambda x, i: F.xxhash64(
        x, *(F.get(h, i + k) for k in range(1, WINDOW))))
    return F.when(F.size(words) < WINDOW, 0).otherwise(
        let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(windows(h), count)))


def text_statistics(text: Column) -> Column:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of a text; all 0 for a null or empty one.

    Words are what white space separates.  A duplicate line has a word and
    equals an earlier line; repeated words lie in five-word windows found
    twice or more, the first time included.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words")))


def _chi_square(x: float, degrees: int) -> float:
    """Probability of a chi-square value up to x, for an even number of degrees."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))


def chi_square_quantile(p: float, degrees: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square(middle, degrees) < p else (low, middle)
    return low


#: The core's scatter is smaller than the whole group's by this factor, were the vectors normal.
CONSISTENCY = CORE / _chi_square(chi_square_quantile(CORE, len(NAMES)), len(NAMES) + 2)
LIMIT = chi_square_quantile(KEPT, len(NAMES))


def _of_group(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Rows with the columns of their group; a null language or source is a group like any other."""
    right = groups.select(*(F.col(c).alias(f"group_{c}") for c in GROUP), *(c for c in groups.columns if c not in GROUP))
    same = [F.col(c).eqNullSafe(F.col(f"group_{c}")) for c in GROUP]
    return rows.join(right, same, how).drop(*(f"group_{c}" for c in GROUP))


def _quantiles(rows: DataFrame, value: Column, share: float, keys: list[str], name: str) -> DataFrame:
    """The smallest rounded value that ``share`` of each group's rows reach: counts per value, so groups of any size fit."""
    counts = rows.groupBy(*keys, F.round(value, 2).alias("value")).count()
    upto = F.sum("count").over(Window.partitionBy(*keys).orderBy("value"))
    total = F.sum("count").over(Window.partitionBy(*keys))
    return counts.withColumn("reached", upto >= share * total).where("reached").groupBy(*keys).agg(F.min("value").alias(name))


def _scatter(core: DataFrame) -> DataFrame:
    """Centre and factored scatter of each group's rows: columns m_i and l_i_j, the lower triangle of its square root."""
    size = range(len(NAMES))
    found = core.groupBy(*GROUP).agg(*(F.avg(NAMES[i]).alias(f"m_{i}") for i in size), *(
        F.covar_pop(NAMES[i], NAMES[j]).alias(f"c_{i}_{j}") for i in size for j in range(i + 1)))
    for i in size:
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") * CONSISTENCY + (STATISTICS[NAMES[i]][1] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            found = found.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return found.drop(*(c for c in found.columns if c.startswith("c_"))).checkpoint()


def _distances(rows: DataFrame, scatter: DataFrame) -> DataFrame:
    """Rows with their squared Mahalanobis distance from their group."""
    rows, keep = _of_group(rows, scatter, "left"), rows.columns
    for i, name in enumerate(NAMES):
        rest = F.col(name) - F.col(f"m_{i}")
        for k in range(i):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"y_{k}")
        rows = rows.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    return rows.select(*keep, sum(F.col(f"y_{i}") * F.col(f"y_{i}") for i in range(len(NAMES))).alias("distance"))


def _core(rows: DataFrame) -> DataFrame:
    """The share ``CORE`` of each group that has the smallest distances."""
    size = F.log(F.col("distance") + 1e-6)
    return _of_group(rows, _quantiles(rows, size, CORE, GROUP, "edge")).where(F.round(size, 2) <= F.col("edge"))


def group_scatter(vectors: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimate per language and source.

    Starts from the rows nearest to the medians, in units of the least
    spreads; each step takes the core around the last estimate, which never
    raises the determinant of its scatter.
    """
    medians = vectors.select(*GROUP, F.explode(F.array(*(
        F.struct(F.lit(n).alias("name"), F.col(n).alias("x")) for n in NAMES))).alias("s")).select(*GROUP, "s.*")
    medians = _quantiles(medians, F.col("x"), 0.5, [*GROUP, "name"], "median").groupBy(*GROUP).agg(*(
        F.max(F.when(F.col("name") == n, F.col("median"))).alias(f"median_{n}") for n in NAMES))
    start = _of_group(vectors, medians).withColumn("distance", sum(
        ((F.col(n) - F.col(f"median_{n}")) / STATISTICS[n][1]) ** 2 for n in NAMES))
    scatter = _scatter(_core(start))
    for _ in range(STEPS):
        scatter = _scatter(_core(_distances(vectors, scatter)))
    return scatter


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source") -> DataFrame:
    """Every document with its statistics and verdict: (id_col, the counts of ``text_statistics``, base_failed, distance, kept).

    ``base_failed``: under ten words, or over a fifth of them repeated.  Such
    documents, null and empty texts among them, are not kept and have no
    distance.  A null language or source makes a group like any other, and a
    document alone in its group is kept.  Repeated rows each come back with
    the same verdict; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                          text_statistics(F.col(text_col)).alias("s")).select("id", *GROUP, "s.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed).checkpoint()
    vectors = counted.withColumns({n: F.when(~F.col("base_failed"), F.expr(x)) for n, (x, _) in STATISTICS.items()})
    judged = _distances(vectors, group_scatter(vectors.where("not base_failed")))
    return judged.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "distance", F.coalesce(F.col("distance") <= LIMIT, F.lit(False)).alias("kept"))
