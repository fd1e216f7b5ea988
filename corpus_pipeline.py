"""From raw documents to token ids: each stage works on what the one before it kept.

Quality rules and decontamination drop documents, line dedup cuts texts, near-
duplicate search keeps one document per group, and the last stage encodes what
is left.  Ids can be missing or occur twice, so a row is told apart by where it
is stored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.bpe import encode_and_decode
from cumulus.llm.decontamination import find_benchmark_passages
from cumulus.llm.line_dedup import drop_repeated_lines
from cumulus.llm.quality import judge_quality
from cumulus.llm.queries import tokenizer_definition
from cumulus.llm.simhash import near_duplicates
from cumulus.sources.tables import read_table
from cumulus.workspace import new_work_dir


def _identified(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a column that tells rows apart, by id and then by file and place in it, and that column's name.

    Documents that do not come straight from files are stored first.
    """
    name = "row"
    while name in docs.columns:
        name += "_"
    try:
        place = docs.metadataColumn("_metadata")
        return docs.withColumn(name, F.struct("doc_id", F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("place"))), name
    except AnalysisException:
        path = new_work_dir(spark, "corpus-documents")
        docs.write.parquet(path)
        return _identified(spark, spark.read.parquet(path))


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    rows, row = _identified(spark, docs)
    bad = judge_quality(rows, id_col=row).where("not kept").select(row)
    return rows.join(bad, row, "left_anti").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long lines that five or more have; each such line stays in the one with the largest id."""
    rows, row = _identified(spark, docs)
    cut = drop_repeated_lines(rows, min_docs=5, min_chars=40, id_col=row).withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with most text, then with the smallest id.

    So where copies shared a line that the stage before left in one of them,
    that one stays.
    """
    rows, row = _identified(spark, docs)
    filled = F.length(F.translate(F.coalesce("text", F.lit("")), " \t\r\n", ""))
    groups = near_duplicates(rows, shingle=3, id_col=row).join(rows.select(row, (-filled).alias("size")), row)
    best = groups.groupBy("component_id").agg(F.min(F.struct("size", row)).alias("best")).select(f"best.{row}")
    return rows.join(best, row, "left_semi").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that have no ten words in a row from a benchmark item."""
    rows, row = _identified(spark, docs)
    found = find_benchmark_passages(rows, read_table(spark, data_dir, "benchmark"), window=10, id_col=row)
    return rows.join(found.where(F.size("hits") > 0).select(row), row, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return encode_and_decode(docs, tokenizer_definition())


STAGES = [
    ("quality_rules", keep_good_texts),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_texts),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``<data_dir>/documents.parquet``; each result is written to the shared folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
