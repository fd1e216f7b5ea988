"""The corpus operators applied to a folder of tables: ``query(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os
import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.llm.bpe import encode_and_decode
from cumulus.llm.decontamination import find_benchmark_passages
from cumulus.llm.language_model import score_texts
from cumulus.llm.line_dedup import drop_repeated_lines
from cumulus.llm.merkle import fold, joined_proof, manifest, row_digest
from cumulus.llm.nearest import nearest_neighbours
from cumulus.llm.passages import repeated_passages
from cumulus.llm.personal_data import STANDALONE, find_personal_data
from cumulus.llm.quality import judge_quality
from cumulus.llm.ranked_search import rank_documents
from cumulus.llm.secrets import BASE, find_secrets
from cumulus.llm.simhash import near_duplicates
from cumulus.llm.spans import joined
from cumulus.llm.token_files import read_tokens, write_tokens
from cumulus.sources.tables import read_table
from cumulus.workspace import ensure_checkpoint_dir, new_work_dir

BYTE_BPE = "byte_bpe_50k.json"


def tokenizer_definition(name: str = BYTE_BPE, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder``, by default the one that the environment variable TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _base_digest(spans: Column, kinds: list[str]) -> Column:
    return F.sha2(joined(F.filter(spans, lambda s: s["kind"].isin(kinds))), 256).alias("base_sha256")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the stand-alone spans, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = [k.name for k in STANDALONE]
    return found.select("doc_id", *(_count(F.col("spans"), k) for k in kinds), _base_digest(F.col("spans"), kinds),
                        joined(F.col("spans")).alias("spans"),
                        F.transform("spans", lambda s: s["score"]).alias("scores"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials of every document: counts by kind, a digest of the base spans, all spans, and how many look live."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    kinds = [k.name for k in BASE]
    return found.select("doc_id", *(_count(F.col("spans"), k) for k in kinds), _base_digest(F.col("spans"), kinds),
                        joined(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document over three-word shingles, and its group of near duplicates."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when lines of 40 characters in five documents stay only in the last of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.withColumn("n_lines", F.size(F.split("text", "\n")).cast("long"))
    return drop_repeated_lines(counted, min_docs=5, min_chars=40, count_col="n_dropped").select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items, and which items these are."""
    found = find_benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics of every document and whether it is kept."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def passages_in_several_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that an earlier document has too: where it stands and which document that is."""
    return repeated_passages(read_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as token files in the shared folder and describes every document as read from them."""
    ensure_checkpoint_dir(spark)
    path = new_work_dir(spark, "token-files")
    write_tokens(read_table(spark, data_dir, "documents"), tokenizer_definition(), path)
    read = read_tokens(spark, path).select("file", "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                                           F.crc32("ids").alias("ids_crc32")).checkpoint()
    # One row per file: how many ids all files before it have.
    files = read.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n")).select(
        "file", (F.sum("n").over(Window.orderBy("first", "file")) - F.col("n")).alias("before"))
    return read.join(files, "file").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that these decode to."""
    found = encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_definition())
    return found.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of the others; a seventh is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(read_table(spark, data_dir, "documents"), held_out)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash-tree manifest of the documents by language, and whether it notices that a third of them changed.

    The change is only in the check: where 3 divides the CRC of the id, the
    proof starts from the digest of the row with its text in lower case.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", row_digest([F.col(c) for c in columns]).alias("leaf"),
        F.when(changed, row_digest([*map(F.col, columns[:-1]), lowered])).alias("changed_leaf"))
    return manifest(rows, "leaf", "lang", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(joined_proof(F.col("proof")), 256).alias("proof_sha256"),
        fold(F.coalesce("changed_leaf", "leaf"), F.col("proof")).alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors, among all others, of every fiftieth."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
