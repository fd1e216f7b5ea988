from __future__ import annotations

import corpus_pipeline
from tests.llm.texts import SCHEMA, documents, prose


def test_each_stage_takes_effect(spark, tmp_path):
    shared = "This line stands in very many of the documents and says nothing."
    texts = {i: f"{prose(i, 120, 3000)}\n{shared}\n{prose(500 + i, 80, 3000)}" for i in range(40)}
    texts |= {50: texts[3].replace(shared, ""), 51: "buy now " * 50, 52: None, 53: "### *** " + "$$$ ".join(prose(53, 100).split())}
    item = prose(900, 30, 3000)
    texts[7] += " " + item
    documents(spark, texts).selectExpr("*", "CAST(length(text) AS LONG) AS n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept.keys() == set(range(40)) - {7}
    assert [i for i, text in kept.items() if shared in text] == [39]
    assert kept[0] == texts[0].replace(f"\n{shared}", "")


def test_missing_and_repeated_ids(spark, tmp_path):
    item = prose(900, 30, 3000)
    good = {i: prose(i, 120, 3000) for i in range(20)}
    rows = [*good.items(), *good.items(), (3, "buy now " * 50), (None, "buy now " * 50), (None, good[5]), (None, prose(50, 120, 3000)),
            (4, f"{prose(51, 90, 3000)} {item}"), (None, f"{prose(52, 90, 3000)} {item}")]
    docs = spark.createDataFrame([(i, t, "en", "site") for i, t in rows], SCHEMA)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    assert sorted(r.text for r in docs.collect()) == sorted([*good.values(), prose(50, 120, 3000)])


def run_stages(spark, docs, folder):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        stage(spark, docs, str(folder)).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == columns
    return docs


def test_columns_with_any_name_and_empty_tables(spark, tmp_path):
    spark.createDataFrame([(1, prose(900, 30, 3000))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, {i: prose(i, 120, 3000) for i in range(12)}).selectExpr(
        "*", "length(text) AS n_chars", "7 AS corpus_row", "7 AS row", "7 AS component_id", "7 AS kept", "7 AS _metadata", "7 AS hits", "7 AS size")
    (tmp_path / "named").mkdir(), (tmp_path / "none").mkdir()
    for name in ("named", "none"):
        spark.read.parquet(f"{tmp_path}/benchmark.parquet").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    assert run_stages(spark, docs, tmp_path / "named").count() == 12
    assert run_stages(spark, docs.limit(0), tmp_path / "none").count() == 0


def test_a_line_that_copies_share_stays_in_one_text(spark, tmp_path):
    line = "https://example.org/one-address-that-all-copies-have"
    words = prose(1, 900, 3000).replace(" ", "\n")  # lines too short to count
    texts = {i: f"{words}\n{line}" for i in range(5)} | {9: words}
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = run_stages(spark, documents(spark, texts), tmp_path).collect()
    assert [r.text for r in kept] == [texts[0]]
