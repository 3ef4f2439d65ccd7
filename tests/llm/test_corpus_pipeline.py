"""Stages of the corpus pipeline on rows whose doc_id is NULL or repeated.  All texts are made up."""

import random

import corpus_pipeline

rng = random.Random(8)
ONE, TWO, THREE, ITEM = (" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(60)) for _ in range(4))


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rows = [(None, ONE), (None, TWO), (7, TWO), (7, TWO), (3, TWO), (5, THREE), (5, THREE), (None, ITEM), (None, ITEM)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, ONE), (3, TWO), (5, THREE), (None, ITEM)], key=str)


def test_leaks_are_dropped_without_a_doc_id(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, ITEM), (None, ONE), (4, ITEM), (4, TWO)], "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, ONE), (4, TWO)], key=str)


def test_all_stages_on_stored_rows(spark, tmp_path):
    # The table has columns named like row numbers, and a made-up credential.
    lines = "\n".join(" ".join(ONE.split()[i:i + 12]).capitalize() + "." for i in range(0, 60, 12))
    secret = lines.replace(".", " and more words.") + '\nThe password = "Zk3vQ9xT7mPw2LdR8s" was written down here for all.'
    texts = [lines, lines + " ", secret, None, "", ITEM.capitalize() + "."]
    rows = [(i, t, "en", "s", len(t or ""), 7, 8) for i, t in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, _row int, _row_ int"
    spark.createDataFrame(rows, columns).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        result = spark.read.parquet(f"{tmp_path}/{k}")
        if name != "pack sequences":
            assert result.columns == docs.columns and {(r["_row"], r["_row_"]) for r in result.collect()} == {(7, 8)}
            docs = result
        left.append(sorted(r["doc_id"] for r in result.select("doc_id").distinct().collect()))
    assert left == [[0, 1, 2, 5], [0, 2, 5], [0, 2], [0, 2], [0, 2]]
    assert not any("Zk3vQ9xT7mPw2LdR8s" in r["text"] for r in docs.collect())
