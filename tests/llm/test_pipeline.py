"""All stages of the document pipeline over a small table with odd rows."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def prose(n, seed):
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghij") for _ in range(r.randint(2, 8))) for _ in range(n))


def test_stages(spark, scratch):
    texts = {n: prose(60 + n, n) for n in range(200)}
    rows = [(n, t, "en", f"source {n % 3}", len(t), "kept", 1) for n, t in texts.items()]
    long = prose(30_000, 999)
    rows += [(300, texts[5], "en", "source 0", 1, "kept", 1), (301, texts[5].upper(), None, None, 1, "kept", 1)]  # exact copies of 5
    rows += [(302, None, None, "source 1", 0, "kept", 1), (303, "", "en", "source 1", 0, "kept", 1), (304, long, "en", "source 2", 1, "kept", 1)]
    rows += [(304, long, "en", "source 2", 1, "kept", 1)]  # a repeated row
    schema = "doc_id long, text string, lang string, source string, n_chars long, digest string, `row` int"
    docs = spark.createDataFrame(rows, schema).repartition(3)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(n, int(n % 10 != 0), 0) for n in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    before, kept = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{scratch}/{name}"
        stage(spark, before, scratch).write.parquet(path)
        before = spark.read.parquet(path)
        if name != "packing":
            assert set(before.columns) == set(docs.columns)
            kept[name] = {r.doc_id for r in before.select("doc_id").collect()}
    assert kept["exact dedup"] <= kept["quality classifier"]
    copies = {5, 300, 301}
    assert len(kept["exact dedup"] & copies) == min(1, len(kept["quality classifier"] & copies))
    assert kept["source mix"] <= kept["near dedup"] <= kept["exact dedup"]
    assert len(kept["near dedup"]) > 150  # other texts have nothing in common
    filled = before.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert filled.where("n != end OR n > 4096").isEmpty()
    assert {r.doc_id for r in before.select("doc_id").collect()} == kept["source mix"]


def test_an_empty_table(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
