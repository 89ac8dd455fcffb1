"""The stages in a row: each one's decisions hold in what the next one gets."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda n: " ".join(f"the w{rng.randint(0, 3000)} of" for _ in range(n))
    shared = "This very line stands at the end of many documents."
    texts = [f"{prose(60)}\n{shared}" for _ in range(30)]
    texts += [texts[0], texts[1].replace(" of", " off", 1), "too short", None, "# " * 90]
    rows = [(i, t, "en", f"s{i % 3}", 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    names, counts, seen = docs.columns, [], {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = seen[name] = spark.read.parquet(f"{tmp_path}/{name}")
        counts.append(docs.count())
        assert name == "packing" or docs.columns == names
    assert counts[:3] == [32, 32, 30]
    assert sum(shared in r.text for r in seen["line dedup"].collect()) == 1
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    mixed = {r.doc_id for r in seen["mixing"].collect()}
    assert {r.doc_id for r in packed} == mixed <= set(range(30))


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
