"""The pipeline's stages over the small tables."""

import os
import random

import corpus_pipeline
from aerolume.llm.quality import quality_verdicts
from aerolume.llm.queries import trusted_documents


def test_stages_chain_and_keep_good_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.good_quality(spark, docs, folder)
    assert good.columns == docs.columns
    kept = quality_verdicts(docs, trusted_documents(spark, folder)).where("kept").select("doc_id").distinct()
    assert good.select("doc_id").distinct().exceptAll(kept).count() == 0
    out = corpus_pipeline.run(spark, folder)
    assert out.where("tokens > capacity").count() == 0 and out.count() > 0


def text_of(seed, n=80):
    draw = random.Random(seed)
    return " ".join(f"{draw.choice('bdfgklmnprst')}{draw.choice('aeiou')}{draw.choice('lmnrst')}{draw.randrange(40)}" for _ in range(n))


def test_missing_and_repeated_ids_pass_through_every_stage(spark, tmp_path):
    # Made-up texts, a made-up credential and a made-up benchmark item.
    secret = "a1b2c3d4e5f6a7b8c9d0e1f2"
    item = text_of(500, 30)
    rows = [
        (None, text_of(1)), (None, text_of(1)), (None, f'{text_of(2)} token = "{secret}"'), (None, "too short"), (None, f"{text_of(3)} {item}"),
        (7, text_of(4)), (7, "short too"), (7, f'{text_of(5)} token = "{secret}"'), (7, f"{text_of(6)} {item}"), (8, text_of(4) + " end"), (None, None),
        (9, text_of(9)), (9, text_of(9)),
    ]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(8, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = [rows[k] for k in (0, 1, 2, 4, 5, 7, 8, 9, 11, 12)]
    expected = {
        "quality rules": left,
        "near duplicates": [r for k, r in enumerate(left) if k in (0, 2, 3, 5, 6, 7, 8)],
        "benchmark decontamination": [r for k, r in enumerate(left) if k in (0, 2, 5, 7, 8)],
    }
    expected["secret scans"] = [(i, t.replace(secret, "<secret>")) for i, t in expected["benchmark decontamination"]]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = f"{folder}/{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert sorted(map(tuple, docs.collect()), key=str) == sorted(expected[name], key=str), name


def test_no_documents_pass_through_every_stage(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
