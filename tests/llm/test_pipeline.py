"""The corpus pipeline on small invented documents."""

import random

import corpus_pipeline


def test_repeated_rows_stay_once(spark, scratch):
    r = random.Random(8)
    texts = [" ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(6)]
    # made up: document 1, one without an id and one without text came twice, and 3 is a near copy of 2
    rows = [(1, texts[0])] * 2 + [(3, texts[1] + " end"), (2, texts[1]), (4, texts[2])] + [(None, texts[3])] * 2 + [(5, None)] * 2
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    kept = corpus_pipeline.drop_near_copies(spark, docs, scratch).collect()
    assert sorted((x["doc_id"] or 0, x["text"]) for x in kept if x["text"]) == [(0, texts[3]), (1, texts[0]), (2, texts[1]), (4, texts[2])]
    assert len(kept) == 5
    found = corpus_pipeline.run(spark, scratch).where("start = 0").collect()
    assert sorted(x["doc_id"] or 0 for x in found) == [0, 1, 2, 4, 5]
