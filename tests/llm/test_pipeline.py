"""The pipeline's stages on made-up documents with one fault each."""

import numpy as np

import corpus_pipeline


def test_each_stage_takes_its_own_documents(spark, tmp_path):
    rng = np.random.default_rng(8)

    def text(n):
        return " ".join("".join(rng.choice(list("abcdefghijklmnop"), rng.integers(2, 9))) for _ in range(n))

    insult = "zorgnak"
    clean = [text(80) for _ in range(300)]
    toxic = [f"{text(30)} {insult} {text(30)}" for _ in range(60)]
    item, passage = text(25), text(60)
    rows = list(enumerate(clean)) + [(1000 + i, t) for i, t in enumerate(toxic)]
    rows += [(2000, clean[0]), (2001, clean[1].upper()), (2002, clean[0])]
    rows += [(3000, f"{text(50)} {passage} {text(50)}"), (3001, f"{text(50)} {passage} {text(50)}")]
    rows += [(4000, f"{text(50)} {item.upper()} {text(50)}"), (5000, None), (5001, ""), (None, text(70)), (None, None)]
    rows += [rows[5]]
    docs = [(i, t, "en", None, len(t or "")) for i, t in rows]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 1000)) for i, _ in rows[:340]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.schema.simpleString() == "struct<" + schema.replace(" ", ":").replace(",:", ",") + ">"
        left[name] = [(r["doc_id"], r["text"]) for r in docs.collect()]
    ids = {name: sorted(i for i, _ in rows if i is not None) for name, rows in left.items()}
    assert ids["toxicity"] == sorted(i for i, _ in rows if i is not None and not 1000 <= i < 2000)
    # Empty texts and copies fall together; the smallest id stays.
    assert ids["near-duplicates"] == [*range(300), 3000, 3001, 4000, 5000]
    assert ids["repeated passages"] == ids["near-duplicates"]
    cut = dict(left["repeated passages"])
    # The first copy of a passage stays, the next goes.
    assert passage in cut[3000] and passage[20:60] not in cut[3001] and len(cut[3001]) > 200 and cut[7] == clean[7]
    assert ids["benchmark leaks"] == [*range(300), 3000, 3001, 5000]
    assert len(left["benchmark leaks"]) == 304
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces.where("start = 0").count() == 304
