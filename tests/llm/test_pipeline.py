import random

import corpus_pipeline
from shelfcheck.llm.folders import written
from shelfcheck.llm.queries import table


def test_every_stage_keeps_the_columns_and_takes_effect(spark, data_dir, scratch):
    folder = data_dir + "/sf0.001"
    docs = table(spark, folder, "documents")
    columns, counts = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = written(stage(spark, docs, folder), f"{scratch}/{i}")
        counts.append(docs.count())
        if i < 4:
            assert docs.columns == columns
    assert counts[0] >= counts[1] > counts[2] >= counts[3] == counts[4]
    assert {"doc_id", "sequence_id", "offset"} <= set(docs.columns)


def made_up_documents():
    """Texts made up for the test: plain and toxic ones (with a made-up bad word), copies, near copies, a credential, odd rows."""
    rng = random.Random(5)
    text = lambda n: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    plain, toxic = [text(60) for _ in range(500)], [f"{text(20)} grumblor {text(20)} grumblorik" for _ in range(250)]
    long = text(3000)
    rows = [(i, t) for i, t in enumerate(plain + toxic)]
    rows += [(1000, plain[0]), (1001, plain[0].replace(" ", "  ")), (None, plain[1]), (1002, long), (1003, long + " end")]
    rows += [(1004, f"{text(50)} password=abcdef123 {text(5)}"), (1005, None), (1006, ""), (1007, text(60)), (1007, text(60))]
    return rows, {i: int(i >= 500) for i in range(750)}


def test_what_each_stage_removes(spark, scratch):
    rows, toxic = made_up_documents()
    # The extra columns have names that the stages use themselves.
    docs = spark.createDataFrame([(i, t, "x", len(t or ""), k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, component_id string, n_chars long, number long")
    spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    columns, left = docs.columns, []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        docs = written(stage(spark, docs, scratch), f"{scratch}/{i}")
        assert docs.columns == columns
        left.append({r.number: r for r in docs.collect()})
    clean, distinct, apart, redacted = left
    number = {i: k for k, (i, _) in enumerate(rows)}
    gone = set(range(len(rows))) - set(clean)
    assert len(gone & set(range(500, 750))) >= 240 and len(gone - set(range(500, 750))) <= 5
    copies = {number[1000], number[1001], number[None], number[1006]}
    assert set(clean) - set(distinct) == copies & set(clean)
    assert set(distinct) - set(apart) == {number[1003]}
    assert set(redacted) == set(apart) and {k for k in apart if apart[k].text != redacted[k].text} == {number[1004]}
    assert "[secret]" in redacted[number[1004]].text and "abcdef123" not in redacted[number[1004]].text
    packed = corpus_pipeline.pack_sequences(spark, docs, scratch)
    assert packed.select("doc_id").distinct().count() == len({r.doc_id for r in redacted.values()})


def test_empty_tables(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
