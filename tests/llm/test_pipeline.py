"""All documents, addresses and labels in this file are made up for the test."""

import random

import corpus_pipeline as pipeline


def made_up_documents():
    """Forty prose documents, odd copies of some, and forty of junk."""
    rng = random.Random(0)
    words = "river stone garden winter letter morning village quiet market bridge silver evening harbour story".split()
    prose = {i: " ".join(rng.choice(words) for _ in range(60)) + "." for i in range(40)}
    prose[3] += " Write to ana@mail.example.com soon."
    junk = {i: " ".join(f"#{rng.randrange(10**6)}|$" for _ in range(40)) for i in range(100, 140)}
    copies = [(50, prose[5]), (51, prose[5].upper()), (6, prose[6])]
    return prose, junk, [*prose.items(), *junk.items(), *copies]


def test_documents_pass_every_stage(spark, tmp_path):
    prose, junk, texts = made_up_documents()
    rows = [(i, t, "en", f"s{i % 2}", len(t), "mine", 7) for i, t in texts]
    # Two columns share their names with what stages compute.
    schema = "doc_id long, text string, lang string, source string, n_chars long, first string, size long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i in prose), 0) for i in [*prose, *junk]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    good = pipeline.good_documents(spark, docs, str(tmp_path))
    assert good.columns == docs.columns
    assert set(prose) <= {r.doc_id for r in good.collect()} <= {*prose, 50, 51}

    wanted = docs.where("doc_id < 100")
    distinct = pipeline.distinct_documents(spark, wanted, str(tmp_path))
    assert distinct.columns == docs.columns
    assert sorted(r.doc_id for r in distinct.collect()) == sorted(prose)

    clean = {r.doc_id: r.text for r in pipeline.without_private_data(spark, wanted, str(tmp_path)).collect()}
    assert clean[3] == prose[3].replace("ana@mail.example.com", "<email>") and clean[4] == prose[4]

    pieces = pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} <= set(prose) and len({r.doc_id for r in pieces}) > 30
    assert all(len(r.ids) == 4 * r.length for r in pieces)


def test_own_columns_keep_their_values(spark, tmp_path):
    """Columns named like computed ones come back unchanged, null texts and sources included."""
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = [(i, None if i == 3 else f"A quiet morning by river {i}.", None if i == 4 else "s", -1.5, "x", "y", "z") for i in range(1, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, score double, size string, copies string, held_out string")
    for stage in (pipeline.good_documents, pipeline.mixed_sources):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.count() and {tuple(r) for r in kept.collect()} <= set(rows)


def test_no_documents(spark, tmp_path):
    docs = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], docs).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
