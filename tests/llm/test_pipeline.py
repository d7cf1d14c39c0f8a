"""The whole corpus pipeline on invented rows, odd ones included."""

import random

import corpus_pipeline
from metaloom.llm import decontaminate, quality

WORDS = "the of and river stone house letter morning winter garden paper window bridge music".split()


def text(seed, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(n)).capitalize() + "."


def junk(seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS).upper() + rng.choice(["!!", "$$$"]) for _ in range(60))


def tables(spark, folder):
    item = text("item", 40)
    rows = [(i, text(i)) for i in range(60)] + [(i, junk(i)) for i in range(60, 100)]
    # Repeated and null ids, whose rows differ: good, poor, copied, nearly copied and contaminated ones.
    rows += [(1, junk("a")), (2, text("b") + " " + item), (None, text("c")), (None, junk("d")), (None, text("e") + " " + item),
             (None, text("c")), (3, text(3) + " more"), (3, text("f")), (200, None), (201, ""), (202, text("long", 9000))]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    documents = spark.createDataFrame([(i, t, None if i == 5 else "en", "web", len(t or "")) for i, t in rows], schema)
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60)) for i in range(100)], "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([("q", item), (None, None)], "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return rows, documents


def test_rows_are_judged_by_their_own_text(spark, scratch):
    rows, documents = tables(spark, scratch)
    read = lambda name: spark.read.parquet(f"{scratch}/{name}.parquet")
    kept = {(r.doc_id, r.text) for r in quality.drop_poor(documents, read("labels")).collect()}
    assert {r for r in rows if r[1] and r[1][0].isupper() and r[1][1].islower()} <= kept
    assert not {(1, junk("a")), (None, junk("d")), *((i, junk(i)) for i in range(60, 100))} & kept
    kept = decontaminate.drop_contaminated(documents, read("benchmark"))
    assert kept.columns == documents.columns
    assert (sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
            == sorted((r for r in rows if text("item", 40) not in (r[1] or "")), key=str))


def test_whole_pipeline(spark, scratch):
    tables(spark, scratch)
    placed = corpus_pipeline.run(spark, scratch).collect()
    ids = {r.doc_id for r in placed}
    assert set(range(60)) <= ids and not set(range(60, 100)) & ids and {None, 202} <= ids


def test_pipeline_of_empty_tables(spark, scratch):
    _, documents = tables(spark, f"{scratch}/full")
    documents.limit(0).write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{scratch}/full/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
