"""The pipeline from end to end, on rows made up for the test."""

import os
import random

import corpus_pipeline
from eventflow.llm import tokens

DATA = os.environ["TEST_DATA_DIR"]


def test_documents_pass_all_stages(spark, tmp_path):
    labels = spark.read.parquet(f"{DATA}/sf0.01/labels.parquet")
    given = spark.read.parquet(f"{DATA}/sf0.01/documents.parquet")
    benchmark = spark.read.parquet(f"{DATA}/sf0.01/benchmark.parquet")
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    prose = lambda n: " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))
    item = max(benchmark.collect(), key=lambda r: len(r["text"] or ""))["text"]
    first, second, third = prose(60), prose(60), prose(60)
    # Made up: copies, a shared id, a test passage, an address, no text, and clashing column names.
    rows = [(10 ** 6, first), (10 ** 6 + 1, first), (10 ** 6 + 2, second), (10 ** 6 + 2, third), (10 ** 6 + 3, item),
            (10 ** 6 + 4, prose(40) + " someone@example.org"), (10 ** 6 + 5, None), (None, prose(50))]
    extra = spark.createDataFrame([(i, t, "en", "test", 0) for i, t in rows], given.schema)
    docs = given.union(extra).selectExpr("*", "'a' AS toxicity", "'b' AS contamination", "'c' AS kept_id")
    for name, table in {"documents": docs, "labels": labels, "benchmark": benchmark}.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    texts = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        kept.write.parquet(f"{tmp_path}/kept-{name}")
        kept = spark.read.parquet(f"{tmp_path}/kept-{name}")
        texts[name] = [(r["doc_id"], r["text"], r["toxicity"], r["contamination"]) for r in kept.collect()]
    mine = {(i, t) for i, t, *_ in texts["personal_data"] if i is None or i >= 10 ** 6}
    assert {(10 ** 6, first), (10 ** 6 + 2, second), (10 ** 6 + 2, third)} <= mine
    assert not {10 ** 6 + 1, 10 ** 6 + 3} & {i for i, _ in mine} and None in {i for i, _ in mine}
    assert next(t for i, t in mine if i == 10 ** 6 + 4).endswith(" <EMAIL>")
    assert {(a, b) for *_, a, b in texts["personal_data"]} == {("a", "b")}

    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    tokenizer = tokens.load_tokenizer(None)
    assert packed["length"].sum() == sum(len(tokenizer.encode(t)) + 1 for _, t, *_ in texts["personal_data"])
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048
