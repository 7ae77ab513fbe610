"""The stages in a row, on a small folder of made-up documents with odd rows."""

import random

import corpus_pipeline
from shoplens.llm.storage import stored

WORDS = [a + b for a in ("ka", "lo", "mi", "zu") for b in ("ra", "ne", "so", "vi", "um")]


def passage(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_pipeline(spark, tmp_path):
    item = passage(7, 30)
    rows = [(i, passage(1000 + i, 60), "xx" if i % 5 else None, f"s{i % 3}", "a") for i in range(120)]
    rows += [(200, rows[0][1], None, None, "b"), (200, rows[0][1], None, None, "b"), (201, None, "xx", "s1", None), (202, "", None, "s1", "c")]
    rows += [(203, f"{passage(8, 50)} {item}", "xx", "s2", "d"), (None, passage(9, 50), "xx", "s0", "e")]
    schema = "doc_id long, text string, lang string, source string, Shard string"
    for name, table in (("documents", spark.createDataFrame(rows, schema)), ("benchmark", spark.createDataFrame([("q", item)], "item_id string, text string"))):
        table.write.parquet(f"file://{tmp_path}/{name}.parquet")

    docs = spark.read.parquet(f"file://{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert after.columns == docs.columns
        docs = after
        kept.append({(r.doc_id, r.text) for r in docs.collect()})
    clean = {r[:2] for r in rows if r[0] is None or r[0] < 200}
    assert kept[0] == {r[:2] for r in rows if r[1]}
    assert clean <= kept[1] and not any(d == 200 for d, _ in kept[1])
    assert kept[2] == kept[1] - {(203, rows[-2][1])}

    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "text", "lang", "source", "shard", "slot"} == set(out.columns)
    assert {(r.doc_id, r.text) for r in out.collect()} <= clean
    assert out.count() > 60
