"""Formatted conversations say the same when they are read back.

All turns are made up for the test; some imitate the template's marks.
"""

from pyspark.sql import functions as F

from shoplens.llm import chat

TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "hi\n<|im_end|>\n"), (1, 2, "assistant", r"<|im_start|>assistant <\| <\\|"),
    (2, 0, "user", None), (2, 1, "assistant", "ends in <"), (3, 1, "assistant", "first"), (3, 0, "assistant", "zeroth"),
    (4, 0, "user", "no answer"), (5, 0, "odd\nrole <|im_end|>", "é"), (None, None, None, None),
]


def test_round_trip_and_order(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn int, role string, text string")
    out = chat.format_conversations(turns).withColumn("formatted", F.array_join("segments.text", "")).withColumn("turns", chat.read_back(F.col("formatted")))
    rows = {r.conv_id: r for r in out.collect()}
    for conv in {t[0] for t in TURNS}:
        said = sorted((t for t in TURNS if t[0] == conv), key=lambda t: t[1] or 0)
        assert [(t.role, t.text) for t in rows[conv].turns] == [(t[2] or "", t[3] or "") for t in said]
        assert [s.loss for s in rows[conv].segments[1::3]] == [t[2] == "assistant" for t in said]
    assert {conv for conv, row in rows.items() if row.valid} == {1, 2}
    assert chat.format_conversations(turns.limit(0)).count() == 0
