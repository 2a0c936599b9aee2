"""Parsing and scaling of stored embedding vectors."""

import math

from newsprism.operators.features import l2_normalize
from newsprism.sources.vectors import parse_vector_text


def test_vectors_of_any_width_parse(spark):
    wide = "[" + ", ".join(["-1.5e-03"] * 3072) + "]"
    texts = [wide, wide[:-9], "[0.1,\n0.2]", "[]", " [ ] ", "[1,]", "[1 2]", "[a]", "1,2", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i INT, t STRING")
    found = {r.i: r.v for r in df.select("i", parse_vector_text("t").alias("v")).collect()}
    assert found[0] == [-0.0015] * 3072
    assert found[2] == [0.1, 0.2]
    assert found[3] == found[4] == []
    assert all(found[i] is None for i in (1, 5, 6, 7, 8, 9))


def test_unit_length(spark):
    df = spark.createDataFrame([(1, [3.0, 4.0]), (2, [0.0, 0.0]), (3, [1.0] * 2048)], "i INT, vector ARRAY<DOUBLE>")
    found = {r.i: r.vector for r in l2_normalize(df).collect()}
    assert found[1] == [0.6, 0.8] and found[2] == [0.0, 0.0]
    assert math.isclose(found[3][0], 2048**-0.5)
