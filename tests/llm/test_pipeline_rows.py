"""Pipeline stages on unusual rows: no id, repeated ids and columns named like an operator's own."""

import random

import corpus_pipeline


def prose(random_, n):
    return " ".join("".join(random_.choice("abcdefgh") for _ in range(random_.randint(2, 7))) for _ in range(n))


def test_unusual_rows_pass_through_each_stage(spark, tmp_path):
    r = random.Random(14)
    good, item = [prose(r, 60) for _ in range(6)], prose(r, 40)
    rows = [(1, good[0]), (1, good[0]), (2, good[0]), (3, good[1]), (3, good[2]), (None, good[3]), (4, "too short"), (5, f"{good[4]} {item} {good[5]}")]
    docs = spark.createDataFrame([(*row, 7, 8, "x") for row in rows], "doc_id long, text string, kept_id long, leaking_id long, found_in string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = []
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        left.append(sorted(((d.doc_id, d.text) for d in docs.collect()), key=repr))
        assert docs.columns == ["doc_id", "text", "kept_id", "leaking_id", "found_in"]
    clean = [row for row in rows if row[0] != 4]
    once = [row for row in dict.fromkeys(clean) if row[0] != 2]
    assert left == [sorted(x, key=repr) for x in (clean, once, once[:-1], once[:-1])]
