import random

import corpus_pipeline
from patronage.llm import stages


def test_documents_go_through_all_stages(spark, tmp_path):
    """Texts and labels are made up for the test."""
    rng, rows = random.Random(9), []
    for i in range(400):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(30, 90))]
        if i % 5 == 0:
            words.insert(5, "zonkhead")
        rows.append((i, " ".join(words), "en", f"s{i % 3}", 0))
    rows += [(1000 + i, rows[i][1] + " end", "en", "s0", 0) for i in range(1, 60)] + [(2000, None, None, None, None), (2001, "", "en", "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got and got <= {i for i in range(400) if i % 5}


def test_the_line_stage_leaves_other_columns_alone(spark):
    line = "the same line of eleven words stands in both of these texts"
    docs = spark.createDataFrame([(1, line, 7), (2, f"{line}\nmore", 8), (3, line, 9), (4, None, 10)], "doc_id long, text string, n_removed int")
    got = stages.drop_repeated_lines(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(1, line, 7), (2, "more", 8), (4, None, 10)]
