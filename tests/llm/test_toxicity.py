import random

from patronage.llm import toxicity

# Texts and insults are made up for the test.
PLAIN = [f"w{i}" for i in range(300)]
RUDE = ["blarghead", "blarghface", "you zonk"]


def make(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = rng.choices(PLAIN, k=rng.randint(3, 80))
        toxic = int(i % 5 == 0)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(RUDE))
        rows.append((i, " ".join(words), toxic, "other"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, feature string")


def test_model_finds_toxic_texts_it_has_not_seen(spark):
    seen, new = make(spark, 1500, 1), make(spark, 400, 2)
    labels = seen.select("doc_id", "toxic").unionAll(spark.createDataFrame([(None, 1), (3, None), (999_999, 1)], "doc_id long, toxic int"))
    model = toxicity.train(seen.drop("toxic"), labels)
    assert model == toxicity.train(seen.drop("toxic").repartition(5), labels)
    assert len(model) < 200
    rows = new.select("toxic", toxicity.toxicity(model).alias("score")).collect()
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in rows) >= 0.98 * len(rows)


def test_odd_texts_have_a_score(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b"), (4, "you zonk " * 50_000)], "doc_id long, text string")
    for model in ({}, {toxicity.BIAS: -1.0, 5: 2.0}):
        scores = [r[0] for r in docs.select(toxicity.toxicity(model)).collect()]
        assert scores[0] == scores[1] and all(0 <= s < 0.5 for s in scores[:3])
    assert toxicity.train(docs.limit(0), docs.selectExpr("doc_id", "1 AS toxic")) == {}
    assert docs.limit(0).select(toxicity.toxicity({})).count() == 0
