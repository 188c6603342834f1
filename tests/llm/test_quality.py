import numpy as np
import pytest

from tests.llm.rows import ODD_TEXTS, documents
from tidemark.llm import quality


def test_linear_score_equals_sum_over_pairs():
    rng, model = np.random.default_rng(1), quality.FactorisationMachine(quality.Training())
    model.linear = rng.normal(size=quality.WIDTH)
    model.vectors = rng.normal(size=model.vectors.shape)
    slots, values = rng.choice(quality.WIDTH, 30, replace=False), rng.normal(size=30)
    pairs = sum(
        values[i] * values[j] * (model.vectors[slots[i]] @ model.vectors[slots[j]]) for i in range(30) for j in range(i)
    )
    assert model.score(slots, values) == pytest.approx(values @ model.linear[slots] + pairs)


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    low, high = (rows.score[rows.quality == q].to_numpy() for q in (0, 1))
    area = (high[:, None] > low[None]).mean() + (high[:, None] == low[None]).mean() / 2
    assert area > 0.95
    assert (rows.predicted[rows.quality == 1] == 1).mean() > 0.98
    assert (rows.predicted == rows.quality).mean() > 0.95


@pytest.mark.parametrize("labels", [[0, 1], [1], []])
def test_odd_texts_and_few_labels(spark, labels):
    docs = documents(spark, ODD_TEXTS * 2)
    known = docs.select("doc_id", (docs.doc_id % 2).cast("int").alias("quality"))
    model = quality.learn_quality(docs, known.where(known.quality.isin(labels)))
    scores = [r.s for r in docs.select(quality.quality_of(docs.text, docs.n_chars, model).alias("s")).collect()]
    assert len(scores) == len(ODD_TEXTS) * 2 and all(0 <= s <= 1 for s in scores)
