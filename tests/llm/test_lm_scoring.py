import math
import random
from collections import Counter

from footfall.llm.lm_scoring import score_documents
from tests.llm.plain import documents, words


def counts(texts):
    """How often each run of up to three words comes, and how many words there are, under the empty run."""
    seen = Counter(tuple(x[a:b]) for x in texts for b in range(len(x) + 1) for a in range(max(0, b - 3), b))
    seen[()] = sum(map(len, texts))
    return seen


def expected(texts, trusted):
    """Both models by plain counting, each without the text that it scores."""
    data = [words(t) for t in texts]
    every, good = counts(data), counts([data[i] for i in trusted])

    def loss(model, scale, x, i):
        chance = every[x[i],] / every[()]
        chance = (scale * model[x[i],] + 8 * chance) / (scale * model[()] + 8)
        for a in range(i - 1, max(-1, i - 3), -1):
            chance = (scale * model[tuple(x[a : i + 1])] + 8 * chance) / (scale * model[tuple(x[a:i])] + 8)
        return -math.log(chance)

    scores = []
    for n, x in enumerate(data):
        own = counts([x])
        models = [{k: model[k] - own[k] * out for k in own} for model, out in ((good, n in trusted), (every, True))]
        scale = models[0][()] / models[1][()] if x else 0
        scores.append(sum(loss(models[0], 1, x, i) - loss(models[1], scale, x, i) for i in range(len(x))) / len(x) if x else None)
    return scores


def test_same_scores_as_plain_counting(spark, many_parts):
    dice = random.Random(4)
    texts = [None, "", " \n", "é"] + ["".join(dice.choices("abc é", k=dice.randint(1, 60))) for _ in range(80)]
    trusted = list(range(0, 60, 3))
    labels = spark.createDataFrame([(i,) for i in [*trusted, None, 10**9, 3]], "doc_id long")
    got = score_documents(documents(spark, texts), labels).orderBy("row.doc_id").collect()
    for r, want in zip(got, expected(texts, trusted), strict=True):
        assert r.loss_difference is None if want is None else abs(r.loss_difference - want) < 1e-5


def test_tells_unseen_documents_apart(spark):
    dice = random.Random(9)
    verse = lambda: " ".join(dice.choices(["the", "tide", "turns", "over", "grey", "stones", "again"], k=60))
    noise = lambda: " ".join(dice.choices(["x9#", "|", "$$", "q7", "%%"], k=60))
    texts = [verse() if i % 2 else noise() for i in range(200)]
    labels = spark.createDataFrame([(i,) for i in range(1, 100, 2)], "doc_id long")
    got = {r.row.doc_id: r.loss_difference for r in score_documents(documents(spark, texts), labels).collect()}
    assert max(got[i] for i in range(101, 200, 2)) < min(got[i] for i in range(100, 200, 2))


def test_tells_order_of_words_apart(spark):
    dice = random.Random(5)
    names = [f"word{i}" for i in range(30)]
    # Made-up texts of the same words: each follows the one before it, or they come in any order.
    texts = [" ".join(names[i:] + names[:i]) if i % 2 else " ".join(dice.sample(names, 30)) for i in range(60)]
    labels = spark.createDataFrame([(i,) for i in range(1, 30, 2)], "doc_id long")
    got = {r.row.doc_id: r.loss_difference for r in score_documents(documents(spark, texts), labels).collect()}
    assert max(got[i] for i in range(31, 60, 2)) + 0.5 < min(got[i] for i in range(30, 60, 2))


def test_no_documents_null_ids_and_clashing_columns(spark):
    labels = spark.createDataFrame([(1,)], "doc_id long")
    assert score_documents(documents(spark, []), labels).count() == 0
    docs = documents(spark, ["a", "b"], [None, None]).selectExpr("*", "1 as id", "2 as part", "3 as n_bytes")
    assert [tuple(r) for r in score_documents(docs, labels.limit(0)).select("row.id", "row.part", "n_bytes").collect()] == [(1, 2, 1)] * 2
