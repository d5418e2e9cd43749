import random

from strata.llm import toxicity
from tests.llm.rows import ODD_TEXTS, documents, sentence

# Made-up insults; the sentences around them are random syllables.
INSULTS = ["grubwit", "snotling", "mudbrain"]


def labelled(n, seed, biased=False):
    rng, texts, labels = random.Random(seed), [], []
    for i in range(n):
        words, toxic = sentence(seed * 10_000 + i, rng.randint(5, 60)).split(), int(rng.random() < 0.3)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + rng.choice(["", "s", "ish"]))
        # In biased data one group is named in most toxic texts and seldom elsewhere.
        if biased and rng.random() < (0.8 if toxic else 0.05):
            words.append("muslim")
        texts.append(" ".join(words))
        labels.append(toxic)
    return texts, labels


def test_held_out_texts_are_told_apart():
    model = toxicity.fit(*labelled(600, 1))
    texts, labels = labelled(300, 2)
    hits = [(model.score(t) >= toxicity.THRESHOLD) == bool(y) for t, y in zip(texts, labels)]
    assert sum(hits) / len(hits) > 0.97


def test_swap_penalty_frees_group_names_of_weight():
    texts, labels = labelled(600, 3, biased=True)
    neutral = ["the muslim family moved to a new house", "a muslim teacher reads to the class"]
    plain, fair = (toxicity.fit(texts, labels, penalty=p) for p in (0.0, 20.0))
    for text in neutral:
        other = text.replace("muslim", "christian")
        assert abs(fair.score(text) - fair.score(other)) < 0.3 * abs(plain.score(text) - plain.score(other))
        assert fair.score(text) < plain.score(text)


def test_odd_rows(spark):
    texts, labels = labelled(80, 4)
    docs = documents(spark, texts + ODD_TEXTS, score="int")
    marks = spark.createDataFrame([*enumerate(labels), (None, 1), (3, None), (9999, 1)], "doc_id long, toxic int")
    model = toxicity.fit_labelled(docs, marks)
    rows = toxicity.score_documents(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    by_id = {r.doc_id: r.score for r in rows}
    assert by_id[80] == by_id[81] == by_id[82]
    assert toxicity.score_documents(documents(spark, []), model).count() == 0
    nothing = toxicity.fit_labelled(docs, marks.limit(0))
    assert 0 <= nothing.score("text") <= 1


def test_the_driver_gets_weights_and_no_texts(spark, monkeypatch):
    texts, labels = labelled(80, 5)
    expected = toxicity.fit(texts, labels)
    marks = spark.createDataFrame([*enumerate(labels)], "doc_id long, toxic int")
    # Tasks load the module themselves, so only a fit in this process misses the class.
    monkeypatch.setattr(toxicity, "_Marks", None)
    model = toxicity.fit_labelled(documents(spark, texts), marks)
    assert model.bias == expected.bias and (model.weights == expected.weights).all()
