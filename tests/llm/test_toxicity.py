import random

import numpy as np
import pyarrow as pa

from shelfcheck.llm import toxicity as T


def corpus(n, seed):
    """Texts made up for the test; marked ones hold an ending of a made-up bad word."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        plain = {0: "the of and", 1: "der und das"}[i % 2].split() + [f"w{rng.randrange(300)}" for _ in range(40)]
        bad = i % 3 == 0
        if bad:
            plain[rng.randrange(4, 40)] = "grumblor" + rng.choice(["a", "ik", "sen", ""])
        rows.append((i, " ".join(plain), int(bad)))
    return rows


def test_held_out_accuracy_and_filter(spark):
    rows = corpus(900, 1)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(9001, None, None), (9002, "", "y"), (9003, "word " * 60_000, "z"), (None, "no id", "z")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y if i % 50 else None) for i, _, y in rows], "doc_id long, toxic int")
    model = T.train(docs, labels)
    got = {r.doc_id: r for r in T.toxicity(docs, model).collect()}
    held = [(got[i].predicted, y) for i, _, y in rows if got[i].held_out]
    assert len(held) > 100 and np.mean([p == y for p, y in held]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values()) and not got[None].held_out and len(got) == 904
    left = {r.doc_id: r for r in T.without_toxic(docs, model).collect()}
    assert set(left) == {i for i, r in got.items() if not r.predicted}
    assert got[9001].score == got[9002].score and left[9001].text is None
    assert T.toxicity(docs.limit(0), model).count() == 0


def test_without_both_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    assert T.train(docs, spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")) is None
    assert T.without_toxic(docs, None).count() == 2


def test_texts_do_not_reach_into_each_other():
    model = T.Classifier.new()
    texts = ["one two", "", "three", "four five six seven"]
    together = model.logits(T.Words.of(pa.array(texts)))
    assert np.allclose(together, [model.logits(T.Words.of(pa.array([t])))[0] for t in texts], atol=1e-5)


def plain_logits(model, texts):
    """Convolution and max pooling word by word."""
    out = []
    for text in texts:
        features = T.word_features(text.split())[0] if text.split() else np.zeros((0, 3), int)
        vectors = [model.embedding[f].sum(axis=0) for f in features] + [np.zeros(T.SIZE)] * max(T.WIDTHS)
        value = float(model.shift[0])
        for n, w in enumerate(T.WIDTHS):
            for f in range(T.FILTERS):
                found = [sum(vectors[i + k] @ model.filters[w][k][:, f] for k in range(w)) for i in range(max(1, len(features)))]
                at = n * T.FILTERS + f
                value += max(0, max(found) + model.bias[at]) * model.output[at]
        out.append(value)
    return np.array(out)


def test_scores_and_one_training_step_equal_plain_loops():
    texts, labels = ["one two three", "", "four one five six seven", "two"], np.array([1, 0, 0, 1], np.float32)
    model, before = T.Classifier.new(), T.Classifier.new()
    for m in (model, before):
        m.embedding, m.filters = m.embedding.astype(float), {w: f.astype(float) for w, f in m.filters.items()}
        m.bias, m.output, m.shift = m.bias + 0.01, m.output.astype(float), m.shift.astype(float)
    assert np.allclose(before.logits(T.Words.of(pa.array(texts))), plain_logits(before, texts), atol=1e-5)
    assert np.allclose(before.logits(T.Words.of(pa.array([f" \n{t}\t" for t in texts]))), plain_logits(before, texts), atol=1e-5)

    def loss():
        z = plain_logits(before, texts)
        return np.mean(np.log1p(np.exp(z)) - labels * z)

    model.fit(texts, labels, epochs=1)
    checked = 0
    for new, old in zip(model._parts(), before._parts()):
        moved = np.argwhere(np.abs(new - old) > 1e-4)
        assert len(moved)
        for place in map(tuple, moved[:: max(1, len(moved) // 12)]):
            step = (old[place] - new[place]) / 0.08  # the step is g / sqrt(0.001 + g * g), times the rate
            kept = old[place]
            old[place] = kept + 1e-5
            up = loss()
            old[place] = kept - 1e-5
            slope = (up - loss()) / 2e-5
            old[place] = kept
            assert abs(step - slope / np.sqrt(1e-3 + slope * slope)) < 0.02, (new.shape, place, step, slope)
            checked += 1
    assert checked > 40


def test_long_texts_are_learned_from_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(T, "SHARE", 700)
    rows = corpus(1500, 2)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string").selectExpr("doc_id", "concat(text, ' ', repeat('x', 20000)) AS text")
    model = T.train(docs, spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
    assert model is not None
    fresh = corpus(300, 4)
    scores = model.scores(pa.array([f"{t} {'x' * 20_000}" for _, t, _ in fresh]))
    assert np.mean([(s >= 0.5) == y for s, (_, _, y) in zip(scores, fresh)]) > 0.95


def test_packed_words_score_like_texts():
    model, texts = T.Classifier.new(), ["one two", "", "three", "four one six seven", ""]
    words = T.Words.of(pa.array(texts))
    assert np.allclose(model.logits(T.Words.unpacked(words.packed())), model.logits(words), atol=1e-5)
