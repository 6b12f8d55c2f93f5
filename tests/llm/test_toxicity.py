import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from feedkit.llm.queries import document_toxicity
from feedkit.llm.toxicity import APART, Tokens, TokenTagger, score, score_toxicity, train
from feedkit.llm.words import Splitter

MILD_INSULTS = ["dunce", "oaf", "dullard", "ninny"]  # made up as toxic words for these tests


def made_up_documents(n=600):
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(n):
        words = [f"é{rng.randrange(300)}é" for _ in range(rng.randrange(3, 60))]
        toxic = rng.random() < 0.3
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words) + 1), rng.choice(MILD_INSULTS).upper() + rng.choice(["", "!", ","]))
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return docs, labels


def frames(spark, docs, labels):
    return (spark.createDataFrame(docs, "doc_id BIGINT, text STRING").selectExpr("*", "'x' AS toxic", "1 AS score").repartition(3),
            spark.createDataFrame(labels, "doc_id BIGINT, toxic BIGINT"))


def test_marginals_equal_those_of_all_state_sequences():
    rng = np.random.default_rng(4)
    tokens = Tokens(Splitter(lower=True, space=APART), pa.array(["a b c a b a", None, "b", "", "c c d"]))
    known = np.unique(tokens.features[tokens.features > 0])
    tagger = TokenTagger(known, rng.normal(size=(len(known) + 1, 3)), 0.3, rng.normal(size=(2, 2)), np.zeros(4))
    number = tagger.numbers(tokens.features)
    chance, steps = tagger.tag(tokens, number)
    own, before, after = (tagger.weights[number[0], k][tokens.word] for k in range(3))
    own = tagger.weights[number, 0].sum(axis=0)[tokens.word]
    want, pairs = [], np.zeros((2, 2))
    for a, b in zip(tokens.words.first[:-1], tokens.words.first[1:]):
        n, total, marginal, pair = b - a, 0.0, np.zeros(b - a), np.zeros((2, 2))
        for states in itertools.product((0, 1), repeat=n):
            points = sum(s * (0.3 + own[a + i] + (before[a + i - 1] if i else 0) + (after[a + i + 1] if i + 1 < n else 0))
                         for i, s in enumerate(states))
            weight = np.exp(points + sum(tagger.steps[s, t] for s, t in zip(states, states[1:])))
            total += weight
            marginal += weight * np.array(states)
            for s, t in zip(states, states[1:]):
                pair[s, t] += weight
        want += list(marginal / total)
        pairs += pair / total
    assert np.allclose(chance, want) and np.allclose(steps, pairs)


def test_toxic_documents_and_their_spans(spark):
    """Held-out documents are told apart, also when rows repeat, lack an id or a text."""
    docs, labels = made_up_documents()
    odd = [(5000, None), (5001, ""), (5002, " \n"), (None, "what a dunce"), (5003, "é " * 20000 + "oaf oaf"), (7, docs[7][1])]
    found = score_toxicity(*frames(spark, docs + odd, labels + [(9999, 1), (8, None)])).collect()
    assert len(found) == len(docs) + len(odd) and all(0 <= r.score <= 1 for r in found)
    truth, text = dict(labels), dict(docs + odd)
    tested = [r for r in found if r.held_out and r.doc_id in truth]
    assert len(tested) > 80 and all((r.score >= 0.5) == bool(truth[r.doc_id]) for r in tested)
    for r in tested:
        tagged = " ".join(text[r.doc_id][s.start : s.end] for s in r.spans).replace("!", "").replace(",", "").lower().split()
        assert tagged == [w for w in text[r.doc_id].lower().replace("!", "").replace(",", "").split() if w in MILD_INSULTS]
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[i].score < 0.5 and by_id[i].spans == [] for i in (5000, 5001, 5002))
    assert [(s.start, s.end) for s in by_id[5003].spans] == [(40000, 40007)]
    assert [s.start for s in by_id[None].spans] == [7]


@pytest.mark.parametrize("labels, expected", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0), ([(1, None)], 0.0)])
def test_labels_of_one_kind_give_one_score(spark, labels, expected):
    docs, labels = frames(spark, [(1, "a b"), (2, None)], labels)
    assert [(r.doc_id, r.score, r.spans) for r in score(docs, train(docs, labels)).orderBy("doc_id").collect()] == [(1, expected, []), (2, expected, [])]


def test_no_documents(spark):
    assert score_toxicity(*frames(spark, [], [(1, 1)])).collect() == []


def test_held_out_accuracy_on_the_tables(spark, data_root):
    """Labels are noisy: some toxic documents hold nothing that marks them."""
    folder = f"{data_root}/sf0.1"
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    tested = [r for r in document_toxicity(spark, folder).collect() if r.held_out and r.doc_id in truth]
    right = [r.predicted == truth[r.doc_id] for r in tested]
    caught = [r.predicted for r in tested if truth[r.doc_id]]
    assert np.mean(right) > 0.97 and np.mean(caught) > 0.85
