import os
import random

import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram
from tokenizers.pre_tokenizers import Metaspace

from feedkit.llm import piece_counts
from tests.llm.helpers import SCHEMA, documents


@pytest.fixture(scope="module")
def scored():
    return piece_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def tokenizer(scored):
    made = Tokenizer(Unigram(scored, 0, True))
    made.pre_tokenizer = Metaspace(prepend_scheme="always")
    return made


def test_counts_equal_the_tokenizer(spark, scored):
    rng = random.Random(9)
    parts = ["the", "ing", " ", " ", "  ", "\n", "été", "中", "🙂", "12", "tion", "\t", "\0", "<s>", ",", "▁", "Er", "x" * 30]
    texts = ["".join(rng.choices(parts, k=rng.choice([1, 3, 12, 200]))) for _ in range(300)] + [" ", "  a", "a ", "", None]
    rows = [(i, t, None, None, None) for i, t in enumerate(texts)] + [(1000 + r[0], *r[1:]) for r in documents()] + [(None, "no id", None, None, 5)] * 2
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS n_tokens")
    found = sorted(map(tuple, piece_counts.count_tokens(docs, scored).collect()), key=str)
    made = tokenizer(scored)
    assert found == sorted(((r[0], len(made.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows), key=str)
    assert piece_counts.count_tokens(docs.where("false"), scored).collect() == []


def test_ties_are_settled_as_the_tokenizer_does(spark):
    scored = [("<unk>", 0.0), ("▁", -1.0), *((c, -1.0) for c in "abcd"), ("ab", -2.0), ("bc", -2.0), ("abc", -3.0), ("cd", -2.0), ("bcd", -3.0), ("▁a", -2.0)]
    made, counter = tokenizer(scored), piece_counts.PieceCounter(scored)
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdz", k=rng.randrange(1, 12))) for _ in range(500)]
    made.model = Unigram(scored, 0, False)
    words = [w for w in words if "z" not in w]
    assert counter.count(words) == [len(made.encode(w).ids) for w in words]
