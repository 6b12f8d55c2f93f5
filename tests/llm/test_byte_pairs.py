import hashlib
import os
import random

import numpy as np
import pytest

from feedkit.llm import byte_pairs
from tests.llm.helpers import SCHEMA


@pytest.fixture(scope="module")
def vocabulary(spark):
    return byte_pairs.Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def texts():
    rng = random.Random(4)
    parts = ["the", " of", "'ll", "'", "l", "  ", "\n\n", " \t", "été", "123", "!?", " ...", "中文", "🙂", " ", "x" * 30, " "]
    return ["".join(rng.choices(parts, k=rng.choice([1, 5, 80, 400, 1500]))) for _ in range(80)] + [
        "", None, "a" * 3000, " " * 3000, "it's" * 700, "<|endoftext|>", ("a" * 300 + " ") * 9, "\n" * 200 + "x" * 400]


def test_chunked_encoding_equals_encoding_whole_texts(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(byte_pairs, "CHUNK", 200)
    rows = [(i if i % 9 else None, t, None, None, None) for i, t in enumerate(texts())] * 2
    found = byte_pairs.round_trip(spark.createDataFrame(rows, SCHEMA), vocabulary).collect()
    encoding = vocabulary.encoding()

    def expected(doc_id, text):
        ids = np.array(encoding.encode_ordinary(text or ""), dtype="<u4")
        return doc_id, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()

    assert sorted(map(tuple, found), key=str) == sorted((expected(r[0], r[1]) for r in rows), key=str)


def test_empty_table_and_other_columns(spark, vocabulary):
    docs = spark.createDataFrame([(1, "a b", None, None, 3)], SCHEMA).selectExpr("*", "1 AS ids", "2 AS digest", "3 AS start")
    assert byte_pairs.round_trip(docs, vocabulary).first().n_tokens == 2
    assert byte_pairs.round_trip(docs.where("false"), vocabulary).collect() == []
