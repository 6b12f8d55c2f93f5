import hashlib
import random

import corpus_pipeline
from tests.llm.helpers import SCHEMA, prose


def test_each_stage_takes_what_it_should(spark, out_dir):
    """Made-up documents, one of each kind that a stage drops or shortens."""
    rng = random.Random(4)
    clean = [prose(rng, 120) for _ in range(60)]
    passage, item = prose(rng, 70), prose(rng, 25)
    texts = {k: " ".join(w) for k, w in enumerate(clean)}
    texts[100] = " ".join([*clean[3][:60], "changed", *clean[3][61:]])
    texts[101] = " ".join(clean[5])
    texts[102], texts[103] = (" ".join(prose(rng, 50) + passage) for _ in range(2))
    texts[104] = " ".join(prose(rng, 80) + item + prose(rng, 80))
    texts[105], texts[106], texts[107] = "\u4e00\u4e8c\u4e09" * 50, "12 34", None
    rows = [(k, t, "en" if k < 105 else None, "made-up", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id BIGINT, text STRING").write.parquet(f"{out_dir}/benchmark.parquet")
    want = {k: t for k, t in texts.items() if k < 60 or k == 102} | {103: " ".join(texts[103].split()[:50])}
    found = {r.doc_id: r.text_sha256 for r in corpus_pipeline.run(spark, out_dir).collect()}
    assert found == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in want.items()}
