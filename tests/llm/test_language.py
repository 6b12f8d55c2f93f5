import random

from feedkit.llm import language
from tests.llm.helpers import SCHEMA

# Made-up languages: each has its own syllables, with some in common.
SYLLABLES = {"aa": "ka lo mi ren tu sha".split(), "bb": "ка ло été ñu mi vro".split(), "cc": "pfe schu mi ung zer lo".split()}


def corpus(n=400):
    rng = random.Random(2)
    rows = []
    for i in range(n):
        lang = rng.choice(sorted(SYLLABLES))
        text = " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(8, 40)))
        rows.append((i, text, lang if i % 7 else None, "s", len(text)))
    return rows, {r[0]: r for r in rows}


def test_held_out_documents_are_recognised(spark):
    import zlib

    rows, _ = corpus()
    truth = {i: next(k for k, v in SYLLABLES.items() if all(any(s in w for s in v) for w in t.split())) for i, t, *_ in rows}
    found = language.identify_languages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    held = [r for r in found if r.held_out]
    assert len(held) > 50 and sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.98 * len(held)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    rows, _ = corpus(40)
    odd = [(None, "ka lo ren", "aa", None, 9), (100, None, "aa", None, None), (101, "", "aa", None, 0),
           (102, "12 !? ¿", "bb", None, 7), (103, "É", None, None, 1), (104, "pfe schu " * 30_000, None, None, 1)]
    docs = spark.createDataFrame(rows + odd + odd[-1:], SCHEMA).selectExpr("*", "1 AS letters", "2 AS lang_pred")
    found = language.identify_languages(docs).collect()
    assert len(found) == 47
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[i].lang_pred == "und" and by_id[i].score == 0 for i in (100, 101, 102))
    assert by_id[103].lang_pred != "und" and by_id[104].lang_pred == "cc" and by_id[None].lang_pred == "aa"
    kept = language.in_known_language(docs)
    assert kept.columns == docs.columns and kept.count() == 44
    assert language.identify_languages(docs.where("false")).collect() == []
    nothing_known = language.identify_languages(docs.withColumn("lang", docs.lang.substr(9, 1)).where("doc_id = 103")).first()
    assert nothing_known.lang_pred in ("und", "")


def test_texts_in_no_known_language_are_rejected(spark):
    rows, _ = corpus()
    strange = [(1000, "การทดสอบ " * 20, None, "s", 180), (1001, "\u4e00\u4e8c\u4e09" * 50, None, "s", 150)]
    docs = spark.createDataFrame(rows + strange, SCHEMA)
    assert {r.doc_id for r in language.in_known_language(docs).collect()} == {r[0] for r in rows}
    unlabelled = docs.withColumn("lang", docs.lang.substr(1, 0)).selectExpr("doc_id", "text", "nullif(lang, '') AS lang")
    assert language.in_known_language(unlabelled).count() == len(rows) + 2
