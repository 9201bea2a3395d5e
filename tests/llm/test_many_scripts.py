"""Language filters and toxicity scores beyond a few Latin languages.  All texts are made up for the tests."""

import random

import pyarrow as pa

from framelake.llm import language_id, toxicity


def test_seventy_languages(spark):
    rng = random.Random(2)
    words = {f"l{k:02}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8))) for _ in range(40)] for k in range(70)}
    text = lambda lang: " ".join(rng.choices(words[lang], k=30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(sorted(words) * 12)]
    filters = language_id.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert len(filters.languages) == 70
    found, _ = language_id.identify(filters, pa.array([text(lang) for lang in sorted(words)]))
    assert [filters.languages[k] for k in found] == sorted(words)


def scores(spark, texts, labels, asked):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    model = toxicity.fit(docs, spark.createDataFrame([(i, x) for i, x in enumerate(labels) if x is not None], "doc_id bigint, toxic int"))
    return [r.score for r in toxicity.score(spark.createDataFrame(list(enumerate(asked)), "doc_id bigint, text string").coalesce(1), model).collect()]


def test_words_late_in_a_run_count(spark):
    rng = random.Random(6)
    for letters, insult, blank in (("的一是不了人我在有他这中大来上国", "白痴蠢货", ""), ("абвгдежзиклмнопр", "придурок", ""), ("abcdefghiklmnopr", "moron", " ")):
        words = ["".join(rng.choices(letters, k=5)) for _ in range(30)]
        clean = lambda: blank.join(rng.choices(words, k=12))
        texts = [clean() + blank + (insult if i % 4 == 0 else rng.choice(words)) for i in range(2000)]
        labels = [int(i % 4 == 0) for i in range(2000)]  # every document has a label
        got = scores(spark, texts, labels, [clean() + blank + insult for _ in range(20)] + [clean() for _ in range(20)] + ["", None])
        toxic, others = got[:20], got[20:]
        assert sum(a > b for a in toxic for b in others) >= 0.98 * 20 * 22, (insult, got)
        assert sum(x >= 0.5 for x in toxic) > 10 and sum(x >= 0.5 for x in others) <= 2, (insult, got)
