"""All stages of the pipeline on small made-up documents, against plain Python, and rows that come twice."""

import os
import random

import corpus_pipeline
from framelake.llm import decontamination, exact_dedup, tokens

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_documents():
    """(documents, benchmark, ids that stay): planted copies, near copies, benchmark text, nulls and repeated rows."""
    rng = random.Random(4)
    english = "the of and to in is that it was for on are with as his they at be this from have or by one had not but what all were when we there can an your which their said if do will each about how up out them then she many some so these would other into has more her two like him see time could no make than first been its who now people my made over did down only way find use may water long little very after words called just where most know".split()
    german = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach wird bei einer um am sind noch wie einem über einen so zum war haben nur oder aber vor zur bis mehr durch man sein wurde sei hatte kann gegen vom können schon wenn habe seine ihre dann unter wir soll ich eines jahr zwei jahren diese dieser wieder keine uhr seiner worden will zwischen immer millionen was sagte".split()
    text = lambda words, n: " ".join(rng.choices(words, k=n))
    docs, stay = [], set()
    for i in range(120):
        docs.append((i, text(english if i % 2 else german, 60), "en" if i % 2 else "de"))
        stay.add(i)
    docs += [(200, docs[3][1].upper(), "en"), (201, docs[4][1] + " Ende", "de")]  # a copy and a near copy
    stay = stay - {3} | {200}  # of equal texts the largest id stays, of near ones the smallest
    question = text(english, 20)
    docs += [(202, question, "en"), (202, question, "en"), (203, f"{text(english, 30)} {question}", "en")]
    docs += [(204, None, "en"), (205, "", None), (206, "1234 5678 ... !!!", "en"), (207, "京都" * 40, None)]
    twice = text(german, 50)
    docs += [(208, twice, "de"), (208, twice, "de"), (None, text(english, 50), "en")]
    return [(i, t, lang, "made up", len(t or "")) for i, t, lang in docs], [("q1", question), ("q2", None), (None, "x")], stay | {208, None}


def test_whole_pipeline(spark, scratch):
    docs, benchmark, stay = made_up_documents()
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, scratch).toPandas()
    assert {None if i != i else int(i) for i in pieces["doc_id"]} == stay
    texts = {i: t for i, t, *_ in docs}
    encode = tokens.tokenizer(tokens.vocabulary_path()).tokenizer.encode
    expected = sum(len(encode(texts[i], add_special_tokens=False).ids) + 1 for i in stay)
    assert pieces["length"].sum() == expected
    places = sorted(zip(pieces["sequence_id"], pieces["offset"], pieces["length"]))
    for (a, start, length), (b, following, _) in zip(places, places[1:]):
        assert following == (start + length if a == b else 0)
    assert pieces.groupby("sequence_id")["length"].sum().max() <= 4096


def test_rows_that_come_twice(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, passage), (1, passage), (2, "clean words only"), (3, "Same"), (4, "same"), (4, "same")], "doc_id bigint, text string")
    items = spark.createDataFrame([("a", passage)], "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.contaminated) for r in decontamination.contamination(docs, items).collect()}
    assert got[1] == (20, 20, True) and got[2] == (3, 0, False)
    part = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(7)))] * 2, "doc_id bigint, text string")
    assert decontamination.contamination(part, items).first().n_hit == 0
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect()) == [1, 2, 4]
