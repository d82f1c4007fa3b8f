"""The stages from raw documents to packed sequences, one after another, on odd rows."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _ranges long, _mark string"
CHANCE = random.Random(11)
LETTERS = "abcdefghijklmnopqrstuvwxyz"
VOCABULARY = ["".join(CHANCE.choices(LETTERS, k=CHANCE.randrange(3, 9))) for _ in range(2000)]


def prose(words):
    return " ".join(CHANCE.choices(VOCABULARY, k=words))


def row(doc_id, text, source="a.com"):
    return doc_id, text, "en", source, len(text or ""), 7, None


def run(spark, data, folder):
    """The documents after every stage, written and read back in between."""
    docs, kept = spark.createDataFrame(data, SCHEMA).repartition(3), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        kept.append(docs)
    return kept


def test_stages_take_effect_and_keep_clean_documents(spark, scratch):
    clean = [row(i, prose(120)) for i in range(10, 30)]
    original, shared = prose(200), prose(80)
    near = original.rsplit(" ", 1)[0] + " changed"
    # A made-up credential for the test.
    secret = 'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"'
    twice, nameless = row(40, prose(90)), [row(None, prose(90)), row(None, prose(90), None)]
    data = clean + [twice, twice, row(41, prose(90)), row(41, prose(90)), *nameless, nameless[0]]
    data += [row(50, original), row(51, near), row(52, f"{prose(60)} {shared}"), row(53, f"{shared} {prose(60)}")]
    data += [row(60, f"{prose(60)} {secret} {prose(60)}"), row(70, None), row(71, ""), row(72, "too short"), row(73, "spam " * 400)]
    rules, groups, spans, secrets, packed = run(spark, data, scratch)

    texts = [r.text for r in rules.collect()]
    assert sorted(texts) == sorted({r[1] for r in data if r[0] not in (70, 71, 72, 73)})
    ids = [r.doc_id for r in rules.collect()]
    assert len(set(ids)) == len(ids) and sum(i < 0 for i in ids) == 3 and {40, 41} <= set(ids)
    assert set(ids) - {r.doc_id for r in groups.collect()} == {51}
    cut = {r.doc_id: r for r in spans.collect()}
    assert cut.keys() == set(ids) - {51}
    assert cut[52].text == data[-7][1] and cut[53].text == data[-6][1].removeprefix(shared + " ")
    assert all(r.n_chars == len(r.text) and r[5:] == (7, None) for r in cut.values())
    hidden = {r.doc_id: r.text for r in secrets.collect()}
    assert "9f8e7d6c" not in hidden[60]
    assert all(hidden[i] == r.text for i, r in cut.items() if i != 60)
    assert all(stage.columns == rules.columns for stage in (groups, spans, secrets))
    pieces = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert all(r.used == r.end <= 2048 for r in pieces.collect())
    assert {r.doc_id for r in packed.collect()} == hidden.keys()


def test_an_empty_table_stays_empty(spark, scratch):
    assert [docs.count() for docs in run(spark, [], scratch)] == [0] * 5
