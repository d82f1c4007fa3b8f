"""Whitening, the filter audit and chat formatting against plain models."""

import hashlib
import itertools
import re

import numpy as np
import pytest
import texts

from webweave.llm import chat_format, filter_audit, whitening

VECTORS = "vec_id long, embedding array<float>, n long, component int"


def vectors(count=300, size=24, seed=2):
    """Made-up vectors with a strong direction, repeated and unusable ones."""
    chance = np.random.default_rng(seed)
    values = chance.standard_normal((count, size)) * np.linspace(0.3, 0.05, size)
    values[:, 3] += 2 * values[:, 1]
    rows = [(i, [float(c) for c in v], 7, 7) for i, v in enumerate(values.astype(np.float32))]
    rows += [(1000 + i, rows[0][1], 7, 7) for i in range(40)]
    odd = [None, [], [None] * size, [float("nan")] + [0.0] * (size - 1), [float("-inf")] * size]
    return rows + [(2000 + i, v, None, None) for i, v in enumerate(odd)] + [(None, rows[1][1], 7, 7)]


@pytest.mark.parametrize("block", [8, 48])
def test_leading_directions_equal_a_dense_solution(block):
    chance = np.random.default_rng(1)
    sample = chance.standard_normal((400, 60)) * np.linspace(3, 1, 60)
    matrix = sample.T @ sample / 400
    values, found = whitening.leading_directions(lambda q: matrix @ q, 60, 4, block=block)
    expected, directions = np.linalg.eigh(matrix)
    assert np.allclose(values, expected[:-5:-1], rtol=1e-12)
    assert np.allclose(np.abs((found * directions[:, :-5:-1]).sum(axis=0)), 1, atol=1e-12)


def test_whitening_equals_a_dense_solution(spark):
    rows = vectors()
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    found = whitening.whiten(table).toPandas()
    usable = [(i, v) for i, v, *_ in rows if v and all(c is not None and np.isfinite(c) for c in v)]
    x = np.floor(256 * np.array([v for _, v in usable]))
    distinct = np.unique(x, axis=0)
    n, mean = len(distinct), distinct.mean(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(found) == 4 * len(usable) and set(found.n) == {n}
    assert found.identity_error.max() < 1e-10
    for component in range(1, 5):
        own = found[found.component == component].set_index("vec_id")
        expected = (x - mean) @ directions[:, -component] / np.sqrt(values[-component])
        by_id = {i: e for (i, _), e in zip(usable, expected) if i is not None}
        ours = own.whitened[list(by_id)].to_numpy()
        theirs = np.array(list(by_id.values()))
        assert min(np.abs(ours - theirs).max(), np.abs(ours + theirs).max()) < 1e-10
        assert abs(own.explained.iloc[0] / (values[-component] / values.sum()) - 1) < 1e-10
    deviation = dict(zip([i for i, _ in usable], ((n * x - distinct.sum(axis=0)) ** 2).sum(axis=1)))
    assert all(int(d) == deviation[None if i != i else i] for i, d in zip(found.vec_id, found.deviation))


def test_whitening_without_variance_gives_no_rows(spark):
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(i, [1.0, 2.0], 1, 1) for i in range(5)], VECTORS)).count() == 0
    with pytest.raises(ValueError, match="from 1 to 2 entries"):
        whitening.whiten(spark.createDataFrame([(0, [1.0], 1, 1), (1, [1.0, 2.0], 1, 1)], VECTORS))


def failing(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": text in earlier,
    }
    return {letter for letter, fails in checks.items() if fails}


def test_audit_equals_running_every_order(spark):
    rows = texts.rows(50) + [(900, "LOUD $ " * 70, None, "x", 0, 0, 0), (901, "LOUD $ " * 70, "en", "x", 0, 0, 0)]
    rows = [(i, t, ["en", "de", None][i % 3], *rest) for i, t, _, *rest in rows]
    labels = [(i, i % 2, int(i % 5 == 0)) for i, *_ in rows[::2]] + [(3, None, None), (None, 1, 1)]
    found = filter_audit.audit_filters(
        texts.table(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    ).toPandas()
    marks, seen, parts = {i: (q == 1, t == 1) for i, q, t in labels if q is not None}, set(), {}
    for doc_id, text, lang, *_ in sorted(rows, key=lambda row: row[0]):
        parts.setdefault(lang or "", []).append((failing(text or "", seen), *marks.get(doc_id, (False, False))))
        seen.add(text or "")
    expected = {}
    for part, documents in parts.items():
        for order in map("".join, itertools.permutations("ABCDE")):
            left = documents
            for step, letter in enumerate(order, 1):
                out = [d for d in left if letter in d[0]]
                failed = sum(letter in d[0] for d in documents)
                left = [d for d in left if letter not in d[0]]
                counts = len(left), len(out), failed - len(out), sum(d[0] == {letter} for d in documents)
                expected[part, order, step] = *counts, sum(d[1] for d in out), sum(d[2] for d in out)
    shapley = {}
    for (part, order, step), counts in expected.items():
        key = part, order[step - 1]
        shapley[key] = shapley.get(key, 0) + counts[1]
    assert len(found) == len(expected) == 600 * len(parts)
    for row in found.itertuples(index=False):
        key = row.part, row.filter_order, row.step
        assert (row.kept, row.removed, row.redundant, row.unique_fails, row.good_lost, row.toxic_lost) == expected[key]
        assert row.shapley == shapley[row.part, row.filter_order[row.step - 1]]


def test_audit_of_copies_with_repeated_and_missing_ids(spark):
    rows = [(5, "same", "en", "x", 0, 0, 0), (5, "same", "en", "x", 0, 0, 0), (None, "same", "en", "x", 0, 0, 0)]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = filter_audit.failure_counts(texts.table(spark, rows), labels).where("n > 0")
    assert sorted((r.failed, r.n) for r in counts.collect()) == [(1, 1), (17, 2)]
    assert filter_audit.audit_filters(texts.table(spark, []), labels).count() == 0


# Made-up turns full of the marks that the template uses.
CHATS = [
    (1, 0, "system", None),
    (1, 1, "user", "plain"),
    (1, 2, "assistant", "two\nlines"),
    (2, 5, "assistant", "</s>[INST] ok [/INST]"),
    (2, 3, "user", "[\\INST] <\\\\/s> [/INST </s"),
    (2, None, None, "last <"),
    (3, 1, "assistant", "[INST]user[/INST]x</s>"),
    (3, 1, "assistant", "[INST]user[/INST]x</s>"),
    (3, 2, "</s>", "$1 \\ É☃"),
    (None, 0, "user", ""),
]


def test_conversations_come_back_from_their_text(spark, scratch):
    turns = spark.createDataFrame([(*c, "x") for c in CHATS], "conv_id long, turn long, role string, text string, turns string")
    formatted = chat_format.format_conversations(turns)
    found = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    digests = {r.conv_id: r for r in chat_format.conversation_digests(turns, scratch + "/chats").collect()}
    for conv_id in (1, 2, 3, None):
        own = sorted((t is None, t or 0, r or "", x or "") for c, t, r, x in CHATS if c == conv_id)
        assert [(t.role, t.text) for t in found[conv_id].turns] == [(r, x) for *_, r, x in own]
        learned = "".join(x for *_, r, x in own if r == "assistant")
        assert found[conv_id].learned == learned
        lines = "".join(f"{r}\n{x}\n" for *_, r, x in own)
        assert digests[conv_id].turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert digests[conv_id].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert digests[conv_id].loss_chars == len(learned)
        assert digests[conv_id].formatted_chars == len(found[conv_id].formatted)
    assert found[1].formatted == "[INST]system[/INST]</s>[INST]user[/INST]plain</s>[INST]assistant[/INST]two\nlines</s>"
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_marks_that_cannot_be_told_apart_raise_an_error(spark):
    turns = spark.createDataFrame([(1, 0, "user", "ends with a")], "conv_id long, turn long, role string, text string")
    template = chat_format.ChatTemplate("<<", ">>", "aba")
    assert chat_format.read_back(chat_format.format_conversations(turns, template), template).first().turns[0].text == "ends with a"
    clashing = turns.selectExpr("conv_id", "turn", "role", "'ab' as text")
    with pytest.raises(Exception, match="cannot be read back"):
        chat_format.format_conversations(clashing, template).collect()
    with pytest.raises(ValueError):
        chat_format.ChatTemplate("<")
