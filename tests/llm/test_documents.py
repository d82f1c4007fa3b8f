"""Each operator on documents against a brute-force model or an exact round trip."""

import functools
import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import texts
from tokenizers import Tokenizer

from webweave.llm import host_rules, packing, shingle_join, span_dedup, token_store
from webweave.llm.token_ids import encoder, tokenizer_path
from webweave.llm.word_arrays import BLOCK_BYTES, blocks

DATA = texts.rows()


@pytest.fixture(scope="module")
def documents(spark):
    return texts.table(spark, DATA).cache()


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_different_words_have_different_hashes():
    # In this pattern the two letters cancel out in any polynomial modulo a power of two.
    pattern = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    turned = pattern.translate(str.maketrans("ab", "ba"))
    words = [pattern, turned, "a", "aa", "\0", "\0\0", "a\0", "é", "x" * (2 * BLOCK_BYTES), "x" * (2 * BLOCK_BYTES + 1)]
    text = " ".join(words + words[::-1]).encode()
    found = np.concatenate([b.hashes for b in blocks([text, None, b" a\t", b""])])
    assert len(set(found[: len(words)])) == len(words)
    assert list(found[:-1]) == list(found[:-1][::-1]) and found[-1] == found[2]


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_similar_groups_equal_all_pairs(documents, words, percent):
    sets = {}
    for doc_id, text, *_ in DATA:
        w = texts.found(lower(text))
        sets[doc_id] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
    group = {i: i for i in sets}
    changed = True
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    ends = Counter(end for link in links for end in link)
    result = {
        r.doc_id: (r.n_shingles, r.component_id, r.n_links)
        for r in shingle_join.similar_groups(documents, words, percent).collect()
    }
    assert result == {i: (len(s), group[i], ends[i]) for i, s in sets.items()}
    assert len(set(group.values())) < len(group)


def test_similar_groups_equal_all_pairs_where_most_sets_meet_at_a_lead(documents, monkeypatch):
    monkeypatch.setattr(shingle_join, "SMALL_ENTRY", 2)
    test_similar_groups_equal_all_pairs(documents, 4, 85)


def test_sets_with_a_common_passage_do_not_all_meet(spark, monkeypatch):
    """Made-up texts that share most of their words, but too few to be similar."""
    met = []

    def alike(pairs, *others, find=shingle_join._alike):
        met.append(pairs.count())
        return find(pairs, *others)

    monkeypatch.setattr(shingle_join, "_alike", alike)
    passage = [f"w{k}" for k in range(312)]
    data = [(i, " ".join(passage + [f"own{max(i, 1)}x{k}" for k in range(31 + (i == 0))]), "en", "a", 1, 1, 1) for i in range(45)]
    result = {r.doc_id: r.component_id for r in shingle_join.similar_groups(texts.table(spark, data), 4, 85).collect()}
    assert result == {i: i if i > 1 else 0 for i in range(45)}
    assert sum(met) < 3 * 45


def test_similar_sets_keep_a_common_lead(spark):
    """Each set has one telling lead and many that it meets others at by chance."""
    chance, enough = random.Random(3), 8
    entries = {key: {(key % 5, k) for k in range(20)} for key in range(60)}
    for key, own in entries.items():
        own |= {(chance.randrange(100, 140), 0) for _ in range(6)}
        if key % 4 == 0:
            # These meet each other at leads with few entries only.
            entries[key] = {(50 + k, k) for k in range(key // 4 % 3, 12)} | {(60 + key, k) for k in range(30)}
    rows = [(key, lead, n, enough) for key, own in entries.items() for lead, n in Counter(e[0] for e in own).items()]
    met = spark.createDataFrame(rows, "key long, lead long, common long, enough long")
    kept = {key: set() for key in entries}
    for r in shingle_join._telling_leads(met).collect():
        kept[r.key].add(r.lead)
    pairs = [(a, b) for a in entries for b in entries if a < b and len(entries[a] & entries[b]) >= enough]
    assert len(pairs) > 200 and all(kept[a] & kept[b] for a, b in pairs)
    assert all(kept[key] == {key % 5} for key in entries if key % 4)


def test_links_within_a_large_group_are_counted(spark, monkeypatch):
    """Made-up near copies, each with its own changes, so that not all are similar to each other."""
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 16)
    data = []
    for i in range(90):
        w = [f"w{k}" for k in range(100)]
        for k in range(i % 5):
            w[(7 * i + 23 * k) % 100] = f"changed{i // 2}"
        data.append((i, " ".join(w), "en", "a", 1, 1, 1))
    sets = [{tuple(t.split()[k : k + 4]) for k in range(97)} for _, t, *_ in data]
    expected = [sum(100 * len(a & b) >= 85 * len(a | b) for b in sets) - 1 for a in sets]
    result = {r.doc_id: r.n_links for r in shingle_join.similar_groups(texts.table(spark, data), 4, 85).collect()}
    assert result == dict(enumerate(expected))
    assert len(set(expected)) > 3


def test_class_counts_never_overstate_a_difference():
    chance = np.random.default_rng(2)
    for size in (3, 255, 256, 300, 1000, 5000):
        for left_out in (0, 1, size // 5, size - 1):
            tokens = np.unique(chance.integers(0, 1 << 63, size, dtype=np.uint64))
            other = np.delete(tokens, chance.choice(size, left_out, replace=False))
            bound = shingle_join._least_difference(*map(shingle_join._class_counts, (tokens, other)))
            assert bound <= left_out
    unrelated = [np.unique(chance.integers(0, 1 << 63, 3000, dtype=np.uint64)) for _ in range(2)]
    assert shingle_join._least_difference(*map(shingle_join._class_counts, unrelated)) > 1500


def test_frequent_shingles_are_indexed_as_pairs():
    """Two similar sets of nothing but frequent shingles share an index entry."""
    chance = np.random.default_rng(1)
    levels = np.full(1 << shingle_join.COUNTER_BITS, 2, dtype=np.uint8)
    for size in (6, 7, 40, 63, 64, 70, 300, 1000):
        for _ in range(20):
            tokens = np.unique(chance.integers(0, 1 << 63, size, dtype=np.uint64))
            other = np.sort(np.delete(tokens, chance.choice(size, int(0.15 * size), replace=False)))
            entries = [set(shingle_join._entries(t, levels, 85)[0].tolist()) for t in (tokens, other)]
            assert entries[0] & entries[1]


@pytest.mark.parametrize("window", [20, 50])
def test_repeated_spans_equal_a_scan_in_order(documents, window):
    seen, expected = set(), {}
    for doc_id, text, *_ in DATA:
        w = texts.found(text)
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            run = tuple(w[i : i + window])
            if run in seen:
                gone[i : i + window] = [True] * window
            seen.add(run)
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        expected[doc_id] = (len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest(), kept)
    result = {
        r.doc_id: (r.n_words, r.n_removed, r.kept_sha256, " ".join(texts.found(r.kept_text)))
        for r in span_dedup.remove_repeated_spans(documents, window).collect()
    }
    assert result == expected
    assert any(v[1] for v in expected.values())


def test_host_rules_count_as_stated(documents):
    result = {r.doc_id: r for r in host_rules.judge_documents(documents).collect()}
    assert len(result) == len(DATA)
    for doc_id, text, *_ in DATA:
        w = texts.found(text)
        runs = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        repeated = {i + k for i in range(len(w) - 7) if runs[tuple(w[i : i + 8])] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if texts.found(line)]
        row = result[doc_id]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated)
        )
        assert row.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
        assert not (row.base_failed and row.kept)


def test_a_bad_host_loses_its_doubtful_documents(spark):
    """Made-up hosts: one where most documents are full of symbols, one where a single one is."""
    plain, odd = " ".join(f"word{i}" for i in range(60)), " ".join(f"word{i}&&" for i in range(60))
    data = [(i, odd if i % 3 else plain, "en", "bad", 1, 1, 1) for i in range(300)]
    data += [(1000 + i, odd if i == 0 else plain, "en", "good", 1, 1, 1) for i in range(2000)]
    kept = {r.doc_id for r in host_rules.judge_documents(texts.table(spark, data)).where("kept").collect()}
    assert not any(i < 1000 for i in kept)
    assert {1000 + i for i in range(2000)} == kept


def test_small_hosts_keep_their_clean_documents(spark):
    """Made-up long tail: 1,000 hosts of one document, a tenth of them failing, and
    20 hosts of three with two failing, as chance gives among so many."""
    plain = " ".join(f"word{i}" for i in range(30))
    data = [(i, "short" if i % 10 == 0 else plain, "en", f"single{i}", 1, 1, 1) for i in range(1000)]
    data += [(2000 + i, plain if i % 3 == 0 else "short", "en", f"triple{i // 3}", 1, 1, 1) for i in range(60)]
    kept = {r.doc_id for r in host_rules.judge_documents(texts.table(spark, data)).where("kept").collect()}
    assert kept == {row[0] for row in data if row[1] == plain}


def test_prior_follows_real_differences_between_hosts():
    chance = np.random.default_rng(3)
    sizes = chance.integers(1, 6, 20_000)
    for weight in (4, 20):
        failed = chance.binomial(sizes, chance.beta(0.2 * weight, 0.8 * weight, len(sizes)))
        found = host_rules._prior_weight(
            len(sizes), sizes.sum(), (sizes**2).sum(), (sizes > 1).sum(), failed.sum(), (failed**2 / sizes).sum()
        )
        assert weight / 1.5 < found < weight * 1.5


@functools.cache
def library_tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def expected_ids(text):
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def test_text_encoder_equals_the_library():
    odd = ["don't's 'so' 90's", "a  b\n c", " x ", "a\n\n\nB", "a\x1c\x1cB\xa0\xa0c", "<|endoftext|>x", "αβ aα ½ e² ☃", "x.'s"]
    odd += ["End.\n\nIt's late.", "\t\tDon't", "\r\n\r\nL'été's"]
    chance = random.Random(4)
    parts = ["It's", "'s", "'", "don't", "we'll", "'re", "é", "über", "a", " ", "  ", "\n", "\t", "\xa0", ".", "12", "☃", "<|", "'S"]
    odd += ["".join(chance.choices(parts, k=chance.randrange(1, 9))) for _ in range(5000)]
    for text in odd + [t for _, t, *_ in DATA if t]:
        assert np.frombuffer(encoder(tokenizer_path()).encode(text), "<u4").tolist() == expected_ids(text)


def test_stored_ids_come_back_in_order(spark, documents, scratch):
    token_store.write_token_table(documents, os.path.join(scratch, "ids"), tokenizer_path(), end_id=2)
    result = {r.doc_id: r for r in token_store.read_token_table(spark, os.path.join(scratch, "ids")).collect()}
    start = 0
    for doc_id, text, *_ in DATA:
        ids = expected_ids(text) + [2]
        row = result[doc_id]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_packed_blocks_keep_any_ids():
    chance = np.random.default_rng(2)
    for size in (0, 1, 255, 256, 257, 3000):
        ids = chance.integers(0, 50, size, dtype=np.uint32)
        ids[::37] = 2**32 - 1
        packed = token_store.pack_ids(ids)
        assert token_store.unpack_ids(packed).tolist() == ids.tolist()
        if size > 256:
            assert token_store.unpack_ids(packed, 1).tolist() == ids[256:512].tolist()


def test_packing_places_every_piece_once(documents):
    pieces = packing.pack_documents(documents, capacity=128).toPandas()
    for doc_id, text, *_ in DATA:
        ids = np.array(expected_ids(text) + [0], dtype="<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("piece")
        assert own.piece.tolist() == list(range(-(-len(ids) // 128)))
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() == len(ids)
        for p in own.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 128
    room = []  # first fit, longest piece first
    for length in sorted(pieces.length, reverse=True):
        place = next((i for i, r in enumerate(room) if r >= length), None)
        room.append(128 - length) if place is None else room.__setitem__(place, room[place] - length)
    assert pieces.sequence_id.nunique() <= len(room)


def test_shards_leave_one_part_filled_sequence(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_PIECES", 100)
    text = "one two three four five six seven eight nine ten"
    data = [(i, text, "en", "a", 1, 1, 1) for i in range(1000)]
    size = len(expected_ids(text)) + 1
    pieces = packing.pack_documents(texts.table(spark, data), capacity=3 * size).toPandas()
    assert sorted(pieces.doc_id) == list(range(1000))
    assert pieces.groupby("sequence_id").length.sum().max() == 3 * size
    assert pieces.sequence_id.nunique() == 334


def test_operators_take_an_empty_table(spark):
    empty = texts.table(spark, [])
    assert shingle_join.similar_groups(empty).count() == 0
    assert span_dedup.remove_repeated_spans(empty).count() == 0
    assert host_rules.judge_documents(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0
