"""Documents with nearly the same word shingles, and the groups they form.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold.  Candidates come from token-combination prefixes, where a
token is a shingle's hash:

- Shingles are ordered rare ones first.  A count of all shingles in a fixed
  table of counters tells which stand out as frequent.
- If two sets are similar, a certain number of their first shingles must meet.
  Rare shingles are indexed alone.  A set with too few of them extends its
  prefix with frequent shingles, and these are indexed as pairs.
- A candidate pair is verified on the full sets.

Equal sets count once.  Where many sets share an entry, all are first compared
with the one that has the fewest rare shingles, the likely original of a group
of copies, so finding a large group costs about one comparison for each member.
Two similar sets that meet in such entries only have many of them.  Where sets with
that many are still in different groups, they are indexed again under each lead, with
the lead's shingles last in the order: what all have from the lead no longer makes
them meet, only what they have in common beyond it.  Leads under which a set meets
others only by chance are left out, as far as a similar set still shares one of the rest.

All links lie within groups.  To count them, the sets of a group are dealt into
blocks, and each pair of blocks is compared as one product of matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webweave.llm.components import connected_components
from webweave.llm.word_arrays import Block, blocks, combine, map_texts, mix
from webweave.session import new_work_dir, write_table
from webweave.sources.tables import table_path

COUNTER_BITS = 20
COUNTER_PART = 1 << 16
SMALL_ENTRY = 32
COUNTED_SET = 256
REMEMBERED_SETS = 1_000_000
EXTENDED = 1 << 30
LAST = 3
BLOCK_SETS = 256
BLOCK_TOKENS = 4096
SKETCH = [f"bits{i}" for i in range(4)]


def _sets(block: Block, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles in ascending order; a shorter text is one shingle."""
    first, hashes = block.windows(words)
    cut = np.searchsorted(first, block.first_word)
    for i in range(block.texts):
        count = block.first_word[i + 1] - block.first_word[i]
        if 0 < count < words:
            yield combine(block.hashes[block.first_word[i] : block.first_word[i + 1]], count)
        else:
            yield np.unique(hashes[cut[i] : cut[i + 1]])


def _key(tokens: np.ndarray) -> int:
    """A signed 64-bit name for the whole set."""
    total = np.add.reduce(mix(tokens + np.uint64(len(tokens))), dtype=np.uint64)
    return int(mix(np.array([total]))[0].astype(np.int64))


def _class_counts(tokens: np.ndarray) -> bytes:
    """How many tokens fall into each of about n / 3 classes, up to 255; none for
    small sets, which their folded bits tell apart."""
    if len(tokens) < COUNTED_SET:
        return b""
    classes = 1 << len(tokens).bit_length() >> 2
    counts = np.bincount((tokens & np.uint64(classes - 1)).astype(np.int64), minlength=classes)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _least_difference(a: bytes, b: bytes) -> int:
    """A lower bound for the tokens that only one of two sets has, from their class counts."""
    if not a or not b:
        return 0
    fewer = min(len(a), len(b))
    x, y = (np.frombuffer(c, np.uint8).reshape(-1, fewer).sum(axis=0, dtype=np.int64) for c in (a, b))
    return int(np.abs(x - y).sum())


def _profiles(documents: DataFrame, words: int) -> DataFrame:
    """One row per document (set size, key, folded bits, class counts) and, in rows without a
    key, each task's counters of all shingles."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << COUNTER_BITS, dtype=np.int32)
        names = ["doc_id", "n", "key", *SKETCH, "classes", "part", "counters"]
        for batch in batches:
            rows, classes = [], []
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for block in blocks(texts, lower=True):
                for i, tokens in enumerate(_sets(block, words)):
                    np.add.at(counters, tokens >> np.uint64(64 - COUNTER_BITS), 1)
                    parity = np.bincount((tokens & np.uint64(255)).astype(np.int64), minlength=256) & 1
                    folded = np.packbits(parity.astype(np.uint8)).view(np.int64).tolist()
                    rows.append((ids[block.first_row + i], len(tokens), _key(tokens), *folded))
                    classes.append(_class_counts(tokens))
            if rows:
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                columns.append(pa.array(classes, pa.binary()))
                empty = [pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns + empty, names=names)
        parts = [counters[i : i + COUNTER_PART].tobytes() for i in range(0, len(counters), COUNTER_PART)]
        none = [pa.nulls(len(parts), pa.int64()) for _ in range(7)] + [pa.nulls(len(parts), pa.binary())]
        filled = [pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())]
        yield pa.RecordBatch.from_arrays(none + filled, names=names)

    rows = documents.select("doc_id", F.col("text").cast("binary"))
    longs = ", ".join(f"{c} long" for c in SKETCH)
    return rows.mapInArrow(profile, f"doc_id long, n long, key long, {longs}, classes binary, part int, counters binary")


def _levels(counters: DataFrame) -> bytes:
    """One byte for each counter: 0 for ordinary ones, 1 for those above the
    others, 2 for those that stand out as frequent.

    The counters of all tasks are summed in two steps of bounded size, and a
    million bytes reach the driver.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                values = np.frombuffer(data, np.int32 if len(data) == 4 * COUNTER_PART else np.int64)
                total[part * COUNTER_PART : (part + 1) * COUNTER_PART] += values
        return total

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = add(batches)
        parts = [total[i : i + COUNTER_PART].tobytes() for i in range(0, len(total), COUNTER_PART)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts)], names=["part", "counters"])

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = add(batches)
        mean = total.mean()
        above = [total > mean + 4 * np.sqrt(mean) + 8, total > mean + 8 * np.sqrt(mean) + 50]
        levels = sum(above, np.zeros(len(total), np.uint8)).astype(np.uint8).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([levels], pa.binary())], names=["levels"])

    summed = counters.coalesce(32).mapInArrow(some, "part int, counters binary")
    return bytes(summed.coalesce(1).mapInArrow(last, "levels binary").first()["levels"])


def _shared_rare(size: int) -> int:
    """How many of their first rare shingles two similar sets must share at
    least, given that many more in the prefix.  Large sets share a few by chance."""
    return 3 + size // 64


def _least_overlap(size: int, percent: int) -> int:
    return -(-percent * size // 100)


def _entries(tokens: np.ndarray, levels: np.ndarray, percent: int) -> tuple[np.ndarray, int, int]:
    """Index entries of a set, how many a similar set shares with it (``EXTENDED``
    if the prefix reaches frequent shingles), and how many rare shingles it has."""
    size = len(tokens)
    spare = size - _least_overlap(size, percent)
    level = levels[tokens >> np.uint64(64 - COUNTER_BITS)]
    is_frequent = level == 2
    rare = np.concatenate([tokens[level == 0], tokens[level == 1]])
    shares = _shared_rare(size)
    if len(rare) >= spare + shares:
        return rare[: spare + shares], shares, len(rare)
    entries = [rare]
    need = spare + 1 - len(rare)
    if need > 0:
        common = tokens[is_frequent]
        # Frequent shingles form classes, more of them in larger sets, and only
        # pairs within a class are indexed.  Two similar sets may fall into
        # neighbouring size bands; the smaller one's band is common to both.
        for band in {size.bit_length(), _least_overlap(size, percent).bit_length()}:
            classes = max(1, 1 << band >> 6)
            group = (common & np.uint64(classes - 1)).astype(np.int64)
            # A class of n shingles leaves room for n - 1 that differ.
            order = np.argsort(group, kind="stable")
            rank = np.empty(len(common), dtype=np.int64)
            starts = np.searchsorted(group[order], np.arange(classes))
            rank[order] = np.arange(len(common)) - starts[group[order]]
            stop = int(np.searchsorted(np.cumsum(rank > 0), need)) + 1
            for member in range(classes):
                chosen = common[:stop][group[:stop] == member]
                left, right = np.triu_indices(len(chosen), 1)
                entries.append(mix(chosen[left] * np.uint64(3) + mix(chosen[right] + np.uint64(band))))
    return np.concatenate(entries), EXTENDED, len(rare)


def _index(documents: DataFrame, words: int, percent: int, level_bytes: bytes) -> DataFrame:
    """``entry, key, shares, rank`` for every set.

    A task indexes equal sets once, as long as it remembers them.  Readers drop
    what is indexed again."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed: set[int] = set()
        levels = np.frombuffer(level_bytes, np.uint8)
        for batch in batches:
            for block in blocks(batch.column(0).to_pylist(), lower=True):
                found, keys, shares, ranks = [], [], [], []
                for tokens in _sets(block, words):
                    key = _key(tokens)
                    if len(tokens) and key not in indexed:
                        if len(indexed) >= REMEMBERED_SETS:
                            indexed.clear()
                        indexed.add(key)
                        entries, least, rare = _entries(tokens, levels, percent)
                        found.append(entries)
                        keys.append(np.full(len(entries), key))
                        shares.append(np.full(len(entries), least, dtype=np.int32))
                        ranks.append(np.full(len(entries), (min(rare, 32767) << 48) | (key & 0xFFFFFFFFFFFF)))
                if found:
                    columns = [np.concatenate(found).view(np.int64), *map(np.concatenate, (keys, shares, ranks))]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["entry", "key", "shares", "rank"])

    return documents.select(F.col("text").cast("binary")).mapInArrow(index, "entry long, key long, shares int, rank long")


def _telling_leads(met: DataFrame) -> DataFrame:
    """The rows of ``key, lead, common, enough`` that similar sets need to meet.

    ``common`` counts the set's entries with that lead, ``enough`` those it shares at
    least with any similar set.  All sets order their leads alike, those with most
    entries for each set first.  The first lead that two similar sets share has all
    their common entries at or behind it, so leads at the end that hold fewer than
    enough entries together are not needed."""
    weights = met.groupBy("lead").agg(F.avg("common").alias("weight"))
    from_end = Window.partitionBy("key").orderBy("weight", "lead").rowsBetween(Window.unboundedPreceding, 0)
    behind = met.join(weights, "lead").withColumn("behind", F.sum("common").over(from_end))
    return behind.where("behind >= enough").select(*met.columns)


def _index_under_leads(sets: DataFrame, percent: int, level_bytes: bytes) -> DataFrame:
    """``entry, place`` and the other columns of sets given with their ``tokens``, a
    ``lead`` and its ``lead_tokens``.

    Similar sets under one lead share an entry.  ``place`` is the shingle's place in
    the set: rare ones, then frequent ones, then those of the lead."""
    kept = [c for c in sets.columns if c not in ("lead", "tokens", "lead_tokens")]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = np.frombuffer(level_bytes, np.uint8)
        for batch in batches:
            found = []
            leads = batch.column("lead").to_numpy().view(np.uint64)
            for lead, own, other in zip(leads, batch.column("tokens"), batch.column("lead_tokens")):
                tokens, known = (np.frombuffer(t.as_buffer(), np.uint64) for t in (own, other))
                level = levels[tokens >> np.uint64(64 - COUNTER_BITS)]
                level = np.where(np.isin(tokens, known, assume_unique=True), np.uint8(LAST), level)
                first = len(tokens) - _least_overlap(len(tokens), percent) + 1
                found.append(mix(tokens[np.argsort(level, kind="stable")[:first]] ^ mix(np.array([lead]))))
            if found:
                lengths = [len(f) for f in found]
                columns = batch.select(kept).take(pa.array(np.repeat(np.arange(len(found)), lengths))).columns
                places = np.concatenate([np.arange(n) for n in lengths])
                entries = np.concatenate(found).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(entries), pa.array(places), *columns], names=["entry", "place", *kept])

    types = ", ".join(f"{c} {sets.schema[c].dataType.simpleString()}" for c in kept)
    return sets.mapInArrow(index, f"entry long, place long, {types}")


def _leaves_enough(percent: int, row: str, other_size: str) -> Column:
    """Whether a set can be similar to one of the other size if the shingle in this row
    is the first that both have."""
    size = F.col(f"{row}.n")
    return (100 + percent) * (size - F.col(f"{row}.place")) >= percent * (size + F.col(other_size))


def _met_beyond_leads(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of sets in different groups that may be similar, by their entries under leads.

    Most sets of an entry are in one group, and pairs within it are never formed."""
    spread = entries.groupBy("entry").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.min("n").alias("least_n"), F.mode("component").alias("main"),
    )
    rows = entries.alias("e").join(spread.where("low <> high").drop("low", "high"), "entry")
    rows = rows.where(_leaves_enough(percent, "e", "least_n")).drop("least_n")
    met = rows.where("component <> main").alias("s").join(
        rows.alias("t"),
        (F.col("s.entry") == F.col("t.entry")) & (F.col("s.component") != F.col("t.component"))
        & ((F.col("t.component") == F.col("t.main")) | (F.col("s.key") < F.col("t.key")))
        & _leaves_enough(percent, "s", "t.n") & _leaves_enough(percent, "t", "s.n") & _may_link(percent, "s", "t"),
    )
    return met.select(F.least("s.key", "t.key").alias("a"), F.greatest("s.key", "t.key").alias("b")).distinct()


def _may_link(percent: int, a: str, b: str) -> Column:
    """False only for sets too different in size, or in the parity of their
    shingles in 256 classes, to be similar."""
    sizes = F.col(f"{a}.n") + F.col(f"{b}.n")
    differing = sum(F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in SKETCH)
    return (
        (100 * F.least(f"{a}.n", f"{b}.n") >= percent * F.greatest(f"{a}.n", f"{b}.n"))
        & ((100 + percent) * differing <= (100 - percent) * sizes)
    )


def _alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that sizes, folded bits and class counts leave possible.

    The counts take a small part of the room of the full sets, which only the
    pairs left here need."""

    @F.pandas_udf("long")
    def difference(a, b):
        return type(a)([_least_difference(x, y) for x, y in zip(a, b)], dtype="int64")

    joined = pairs.join(sets.alias("s"), F.col("a") == F.col("s.key")).join(sets.alias("t"), F.col("b") == F.col("t.key"))
    joined = joined.where(_may_link(percent, "s", "t")).withColumn("differing", difference("s.classes", "t.classes"))
    possible = (100 + percent) * F.col("differing") <= (100 - percent) * (F.col("s.n") + F.col("t.n"))
    return joined.where(possible).select(*pairs.columns)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (a, b))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return joined.select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long")


def _common_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """How many tokens each two of the sets share."""
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(tokens, kind="stable")
    tokens, owner = tokens[order], owner[order]
    column = np.cumsum(np.append(True, tokens[1:] != tokens[:-1])) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[shared]
    column = np.cumsum(np.append(False, column[1:] != column[:-1])) if len(column) else column
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = int(column[-1]) + 1 if len(column) else 0
    for low in range(0, width, BLOCK_TOKENS):
        part = slice(*np.searchsorted(column, [low, low + BLOCK_TOKENS]))
        held = np.zeros((len(sets), min(BLOCK_TOKENS, width - low)), dtype=np.float32)
        held[owner[part], column[part] - low] = 1
        common += held @ held.T
    return common.astype(np.int64)


def _links_to_other_sets(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """``key, links``: for each set in a group of three or more, the documents
    whose sets are similar to it but not equal.

    In a group of two sets, both are linked."""

    def count(group: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows["tokens"]]
        size, block = np.array([len(s) for s in sets]), rows["block"].to_numpy()
        common = _common_tokens(sets)
        alike = 100 * common >= percent * (size[:, None] + size - common)
        if group[1] == group[2]:
            np.fill_diagonal(alike, False)
        else:
            alike &= block[:, None] != block
        return pa.table({"key": rows["key"], "links": pa.array(alike @ rows["copies"].to_numpy(), pa.int64())})

    blocks_of_group = F.ceil(F.col("sets") / BLOCK_SETS).cast("int")
    dealt = members.where("sets > 2").select(
        "key", "component", "copies", blocks_of_group.alias("blocks"),
        F.pmod(F.xxhash64("key"), blocks_of_group).cast("int").alias("block"),
    )
    paired = dealt.join(full, "key").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.select(
        "key", "copies", "tokens", "block", "component",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    counted = paired.groupBy("component", "low", "high").applyInArrow(count, "key long, links long")
    return counted.groupBy("key").agg(F.sum("links").alias("links"))


def similar_groups(
    documents: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = True,
) -> DataFrame:
    """``doc_id, n_shingles, component_id, n_links`` for every document with an id.

    A document's set holds its distinct runs of ``words`` words, A to Z in lower
    case; a shorter text is one run.  Documents link when the shared part is at
    least ``percent`` percent of the union.  ``component_id`` is the smallest id
    reachable over links.  ``n_links`` is the number of other documents that the
    document links to; without ``count_links`` the column is left out.  Null and
    wordless texts have no shingles and no links.  Other columns are not read.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "similar-groups")
    documents = documents.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    ).where("doc_id is not null")
    stored = write_table(_profiles(documents, words), f"{folder}/profiles")
    levels = _levels(stored.where("part is not null").select("part", "counters"))
    profiles = stored.where("part is null").drop("part", "counters")
    sets = write_table(
        profiles.where("n > 0").groupBy("key").agg(
            F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("n").alias("n"), *[F.first(c).alias(c) for c in (*SKETCH, "classes")]
        ),
        f"{folder}/sets",
    )

    index = _index(documents, words, percent, levels)
    shared = (
        index.groupBy("entry")
        .agg(
            F.min("key").alias("low"), F.max("key").alias("high"), F.count(F.lit(1)).alias("size"),
            F.min_by("key", "rank").alias("lead"),
        )
        .where("low <> high")
        .select("entry", "size", "lead")
    )
    shared = write_table(
        index.select("entry", "key", "shares").join(shared, "entry").distinct(), f"{folder}/shared"
    )
    small, large = shared.where(F.col("size") <= SMALL_ENTRY), shared.where(F.col("size") > SMALL_ENTRY)
    crowds = large.groupBy("key").agg(F.count(F.lit(1)).alias("crowds"), F.max("shares").alias("shares"))
    small = small.join(crowds.drop("shares"), "key", "left").fillna(0, ["crowds"])
    met = small.alias("x").join(small.alias("y"), (F.col("x.entry") == F.col("y.entry")) & (F.col("x.key") < F.col("y.key")))
    # Two extended prefixes need to meet once only; otherwise the other one tells.
    # Some of the common entries may be large ones, which are not counted here.
    least = F.least("x.shares", "y.shares")
    least = F.when(least == EXTENDED, 1).otherwise(least) - F.least("x.crowds", "y.crowds")
    met = met.select(F.col("x.key").alias("a"), F.col("y.key").alias("b"), least.alias("least"))
    led = large.where("key <> lead").select(
        F.least("key", "lead").alias("a"), F.greatest("key", "lead").alias("b"), F.lit(1).alias("least")
    )
    pairs = (
        met.union(led)
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("entries"), F.min("least").alias("least"))
        .where("entries >= least")
    )
    pairs = write_table(_alike(pairs.select("a", "b", "entries"), sets, percent), f"{folder}/pairs")
    # Each set is compared with the one it shares most with first, and with the
    # leads of its large entries.
    ends = pairs.select("a", "b", "entries", F.explode(F.array("a", "b")).alias("end"))
    closest = ends.groupBy("end").agg(F.max_by(F.struct("a", "b"), "entries").alias("pair")).select("pair.*")
    begin = write_table(
        closest.union(pairs.select("a", "b").join(led, ["a", "b"], "left_semi")).distinct(), f"{folder}/begin"
    )

    # Similar sets that share no small entry share enough large ones.
    size = F.ceil(percent * F.col("n") / 100)
    enough = F.when(F.col("shares") == EXTENDED, 1).otherwise(_shared_rare(0) + F.floor(size / 64))
    crowded = crowds.join(sets, "key").withColumn("enough", enough).where("crowds >= enough").select("key", "n", "enough", *SKETCH)
    crowded = write_table(large.select("entry", "key", "lead").join(crowded, "key"), f"{folder}/crowded")
    wanted = pairs.select("a").union(pairs.select("b")).union(crowded.select("key")).union(crowded.select("lead"))
    wanted = wanted.distinct().toDF("key")
    wanted = wanted.join(sets, "key").select(F.col("first_id").alias("doc_id"), "key")

    def tokens(batch: pa.RecordBatch, texts: list[bytes | None]) -> Iterator[pa.RecordBatch]:
        found = [s.tobytes() for block in blocks(texts, lower=True) for s in _sets(block, words)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["key", "tokens"])

    full = map_texts(documents.join(wanted, "doc_id"), ["key"], "text", tokens, "key long, tokens binary")
    full = write_table(full, f"{folder}/tokens")
    links = write_table(_verified(begin, full, percent), f"{folder}/links-1")
    groups = connected_components(spark, links)

    # All other pairs matter only if their sets are still in different groups.
    def unsettled(pairs: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            named = groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
            pairs = pairs.join(named, end, "left").withColumn(f"group_{end}", F.coalesce(f"group_{end}", end))
        return pairs.where("group_a <> group_b").select("a", "b")

    placed = crowded.join(groups, F.col("key") == F.col("node"), "left")
    placed = placed.withColumn("component", F.coalesce("component", "key")).drop("node")
    open_entries = placed.groupBy("entry").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = placed.join(open_entries.where("low <> high").select("entry"), "entry")
    # Each set was compared with its leads already.
    placed = placed.where("key <> lead").groupBy(*[c for c in placed.columns if c != "entry"])
    placed = write_table(placed.agg(F.count(F.lit(1)).alias("common")), f"{folder}/placed")
    placed = _telling_leads(placed).drop("common", "enough")
    placed = placed.join(full, "key").join(full.toDF("lead", "lead_tokens"), "lead")
    again = write_table(_index_under_leads(placed, percent, levels), f"{folder}/again")
    rest = _alike(_met_beyond_leads(again, percent), sets, percent).union(unsettled(pairs)).distinct()
    rest = write_table(rest, f"{folder}/rest").join(begin, ["a", "b"], "left_anti")
    more = write_table(_verified(rest, full, percent), f"{folder}/links-2")
    if not more.isEmpty():
        groups = connected_components(spark, links.union(more))

    members = sets.select("key", "first_id", "copies").join(groups, F.col("key") == F.col("node"), "left")
    members = members.select("key", "first_id", "copies", F.coalesce("component", "key").alias("component"))
    whole = members.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.count(F.lit(1)).alias("sets"), F.sum("copies").alias("documents")
    )
    members = members.join(whole, "component")
    columns = ["doc_id", F.col("n").alias("n_shingles"), "component_id"]
    if count_links:
        members = write_table(members, f"{folder}/members")
        members = members.join(_links_to_other_sets(members, full, percent), "key", "left").withColumn(
            "n_links", F.when(F.col("sets") > 2, F.col("copies") + F.col("links")).otherwise(F.col("documents")) - 1
        )
        columns.append("n_links")
    empty = profiles.where("n = 0").withColumns({"component_id": F.col("doc_id"), "n_links": F.lit(0).cast("long")})
    named = profiles.where("n > 0").join(members, "key")
    return named.select(*columns).union(empty.select(*columns))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the folder's documents that share 85% of their four-word shingles,
    and each document's number of links."""
    return similar_groups(spark.read.parquet(table_path(data_dir, "documents")), words=4, percent=85)
