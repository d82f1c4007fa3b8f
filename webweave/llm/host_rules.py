"""Quality rules judged per host.

Each document gets a few counts and, from them, rule failures.  The base rules
(too short, too repetitive) reject a document by themselves.  The soft rules
(many symbols, many repeated lines) also occur in sound documents, so their
weight depends on the host: failures are summed per host, each host's failure
rate is shrunk towards the rate of all hosts with a beta prior fitted to the
hosts, and the verdict is joined back to the host's documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webweave.llm.word_arrays import Block, blocks, map_texts
from webweave.session import new_work_dir, write_table
from webweave.sources.tables import table_path

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def _repeated_words(block: Block) -> np.ndarray:
    """Words of each text inside a window of eight words that the text has twice."""
    first, hashes = block.windows(REPEAT_WINDOW)
    text_of_word = block.text_of_word()
    keys = hashes + text_of_word[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(block.texts, dtype=np.int64)
    starts = first[np.isin(keys, twice)]
    change = np.zeros(len(block.hashes) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + REPEAT_WINDOW, -1)
    covered = np.cumsum(change[:-1]) > 0
    return np.bincount(text_of_word[covered], minlength=block.texts)


def _repeated_lines(text: bytes | None) -> int:
    if not text or b"\n" not in text:
        return 0
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def text_counts(df: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns and, for each row's whole text, the ``COUNTS``.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the
    characters ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an
    earlier line; ``n_repeat_words``, words in eight-word windows found twice
    or more.  A null or empty text has zeros.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema)

    def count(batch: pa.RecordBatch, texts: list[bytes | None]) -> Iterator[pa.RecordBatch]:
        found = {name: [] for name in COUNTS}
        for block in blocks(texts):
            inside = np.zeros(len(block.data) + 1, dtype=np.int8)
            inside[block.word_start] = 1
            inside[block.word_end] -= 1
            in_word = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
            starts_character = (block.data & 0xC0) != 0x80
            found["n_words"].append(np.diff(block.first_word))
            found["word_chars"].append(block.per_text(in_word & starts_character))
            found["n_symbols"].append(block.per_text(_IS_SYMBOL[block.data]))
            found["n_repeat_words"].append(_repeated_words(block))
        found["n_dup_lines"] = [np.array([_repeated_lines(t) for t in texts], dtype=np.int64)]
        columns = [pa.array(np.concatenate(found[name]).astype(np.int64)) for name in COUNTS] if texts else []
        if columns:
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + columns, names=keep + COUNTS)

    return map_texts(df, keep, text_col, count, f"{fields}, " + ", ".join(f"{c} long" for c in COUNTS))


def _prior_weight(hosts: int, documents: float, squares: float, repeated: int, failed: int, between: float) -> float:
    """How many documents the beta prior counts as, from 1 to 1,000.

    ``squares`` sums the squared sizes of the hosts, ``between`` each host's
    squared failures over its size; ``repeated`` hosts have two documents or more.
    The correlation of failures within a host is what the rates, weighted by
    size, vary beyond sampling.  One standard error is taken off, so that a few
    small hosts cannot pass for a difference between all.
    """
    total = failed - failed**2 / max(documents, 1)
    room = documents - squares / max(documents, 1) - (hosts - 1)
    if total <= 0 or room <= 0:
        return 1000.0
    varied = (between - failed**2 / documents) / total * (documents - 1)
    correlation = (varied - (hosts - 1) - (2 * repeated) ** 0.5) / room
    return min(max(1 / correlation - 1, 1.0), 1000.0) if correlation > 0 else 1000.0


def host_verdicts(failures: DataFrame, host_col: str, rules: list[str]) -> DataFrame:
    """Shrunk failure rate of each rule per host, one column ``<rule>_rate`` each,
    beside that of all documents, ``<rule>_usual``.

    A host with ``f`` failures among ``n`` documents gets ``(f + a) / (n + a + b)``.
    ``a`` and ``b`` come from the mean of the hosts' rates and from how much more
    these vary than chance explains for hosts of their sizes; when they do not,
    the prior counts as 1,000 documents.  Documents without a host form one host.
    """
    hosts = failures.groupBy(host_col).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(F.col(r).cast("long")).alias(f"_{r}") for r in rules]
    )
    size = F.col("_n").cast("double")
    shape = hosts.agg(
        F.count(F.lit(1)).alias("hosts"), F.sum(size).alias("documents"), F.sum(size * size).alias("squares"),
        F.count_if(size > 1).alias("repeated"),
        *[F.sum(f"_{r}").alias(f"{r}_failed") for r in rules],
        *[F.sum(F.col(f"_{r}") * F.col(f"_{r}") / size).alias(f"{r}_between") for r in rules],
    ).first()
    for r in rules:
        failed = shape[f"{r}_failed"] or 0
        mean = min(max(failed / (shape["documents"] or 1), 1e-6), 1 - 1e-6)
        weight = _prior_weight(
            shape["hosts"], shape["documents"] or 0, shape["squares"] or 0, shape["repeated"], failed, shape[f"{r}_between"] or 0
        )
        hosts = hosts.withColumn(
            f"{r}_rate", (F.col(f"_{r}") + F.lit(mean * weight)) / (F.col("_n") + F.lit(weight))
        ).withColumn(f"{r}_usual", F.lit(mean))
    return hosts.select(host_col, *[f"{r}_{kind}" for r in rules for kind in ("rate", "usual")])


def judge_documents(
    documents: DataFrame,
    id_col: str = "doc_id",
    host_col: str = "source",
    text_col: str = "text",
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_symbol_percent: int = 10,
    max_dup_line_percent: int = 30,
    tolerated_share: float = 0.5,
    rejected_rate: float = 0.5,
) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    A document is rejected when

    - it fails a base rule: fewer than ``min_words`` words, or more than
      ``max_repeat_percent`` of them in repeated windows;
    - it fails a soft rule (symbols per word, or repeated lines per word over
      the limits), unless its host fails that rule at less than ``tolerated_share``
      of the rate of all documents: where such failures are rare, they are sound; or
    - its host fails rules at a rate above ``rejected_rate``: the whole host goes.

    A null or empty text fails the base rules.  Counts are stored once and
    carry no text, so only they meet the host table.  Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("_host"), F.col(text_col).alias("_text"))
    counted = text_counts(rows, ["doc_id", "_host"], "_text")
    words = F.col("n_words")
    judged = counted.withColumns(
        {
            "base_failed": (words < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * words),
            "symbols": 100 * F.col("n_symbols") > max_symbol_percent * words,
            "lines": 100 * F.col("n_dup_lines") > max_dup_line_percent * words,
        }
    ).withColumn("any_rule", F.col("base_failed") | F.col("symbols") | F.col("lines"))
    judged = write_table(judged, new_work_dir(spark, "host-rules"))
    rules = ["symbols", "lines", "any_rule"]
    hosts = host_verdicts(judged, "_host", rules).withColumnRenamed("_host", "_judged_host")
    joined = judged.join(hosts, F.col("_host").eqNullSafe(F.col("_judged_host")), "left")
    rejected = (
        F.col("base_failed")
        | (F.col("symbols") & (F.col("symbols_rate") >= tolerated_share * F.col("symbols_usual")))
        | (F.col("lines") & (F.col("lines_rate") >= tolerated_share * F.col("lines_usual")))
        | (F.col("any_rule_rate") > rejected_rate)
    )
    return joined.select("doc_id", *COUNTS, "base_failed", (~rejected).alias("kept"), "any_rule_rate")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document of the folder with the default rules."""
    return judge_documents(spark.read.parquet(table_path(data_dir, "documents")))
