"""What each text filter removes, for every order in which the filters can run.

Documents are first counted by the set of filters they fail.  With five filters
there are at most 32 such sets in each part of the corpus, and only these few
counts are folded over all 120 orders.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webweave.sources.tables import table_path

SEPARATORS = r"[\x20\x09-\x0D]+"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
COPY = "E"


def text_filters(text: Column) -> dict[str, Column]:
    """The failure conditions that depend on a document's own text.

    A: under 100 words.  B: under 80% of the words distinct.  C: over 10% of
    the characters capital letters A to Z.  D: a character of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, SEPARATORS), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals.cast("long") > 10 * F.length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(
    documents: DataFrame,
    labels: DataFrame,
    part_col: str = "lang",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``part, failed, n, good, toxic``: documents by the set of filters they fail.

    ``failed`` has one bit for each filter, A the lowest; the highest one, E,
    stands for a text that a smaller id has too.  Copies are counted together
    before the shuffle, so a text that fills the corpus costs a few rows.  Of
    the rows with one text exactly one is its first: where ids repeat, the
    others count as copies, and rows without an id come last.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    bits = sum(F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_filters(text).values()))
    marked = documents.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        bits.alias("failed"),
    )
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"),
    )
    same = (
        marked.join(marks.where("good or toxic"), "doc_id", "left")
        .fillna(False, ["good", "toxic"])
        .groupBy("digest", "failed", "part", "good", "toxic")
        .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id"))
    )
    order = Window.partitionBy("digest").orderBy(F.col("first_id").asc_nulls_last(), "part", "good", "toxic")
    first = F.when(F.row_number().over(order) == 1, 1).otherwise(0)
    copy_bit = 1 << len(text_filters(text))
    split = same.withColumn("first", first).select(
        "part",
        "good",
        "toxic",
        F.explode(
            F.array(
                F.struct("failed", F.col("first").cast("long").alias("n")),
                F.struct((F.col("failed") + copy_bit).alias("failed"), (F.col("n") - F.col("first")).alias("n")),
            )
        ).alias("cell"),
    )
    return split.groupBy("part", "cell.failed").agg(
        F.sum("cell.n").alias("n"),
        F.sum(F.when(F.col("good"), F.col("cell.n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("cell.n")).otherwise(0)).alias("toxic"),
    )


def fold_orders(counts: DataFrame, letters: str) -> DataFrame:
    """The effect of every filter at every step of every order, for each part.

    One fold per row of ``counts`` and order carries whether its documents are
    already gone, and notes what the next filter does to them.
    """
    orders = ["".join(order) for order in permutations(letters)]
    bit_orders = F.lit([[1 << letters.index(letter) for letter in order] for order in orders])
    step_type = "struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">"
    state_type = f"struct<gone:boolean,steps:array<{step_type}>>"

    def step(state: Column, bit: Column) -> Column:
        fails = F.col("failed").bitwiseAND(bit) != 0
        removed = fails & ~state["gone"]

        def weight(condition: Column, column: str = "n") -> Column:
            return F.when(condition, F.col(column)).otherwise(0)

        effect = F.struct(
            weight(~fails & ~state["gone"]),
            weight(removed),
            weight(fails & state["gone"]),
            weight(F.col("failed") == bit),
            weight(removed, "good"),
            weight(removed, "toxic"),
        ).cast(step_type)
        return F.struct(state["gone"] | fails, F.concat(state["steps"], F.array(effect))).cast(state_type)

    start = F.struct(F.lit(False), F.array()).cast(state_type)
    folded = F.transform(bit_orders, lambda order: F.aggregate(order, start, step, lambda state: state["steps"]))
    effects = counts.select("part", F.posexplode(F.flatten(folded)).alias("place", "effect"))
    merged = effects.groupBy("part", "place").agg(*[F.sum(f"effect.{name}").alias(name) for name in COUNTS])
    steps = len(letters)
    named = merged.select(
        "part",
        F.element_at(F.lit(orders), (F.floor(F.col("place") / steps) + 1).cast("int")).alias("filter_order"),
        (F.col("place") % steps + 1).cast("int").alias("step"),
        *COUNTS,
    )
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    return named.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))


def audit_filters(documents: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """For each part, order of the filters and step: documents kept, removed,
    failing though already removed, failing this filter only, and good and toxic
    ones lost; ``shapley`` is what the filter removes summed over all orders.

    Null texts count as empty, null parts as the empty string; repeated label
    rows count once.  An empty table gives no rows.
    """
    counts = failure_counts(documents, labels, part_col)
    return fold_orders(counts, "".join(text_filters(F.lit(""))) + COPY)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents of the folder, by language."""
    read = lambda name: spark.read.parquet(table_path(data_dir, name))
    return audit_filters(read("documents"), read("labels"))
