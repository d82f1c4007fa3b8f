"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before kept and returns documents
again; the last returns the packed pieces.  Between stages the documents are
written as Parquet, so a lost executor costs part of one stage.

Every stage works on documents with one id each: equal rows count once, and a
row without an id, or with one that another row has, gets a negative id of its
own.  An empty table stays empty, and columns beyond the text pass unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webweave.llm.host_rules import judge_documents
from webweave.llm.packing import pack_documents
from webweave.llm.secret_forest import redact, scan_secrets
from webweave.llm.shingle_join import similar_groups
from webweave.llm.span_dedup import remove_repeated_spans
from webweave.session import new_work_dir, write_table
from webweave.sources.tables import table_path


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Distinct rows under distinct ids.

    Of several rows with one id, the one with the smallest hash keeps it.  The
    others, and rows without an id, get a negative id made from their hash, the
    same in every run.  Where all ids are distinct, only the ids are read.
    """
    ids = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
    if ids.where("doc_id is null or rows > 1").isEmpty():
        return docs
    mark = "_mark"
    while mark in docs.columns:
        mark += "_"
    rows = docs.distinct().withColumn(mark, F.xxhash64(*docs.columns))
    keepers = rows.where("doc_id is not null").groupBy("doc_id").agg(F.min(mark).alias(mark))
    own = F.col(mark).bitwiseAND(F.lit((1 << 63) - 1)) - F.lit((1 << 63) - 1) - 1
    same = rows.join(keepers, ["doc_id", mark], "left_semi")
    others = rows.join(keepers, ["doc_id", mark], "left_anti").withColumn("doc_id", own)
    return same.select(*docs.columns).unionByName(others.select(*docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules of their host."""
    docs = with_own_ids(docs)
    kept = judge_documents(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies: texts
    that share 80% of their five-word shingles."""
    docs = with_own_ids(docs)
    first = similar_groups(docs, count_links=False).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def without_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 50 words that stand earlier in the corpus;
    documents of which nothing is left go."""
    docs = with_own_ids(docs)
    cut = remove_repeated_spans(docs, window=50).where("n_removed < n_words or n_words = 0")
    cut = cut.select("doc_id", F.col("kept_text").alias("text"))
    others = docs.drop("text").join(cut, "doc_id")
    return others.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with credentials replaced by a placeholder."""
    docs = with_own_ids(docs)
    return redact(docs, scan_secrets(docs))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in sequences of 2,048 tokens."""
    return pack_documents(with_own_ids(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", one_of_each_group),
    ("substring dedup", without_repeated_spans),
    ("secret scans", without_secrets),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
