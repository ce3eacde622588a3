"""Prepares a document table for language-model training, stage by stage.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with the same columns, whatever their names; the last returns them as
tokens.  Documents without text stay until the end, as do repeated rows but for
one of each class of near duplicates, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalpath.llm import bpe, contamination, jaccard, repeats, toxicity
from goalpath.storage import cut_lineage, read_table


def packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, so that no operator's columns clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("row#"), *others).alias("others"))


def unpacked(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The packed rows with their own ``columns`` again, but for those ``changed``."""
    own = {c: F.col(c) if c in ("doc_id", "text") else F.col(f"others.`{c}`") for c in columns}
    return rows.select(*[changed.get(c, value).alias(c) for c, value in own.items()])


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't score as toxic, learned from the labelled ones among them."""
    channel, lexicon = toxicity.train(docs, docs, read_table(spark, data_dir, "labels"))
    scored = toxicity.score_toxicity(packed(docs), channel, lexicon)
    return unpacked(scored.where(F.col("toxicity") < toxicity.THRESHOLD), docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each class that shares 80 % of its five-word shingles.

    Ids may be missing or used twice, so rows are told apart by keys of their own,
    written once so that they stay the same.  Documents without text are in no class.
    """
    rows = cut_lineage(packed(docs).withColumn("row_key", F.monotonically_increasing_id()), "rows")
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    classes = jaccard.near_duplicates(rows.select(key.alias("doc_id"), "text"))
    # Written first, the keys have a known size, and the documents only move where there are very many.
    copies = cut_lineage(classes.where("component_id < doc_id").select("doc_id.row_key"), "copies")
    return unpacked(rows.join(copies, "row_key", "left_anti"), docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without the passages that occur elsewhere too; ``n_chars`` follows the text."""
    cut = repeats.remove_repeats(packed(docs))
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("n_removed") > 0, F.length(text)).otherwise(F.col("others.n_chars"))
    return unpacked(cut, docs.columns, **changed)


def remove_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    return contamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as token ids."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark decontamination", remove_contaminated),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read back."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
