"""A training corpus from raw documents: the steps, in order, and how they are run.

Documents in no known language go, then exact copies, then all but one of each group of
near-duplicates; what stays is mixed to the sources' targets and packed into
sequences. Each step's result is stored as Parquet and is the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import in_stored_order, table_of, written
from ledgerline.llm.exact_dedup import without_exact_copies
from ledgerline.llm.language_id import fit, identify
from ledgerline.llm.mixing import mixed_documents
from ledgerline.llm.packing import pack
from ledgerline.llm.shingle_join import one_of_each_group
from ledgerline.llm.tokenizers_io import default_tokenizer


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the model, learned from those with a label, recognises; all of
    them if none has a label."""
    model = fit(docs)
    if not model.languages:
        return docs
    # Other columns travel under neutral names, which the prediction's own cannot clash with.
    neutral = {c: c if c == "text" else f"column_{i}" for i, c in enumerate(docs.columns)}
    found = identify(docs.withColumnsRenamed(neutral), model, *neutral.values())
    return found.where("not rejected").select(*[F.col(n).alias(c) for c, n in neutral.items()])


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each set of equal texts."""
    return without_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One of each group of texts that share four fifths of their five-word sequences."""
    return one_of_each_group(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents each source gives to the mix, in training order."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in the training sequences, which
    are numbered in training order, block by block."""
    return pack(in_stored_order(docs, "doc_id", "text"), default_tokenizer())


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("sequences", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps over the ``documents`` table of a folder."""
    docs = table_of(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
