"""From raw documents to packed token sequences for training a language model.

``run`` applies the stages in order.  Each stage's result is written as Parquet below the shared
checkpoint folder and read back, so that a later failure does not repeat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.llm.common import stored
from newsprism.llm.packing import pack
from newsprism.llm.passages import remove_repeated_passages
from newsprism.llm.pseudonyms import pseudonymise
from newsprism.llm.queries import pseudonym_key, tokenizer_ranks
from newsprism.llm.simhash import without_near_duplicates
from newsprism.llm.toxicity import without_toxic
from newsprism.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return without_near_duplicates(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that an earlier document holds are cut out; a document that has nothing else goes."""
    cut = remove_repeated_passages(docs)
    return _like(docs, cut.where((F.col("n_removed") == 0) | F.coalesce(F.col("text").rlike(r"\S"), F.lit(True))))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data is replaced by pseudonyms."""
    return _like(docs, pseudonymise(docs, pseudonym_key()))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids are dealt to sequences of at most 1024."""
    return pack(docs, tokenizer_ranks(), window=1024, end_id=0, with_ids=True)


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and the right number of characters."""
    return changed.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the ids of each piece of each document, and where it is packed."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
