"""The operators of this subpackage over the tables of a folder.

Each function takes ``(spark, sf_dir)``, reads whole tables and returns its full result.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.llm.compression import score_quality
from newsprism.llm.html_text import page_texts
from newsprism.llm.packing import pack
from newsprism.llm.passages import remove_repeated_passages
from newsprism.llm.pseudonyms import pseudonymise
from newsprism.llm.quality import quality_verdicts
from newsprism.llm.sharding import balanced_shards
from newsprism.llm.simhash import near_duplicates
from newsprism.llm.toxicity import score_toxicity
from newsprism.llm.transducer import encode_and_decode
from newsprism.llm.vector_search import nearest_by_inner_product
from newsprism.llm.whitening import whiten
from newsprism.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=3, max_bits=2)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best partners of every fiftieth vector, by exact inner product."""
    return nearest_by_inner_product(read_table(spark, sf_dir, "embeddings"), every=50, k=5)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 24 contiguous shards of near equal byte size."""
    rows = balanced_shards(read_table(spark, sf_dir, "documents"), shards=24)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the keep-or-drop verdict of every document, by limits of its language and source."""
    return quality_verdicts(read_table(spark, sf_dir, "documents"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents' tokens in sequences of at most 1024."""
    return pack(read_table(spark, sf_dir, "documents"), tokenizer_ranks(), window=1024, end_id=0)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document by a model fitted on a sample of the labels."""
    return score_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, by how well good and bad labelled texts help to compress it."""
    return score_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), threshold=0.3)


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text decoded from them."""
    return encode_and_decode(read_table(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_texts(read_table(spark, sf_dir, "pages")).select("page_id", "url", "text", "n_chars")


def pseudonymous_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its personal data replaced by format-preserving pseudonyms."""
    return pseudonymise(read_table(spark, sf_dir, "documents"), pseudonym_key()).select("doc_id", "text", "n_replaced")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents hold."""
    return remove_repeated_passages(read_table(spark, sf_dir, "documents")).select("doc_id", "text", "n_removed")


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding vector.  A deviation beyond BIGINT is null."""
    rows = whiten(read_table(spark, sf_dir, "embeddings"), components=16, scale=64, offset=1_000_000)
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS BIGINT)"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokeniser's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def tokenizer_ranks(folder: str | None = None) -> bytes:
    """The byte-level BPE ranks."""
    return tokenizer_file("byte_bpe_50k.tiktoken", folder)


#: Used where no key is set.  Nobody knows it, and it ends with the process.
_OWN_KEY = os.urandom(32)


def pseudonym_key() -> bytes:
    """The secret in PSEUDONYM_KEY, which keeps values linked between runs, or else a random one for this process alone."""
    return os.environ["PSEUDONYM_KEY"].encode() if os.environ.get("PSEUDONYM_KEY") else _OWN_KEY
