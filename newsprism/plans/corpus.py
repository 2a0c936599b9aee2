"""Shared derived datasets: the corpus, its texts, tokens and vectors.

Each function takes a ``Tables`` accessor and returns a lazy DataFrame, so
a job that needs only token counts never touches vectors, and Catalyst
prunes every column a job does not use down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.functions import lexicon
from newsprism.functions import text as tx
from newsprism.functions.tokens import count_tokens
from newsprism.operators import curate
from newsprism.operators.features import fit_scaler
from newsprism.operators.profile import within_budget
from newsprism.sources import feed, vectors
from newsprism.sources.tables import Tables


TEXT = ("title", "content")


def articles(t: Tables, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Current version of every post: id and ``columns`` (default all corpus columns)."""
    return feed.corpus(t.feed_posts, columns)


def with_combined(df: DataFrame) -> DataFrame:
    return df.withColumn("combined", tx.combine_columns("title", "content"))


def combined(t: Tables) -> DataFrame:
    """Articles with the combined 'Título: ...; Conteúdo: ...' text (null when a part is null)."""
    return with_combined(articles(t, TEXT))


def readable(t: Tables) -> DataFrame:
    """(id, readable): the combined text as people and chat models read it."""
    return combined(t).select("id", tx.readable_text("combined").alias("readable"))


def stripped_combined(df: DataFrame) -> DataFrame:
    """Rows with a combined text, which is replaced by its HTML-stripped form."""
    return with_combined(df).where(F.col("combined").isNotNull()).withColumn("combined", tx.strip_html("combined"))


def token_counts(t: Tables, source: DataFrame | None = None) -> DataFrame:
    """(id, n_tokens, ...) of the HTML-stripped combined text; rows without title or body are skipped."""
    df = stripped_combined(source if source is not None else articles(t, TEXT))
    return df.withColumn("n_tokens", count_tokens("combined"))


def within_token_budget(t: Tables, source: DataFrame | None = None) -> DataFrame:
    return within_budget(token_counts(t, source))


def tokens(df: DataFrame, text_col: str = "combined") -> DataFrame:
    """Cleaned tokens of every row with a non-null text."""
    return df.where(F.col(text_col).isNotNull()).withColumn("tokens", tx.clean_tokens(text_col))


def content_tokens(t: Tables, source: DataFrame | None = None, id_col: str = "id") -> DataFrame:
    """(id, tokens) of the combined texts, stop words still in."""
    base = with_combined(source if source is not None else articles(t, TEXT))
    return tokens(base).select(id_col, "tokens")


def without_stopwords(t: Tables, source: DataFrame | None = None, id_col: str = "id") -> DataFrame:
    return lexicon.remove_stopwords(content_tokens(t, source, id_col), "tokens", t.stop_words, id_col=id_col)


def lemmatized(t: Tables, source: DataFrame | None = None, id_col: str = "id") -> DataFrame:
    return lexicon.lemmatize(without_stopwords(t, source, id_col), "tokens", t.lemma_lexicon, id_col=id_col)


def preprocessed(t: Tables, source: DataFrame | None = None, id_col: str = "id") -> DataFrame:
    """(id, text): tokens without stop words, lemmatised and joined by single spaces."""
    return lemmatized(t, source, id_col).select(id_col, F.array_join("lemmas", " ").alias("text"))


def gold_texts(t: Tables) -> DataFrame:
    """Valid labelled rows with their normalised text (rows without a title are dropped)."""
    gold = curate.valid_gold(t.gold_labels).where(F.col("title").isNotNull())
    texts = preprocessed(t, gold.select("gold_id", "title", "content"), id_col="gold_id")
    return gold.select("gold_id", "target").join(texts, "gold_id")


def current_vectors(t: Tables, source: DataFrame | None = None) -> DataFrame:
    """Articles with the vector of their current version (``vector`` array<double>)."""
    base = source if source is not None else articles(t, ("modified",))
    return vectors.current_vectors(base, t.post_vectors)


def clustering_input(t: Tables) -> DataFrame:
    """Articles whose title is in no labelled row, with a current vector: (id, vector)."""
    pool = curate.exclude_labelled(articles(t, ("title", "modified")), t.gold_labels, key="title")
    return current_vectors(t, pool).select("id", "vector")


def standardized(t: Tables):
    """(clustering input with ``z``, fitted scaler)."""
    data = clustering_input(t)
    scaler = fit_scaler(data, "vector")
    return scaler.transform(data, "vector", "z"), scaler


def gold_vectors(t: Tables) -> DataFrame:
    """align_gold rows with the current vector of their article: (id, gold_id, target, vector)."""
    corpus = articles(t, ("content", "modified"))
    pairs = curate.align_gold(corpus, t.gold_labels)
    vecs = current_vectors(t, corpus).select("id", "vector")
    return pairs.join(vecs, "id")
