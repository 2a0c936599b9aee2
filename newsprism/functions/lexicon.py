"""Stop-word removal and lemma lookup against lookup tables.

Both tables are small, fixed lookups.  Their size is checked before they
are shipped to tasks: a stop list up to ``MAX_INLINE_STOP_WORDS`` becomes a
set inside a JVM higher-order ``filter``; a lexicon up to
``MAX_BROADCAST_FORMS`` is broadcast once and looked up by Arrow, without
a Python object per token.  Anything larger takes the join path: tokens are exploded with their
positions, joined to the table and regrouped in order per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_INLINE_STOP_WORDS = 2_000
MAX_BROADCAST_FORMS = 2_000_000


def _regroup_by_position(exploded: DataFrame, id_col: str, value: Column, keep: Column | None) -> DataFrame:
    item = F.struct(F.col("_pos").alias("p"), value.alias("v"))
    if keep is not None:
        item = F.when(keep, item)
    return exploded.groupBy(id_col).agg(
        F.transform(F.array_sort(F.collect_list(item)), lambda x: x["v"]).alias("_out")
    )


def _explode_tokens(df: DataFrame, id_col: str, tokens_col: str) -> DataFrame:
    return df.select(id_col, F.posexplode_outer(tokens_col).alias("_pos", "_tok"))


def remove_stopwords(df: DataFrame, tokens_col: str, stop_words: DataFrame, id_col: str = "id",
                     word_col: str = "word", out_col: str | None = None) -> DataFrame:
    """Drop tokens equal to a stop word (exact, case- and accent-sensitive), keeping order and repeats."""
    out_col = out_col or tokens_col
    n = stop_words.count()
    if n <= MAX_INLINE_STOP_WORDS:
        words = sorted({r[0] for r in stop_words.select(word_col).collect() if r[0] is not None})
        return df.withColumn(out_col, F.filter(F.col(tokens_col), lambda t: t.isNotNull() & ~t.isin(words)))
    words = stop_words.select(F.col(word_col).alias("_tok")).distinct().withColumn("_stop", F.lit(True))
    ex = _explode_tokens(df, id_col, tokens_col).join(words, "_tok", "left")
    regrouped = _regroup_by_position(ex, id_col, F.col("_tok"), F.col("_pos").isNotNull() & F.col("_stop").isNull())
    return df.join(regrouped, id_col).withColumn(out_col, F.col("_out")).drop("_out")


def lemmatize(df: DataFrame, tokens_col: str, lexicon: DataFrame, id_col: str = "id",
              form_col: str = "form", lemma_col: str = "lemma", out_col: str = "lemmas") -> DataFrame:
    """Replace each token equal to a lexicon form by its lemma; unknown tokens stay; length is kept.

    A form with several lemmas has the first in code-point order, and null lemmas count for nothing.
    """
    lexicon = lexicon.where(F.col(form_col).isNotNull() & F.col(lemma_col).isNotNull()).groupBy(form_col).agg(F.min(lemma_col).alias(lemma_col))
    n = lexicon.count()
    if n <= MAX_BROADCAST_FORMS:
        known = lexicon.select(form_col, lemma_col).toArrow()
        table = df.sparkSession.sparkContext.broadcast([known[name].combine_chunks().cast(pa.string()) for name in (form_col, lemma_col)])

        @F.arrow_udf(T.ArrayType(T.StringType()))
        def _lookup(tokens: pa.Array) -> pa.Array:
            forms, lemmas = table.value
            words = tokens.flatten()
            found = pc.coalesce(lemmas.take(pc.index_in(words, forms)), words)
            sizes = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
            return pa.ListArray.from_arrays(pa.array(np.r_[0, sizes.cumsum()], pa.int32()), found, mask=tokens.is_null())

        return df.withColumn(out_col, _lookup(F.col(tokens_col)))
    forms = lexicon.select(F.col(form_col).alias("_tok"), F.col(lemma_col).alias("_lemma"))
    ex = _explode_tokens(df, id_col, tokens_col).join(forms, "_tok", "left")
    regrouped = _regroup_by_position(ex, id_col, F.coalesce(F.col("_lemma"), F.col("_tok")), F.col("_pos").isNotNull())
    return df.join(regrouped, id_col).withColumn(out_col, F.col("_out")).drop("_out")
