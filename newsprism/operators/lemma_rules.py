"""Lemmas of words that the lexicon lacks, by what its forms teach about word endings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters of the longest ending that is learned.
LONGEST = 8


def _endings(word: str) -> F.Column:
    """All endings of up to ``LONGEST`` letters, the empty one included; a word's start is marked, so that whole words count as endings."""
    marked = F.concat(F.lit("^"), F.col(word))
    return F.transform(F.sequence(F.lit(0), F.least(F.lit(LONGEST), F.char_length(marked))), lambda n: F.right(marked, n))


def learn_endings(lexicon: DataFrame) -> DataFrame:
    """(ending, cut, added): for each ending of the forms in ``lexicon`` (form, lemma), how most of its forms become lemmas.

    The last ``cut`` letters go and ``added`` comes in their place.  An ending has a rule only if it holds all letters that the rule cuts.
    """
    places = F.sequence(F.lit(1), F.least(F.char_length("form"), F.char_length("lemma")))
    differing = F.filter(places, lambda i: F.substring("form", i, F.lit(1)) != F.substring("lemma", i, F.lit(1)))
    same = F.coalesce(F.get(differing, F.lit(0)) - 1, F.least(F.char_length("form"), F.char_length("lemma")))
    rules = lexicon.where((F.col("form") != "") & (F.col("lemma") != "")).withColumn("_same", same).select(
        F.explode(_endings("form")).alias("ending"), (F.char_length("form") - F.col("_same")).alias("cut"), F.expr("substring(lemma, _same + 1)").alias("added"))
    counts = rules.where(F.char_length("ending") >= F.col("cut")).groupBy("ending", "cut", "added").agg(F.count("*").alias("forms"))
    best = counts.groupBy("ending").agg(F.min(F.struct((-F.col("forms")).alias("less"), "cut", "added")).alias("best"))
    return best.select("ending", "best.cut", "best.added")


def guess_lemmas(words: DataFrame, endings: DataFrame, word: str = "word") -> DataFrame:
    """(word, guess): the lemma of each distinct word by the rule of its longest known ending; the word itself where no rule leaves a lemma."""
    candidates = words.select(word).distinct().select(word, F.explode(_endings(word)).alias("ending"))
    longest = candidates.join(endings, "ending").groupBy(word).agg(F.max_by(F.struct("cut", "added"), F.char_length("ending")).alias("rule"))
    lemma = F.concat(F.left(F.col(word), F.char_length(word) - F.col("rule.cut")), F.col("rule.added"))
    return words.select(word).distinct().join(longest, word, "left").select(word, F.coalesce(F.nullif(lemma, F.lit("")), F.col(word)).alias("guess"))
