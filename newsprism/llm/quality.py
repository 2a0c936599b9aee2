"""Quality rules whose limits adapt to each language and source.

Each document gets a few text statistics.  Mergeable quantile sketches of them, by language and
source, replace fixed limits: a document is kept if none of its statistics lies far outside the
bulk of its own group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm.common import stored

_WORD = r"[^\x20\x09-\x0D]"
_SPACES = r"[\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: How many interquartile ranges above the upper quartile a statistic may lie.
FENCE = 3.0
#: The smallest range that counts for each statistic, so that a group of nearly equal documents keeps its small deviations.
RULES = {"symbol_share": 0.02, "capital_share": 0.1, "duplicate_line_share": 0.1, "repeated_share": 0.1, "word_length": 1.0}
#: How many documents of its own a group needs for its limits to count as much as those of the wider group around it.
PRIOR = 20


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts over the whole text; a null text counts as empty.

    ``n_words``: runs of anything but ASCII white space; ``word_chars``: code points in them;
    ``n_symbols``: characters of ``#*$%&|<>``; ``n_capitals``: upper-case letters; ``n_lines``:
    lines with a word; ``n_dup_lines``: those that equal an earlier line; ``n_repeat_words``:
    words in three-word windows that the text holds twice or more.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    count = lambda x: x.cast("bigint")
    # Each step is a column of its own, so that the next one reads it instead of computing it again.
    rows = docs.withColumns({"_words": F.filter(F.split(text, _SPACES, -1), lambda x: x != ""), "_lines": F.filter(F.split(text, "\n", -1), lambda x: x.rlike(_WORD))})
    words, windows, repeated = F.col("_words"), F.col("_windows"), F.col("_repeated")
    starts = F.when(F.size(words) > 3, F.sequence(F.lit(0), F.size(words) - 3))
    rows = rows.withColumn("_hashes", F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))))
    rows = rows.withColumn("_windows", F.sort_array(F.arrays_zip(F.col("_hashes").alias("hash"), starts.alias("at"))))
    twin = lambda x, i: F.get(windows, i)["hash"] == x["hash"]
    rows = rows.withColumn("_repeated", F.sort_array(F.transform(F.filter(windows, lambda x, i: twin(x, i - 1) | twin(x, i + 1)), lambda x: x["at"])))
    # A window adds the words that the window before it did not cover.
    added = F.transform(repeated, lambda at, i: F.when(i == 0, 3).otherwise(F.least(F.lit(3), at - F.get(repeated, i - 1))))
    return rows.select(
        *(docs[c] for c in docs.columns),
        count(F.size(words)).alias("n_words"),
        count(F.char_length(F.array_join(words, ""))).alias("word_chars"),
        count(F.regexp_count(text, F.lit(_SYMBOL))).alias("n_symbols"),
        count(F.regexp_count(text, F.lit(r"\p{Lu}"))).alias("n_capitals"),
        count(F.size("_lines")).alias("n_lines"),
        count(F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.coalesce(F.aggregate(added, F.lit(0), lambda n, x: n + x), F.lit(0)).cast("bigint").alias("n_repeat_words"),
    )


def _measures() -> dict[str, Column]:
    share = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "repeated_share": share("n_repeat_words", "n_words"),
        "word_length": share("word_chars", "n_words"),
    }


def adaptive_limits(stats: DataFrame, group_cols: list[str]) -> DataFrame:
    """The highest accepted value of each measure, by group.

    A group's own limit is its upper quartile plus ``FENCE`` interquartile ranges.  It is mixed
    with the limit of the group one column shorter, in the end that of the whole table: of a group
    of n documents the own limit counts n / (n + ``PRIOR``).  No size of a group changes the rule,
    and the wider groups' sketches are merged from the narrow ones.
    """
    sketches = stats.groupBy(F.lit(1).alias("every"), *group_cols).agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(x).alias(m) for m, x in _measures().items()))
    sketches = stored(sketches, "quality-sketches")
    quartile = lambda m, q: F.kll_sketch_get_quantile_double(m, F.lit(q))
    keys, wider = ["every"], None
    for depth in range(len(group_cols) + 1):
        own = sketches.groupBy("every", *group_cols[:depth]).agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in RULES))
        fences = [(quartile(m, 0.75) + FENCE * F.greatest(quartile(m, 0.75) - quartile(m, 0.25), F.lit(least))).alias(m) for m, least in RULES.items()]
        limits = own.select("every", *group_cols[:depth], "n", *fences)
        if wider is not None:
            around = wider.select(*(F.col(c).alias(f"of_{c}") for c in keys), F.struct(*RULES).alias("around"))
            same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in keys))
            mixed = [((F.col("n") * F.col(m) + PRIOR * F.col("around")[m]) / (F.col("n") + PRIOR)).alias(m) for m in RULES]
            limits = limits.join(around, same).select("every", *group_cols[:depth], *mixed)
        keys, wider = ["every", *group_cols[:depth]], limits
    return wider.select(*group_cols, F.struct(*RULES).alias("limits"))


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Per document its id, its text statistics, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated three-word windows.
    The other documents of a group set its limits, and ``kept`` says that a document has not
    failed and is within all of them.

    Null texts count as empty, null languages and sources are groups of their own, repeated rows
    count each, other columns are ignored, and an empty table gives an empty result.
    """
    groups = [f"group_{i}" for i in range(len(group_cols))]
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *(F.col(c).alias(g) for c, g in zip(group_cols, groups)))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    stats = stored(text_statistics(slim).drop("text").withColumn("base_failed", failed), "quality-statistics")
    limits = adaptive_limits(stats.where("not base_failed"), groups).select(*(F.col(g).alias(f"of_{g}") for g in groups), "limits")
    same = reduce(lambda a, b: a & b, (F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in groups))
    within = reduce(lambda a, b: a & b, (x <= F.col("limits")[m] for m, x in _measures().items()))
    return stats.join(limits, same, "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(True))).alias("kept"),
    )
