"""Groups the spellings of a word: misspelt forms are led back to the common word one edit away.

Similar words are found through an index of variable-length grams.  A gram is as long as it
must be to be rare, so that no list of the index is long, and the number of grams that one
edit can touch says how few of a word's lists have to be read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm.common import stored, with_package

#: Bounds of a gram's length.
SHORTEST, LONGEST = 2, 8
#: A gram grows while more than this many places hold it.
RARE = 32
#: Frequent grams that a task holds at most; in a larger vocabulary a gram must be more frequent to grow.
FREQUENT = 200_000
#: Distinct words that a task counts before it passes them on.
COUNTED = 500_000
#: Stands behind the last letter, so that the grams at a word's end say so.
_END = "$"
#: Latin-1 bytes: letters stay, everything else parts words.  Letters beyond Latin-1 part words too.
_LETTERS = bytes(c if chr(c).isascii() and chr(c).isalpha() or c >= 0xC0 else 32 for c in range(256))


def latin_words(text: str) -> bytes:
    """``text`` in Latin-1 with one byte for each code point: words of A-Z, a-z and U+00C0 to U+00FF, A-Z in lower case, and spaces."""
    return text.encode("latin-1", "replace").lower().translate(_LETTERS)


def word_counts(docs: DataFrame, text_col: str = "text", shortest: int = 6) -> DataFrame:
    """(word, n): how often each word of ``shortest`` or more letters occurs in whole texts.  Null texts have no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                seen.update(word for word in latin_words(text or "").split() if len(word) >= shortest)
                if len(seen) > COUNTED:
                    yield table(seen)
                    seen.clear()
        yield table(seen)

    def table(seen: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([word.decode("latin-1") for word in seen], pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    parts = with_package(docs).select(F.col(text_col).alias("text")).mapInArrow(count, "word STRING, n BIGINT")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The grams that more than ``RARE`` places in the vocabulary hold, with that number; ``FREQUENT`` grams at most."""
    marked = words.select(F.concat("word", F.lit(_END)).alias("word"))
    starts = F.sequence(F.lit(1), F.char_length("word") - SHORTEST + 1)
    widths = lambda start: F.sequence(F.lit(SHORTEST), F.least(F.lit(LONGEST), F.char_length("word") - start + 1))
    cut = lambda start: F.transform(widths(start), lambda width: F.substring(F.col("word"), start, width))
    grams = marked.select(F.explode(F.flatten(F.transform(starts, cut))).alias("gram"))
    length = F.char_length("word")
    places = marked.select(F.sum(length * (LONGEST - SHORTEST + 1))).first()[0] or 0
    found = grams.groupBy("gram").count().where(F.col("count") > max(RARE, places // FREQUENT))
    return {row["gram"]: row["count"] for row in found.collect()}


def telling_grams(word: str, frequent: dict[str, int], longest: int) -> list[str]:
    """The rarest grams of ``word``, one more than a single edit can touch.

    At each place a gram starts and grows until it is rare, so that a gram depends on nothing
    but its own letters.  Two words one edit apart share the grams that the edit leaves alone;
    hence they share one of these, as both take theirs in the same order.  A gram's repeats
    are numbered.
    """
    marked, spans = word + _END, []
    for start in range(len(marked) - SHORTEST + 1):
        end = start + SHORTEST
        while end < len(marked) and end - start < longest and marked[start:end] in frequent:
            end += 1
        spans.append((start, end))
    touched = max(sum(start <= place < end for start, end in spans) for place in range(len(marked)))
    seen: Counter[str] = Counter()
    ranked = []
    for start, end in spans:
        gram = marked[start:end]
        ranked.append((frequent.get(gram, 0), gram, seen[gram]))
        seen[gram] += 1
    return [f"{gram}{turn}" for _, gram, turn in sorted(ranked)[: touched + 1]]


def near_words(words: DataFrame) -> DataFrame:
    """(a, n_a, b, n_b): all pairs of ``words`` (word, n) that differ by one inserted, deleted or replaced letter.

    Each pair is returned once.  Words are compared within lengths L and L + 1, for grams of
    up to L - 1 letters: then no letter lies in all of a word's grams.  Words have at least
    three letters.
    """
    frequent = frequent_grams(words)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"gram": f"{length}{gram}", "word": row["word"], "n": row["n"], "shorter": length == len(row["word"])}
                for row in batch.to_pylist()
                for length in (len(row["word"]) - 1, len(row["word"]))
                for gram in telling_grams(row["word"], frequent, min(LONGEST, length - 1))
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("gram", pa.string()), ("word", pa.string()), ("n", pa.int64()), ("shorter", pa.bool_())]))

    lists = stored(words.mapInArrow(index, "gram STRING, word STRING, n BIGINT, shorter BOOLEAN"), "gram-lists")
    left = lists.where("shorter").select("gram", F.col("word").alias("a"), F.col("n").alias("n_a"))
    right = lists.select("gram", F.col("word").alias("b"), F.col("n").alias("n_b"), "shorter")
    fits = (left["gram"] == right["gram"]) & (~right["shorter"] | (F.col("a") < F.col("b"))) & _one_edit(F.col("a"), F.col("b"))
    return left.join(right, fits).select("a", "n_a", "b", "n_b").distinct()


def _one_edit(a: Column, b: Column) -> Column:
    """Whether the words differ by one edit; most pairs fail at the cheap comparison of their halves."""
    half = F.char_length(a).cast("int") / 2
    half = half.cast("int")
    same_half = (F.left(a, half) == F.left(b, half)) | (F.right(a, half) == F.right(b, half))
    return same_half & (F.levenshtein(a, b, 1) == 1)


def spelling_forms(words: DataFrame, factor: int = 5) -> DataFrame:
    """Each word's usual spelling: (word, n, n_near, form, form_n, root).

    ``words`` has the columns word (distinct, three letters or more) and n; others are
    ignored, and so are rows with a null word.  ``n_near`` counts the words one edit away.
    ``form`` is the most frequent of them (the first in code-point order among equals) if it is at least ``factor`` times
    as frequent as the word, else null.  ``root`` is where the forms lead to in the end, and the word
    itself where it has none.  No words give no rows.
    """
    words = stored(with_package(words).select("word", F.col("n").cast("bigint").alias("n")).where("word is not null"), "vocabulary")
    pairs = near_words(words)
    links = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("n")),
    )).alias("link")).select("link.*")
    best = links.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= factor * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"),
    ), "forms")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one.  A step doubles the way, and a way is short, as frequencies grow by a factor."""
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        forms = step.select("word", "root")
        if step.where("moved").isEmpty():
            return forms
