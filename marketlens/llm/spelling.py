"""Spelling variants: words that differ in one letter, grouped under the form that is far more common.

Neighbours come from a permuterm index. A word's rotations are its turns around a mark for its end, such as ord|w for
word. Two words that differ in one letter have rotations that are equal but for their last letter: those that begin
right after it. If one word lacks a letter, a whole rotation of it equals such a beginning of the other. So all
rotations are sorted, and each range of equal beginnings is scanned once.

A range has one word for each letter that can stand in the place skipped, and perhaps one word without it, so its size
is bounded by the alphabet, however common a word is. Neighbours aren't paired up: each word of a range takes the
range's count and the most common word other than itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.graph import store
from marketlens.session import new_run_folder

MIN_LENGTH, MIN_COUNT = 7, 2
#: A form is so many times as common as its variants.
TIMES = 10
#: Ends a word in its rotations. No word has it.
END = "\0"


def _rotations(words: DataFrame) -> DataFrame:
    """Columns range, letter and n: each word's rotations without their last letter, and whole ones (letter is empty).

    A letter that the next one repeats is marked by `again`: leaving out either gives the same word.
    """
    letters = F.transform(
        F.sequence(F.lit(1), F.length("word")),
        lambda i: F.struct(
            F.concat(F.substr("word", i + 1), F.lit(END), F.substr("word", F.lit(1), i - 1)).alias("range"),
            F.substr("word", i, F.lit(1)).alias("letter"),
            (F.substr("word", i, F.lit(1)) == F.substr("word", i + 1, F.lit(1))).alias("again"),
        ),
    )
    whole = F.transform(
        F.sequence(F.lit(0), F.length("word")),
        lambda i: F.struct(
            F.concat(F.substr("word", i + 1), F.lit(END), F.substr("word", F.lit(1), i)).alias("range"),
            F.lit("").alias("letter"),
            F.lit(False).alias("again"),
        ),
    )
    return words.select("n", F.inline(F.concat(letters, whole)))


def near_words(words: DataFrame) -> DataFrame:
    """Columns word, n_near and best (a struct of n and word): how many words differ in one letter, and the most common.

    `words` has the distinct words with their counts n. Words without neighbours have no row.
    """
    word = F.concat(F.substring_index("range", END, -1), "letter", F.substring_index("range", END, 1))
    ranked = Window.partitionBy("range").orderBy(F.desc("n"), "word")
    every = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct("n", "word")
    ranges = (
        _rotations(words)
        .withColumn("word", word)
        .withColumns(
            {
                "place": F.row_number().over(ranked),
                "first": F.first(entry).over(every),
                "second": F.nth_value(entry, 2).over(every),
                "longer": F.count_if(F.col("letter") != "").over(every),
                "once": F.count_if((F.col("letter") != "") & ~F.col("again")).over(every),
                "size": F.count("*").over(every),
            }
        )
        .where("size > 1")
    )
    shorter = F.col("size") - F.col("longer")
    near = F.when(F.col("letter") == "", F.col("once")).otherwise(
        F.col("longer") - 1 + F.when(F.col("again"), 0).otherwise(shorter)
    )
    other = F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("first"))
    # The most common first, tied ones in order of their letters.
    best = F.min_by("other", F.struct(-F.col("other.n"), F.col("other.word")))
    found = ranges.select("word", near.alias("near"), other.alias("other")).groupBy("word")
    return found.agg(F.sum("near").alias("n_near"), best.alias("best"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """Columns word and root: where a word's forms lead. Each round doubles the steps taken."""
    steps = store(forms.select("word", F.col("form").alias("root")), f"{folder}/step-0")
    turn = 0
    while True:
        after = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = steps.join(after, "root", "left")
        if further.where("further is not null").isEmpty():
            return steps
        turn += 1
        steps = store(further.select("word", F.coalesce("further", "root").alias("root")), f"{folder}/step-{turn}")


def group_variants(
    occurrences: DataFrame,
    word_col: str = "word",
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    times: int = TIMES,
) -> DataFrame:
    """Columns word, form, root, n, n_near and form_n for every word of `min_length` letters that occurs `min_count` times.

    `occurrences` has a row per occurrence. Words are near if one letter inserted, deleted or replaced makes them
    equal. A word's form is the most common near word (tied ones in code-point order) if that is at least `times` (2
    or more) as common, else null; its root is the last form of that chain, or the word itself. Null words are
    left out, as is anything with a NUL character, which no word has. An empty table gives an empty table.
    Intermediate tables go below spark.checkpoint.dir.
    """
    if times < 2:
        raise ValueError("a form must be at least twice as common as its variants")
    folder = new_run_folder(occurrences.sparkSession, "spelling")
    word = F.col(f"`{word_col}`").alias("word")
    counts = occurrences.select(word).where((F.length("word") >= min_length) & ~F.contains("word", F.lit(END)))
    counts = counts.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    counts = store(counts, f"{folder}/counts")
    is_form = F.col("best.n") >= times * F.col("n")
    words = counts.join(near_words(counts), "word", "left").select(
        "word",
        F.when(is_form, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.n")).alias("form_n"),
    )
    words = store(words, f"{folder}/words")
    roots = _roots(words.where("form is not null"), folder)
    joined = words.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return joined.select("word", "form", "root", "n", "n_near", "form_n")
