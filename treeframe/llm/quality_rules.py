"""Document quality rules: a table of thresholds, compiled into one projection.

Every measure is a built-in Spark expression over the text and every rule a
comparison of a measure with its limits, so the rules run in the stage that
reads the documents, without a shuffle and without user functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common words of English, German, French, Spanish, Portuguese, Italian, Dutch, Scandinavian languages, Finnish and
#: Indonesian, in lower case; running text has some.
STOP_WORDS = (
    "the of and to in a is that it for on with as was be by this are from or an at not "
    "der die das und von zu den mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les en un une du est que qui dans pour pas par sur au "
    "el los las y se por con para una su es al lo como del no "
    "o os e um uma não em do da il di che è per non sono alla "
    "het een van dat op te zijn och att som på af til det ja on ei että se yang dan di untuk dengan"
).split()
#: Letters that none of these languages has. A text with more than a few of them is in another language.
OTHER_LETTERS = r"[\p{L}&&[^a-zA-ZªºßàáâãäåæçèéêëìíîïñòóôõöøùúûüÿœÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜŸŒ]]+"
FEW_LETTERS = 0.01

#: Measure, and the lowest and the highest value that a kept document may have (None: no limit).
THRESHOLDS = [
    ("n_words", 50, None),
    ("mean_word_chars", 2, 15),
    ("symbol_ratio", None, 0.1),
    ("stop_word_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.35),
    ("repeat_word_ratio", None, 0.5),
    ("upper_ratio", None, 0.5),
]

_SPACES = " \t\n\x0b\x0c\r"
#: Longer than any array, and far enough from the largest integer to be added to a place.
_TO_END = 2**30


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", thresholds: list = THRESHOLDS) -> DataFrame:
    """One row per row of ``docs``: its id, counts, ratios and ``passed``.

    Words end at ASCII white space. ``n_dup_lines`` counts lines with a word that
    equal an earlier line, ``n_repeat_words`` the words in a run of three that the
    text has at least twice. ``passed`` is false if any measure is outside its
    limits; a ratio without anything to divide by counts as zero. ``stop_word_ratio`` is
    NULL, and its limit isn't applied, for texts in languages whose common words aren't listed.
    An empty table gives an empty one. A NULL text has
    no words. Repeated rows are all returned; other columns are not read.
    """
    counts = _counts(docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(f"`{text_col}`", F.lit("")).alias("text")))
    ratio = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    ratios = {
        "mean_word_chars": ratio("word_chars", "n_words"),
        "symbol_ratio": ratio("n_symbols", "word_chars"),
        "stop_word_ratio": F.when(ratio("n_other_letters", "word_chars") <= FEW_LETTERS, ratio("n_stop_words", "n_words")),
        "dup_line_ratio": ratio("n_dup_lines", "n_lines"),
        "repeat_word_ratio": ratio("n_repeat_words", "n_words"),
        "upper_ratio": ratio("n_upper", "word_chars"),
    }
    measured = {c: F.col(c) for c in counts.columns if c != "id"} | ratios
    within = [measured[name] >= low for name, low, _ in thresholds if low is not None]
    within += [measured[name] <= high for name, _, high in thresholds if high is not None]
    passed = reduce(Column.__and__, (F.coalesce(w, F.lit(True)) for w in within), F.lit(True))
    return counts.select(F.col("id").alias(id_col), *(c.alias(name) for name, c in measured.items()), passed.alias("passed"))


def _counts(docs: DataFrame) -> DataFrame:
    """Counts of each text. Each step names what the next one reads more than once."""
    words = docs.select(
        "id",
        "text",
        F.array_remove(F.split("text", f"[{_SPACES}]+"), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{_SPACES}]")).alias("lines"),
    )
    windows = words.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size(F.split("text", "[#*$%&|<>]", -1)) - 1).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))).cast("long").alias("n_upper"),
        (F.length("text") - F.length(F.regexp_replace("text", OTHER_LETTERS, ""))).cast("long").alias("n_other_letters"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.transform(
            F.slice(F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, _TO_END).alias("b"), F.slice("words", 3, _TO_END).alias("c")), 1, F.greatest(F.size("words") - 2, F.lit(0))),
            lambda w: F.xxhash64(w["a"], w["b"], w["c"]),
        ).alias("windows"),
    )
    # Windows by hash and place: a repeated one has an equal neighbour.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    sorted_windows = windows.withColumn("placed", F.when(repeats, placed)).drop("windows")
    same = lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["place"], b["place"])).otherwise(F.array().cast("array<int>"))
    repeated = F.array_sort(F.array_distinct(F.flatten(F.zip_with(F.slice("placed", 1, F.size("placed") - 1), F.slice("placed", 2, _TO_END), same))))
    starts = sorted_windows.withColumn("starts", repeated).drop("placed")
    # Each repeated window covers three words, or fewer if the next one starts before they end.
    covered = F.zip_with("starts", F.slice("starts", 2, _TO_END), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda n, k: n + k)
    return starts.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("starts")
