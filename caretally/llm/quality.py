"""Rule-based quality filter that compares a document with its language.

Two histograms describe a document: its characters by class, and its words by
the common words of its language.  Each is compared with the language's own
typical histogram, by the Jensen-Shannon
distance (0: equal, 1: nothing in common).  Plain prose stays close to its
language; tables, shouting, symbol noise and text stripped of function words do
not.  A histogram with too few entries says little, so each comparison has a
minimum length.  Base rules on length and repetition come first.

Everything is a DataFrame expression on the document's own row: nothing is
shuffled but the languages' medians.  :func:`assess` stores the counts once, as
both the languages and the verdicts are derived from them.

Nulls count as empty texts, which the length rule rejects.  A document whose
language is null or unknown is compared with the histogram of all languages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretally.sources.store import checkpoint_root

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"

# Character classes counted apart; all other characters but space are one more class.
CHARACTER_CLASSES = {
    "upper": r"\p{Lu}",
    "digit": "[0-9]",
    "stop": r"[.,;:?'\x22()-]",
    "mark": r"[!-~&&[^A-Za-z0-9.,;:?'\x22()-]]",
}

# The most common words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that it for on was be with as by this are from at",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au plus",
    "es": "de la que el en y a los del se las por un para con no una su al es",
}

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A histogram with fewer entries than this is not compared.
MIN_CHARACTERS = 200
MIN_COMPARED_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.32

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
             "character_histogram", "word_histogram")


def measure(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add the counts that the rules need; columns of the same names are replaced."""
    kept = docs.drop(*_MEASURES)
    whole = F.coalesce(F.col(text), F.lit(""))
    split = kept.withColumn("__words", F.array_remove(F.split(whole, SPACE + "+", -1), ""))
    words = F.col("__words")
    lines = F.filter(F.split(whole, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    spaces = F.regexp_count(whole, F.lit(SPACE))
    counted = split.select(
        "*", F.size(words).cast("long").alias("n_words"),
        (F.char_length(whole) - spaces).cast("long").alias("word_chars"),
        F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        lines.alias("__lines"),
        F.array(*[F.regexp_count(whole, F.lit(p)).cast("double")
                  for p in CHARACTER_CLASSES.values()]).alias("__classes"),
        F.when(F.size(words) >= 3, F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(1))),
            lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))
        .otherwise(F.array().cast("array<bigint>")).alias("__windows"),
        _met(words, F.col(lang)).alias("__met"))
    windows = F.col("__windows")
    placed = counted.withColumn("__common", _tally(F.col("__met"), F.col(lang))).withColumn(
        "__sorted", F.when(
        F.size(F.array_distinct(windows)) < F.size(windows),
        F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    found = placed.withColumn("__repeated", F.sort_array(F.transform(F.filter(
        "__sorted", lambda x, i: (F.get("__sorted", i + 1)["h"] == x["h"])
        | ((i > 0) & (F.get("__sorted", i - 1)["h"] == x["h"]))), lambda x: x["i"])))
    # Repeated windows that overlap share words.
    covered = F.aggregate(
        F.transform("__repeated", lambda p, i: F.when(i == 0, 3).otherwise(
            F.least(F.lit(3), p - F.get("__repeated", i - 1)))),
        F.lit(0), lambda total, x: total + x)
    other = F.col("word_chars") - F.aggregate("__classes", F.lit(0.0), lambda a, x: a + x)
    return found.select(
        *kept.columns, "n_words", "word_chars", "n_symbols",
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long")
        .alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.concat("__classes", F.array(other)).alias("character_histogram"),
        F.concat("__common", F.array(F.col("n_words") - F.aggregate(
            "__common", F.lit(0.0), lambda a, x: a + x))).alias("word_histogram"))


def assess(docs: DataFrame, columns: list[str], text: str = "text", lang: str = "lang"
           ) -> DataFrame:
    """``columns`` of every document with its counts, distances and verdict.

    Columns of ``docs`` that are named like the new ones are replaced.
    """
    spark = docs.sparkSession
    place = f"{checkpoint_root(spark)}/quality-{uuid.uuid4().hex}"
    kept = [c for c in columns if c not in _MEASURES and c != lang]
    measure(docs, text, lang).select(*kept, lang, *_MEASURES).write.parquet(place)
    measured = spark.read.parquet(place)
    return judge(measured, references(measured, lang), lang)


def _met(words: Column, lang: Column) -> Column:
    """The words of a document that are common in its language, in lower case."""
    out = F.array().cast("array<string>")
    lowered = F.transform(words, F.lower)
    for name, listed in COMMON_WORDS.items():
        out = F.when(lang == name, F.filter(lowered, _is_one_of(listed.split()))).otherwise(out)
    return out


def _is_one_of(terms: list[str]):
    return lambda word: word.isin(terms)


def _tally(met: Column, lang: Column) -> Column:
    """How often each common word of the document's language occurs."""
    out = F.array().cast("array<double>")
    for name, listed in COMMON_WORDS.items():
        counts = F.transform(F.array(*map(F.lit, listed.split())), lambda term: F.size(
            F.filter(met, lambda word: word == term)).cast("double"))
        out = F.when(lang == name, counts).otherwise(out)
    return out


def references(measured: DataFrame, lang: str = "lang") -> DataFrame:
    """Each language's histograms: the median share of each entry over its documents.

    Documents that fail the base rules are left out, and medians ignore the
    unusual rest.  A row with a null language holds the documents of other
    languages.
    """
    def median(column: str, size: int) -> Column:
        total = F.greatest(F.aggregate(column, F.lit(0.0), lambda a, x: a + x), F.lit(1.0))
        return F.array(*[F.coalesce(F.percentile_approx(
            F.get(column, F.lit(i)) / total, 0.5, 1000), F.lit(0.0))
                         for i in range(size)])

    widest = max(len(w.split()) for w in COMMON_WORDS.values()) + 1
    known = F.when(F.col(lang).isin(list(COMMON_WORDS)), F.col(lang))
    return measured.where(~_base_failed()).groupBy(known.alias("lang")).agg(
        median("character_histogram", len(CHARACTER_CLASSES) + 1).alias("characters"),
        median("word_histogram", widest).alias("words"), F.count("*").alias("documents"))


def _base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of one length, with base-2 logarithms."""
    def share(h: Column) -> Column:
        total = F.aggregate(h, F.lit(0.0), lambda a, x: a + x)
        return F.transform(h, lambda x: x / F.greatest(total, F.lit(1.0)))

    def term(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    parts = F.zip_with(share(p), share(q), lambda a, b: (term(a, b) + term(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def judge(measured: DataFrame, known: DataFrame, lang: str = "lang") -> DataFrame:
    """Add ``character_distance``, ``word_distance``, ``base_failed`` and ``kept``.

    ``known`` comes from :func:`references` (one row per listed language).  A
    distance is null where the minimum length is not reached.
    """
    rows = known.collect()
    everyone = [sum(r["characters"][i] * r["documents"] for r in rows) for i in range(len(CHARACTER_CLASSES) + 1)]

    def of(field: str, otherwise: Column) -> Column:
        out = otherwise
        for r in rows:
            if r["lang"] is not None:
                size = len(COMMON_WORDS[r["lang"]].split()) + 1
                out = F.when(F.col(lang) == r["lang"], F.array(
                    *map(F.lit, r[field][:size] if field == "words" else r[field]))).otherwise(out)
        return out

    characters = F.when(F.col("word_chars") >= MIN_CHARACTERS, distance(
        F.col("character_histogram"), of("characters", F.array(*map(F.lit, everyone)))))
    words = F.when((F.col("n_words") >= MIN_COMPARED_WORDS) & F.col(lang).isin(
        list(COMMON_WORDS)), distance(F.col("word_histogram"), of(
            "words", F.lit(None).cast("array<double>"))))
    return (measured.drop("character_distance", "word_distance", "base_failed", "kept")
            .withColumns({"character_distance": characters, "word_distance": words,
                          "base_failed": _base_failed()})
            .withColumn("kept", ~F.col("base_failed")
                        & (F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE)
                        & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)))
