"""Quality rules: does a document look like running text of some language?

Two histograms of a document, of its characters by class and of the most common
words of a language, are compared with what running text has. The measure is the
Jensen-Shannon distance, which is finite for empty bins. Lists, shouting, mark-up
remains and strings of symbols are far from every language. All languages listed here
use Latin letters, so a text in another script is judged by its characters alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlog.llm.columns import BLANK, blank_words, let

#: The most common words of each language, most frequent first.
COMMON_WORDS = {
    "en": "the of and to a in is that was for",
    "fr": "de la le et les des en un du une",
    "de": "der die und in den zu von das mit sich",
    "es": "de la que el en y los se del un",
    "it": "di e il la che in a per un del",
    "pt": "de a o que e do da em um para",
    "nl": "de van een het en in is dat op te",
    "pl": "w i na z się do nie to że jest",
    "sv": "och i att det som en på är av för",
}
#: Share of a language's most common word; the next ones have a half, a third, ...
FIRST_SHARE = 0.06
#: Characters of running text by class: capitals, digits and punctuation,
#: symbols, blanks, and all others, which are small letters.
CLASS_SHARES = (0.02, 0.03, 0.002, 0.17, 0.778)
CAPITALS, SYMBOLS, MARKS = "[A-ZÀ-ÖØ-Þ]", "[#*$%&|<>]", r"[!\"'(-;=?@\[-`{}~]"

#: Squared distances above which a document isn't running text.
MAX_CLASS_DIVERGENCE, MAX_WORD_DIVERGENCE = 0.035, 0.06
#: Words that a document needs, and words below which histograms are so rough that
#: only twice the divergence counts.
MIN_WORDS, FEW_WORDS = 50, 100
#: Bytes a character from which a text is in another script than Latin: letters of others
#: take two bytes or more in UTF-8, and few Latin ones do.
OTHER_SCRIPT = 1.5


def repeated_words(words: Column, size: int = 3) -> Column:
    """Number of words inside windows of `size` words that occur twice or more.
    Most texts repeat no window; only the others pay for finding the places."""
    windows = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - (size - 1), F.lit(0))),
        lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, size))),
    ))
    same = lambda s, x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
    again = lambda h: let(
        F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))),
        lambda s: F.filter(s, lambda x, j: same(s, x, j - 1) | same(s, x, j + 1)),
    )
    covered = lambda h: let(F.sort_array(F.transform(again(h), lambda x: x["i"])), lambda p: F.aggregate(
        F.transform(p, lambda x, j: F.least(F.coalesce(F.get(p, j + 1) - x, F.lit(size)), F.lit(size))),
        F.lit(0).cast("long"), lambda total, x: total + x,
    ))
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))


def divergence(counts: Column, shares: list[float]) -> Column:
    """Jensen-Shannon divergence, in bits, of a histogram from given shares. Its
    root is the distance. Null for an empty histogram."""
    total = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)
    reference = F.array(*map(F.lit, shares))
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    terms = let(total, lambda t: F.zip_with(F.transform(counts, lambda x: x / F.nullif(t, F.lit(0.0))), reference, lambda p, q: part(p, q) + part(q, p)))
    return F.aggregate(terms, F.lit(0.0), lambda s, x: s + x) / 2


def word_divergence(words: Column) -> Column:
    """Least divergence of the common words from those of any listed language."""
    every = sorted({w for listed in COMMON_WORDS.values() for w in listed.split()})
    forms = [form + mark for w in every for form in (w, w.capitalize(), w.upper()) for mark in ("", ",", ".")]
    letter = {w: chr(ord("0") + i) for i, w in enumerate(every)}
    known = F.array(*map(F.lit, every))
    found = F.transform(
        F.filter(words, lambda w: w.isin(forms)),
        lambda w: F.char(F.array_position(known, F.lower(F.rtrim(w, F.lit(",.")))) + (ord("0") - 1)),
    )

    def language(text: Column, common: list[str]) -> Column:
        shares = [FIRST_SHARE / rank for rank in range(1, len(common) + 1)]
        counts = F.array(*((F.length(text) - F.length(F.replace(text, F.lit(letter[w]), F.lit("")))).cast("double") for w in common))
        rest = lambda c: F.size(words) - F.aggregate(c, F.lit(0.0), lambda s, x: s + x)
        return let(counts, lambda c: divergence(F.concat(c, F.array(rest(c))), [*shares, 1 - sum(shares)]))

    return let(F.array_join(found, ""), lambda text: F.least(*(language(text, listed.split()) for listed in COMMON_WORDS.values())))


def assessment(text: Column) -> Column:
    """What `assess` adds to a text, as one expression. Each step is bound by `let`, so a
    filter on the verdict doesn't repeat the steps before it."""

    def counted(text: Column, words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANK}]"))
        count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            count(SYMBOLS).alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.when(F.octet_length(text) < OTHER_SCRIPT * F.length(text), word_divergence(words)).alias("word_divergence"),
            F.length(text).alias("chars"), count(CAPITALS).alias("capitals"), count(MARKS).alias("marks"),
        )

    def measured(q: Column) -> Column:
        classes = F.array(*(x.cast("double") for x in (
            q["capitals"], q["marks"], q["n_symbols"], q["chars"] - q["word_chars"],
            q["word_chars"] - q["capitals"] - q["marks"] - q["n_symbols"],
        )))
        failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > 50 * q["n_words"])
        return F.struct(
            *(q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "word_divergence")),
            divergence(classes, list(CLASS_SHARES)).alias("class_divergence"), failed.alias("base_failed"),
        )

    def judged(q: Column) -> Column:
        leeway = F.when(q["n_words"] < FEW_WORDS, 2.0).otherwise(1.0)
        alien = (q["class_divergence"] > MAX_CLASS_DIVERGENCE * leeway) | F.coalesce(q["word_divergence"] > MAX_WORD_DIVERGENCE * leeway, F.lit(False))
        return q.withField("kept", ~(q["base_failed"] | F.coalesce(alien, F.lit(False))))

    parts = F.struct(F.coalesce(text.cast("string"), F.lit("")).alias("text"), blank_words(text).alias("words"))
    return let(parts, lambda p: let(counted(p["text"], p["words"]), lambda q: let(measured(q), judged)))


def assess(docs: DataFrame, name: str = "quality") -> DataFrame:
    """Add to each document (text, among any other columns) a struct called `name`:

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal an
    earlier one), n_repeat_words (words in three-word windows found again),
    class_divergence, word_divergence (null for a text in another script than Latin),
    base_failed (under 50 words, or more than half of them repeated) and kept. Null, empty and blank texts have no words and
    aren't kept. The verdict depends on the text alone, so repeated rows agree. A column of that name is replaced.
    """
    return docs.withColumn(name, assessment(F.col("text")))


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    return docs.where(assessment(F.col("text"))["kept"])
