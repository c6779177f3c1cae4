"""Quality rules that clean line by line first and then judge what is left of a document.

Web text is rarely bad as a whole: menus, cookie notices and symbol noise sit on lines of their
own. So each line is judged by itself, failing lines are taken out, and a document is rejected
only if it is too short, repeats itself, or loses too much of its text that way. Everything is
one projection of built-in functions over the scan: no shuffle and no Python.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerwatch.llm.common import WORD_BREAK, bind, read

MIN_WORDS = 20
#: Words in each repeated run that is looked for, and the share of words such runs may cover.
WINDOW = 8
MAX_REPEATED_PERCENT = 30
#: Share of a document's non-blank text that failing lines may take with them.
MAX_LOST_SHARE = 0.4
#: A line fails if its symbols, its shouted words, or its words that repeat the one before exceed this share of its words.
MAX_NOISE_SHARE = 0.25
#: Menus and page furniture stand on lines of at most so many words.
SHORT_LINE = 25

SYMBOL = r"[#*$%&|<>]"
SHOUT = r"[!?]{2,}"
#: Separators of menus and breadcrumbs.
NAVIGATION = r"[|»›·•]"
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "accept all cookies",
    "uses cookies",
    "cookie policy",
    "privacy policy",
    "terms of use",
    "terms of service",
    "enable javascript",
    "click here",
    "subscribe to our newsletter",
    "skip to content",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "alle cookies akzeptieren",
    "verwendet cookies",
    "datenschutzerklärung",
    "allgemeine geschäftsbedingungen",
    "newsletter abonnieren",
    "zum inhalt springen",
    "tous droits réservés",
    "accepter les cookies",
    "utilise des cookies",
    "politique de confidentialité",
    "conditions d'utilisation",
    "cliquez ici",
    "abonnez-vous à notre newsletter",
    "aller au contenu",
    "todos los derechos reservados",
    "aceptar cookies",
    "utiliza cookies",
    "política de privacidad",
    "condiciones de uso",
    "haga clic aquí",
    "suscríbete a nuestro boletín",
    "saltar al contenido",
)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, WORD_BREAK), "")


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of WINDOW words that the same text holds at least twice."""

    def joined_by(reach: int) -> Callable[[Column], Column]:
        """From the hashes of all runs of `reach` words to those of runs of twice that length."""

        def joined(hashes: Column) -> Column:
            rest = F.slice(hashes, F.lit(reach + 1), F.greatest(F.size(hashes) - reach, F.lit(0)))
            return F.zip_with(hashes, rest, lambda a, b: F.xxhash64(a, b))

        return joined

    def windows_of(hashes: Column) -> Column:
        reach = 1
        while reach < WINDOW:
            hashes = bind(hashes, joined_by(reach))
            reach *= 2
        return bind(hashes, lambda h: F.slice(h, F.lit(1), F.size(h) - (WINDOW - 1)))

    def covered(starts: Column) -> Column:
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("covered"))
        return F.aggregate(
            starts,
            start,
            lambda sofar, at: F.struct(
                at.alias("last"),
                (sofar["covered"] + F.least(F.lit(WINDOW), at - sofar["last"])).alias("covered"),
            ),
            lambda sofar: sofar["covered"],
        )

    def repeated(ordered: Column) -> Column:
        # Equal windows are neighbours here.
        again = F.filter(
            ordered,
            lambda x, i: (x["hash"] == F.get(ordered, i + 1)["hash"])
            | ((i > 0) & (x["hash"] == F.get(ordered, i - 1)["hash"])),
        )
        return covered(F.sort_array(F.transform(again, lambda x: x["at"])))

    def count(windows: Column) -> Column:
        placed = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows), bind(F.sort_array(placed), repeated)
        ).otherwise(F.lit(0))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW, bind(windows_of(hashes), count)).otherwise(F.lit(0))


def _line_fails(line: Column) -> Column:
    """Whether a line, given with its words and its number of symbols, breaks a rule."""
    text, words = line["text"], line["words"]
    allowed = F.size(words) * MAX_NOISE_SHARE
    short = F.size(words) <= SHORT_LINE
    stutter = F.filter(words, lambda w, i: (i > 0) & (w == F.get(words, i - 1)))
    folded = F.lower(text)
    furniture = functools.reduce(lambda a, b: a | b, [folded.contains(phrase) for phrase in BOILERPLATE])
    return (
        (line["symbols"] > allowed)
        | ((text.contains("!!") | text.contains("??")) & (F.regexp_count(text, F.lit(SHOUT)) > allowed))
        | (short & (F.regexp_count(text, F.lit(NAVIGATION)) >= 3))
        | (short & furniture)
        | (F.size(stutter) > allowed)
    )


def judged(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` as one column ``row``, with each document's measures, verdict and cleaned text.

    A null text counts as empty and has no words, so it fails. Every input row gives one output
    row, repeated rows and null ids included; input columns stay inside ``row`` and can't clash
    with the new ones.
    """
    raw = F.coalesce(F.col(text), F.lit(""))
    lines = F.transform(
        F.split(raw, "\n"),
        lambda line: F.struct(
            line.alias("text"),
            words_of(line).alias("words"),
            F.regexp_count(line, F.lit(SYMBOL)).alias("symbols"),
        ),
    )
    docs = docs.select(F.struct("*").alias("row"), lines.alias("lines"))
    docs = docs.select("row", "lines", F.flatten(F.transform("lines", lambda x: x["words"])).alias("words"))
    with_words = F.transform(F.filter("lines", lambda x: F.size(x["words"]) > 0), lambda x: x["text"])
    left = F.filter("lines", lambda x: ~_line_fails(x))
    docs = docs.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.aggregate("lines", F.lit(0), lambda n, x: n + x["symbols"]).cast("long").alias("n_symbols"),
        bind(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        bind(
            left,
            lambda lines: F.struct(
                F.array_join(F.transform(lines, lambda x: x["text"]), "\n").alias("text"),
                F.char_length(F.array_join(F.flatten(F.transform(lines, lambda x: x["words"])), "")).alias("chars"),
            ),
        ).alias("left"),
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    enough = F.col("left.chars") >= (1 - MAX_LOST_SHARE) * F.col("word_chars")
    return (
        docs.withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & enough)
        .withColumn("cleaned_text", F.col("left.text"))
        .drop("left")
    )


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failing lines, in the columns of `docs`.

    ``n_chars``, where there is one, follows the cleaned text.
    """
    names = docs.columns
    passed = judged(docs).filter("kept")
    new = {"text": F.col("cleaned_text"), "n_chars": F.char_length("cleaned_text")}
    types = dict(docs.dtypes)
    return passed.select(
        *[(new[n].cast(types[n]) if n in new else F.col("row").getField(n)).alias(n) for n in names]
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict for every row of ``documents``."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return judged(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
