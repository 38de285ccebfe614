"""Quality rules: how far a document's characters and common words stray from its language."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.common import bind, words_of, written

#: The most frequent function words of each language; other languages are judged by characters alone.
COMMON_WORDS: dict[str, list[str]] = {
    "en": "the of and to in a is that it for was on are as with at be this from by or an not but have".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus au sur ne se pas ce avec il".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero".split(),
}
MIN_WORDS = 50
#: Character classes that ``measure`` tells apart.
CLASSES = 7


def measure(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add ``quality``, a struct with the counts that the rules need; null text counts as empty.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words inside three-word windows that occur twice or more),
    ``classes`` (code points by class: lower-case Latin letters and the rest, upper-case,
    digits, white space, sentence marks, symbols, and all beyond Latin script and general punctuation, such as other scripts and pictures) and ``common`` (occurrences of each listed word
    of the document's language, then of all other words).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    staged = docs.withColumn("quality", F.struct(text.alias("text"), words_of(text).alias("words"), F.lower(F.col(lang_col)).alias("lang")))
    q = F.col("quality")
    size = lambda pattern: F.char_length(F.regexp_replace(q["text"], pattern, ""))
    word_chars = F.char_length(F.array_join(q["words"], ""))
    length = F.char_length(q["text"])
    lines = F.filter(F.split(q["text"], "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    upper, digits = size(r"[^\p{Lu}]+"), size(r"[^0-9]+")
    marks, symbols = size(r"[^.,;:!?'()\-\"]+"), size(r"[^#*$%&|<>=@~^_{}\[\]\\/+]+")
    foreign = size(r"[\x00-\u024F\u2000-\u206F\p{Lu}]+")
    counts = F.struct(
        F.size(q["words"]).cast("long").alias("n_words"),
        word_chars.cast("long").alias("word_chars"),
        size(r"[^#*$%&|<>]+").cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(q["words"], 3).cast("long").alias("n_repeat_words"),
        bind(
            F.array(upper, digits, length - word_chars, marks, symbols, foreign),
            lambda x: F.concat(F.array(length - F.aggregate(x, F.lit(0), lambda a, b: a + b)), x),
        ).alias("classes"),
        common_counts(q["words"], q["lang"]).alias("common"),
    )
    return staged.withColumn("quality", counts)


def repeated_words(words: Column, n: int) -> Column:
    """Words covered by an ``n``-word window that occurs at least twice in ``words``.

    Windows are sorted as (hash, place) packed into one long, so that equal ones are neighbours;
    the place takes only as many bits as the text needs.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    spread = lambda size: F.expr("1L") * F.pow(F.lit(2), F.ceil(F.log2(size + 1))).cast("long")

    def marks(h: Column, places: Column) -> Column:
        packed = F.transform(
            F.sequence(F.lit(0), F.size(h) - n),
            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(n)]).bitwiseAND(-places).bitwiseOR(i.cast("long")),
        )
        return bind(F.sort_array(packed), lambda s: starts(s, places))

    def starts(s: Column, places: Column) -> Column:
        same = lambda x, y: x.bitwiseXOR(y) < places
        near = lambda x, y: F.coalesce((x.bitwiseXOR(y) >= 0) & same(x, y), F.lit(False))
        twice = F.filter(s, lambda x, i: near(x, F.get(s, i + 1)) | near(x, F.get(s, i - 1)))
        return bind(F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(places - 1))), covered)

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(n)), F.lit(n)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b)

    counted = bind(F.struct(hashes.alias("h"), spread(F.size(words)).alias("places")), lambda x: marks(x["h"], x["places"]))
    return F.when(F.size(words) > n, counted).otherwise(0)


def common_counts(words: Column, lang: Column) -> Column:
    """Occurrences of each listed word of the language, then of all other words; of case-folded words."""
    listed = sorted({w for known in COMMON_WORDS.values() for w in known})
    wanted = reduce(lambda rest, x: F.when(lang == x[0], F.array(*map(F.lit, x[1]))).otherwise(rest), COMMON_WORDS.items(), F.array().cast("array<string>"))
    hits = F.filter(F.transform(words, F.lower), lambda w: w.isin(listed))

    def tally(x: Column) -> Column:
        per_word = F.transform(x["wanted"], lambda c: F.size(F.filter(x["hits"], lambda w: w == c)))
        return bind(per_word, lambda p: F.concat(p, F.array(F.size(words) - F.aggregate(p, F.lit(0), lambda a, b: a + b))))

    return bind(F.struct(hits.alias("hits"), wanted.alias("wanted")), tally)


def base_failed(q: Column) -> Column:
    """Too few words to judge, or more than half of them inside repeated windows."""
    return (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > 50 * q["n_words"])


def language_references(measured: DataFrame, lang_col: str = "lang") -> DataFrame:
    """Mean character and common-word histograms per language, over all documents that pass the base rules.

    Every document weighs the same, so a few very long ones don't set the reference. One row per
    language; a null language is one of its own.
    """
    sound = measured.where(~base_failed(F.col("quality"))).select(
        F.lower(F.col(lang_col)).alias("lang"), shares(F.col("quality.classes")).alias("classes"), shares(F.col("quality.common")).alias("common")
    )
    widest = 1 + max(map(len, COMMON_WORDS.values()))
    means = [F.avg(F.get("classes", F.lit(i))).alias(f"c{i}") for i in range(CLASSES)] + [F.avg(F.get("common", F.lit(i))).alias(f"w{i}") for i in range(widest)]
    return sound.groupBy("lang").agg(*means).select(
        F.col("lang").alias("_lang"),
        F.array(*[f"c{i}" for i in range(CLASSES)]).alias("_classes"),
        F.filter(F.array(*[f"w{i}" for i in range(widest)]), lambda x: x.isNotNull()).alias("_common"),
    )


def shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return bind(total, lambda t: F.transform(counts, lambda x: F.when(t > 0, x / t).otherwise(0.0)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (square root of the divergence in bits), from 0 for equal to 1 for disjoint histograms."""
    part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: (part(a, (a + b) / 2) + part(b, (a + b) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def judge(
    measured: DataFrame,
    references: DataFrame,
    lang_col: str = "lang",
    max_class_distance: float = 0.15,
    max_word_distance: float = 0.45,
    min_words_for_common: int = 100,
    least_common: float = 0.25,
) -> DataFrame:
    """Add ``verdict``: ``base_failed``, the two distances, and ``kept``.

    A document goes if the base rules fail, if its characters stray from its language by more than
    ``max_class_distance``, or if its common words do by more than ``max_word_distance`` or make up less than
    ``least_common`` of their usual share in the language. The
    tests of words wait for ``min_words_for_common`` words, as word counts of short texts say little.
    A language without any sound document has no reference, and only the base rules apply.
    """
    q = F.col("quality")
    joined = measured.join(references, F.lower(F.col(lang_col)).eqNullSafe(F.col("_lang")), "left")
    distances = F.struct(
        base_failed(q).alias("base_failed"),
        js_distance(shares(q["classes"]), F.col("_classes")).alias("class_distance"),
        js_distance(shares(q["common"]), F.col("_common")).alias("word_distance"),
    )
    v = F.col("verdict")
    share = lambda histogram: 1 - F.element_at(histogram, -1)
    few = share(shares(q["common"])) < least_common * share(F.col("_common"))
    strays = (v["class_distance"] > max_class_distance) | ((q["n_words"] >= min_words_for_common) & ((v["word_distance"] > max_word_distance) | few))
    return (
        joined.withColumn("verdict", distances)
        .withColumn("verdict", v.withField("kept", ~v["base_failed"] & ~F.coalesce(strays, F.lit(False))))
        .drop("_lang", "_classes", "_common")
    )


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Counts, distances and verdict of every document, in one reading of the texts."""
    chosen = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    measured = written(measure(chosen).drop("text"), "measured")
    return judge(measured, written(language_references(measured), "references")).select(
        id_col,
        *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        *[f"verdict.{c}" for c in ("base_failed", "kept", "class_distance", "word_distance")],
    )


def keep_sound(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents that pass, with their columns unchanged; texts are measured once and never shuffled."""
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    measured = written(measure(whole).drop("text"), "measured")
    return judge(measured, written(language_references(measured), "references")).where("verdict.kept").select("row.*")
