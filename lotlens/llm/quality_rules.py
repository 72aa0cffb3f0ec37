"""Quality rules: plain counts, and divergence from what a language looks like.

Two histograms describe a document: its characters by class, and its words by
which of the commonest words they are, if any.  The references are the same
histograms over all documents of its language.  A document whose Jensen-Shannon
distance from either reference is too great is rejected: text in capitals,
tables, word lists, markup.  Short documents stray from a reference by chance, so
more distance is allowed between words the fewer there are.

Everything is column expressions, evaluated row by row without a shuffle; only the
references are aggregated, to one row for each language.
"""

from __future__ import annotations

from functools import reduce
from itertools import count
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.session import fresh_work_path
from lotlens.sources.sinks import stage
from lotlens.sources.tables import read_table

# The commonest words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in is that for it as was with be by on not he this are or "
    "le la les des et un une du que est pour dans qui sur par au en de "
    "der die das und den von zu mit sich auf ist im dem nicht ein eine als "
    "el los las y del se con para su al lo como más o una"
).split()
CHARACTER_CLASSES = ("space", "upper", "digit", "punctuation", "symbol", "other")

MAX_CLASS_DISTANCE, CLASS_MIN_WORDS = 0.25, 50
MAX_WORD_DISTANCE, FULL_WORDS = 0.28, 200
WORD_SAMPLING = 3.0  # by chance, the squared distance grows with 1 / words

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_PUNCTUATION = r""".,;:!?'"()\-"""
_KNOWN = list(dict.fromkeys(COMMON_WORDS))
_MARKS = [chr(ord("0") + i) for i in range(len(_KNOWN))]  # one letter for each common word


def _left(text: Column | str, pattern: str) -> Column:
    """Characters that are left after removing a pattern."""
    return F.length(F.regexp_replace(text, pattern, ""))


def _word_array(text: Column) -> Column:
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), _WHITE_SPACE[1:], text)
    return F.array_remove(F.split(spaced, " "), "")


def _common_marks(words: str) -> Column:
    """The marks of the common words in an array of words, as one string.

    A word is looked up in a table at its checksum modulo the size of the table, the
    least size at which no two common words meet.
    """
    longest = max(len(w.encode()) for w in _KNOWN)
    size = next(n for n in count(len(_KNOWN)) if len({crc32(w.encode()) % n for w in _KNOWN}) == len(_KNOWN))
    at = {crc32(w.encode()) % size: i for i, w in enumerate(_KNOWN)}
    table = F.array(*[F.lit(_KNOWN[at[i]] if i in at else "") for i in range(size)])
    marks = F.array(*[F.lit(_MARKS[at[i]] if i in at else "") for i in range(size)])

    def place(word: Column) -> Column:
        return (F.crc32(word.cast("binary")) % size).cast("int")

    short = F.transform(F.filter(words, lambda w: F.octet_length(w) <= longest), F.lower)
    return F.array_join(F.transform(short, lambda w: F.when(F.get(table, place(w)) == w, F.get(marks, place(w))).otherwise("")), "")


def _histograms(docs: DataFrame) -> DataFrame:
    """Adds ``_text``, ``_words``, ``_classes`` and ``_common`` (counts as arrays)."""
    docs = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    # Most characters are small letters and spaces; what else there is gets counted without them.
    docs = docs.withColumns({"_words": _word_array(F.col("_text")), "_n_chars": F.length("_text"),
                             "_rest": F.regexp_replace("_text", "[a-z ]+", "")})
    docs = docs.withColumns({
        "_word_chars": F.length(F.array_join("_words", "")),
        "_upper": _left("_rest", r"[^\p{Lu}]+"),
        "_digit": _left("_rest", "[^0-9]+"),
        "_punctuation": _left("_rest", f"[^{_PUNCTUATION}]+"),
        "_symbol": _left("_rest", rf"[\p{{L}}\p{{M}}\p{{Nd}}\s{_PUNCTUATION}]+"),
        "_marks": _common_marks("_words"),
    })
    space = F.col("_n_chars") - F.col("_word_chars")
    counted = [space, *map(F.col, ("_upper", "_digit", "_punctuation", "_symbol"))]
    return docs.withColumns({
        "_classes": F.array(*counted, F.greatest(F.lit(0), F.col("_n_chars") - reduce(lambda a, b: a + b, counted))),
        "_common": F.array(F.size("_words") - F.length("_marks"),
                           *[F.length("_marks") - F.length(F.replace("_marks", F.lit(m), F.lit(""))) for m in _MARKS]),
    })


def _references(counted: DataFrame) -> DataFrame:
    """One row for each language: the histograms of all its documents together."""
    cells = counted.select(F.col("lang").alias("_lang"), F.posexplode(F.concat("_classes", "_common")).alias("at", "n"))
    sums = cells.groupBy("_lang", "at").agg(F.sum("n").alias("n"))
    both = F.transform(F.sort_array(F.collect_list(F.struct("at", "n"))), lambda cell: cell["n"])
    classes = len(CHARACTER_CLASSES)
    return sums.groupBy("_lang").agg(both.alias("both")).select(
        "_lang", F.slice("both", 1, classes).alias("_lang_classes"), F.slice("both", classes + 1, len(_KNOWN) + 1).alias("_lang_common"))


def jensen_shannon(a: Column | str, b: Column | str) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms given as arrays of counts; null if one is empty."""
    def total(counts):
        return F.nullif(F.aggregate(counts, F.lit(0.0), lambda s, x: s + x), F.lit(0.0))

    def part(p, m):
        return F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)

    shares = F.zip_with(a, b, lambda x, y: F.struct(x.alias("x"), y.alias("y")))
    sums = F.struct(total(a).alias("a"), total(b).alias("b"))
    divergence = F.aggregate(shares, F.struct(F.lit(0.0).alias("d"), sums.alias("n")), lambda s, v: F.struct(
        (s["d"] + part(v["x"] / s["n"]["a"], (v["x"] / s["n"]["a"] + v["y"] / s["n"]["b"]) / 2) / 2
         + part(v["y"] / s["n"]["b"], (v["x"] / s["n"]["a"] + v["y"] / s["n"]["b"]) / 2) / 2).alias("d"), s["n"].alias("n")),
        lambda s: s["d"])
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in three-word windows that occur twice or more.

    A window is a number: its hash, with its place in the lowest bits, as many as the
    text needs.  Once sorted, equal windows are neighbours.
    """
    n = F.greatest(F.size("_words") - 2, F.lit(0))
    docs = docs.withColumn("_places", F.coalesce(F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(n))) - 1, F.lit(0).cast("long")))
    docs = docs.withColumn("_windows", F.when(n > 0, F.transform(
        F.sequence(F.lit(0), n - 1), lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))))
    # Only texts in which a window repeats are sorted.
    docs = docs.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.transform("_windows", lambda h, i: h.bitwiseOR(F.col("_places")) - F.col("_places") + i))))

    def equal(a: Column, b: Column) -> Column:
        return F.coalesce(a.bitwiseXOR(b).between(0, F.col("_places")), F.lit(False))

    repeated = F.filter("_sorted", lambda w, k: equal(w, F.get("_sorted", k - 1)) | equal(w, F.get("_sorted", k + 1)))
    places = F.transform(repeated, lambda w: w.bitwiseAND(F.col("_places")))
    covered = F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(i, i + 1, i + 2))))
    return docs.withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long"))


def measure(docs: DataFrame) -> DataFrame:
    """Adds the plain counts and both histograms to documents with ``text``.

    ``n_words``, ``word_chars``, ``n_symbols`` and ``n_dup_lines`` count words, their
    characters, symbols and lines equal to an earlier one.  A null text is an empty one.
    """
    measured = _repeated_words(_histograms(docs)).withColumn(
        "_lines", F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE)) != ""))
    return measured.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.col("_word_chars").cast("long"),
        "n_symbols": (F.length("_rest") - _left("_rest", r"[#*$%&|<>]+")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    })


def allowed_word_distance(n_words: Column) -> Column:
    """The greatest word distance of a good text: wider below ``FULL_WORDS`` words, by what sampling adds."""
    return F.sqrt(MAX_WORD_DISTANCE ** 2 + WORD_SAMPLING * F.greatest(F.lit(0.0), 1 / n_words - 1 / FULL_WORDS))


def judge(measured: DataFrame, references: DataFrame) -> DataFrame:
    """Adds the verdicts to measured documents.

    ``base_failed`` is true below 50 words or when more than half of them repeat;
    ``class_distance`` and ``word_distance`` are distances from the references; ``kept``
    is false if ``base_failed`` or if a distance is too great.  Documents without a
    language are compared with each other.
    """
    judged = measured.join(F.broadcast(references), F.col("lang").eqNullSafe(F.col("_lang")), "left")  # a row for each language
    judged = judged.withColumns({
        "class_distance": jensen_shannon("_classes", "_lang_classes"),
        "word_distance": jensen_shannon("_common", "_lang_common"),
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    })
    strays = ((F.col("n_words") >= CLASS_MIN_WORDS) & (F.col("class_distance") > MAX_CLASS_DISTANCE)) \
        | (F.col("word_distance") > allowed_word_distance(F.col("n_words")))
    return judged.withColumn("kept", ~(F.col("base_failed") | F.coalesce(strays, F.lit(False))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The counts and the verdict for every document.

    Texts are measured once; the measures are written, and references and verdicts
    come from them.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = stage(measure(read_table(spark, folder, "documents").select("doc_id", "text", "lang"))
                     .select("doc_id", "lang", *counts, "_classes", "_common"), fresh_work_path(spark, "quality"))
    return judge(measured, _references(measured)).select(
        "doc_id", *counts, "base_failed", "kept", "class_distance", "word_distance")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    own = docs.select(F.struct("*").alias("_row"), "text", "lang")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = stage(measure(own).select("_row", "lang", *counts, "_classes", "_common"), fresh_work_path(docs.sparkSession, "quality"))
    judged = judge(measured, _references(measured))
    return judged.filter("kept").select("_row.*")
