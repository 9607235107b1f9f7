"""Quality rules for texts, and likeness to trusted text, in built-in Spark functions only.

The rules count words, symbols, repeated lines and repeated phrases. Likeness compares two
multinomials over hashed words and word pairs: one of trusted documents, one of the whole raw
corpus. A document's score is the mean log-likelihood ratio of its n-grams, so long and short
texts compare alike, and one fixed threshold decides for every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.llm.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 3
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
BUCKETS = 1 << 16
SMOOTHING = 1.0
# An id filter has this many bits for each id, as long as it stays within 8 MB.
FILTER_BITS_PER_ID = 16
FILTER_WORDS = 1 << 20
# Trusted text scores a little above zero. Text that is this far below it is made of words and
# pairs that the trusted documents hardly use.
LEAST_LIKENESS = -0.1


def words_of(text: Column) -> Column:
    """The words of a text, which white space separates; none for null."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE))


def window_hashes(hashes: Column, width: int) -> Column:
    """A hash for every ``width`` neighbours in an array of word hashes."""
    every = F.transform(hashes, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, width))))
    return F.slice(every, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(0)))


def repeated_words(hashes: Column) -> Column:
    """Words inside three-word windows that the text has more than once, the first included."""

    def covered(windows: Column) -> Column:
        # Equal windows are neighbours once sorted; each then covers the words up to the next.
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return let(ordered, lambda o: let(
            F.array_sort(F.transform(
                F.filter(o, lambda w, i: (w["hash"] == F.get(o, i + 1)["hash"]) | (F.when(i > 0, F.get(o, i - 1)["hash"]) == w["hash"])),
                lambda w: w["place"],
            )),
            lambda places: F.aggregate(
                F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW)))),
                F.lit(0), lambda total, n: total + n,
            ),
        ))

    windows = let(hashes, lambda h: window_hashes(h, WINDOW))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once.

    Spark may put a column's definition in its place, for instance to push a filter down. Inside
    a lambda that definition would run again for every element; a bound value does not.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def rule_columns(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, words, hashes) with the counts that the fixed rules need."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "doc_id",
        "hashes",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("hashes")).cast("long").alias("n_repeat_words"),
    )
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def with_words(docs: DataFrame) -> DataFrame:
    """(doc_id, text, words, hashes): every word and its hash."""
    worded = docs.select("doc_id", "text", words_of(F.col("text")).alias("words"))
    return worded.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))


def ngrams_of(hashes: Column) -> Column:
    """Hashes of every word and of every pair of neighbours."""
    return let(hashes, lambda h: F.concat(h, window_hashes(h, 2)))


def bucket_of(ngram: Column) -> Column:
    return ngram.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def filter_place(doc_id: Column, words: int) -> tuple[Column, Column]:
    """The word of an id filter of ``words`` 64-bit words that an id belongs to, and its bit there."""
    hashed = F.xxhash64(doc_id)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(hashed, 58).cast("int"))
    return F.pmod(hashed, F.lit(words)).cast("int"), bit


def perhaps_listed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``, and a few others.

    A filter of one bit for each id, of bounded size, goes to the tasks that read ``docs``. The
    more ids there are beyond that size, the more other rows pass.
    """
    words = min(FILTER_WORDS, 1 << (ids.count() * FILTER_BITS_PER_ID // 64).bit_length())
    word, bit = filter_place(F.col("doc_id"), words)
    filled = ids.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))
    every = docs.sparkSession.range(words).select(F.col("id").cast("int").alias("word")).join(filled, "word", "left").fillna(0)
    listed = every.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("all")).select(F.col("all.bits")).scalar()
    return docs.where(F.get(listed, word).bitwiseAND(bit) != 0)


def bucket_counts(docs: DataFrame, name: str) -> DataFrame:
    """(bucket, name): how often the texts of ``docs`` have an n-gram of each bucket."""
    words = words_of(F.col("text"))
    neighbours = F.arrays_zip(words.alias("word"), F.slice(words, 2, 2**31 - 1).alias("next"))
    # One row for each word, so that Spark compiles the hashing; the last word has none after it.
    rows = docs.select(F.explode(neighbours).alias("at")).select(F.xxhash64("at.word").alias("word"), F.when(F.col("at.next").isNotNull(), F.xxhash64("at.next")).alias("next"))
    pair = F.when(F.col("next").isNotNull(), bucket_of(F.xxhash64("word", "next")))
    buckets = rows.select(F.explode(F.array(bucket_of(F.col("word")), pair)).alias("bucket")).where("bucket IS NOT NULL")
    return buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias(name))


def likeness_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """One row with an array: each bucket's log-likelihood ratio, trusted against raw.

    Counts cover every document of ``docs`` (doc_id, text) and all of those in ``trusted``
    (doc_id, each once). Without trusted text all weights are 0.
    """
    texts = docs.select("doc_id", "text")
    # Only texts that are trusted, or look so, have to move to meet the exact ids. They do so for
    # few ids too, so the cost per text is the same at every size, and they are never sorted.
    target = perhaps_listed(texts, trusted).join(trusted.hint("shuffle_hash"), "doc_id", "left_semi")
    counts = bucket_counts(texts, "raw").join(bucket_counts(target, "target"), "bucket", "left")
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").fillna(0)
    listed = every.agg(F.array_sort(F.collect_list(F.struct("bucket", "raw", "target"))).alias("b"), F.sum("raw").alias("n_raw"), F.sum("target").alias("n_target"))

    def log_share(count: Column, total: str) -> Column:
        return F.log((count + SMOOTHING) / (F.col(total) + SMOOTHING * BUCKETS))

    ratio = F.transform("b", lambda b: F.when(F.col("n_target") > 0, log_share(b["target"], "n_target") - log_share(b["raw"], "n_raw")).otherwise(0.0))
    return listed.select(ratio.alias("weights"))


def judge_texts(docs: DataFrame, trusted: DataFrame, least: float = LEAST_LIKENESS) -> DataFrame:
    """Rule counts, likeness and verdict for every row of ``docs`` (doc_id, text).

    ``trusted`` (doc_id) names documents known to be good, however many. A null or empty text has no words, fails the rules and has likeness 0. Repeated rows and null doc_ids
    are judged like any other row, and other columns are ignored. The result has doc_id,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, likeness and kept.
    """
    worded = with_words(docs)
    learned = likeness_weights(docs, trusted.distinct()).first()["weights"]
    # One number for each of a fixed number of buckets, which Spark folds into a constant array.
    weights = F.split(F.lit(" ".join(f"{w:.6f}" for w in learned)), " ").cast("array<double>")
    total = F.aggregate(ngrams_of(F.col("hashes")), F.lit(0.0), lambda s, n: s + F.get(weights, bucket_of(n)))
    likeness = F.when(F.col("n_words") > 0, total / (2 * F.col("n_words") - 1)).otherwise(0.0)
    judged = rule_columns(worded).withColumn("likeness", likeness).drop("hashes")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= least))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The ids of all documents that are labelled good."""
    return labels.where("quality = 1 and doc_id is not null").select("doc_id")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged by the rules and by its likeness to the documents labelled good."""
    return judge_texts(read_table(spark, folder, "documents"), trusted_documents(read_table(spark, folder, "labels")))
