"""Toxicity scores from class-conditional Kneser-Ney models of spelling."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.logistic import fit_logistic
from marketframe.llm.work import settle, small_or_shuffled, text_bytes

GRAM_BYTES = 5
DISCOUNT = 0.75
CALIBRATION_ROWS = 20_000
BROADCAST_WORDS = 800_000
#: A-Z become a-z, other ASCII characters but letters part words, and bytes of other characters stay.
SPELLING = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))


def spelled_words(text: bytes) -> list[bytes]:
    return text.translate(SPELLING).split()


def word_grams(words: list[bytes], longest: int = GRAM_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every byte of every word with up to ``longest - 1`` bytes before it, packed into one integer.

    Words are padded with a blank at both ends.  Returns the grams, their lengths and the word each belongs to.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    data = np.frombuffer(b"".join(b" %b " % w for w in words), np.uint8).astype(np.int64)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = data.copy()
    for back in range(1, longest):
        inside = np.flatnonzero(place >= back)
        grams[inside] |= data[inside - back] << (8 * back)
    kept = place > 0
    return grams[kept], np.minimum(place[kept] + 1, longest), np.repeat(np.arange(len(words)), sizes)[kept]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, label in zip(text_bytes(batch["text"]), batch["label"].to_pylist()):
            counts[label == 1].update(set(spelled_words(text)))
        words = list(set(counts[0]) | set(counts[1]))
        grams, lengths, word = word_grams(words)
        found, first, at = np.unique(grams, return_index=True, return_inverse=True)
        sums = [np.bincount(at, np.fromiter((c[w] for w in words), np.float64, len(words))[word], len(found)).astype(np.int64) for c in counts]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, lengths[first].astype(np.int32), sums[1], sums[0])], names=["gram", "length", "toxic", "ordinary"])


def kneser_ney_ratios(grams: DataFrame, job: str) -> tuple[DataFrame, DataFrame]:
    """``(gram, ratio)`` and ``(context, fallback)``: log of toxic over ordinary probability of each counted gram, and of other bytes after a known context.

    ``grams(gram, length, toxic, ordinary)`` holds document counts.  Each class discounts its own counts and
    backs off to one distribution that both share: in how many contexts a byte follows the shorter context.
    After a context that neither class has seen both give the same backoff, so such a byte scores nothing.
    """
    shorter = F.col("gram").bitwiseAND(F.expr("shiftleft(1L, 8 * (length - 1)) - 1"))
    grams = settle(grams.withColumn("context", F.shiftright("gram", 8)).withColumn("shorter", shorter), job, "grams")
    follows = grams.groupBy("shorter").agg(F.count("*").alias("contexts")).withColumn("before", F.shiftright("shorter", 8))
    spread = follows.groupBy("before").agg(F.sum("contexts").alias("all_contexts"))
    shared = follows.join(spread, "before").select("shorter", (F.col("contexts") / F.col("all_contexts")).alias("shared"))
    totals = grams.groupBy("context").agg(
        *[F.sum(c).alias(f"{c}_total") for c in ("toxic", "ordinary")],
        *[F.count(F.when(F.col(c) > 0, 1)).alias(f"{c}_kinds") for c in ("toxic", "ordinary")],
    )

    def backoff(c: str) -> Column:
        return F.when(F.col(f"{c}_total") > 0, DISCOUNT * F.col(f"{c}_kinds") / F.col(f"{c}_total")).otherwise(1.0)

    def chance(c: str) -> Column:
        own = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"{c}_total"), F.lit(1))
        return own + backoff(c) * F.col("shared")

    ratio, fallback = F.log(chance("toxic") / chance("ordinary")), F.log(backoff("toxic") / backoff("ordinary"))
    seen = grams.join(totals, "context").join(shared, "shorter").select("gram", ratio.alias("ratio"))
    return settle(seen, job, "gram_ratios"), settle(totals.select("context", fallback.alias("fallback")), job, "context_ratios")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(w for text in text_bytes(batch["text"]) for w in set(spelled_words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["word", "texts"])


def _list_words(id_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [list(set(spelled_words(t))) for t in text_bytes(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.array(words, pa.list_(pa.binary()))], names=[id_col, "words"])

    return run


def _list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams, _, word = word_grams(batch["word"].to_pylist())
        yield pa.RecordBatch.from_arrays([batch["number"].take(pa.array(word)), pa.array(grams)], names=["number", "gram"])


def rated_words(texts: DataFrame, ratios: DataFrame, fallbacks: DataFrame, job: str) -> DataFrame:
    """``(word, texts, mean_ratio, total_ratio)``: mean and sum of the byte ratios of every distinct word, and how many texts hold it."""
    words = texts.select("text").mapInArrow(_count_words, "word binary, texts bigint").groupBy("word").agg(F.sum("texts").alias("texts"))
    words = settle(words.withColumn("number", F.monotonically_increasing_id()), job, "words")
    grams = words.select("number", "word").mapInArrow(_list_grams, "number bigint, gram bigint").withColumn("context", F.shiftright("gram", 8))
    known = grams.join(small_or_shuffled(ratios), "gram", "left").join(small_or_shuffled(fallbacks), "context", "left")
    ratio = F.coalesce("ratio", "fallback", F.lit(0.0))
    rated = known.groupBy("number").agg(F.avg(ratio).alias("mean_ratio"), F.sum(ratio).alias("total_ratio"))
    return settle(words.join(rated, "number").drop("number"), job, "rated_words")


def rated_texts(texts: DataFrame, words: DataFrame, id_col: str) -> DataFrame:
    """``(id, mean_ratio, total_ratio)``: the highest mean and the highest sum among the words of each text.

    The most frequent words are broadcast, so that only rare ones, which few texts hold, are joined by shuffle.
    """
    often, held_by = 0, 1
    for row in words.groupBy("texts").count().orderBy(F.desc("texts")).collect():
        often += row["count"]
        if often > BROADCAST_WORDS:
            held_by = row["texts"] + 1
            break
    peaks = [F.max(c).alias(c) for c in ("mean_ratio", "total_ratio")]
    common, rare = words.where(F.col("texts") >= held_by).drop("texts"), words.where(F.col("texts") < held_by)
    id_type = texts.schema[id_col].dataType.simpleString()
    listed = texts.mapInArrow(_list_words(id_col), f"{id_col} {id_type}, words array<binary>").withColumn("row", F.monotonically_increasing_id())
    found = listed.select("row", id_col, F.explode_outer("words").alias("word")).join(F.broadcast(common), "word", "left")
    # Rated words of a text become one row; its number stands in for the word, and equals none as words hold no digits.
    done = F.col("word").isNull() | F.col("mean_ratio").isNotNull()
    found = found.withColumn("word", F.when(done, F.col("row").cast("string").cast("binary")).otherwise(F.col("word"))).groupBy("row", id_col, "word").agg(*peaks)
    if held_by > 1:
        rare = rare.select("word", F.col("mean_ratio").alias("rare_mean"), F.col("total_ratio").alias("rare_total"))
        found = found.join(rare, "word", "left").select(
            "row", id_col, F.coalesce("mean_ratio", "rare_mean").alias("mean_ratio"), F.coalesce("total_ratio", "rare_total").alias("total_ratio")
        )
    return found.groupBy("row", id_col).agg(*peaks).select(id_col, *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("mean_ratio", "total_ratio")])


def toxicity_scores(
    docs: DataFrame, labels: DataFrame, fold: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> DataFrame:
    """``(id, mean_ratio, total_ratio, score)``: how much likelier a text's worst expression is in toxic than in ordinary documents.

    Two Kneser-Ney models of spelling, one per class, count in how many labelled documents each sequence of up
    to five bytes within a word occurs, and share their backoff counts, so rare and newly inflected expressions
    are judged by the parts they have in common with others.  A document is judged by the expression with the
    highest log-likelihood ratio per byte; a logistic curve turns it into a score from 0 to 1.

    ``fold`` is a whole-number column over the id: 0 marks rows never learned from; up to ``CALIBRATION_ROWS``
    rows of fold 1, chosen by a hash of the id, only set the curve, and all others are counted.

    Null and empty texts have ratios of 0 and get the curve's value there; null labels are ignored; a label
    table without rows or with one class gives every text the share of toxic labels, or 0; an empty table gives an empty
    result; repeated rows come back repeated; other columns are never looked at.  Ids of ``labels`` must be unique.
    """
    job = "toxicity_scores"
    known = labels.select(F.col(id_col).alias("label_id"), F.col(label_col).alias("label"), fold.alias("fold")).where("label is not null and fold != 0")
    known = settle(known, job, "labels")
    sample = settle(known.where("fold = 1").orderBy(F.xxhash64("label_id"), "label_id").limit(CALIBRATION_ROWS), job, "sample")
    counted_labels = settle(known.join(F.broadcast(sample), "label_id", "left_anti"), job, "counted_labels")
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    taught = texts.join(small_or_shuffled(counted_labels), F.col(id_col) == F.col("label_id")).select("text", "label")
    counted = taught.mapInArrow(_count_grams, "gram bigint, length int, toxic bigint, ordinary bigint")
    counted = counted.groupBy("gram").agg(F.first("length").alias("length"), F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    rated = settle(rated_texts(texts, rated_words(texts, *kneser_ney_ratios(counted, job), job), id_col), job, "rated")
    fitted = rated.join(sample, F.col(id_col) == F.col("label_id")).select("mean_ratio", "total_ratio", "label").toPandas()
    curve = fit_logistic(fitted[["mean_ratio", "total_ratio"]].to_numpy(float) / [1, 5], fitted.label.to_numpy(float)) if len(fitted) else np.array([-30.0, 0, 0])
    height = F.lit(float(curve[0])) + F.col("mean_ratio") * float(curve[1]) + F.col("total_ratio") / 5 * float(curve[2])
    return rated.withColumn("score", 1 / (1 + F.exp(-height)))
