"""Document quality from text evidence and hierarchical empirical Bayes over sites."""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketframe.llm.logistic import fit_logistic
from marketframe.llm.work import settle, small_or_shuffled, text_bytes

LABELLED_ROWS = 20_000
FEATURES = ("repeats", "distinct", "symbols", "capitals", "bars", "long_words", "brief")
SYMBOLS = b"!#$%&*+/<=>@[\\]^_`{|}~"
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123))


def text_features(text: bytes) -> list[float]:
    """Shares from 0 to 1 that tell prose from junk, in the order of ``FEATURES``."""
    words = text.split()
    if not words:
        return [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0]
    count, size = len(words), len(text)
    letters = size - len(text.translate(None, LETTERS))
    return [
        sum(map(eq, words, words[1:])) / count,
        # Prose repeats itself more the longer it is, so the share is set against the expected root.
        min(1.0, len(set(words)) / count**0.8),
        min(1.0, 5 * (size - len(text.translate(None, SYMBOLS))) / size),
        (size - len(text.translate(None, CAPITALS))) / max(1, letters),
        words.count(b"|") / count,
        min(1.0, size / count / 40),
        1 / count**0.5,
    ]


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.array([text_features(t) for t in text_bytes(batch["text"])]).reshape(-1, len(FEATURES))
        others = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays([*(batch[n] for n in others), *(pa.array(c) for c in rows.T)], names=[*others, *FEATURES])


def _logit(chance: Column) -> Column:
    bounded = F.least(F.greatest(chance, F.lit(1e-4)), F.lit(1 - 1e-4))
    return F.log(bounded / (1 - bounded))


def _shrunk_rates(rates: DataFrame, prior: Column) -> DataFrame:
    """Add ``posterior``: each site's rate drawn towards ``prior`` as far as its few documents and the spread of sites warrant.

    The prior's weight in documents comes from the sites themselves: the variance of their rates beyond
    what chance explains, by the method of moments.
    """
    noise = prior * (1 - prior)
    spread = rates.agg(
        F.sum("documents").alias("documents"), F.sum(F.col("documents") * (F.col("good") / F.col("documents") - prior) ** 2).alias("apart"),
        F.sum(noise).alias("by_chance"), F.avg(noise).alias("noise"),
    ).first()
    if not spread.documents:
        return rates.withColumn("posterior", prior)
    between = max((spread.apart - spread.by_chance) / spread.documents, 1e-6)
    weight = max(spread.noise / between - 1, 1.0)
    return rates.withColumn("posterior", (F.col("good") + weight * prior) / (F.col("documents") + weight))


def quality_scores(
    docs: DataFrame, labels: DataFrame, site_cols: tuple[str, str] = ("source", "lang"), id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """``(id, evidence, site_rate, quality, kept)``: the chance that each document is good, and whether it is at least one half.

    A logistic classifier, fitted on up to ``LABELLED_ROWS`` labelled documents, gives each text's own evidence.  Grouped
    over all documents, the evidence gives a rate of good documents per host (the first site column) and per path (both
    columns).  Hosts shrink towards the global rate and paths towards their host's, the more the fewer documents they
    have.  The path's log odds against the global rate then add to the document's own.

    A null site is a site of its own.  Null and empty texts are judged as texts without words; null labels are ignored; without
    labels every text is kept.  Repeated rows come back repeated; an empty table gives an empty result; other columns are
    ignored.  Ids of ``labels`` must be unique.
    """
    job = "quality_scores"
    host, path = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in site_cols)
    id_type = docs.select(id_col).dtypes[0][1]
    chosen = docs.select(id_col, host.alias("host"), path.alias("path"), F.col(text_col).alias("text"))
    schema = f"{id_col} {id_type}, host string, path string, " + ", ".join(f"{f} double" for f in FEATURES)
    featured = settle(chosen.mapInArrow(_featured, schema), job, "features")

    known = labels.select(F.col(id_col).alias("label_id"), F.col(label_col).cast("double").alias("label")).where("label is not null")
    known = known.orderBy(F.xxhash64("label_id"), "label_id").limit(LABELLED_ROWS)
    sample = featured.join(small_or_shuffled(known), F.col(id_col) == F.col("label_id")).select(*FEATURES, "label").toPandas()
    if len(sample):
        weights = fit_logistic(sample[list(FEATURES)].to_numpy(float), sample.label.to_numpy(float), ridge=0.01)
    else:
        weights = np.array([5.0] + [0.0] * len(FEATURES))
    height = sum((F.col(f) * float(w) for f, w in zip(FEATURES, weights[1:])), F.lit(float(weights[0])))
    judged = featured.select(id_col, "host", "path", (1 / (1 + F.exp(-height))).alias("evidence"))

    paths = settle(judged.groupBy("host", "path").agg(F.count("*").alias("documents"), F.sum("evidence").alias("good")), job, "paths")
    total = paths.agg(F.sum("good").alias("good"), F.sum("documents").alias("documents")).first()
    overall = F.lit(float((total.good or 0.0) / (total.documents or 1)))
    hosts = paths.groupBy("host").agg(F.sum("documents").alias("documents"), F.sum("good").alias("good"))
    hosts = settle(_shrunk_rates(hosts, overall).select("host", F.col("posterior").alias("host_rate")), job, "host_rates")
    rates = _shrunk_rates(paths.join(hosts, "host"), F.col("host_rate")).select("host", "path", F.col("posterior").alias("site_rate"))
    rates = settle(rates, job, "path_rates")
    odds = _logit(F.col("evidence")) + _logit(F.col("site_rate")) - _logit(overall)
    return (
        judged.join(rates, ["host", "path"]).withColumn("quality", 1 / (1 + F.exp(-odds)))
        .select(id_col, "evidence", "site_rate", "quality", (F.col("quality") >= 0.5).alias("kept"))
    )
