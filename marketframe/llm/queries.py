"""The text operators applied to whole input tables, one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.alignment import align_tokenizers, with_link_counts
from marketframe.llm.contamination import benchmark_passages
from marketframe.llm.embeddings import embedding_near_copies
from marketframe.llm.merkle import folded, merkle_proofs, row_digest
from marketframe.llm.packing import pack_documents
from marketframe.llm.personal_data import find_personal_data, redaction_edits, train_tagger
from marketframe.llm.pieces import decode_pieces, encode_pieces
from marketframe.llm.quality import quality_scores
from marketframe.llm.sharding import balanced_shards
from marketframe.llm.simhash import simhash_near_copies
from marketframe.llm.token_counts import recounted, token_trees
from marketframe.llm.toxicity import toxicity_scores
from marketframe.llm.urls import filter_urls
from marketframe.llm.work import settle
from marketframe.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.tiktoken"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
#: Site rules of the page filter: host and all its subdomains, then the beginning of the path.
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copies_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embedding vectors with a cosine of 0.98 or more within their label."""
    return embedding_near_copies(read_table(spark, data_dir, "embeddings"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's pieces in power-of-two sequences of up to 4096 tokens, with a checksum of their ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path or tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "bucket")


def near_copies_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document: 3-word shingles, 3 bits at most."""
    found = simhash_near_copies(read_table(spark, data_dir, "documents"), shingle_words=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards whose row counts are at most one apart, equal texts kept together."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("digest")
    )
    placed = balanced_shards(settle(sized, "sharded_documents", "sized"), "digest", 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the documents, by checksum of their id, is held out from learning."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    scored = toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), fold)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the place and the number of edits of its best match."""
    return benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the pattern spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = find_personal_data(docs, train_tagger(docs))
    counts = [F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each web page is allowed or blocked, by site rule or by mined URL token combinations."""
    return filter_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is good, from its text and its source's and language's record."""
    return quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def token_counts_after_redaction(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Every document's token count as it is and with its personal data redacted, re-encoding only what the redaction touches."""
    ranks_path = ranks_path or tokenizer_file(BYTE_TOKENIZER)
    docs = read_table(spark, data_dir, "documents")
    trees = settle(token_trees(docs, ranks_path), "token_counts", "trees")
    redacted = recounted(redaction_edits(docs), trees, ranks_path).select(F.col("doc_id").alias("id"), "before", F.col("tokens").alias("after"), "encoded_chars")
    redacted = settle(redacted.distinct(), "token_counts", "redacted")
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("before"))
    return trees.select("doc_id", "tokens", "digest").join(redacted, same, "left").select(
        "doc_id", "tokens", F.coalesce("after", "tokens").alias("redacted_tokens"), F.coalesce("encoded_chars", F.lit(0)).alias("encoded_chars")
    )


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one manifest of all documents, and whether its proof still holds.

    To show that proofs notice changes, about half of the documents, chosen by a checksum of their id, are read again
    without their line breaks: ``folded_root`` follows from what was read, and ``verified`` compares it with the root.
    """
    fields = lambda text: row_digest("doc_id", "source", "lang", "n_chars", text)
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    docs = read_table(spark, data_dir, "documents")
    leaves = settle(docs.select("doc_id", "source", fields(F.col("text")).alias("leaf"), fields(changed).alias("read_again")), "manifest", "digests")
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    proofs = merkle_proofs(leaves, "leaf", "source", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("read_again"), F.col("steps")).alias("folded_root")
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def piece_round_trip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Number and checksum of every document's SentencePiece ids, and a checksum of the text that they decode to."""
    model_path = model_path or tokenizer_file(PIECE_MODEL)
    decoded = decode_pieces(encode_pieces(read_table(spark, data_dir, "documents"), model_path), model_path)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), (F.col("encoded_as_library") & F.col("decoded_as_library")).alias("as_library"),
    )


def aligned_tokenizers(spark: SparkSession, data_dir: str, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document, and how often their linked ids meet in all documents."""
    aligned = align_tokenizers(
        read_table(spark, data_dir, "documents"), byte_path or tokenizer_file(BYTE_LEVEL_TOKENIZER), piece_path or tokenizer_file(PIECE_MODEL)
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
