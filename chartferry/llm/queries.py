"""Queries that apply each operator to a full corpus table, with one summary row per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.llm.corpus import in_fold, read_table, encode_utf8
from chartferry.llm.crf import LinearChainCRF
from chartferry.llm.decontamination import find_contamination
from chartferry.llm.embedding_dedup import embedding_groups
from chartferry.llm.fill_in_middle import fill_in_middle, restore_texts
from chartferry.llm.html_extraction import extract_main_text, train_block_tree
from chartferry.llm.license_scan import scan_licenses
from chartferry.llm.lm_scoring import score_texts, train_language_model
from chartferry.llm.piece_encoding import encode_pieces, load_vocabulary
from chartferry.llm.quality import score_quality, train_quality_model
from chartferry.llm.secret_scan import RULES, scan_secrets, format_spans
from chartferry.llm.simhash import simhash_groups
from chartferry.llm.suffix_dedup import remove_repeated_spans
from chartferry.llm.token_files import (
    load_tokenizer,
    read_token_files,
    write_token_files,
)
from chartferry.scratch import new_folder

# The folds held out of training for model evaluation.
QUALITY_HOLD_OUT = {"fold": 1, "folds": 3}
LANGUAGE_HOLD_OUT = {"fold": 2, "folds": 7}
END_OF_DOCUMENT = 2


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.9, its component and its keep flag."""
    return embedding_groups(read_table(spark, corpus_dir, "embeddings"))


def license_notices(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's notices, distinct licenses, and first license with maximum coverage."""
    scanned = scan_licenses(read_table(spark, corpus_dir, "documents"))
    best_license = F.expr("get(filter(notices, n -> n.coverage = coverage), 0).license")
    return scanned.withColumn("coverage", F.array_max("notices.coverage")).select(
        "doc_id",
        best_license.alias("license"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
        "notices",
    )


def simhash_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and its near-duplicate group."""
    groups = simhash_groups(read_table(spark, corpus_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secrets, treating sources as owners and documents as repositories."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "source", "text")
    secrets = F.col("secrets")
    field_by_value = {rule.kind: "kind" for rule in RULES if rule.is_base}
    field_by_value |= {"live": "verdict", "example": "verdict"}
    *kind_counts, n_live, n_example = (
        F.expr(
            f"bigint(size(filter(secrets, s -> s.{field} = '{value}'))) AS n_{value}"
        )
        for value, field in field_by_value.items()
    )
    base_spans = format_spans(F.filter(secrets, lambda secret: secret.is_base))
    return scan_secrets(docs, owner="source", repository="doc_id").select(
        "doc_id",
        *kind_counts,
        F.sha2(base_spans, 256).alias("base_sha256"),
        format_spans(secrets).alias("spans"),
        n_live,
        n_example,
    )


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained without the held-out fold."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = in_fold(**LANGUAGE_HOLD_OUT)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_model(spark: SparkSession, corpus_dir: str) -> LinearChainCRF:
    """Train the line quality model on the labelled documents that are not held out."""
    labels = read_table(spark, corpus_dir, "labels").filter(
        ~in_fold(**QUALITY_HOLD_OUT)
    )
    return train_quality_model(read_table(spark, corpus_dir, "documents"), labels)


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = read_table(spark, corpus_dir, "documents")
    return score_quality(docs, quality_model(spark, corpus_dir)).select(
        "doc_id", in_fold(**QUALITY_HOLD_OUT).alias("held_out"), "score", "predicted"
    )


def piece_encodings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token ids, and whether they decode back to the original text."""
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    encoded = encode_pieces(docs, load_vocabulary())
    return encoded.select("doc_id", n_tokens, "token_ids", "round_trip")


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, and a digest of the rest."""
    deduplicated = remove_repeated_spans(read_table(spark, corpus_dir, "documents"))
    n_bytes = F.length(encode_utf8()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, and a digest of the matching item ids."""
    docs, items = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(
        read_table(spark, corpus_dir, "pages"), train_block_tree()
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def token_file_contents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all documents as token files; read back each one's offset and a checksum of its ids."""
    docs = read_table(spark, corpus_dir, "documents")
    output_dir = new_folder(spark, "tokens")
    write_token_files(docs, output_dir, load_tokenizer(), END_OF_DOCUMENT)
    stored = read_token_files(spark, output_dir, packed=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def infilling_examples(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the FIM and restored text."""
    return restore_texts(
        fill_in_middle(read_table(spark, corpus_dir, "documents"))
    ).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("fim_text", 256).alias("output_sha256"),
        F.sha2("restored_text", 256).alias("restored_sha256"),
    )
