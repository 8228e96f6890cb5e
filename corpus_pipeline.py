"""Corpus pipeline: quality filtering, near-deduplication, decontamination, redaction, tokenization.

Each stage takes the previous stage's output and the corpus directory, which holds its training and
lookup data. All stages but the last preserve the input columns, whatever their names. Every stage
processes texts of any length without truncation and returns no rows for empty input. See each
operator for how it handles nulls, empty values, ties and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.llm.corpus import read_table
from chartferry.llm.decontamination import find_contamination
from chartferry.llm.piece_encoding import encode_pieces, load_vocabulary
from chartferry.llm.quality import score_quality
from chartferry.llm.queries import quality_model
from chartferry.llm.secret_scan import scan_secrets
from chartferry.llm.simhash import drop_near_duplicates
from chartferry.scratch import new_folder, released_afterwards
from chartferry.sources import storage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model, including those with null or blank text."""
    scored = score_quality(_wrap_documents(docs), quality_model(spark, sf_dir))
    return scored.filter("predicted = 1").select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each SimHash group and deduplicate by id."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages of 13+ words from the rest."""
    scanned = find_contamination(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_documents(scanned.filter("NOT contaminated"), "clean_text")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker without dropping any documents."""
    scanned = scan_secrets(
        _wrap_documents(docs), owner="document.source", repository="document.doc_id"
    )
    return _unwrap_documents(scanned, "redacted_text")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    Null or empty text produces no token ids. Input columns with these names are overwritten.
    """
    encoded = encode_pieces(docs, load_vocabulary())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_per_group),
    ("benchmark decontamination", remove_benchmark_text),
    ("secret scans", redact_secrets),
    ("SentencePiece encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Once a stage's output is written, its temporary files and the previous output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dirs = []
    for _, stage_fn in STAGES:
        output_dir = new_folder(spark, "corpus")
        with released_afterwards(spark):
            result = stage_fn(spark, docs, sf_dir)
            result.write.parquet(output_dir)
        storage.remove(spark, previous_dirs)
        docs = spark.read.schema(result.schema).parquet(output_dir)
        previous_dirs = [output_dir]
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the row in a struct so operators cannot overwrite its columns."""
    return docs.select("text", F.struct("*").alias("document"))


def _unwrap_documents(results: DataFrame, text_column: str) -> DataFrame:
    """Unnest rows with the text from ``text_column``, updating ``n_chars`` if the text changed."""
    document = F.col("document").withField("text", F.col(text_column))
    if "n_chars" in results.schema["document"].dataType.names:
        is_unchanged = F.col(text_column).eqNullSafe(F.col("text"))
        n_chars = F.when(is_unchanged, F.col("document.n_chars")).otherwise(
            F.length(text_column)
        )
        document = document.withField("n_chars", n_chars)
    return results.select(document.alias("document")).select("document.*")
