"""Suggest values for sex, appointment type and document kind where missing from the source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.documents.kinds import LETTER, SCAN, SCAN_EXTENSIONS
from chartferry.functions.codes import FEMALE, MALE
from chartferry.functions.dates import seconds_between
from chartferry.functions.files import content_format, sharded_path
from chartferry.functions.text import match_key, null_to_empty
from chartferry.learning.classifier import (
    train_and_predict,
    load_model,
    predict,
    assign_split,
    to_feature_tokens,
)
from chartferry.operators.columns import map_columns
from chartferry.operators.skew import spread_join
from chartferry.run import Run, open_dry_run

APPOINTMENT_TYPES = "appointment_types"
LETTER_EXTENSIONS = (".doc", ".docx", ".rtf", ".txt")


def name_tokens() -> Column:
    """Build tokens from a person's title and given names. Suffixes generalise to unseen names."""
    title = F.regexp_replace(F.lower("salute"), r"[^\p{L}]", "")
    first = match_key(F.col("first_name"))
    middle = match_key(F.col("middle_name"))
    suffixes = {f"first{n}": F.right(first, F.lit(n)) for n in (2, 3)}
    return to_feature_tokens(
        {
            "title": title,
            "first": first,
            **suffixes,
            "middle3": F.right(middle, F.lit(3)),
        }
    )


def visit_tokens() -> Column:
    """Build tokens from an appointment's notes, room, duration and start hour."""
    words = F.regexp_extract_all(
        F.lower(null_to_empty(F.col("notes"))), F.lit(r"\p{L}+"), 0
    )
    features = {
        "resource": F.col("resource_id"),
        "minutes": F.floor(
            (seconds_between(F.col("start_at"), F.col("end_at")) + 30) / 60
        ),
        "hour": F.hour("start_at"),
    }
    return F.array_union(to_feature_tokens(features), words)


def content_tokens() -> Column:
    """Build tokens from a file's detected format, leading bytes, size and printable text ratio."""
    content = F.col("file_bytes")
    printable_text = F.regexp_replace(
        F.decode(content, "ISO-8859-1"), r"[^\t\n\r -~]+", ""
    )
    features = {
        "format": content_format(content),
        "opens2": F.hex(F.substring(content, 1, 2)),
        "opens4": F.hex(F.substring(content, 1, 4)),
        "size": F.floor(F.log2(F.length(content) + 1)),
        "text_tenths": F.floor(
            F.try_divide(F.length(printable_text), F.length(content)) * 10
        ),
    }
    return to_feature_tokens(features)


def suggest_sexes(run: Run) -> DataFrame:
    """Suggest a sex code from title and given names, where the load would otherwise default to 2."""
    label = F.when(F.col("pop_sex").isin(MALE, FEMALE), F.col("pop_sex"))
    examples = _build_examples(run.source["person"], "person_id", label, name_tokens())
    suggestions = train_and_predict(run, "person_sexes", examples)
    predicted = F.col("predicted")
    confidence = F.col("confidence")
    male_probability = (
        F.when(predicted == str(MALE), confidence)
        .when(predicted == str(FEMALE), 1 - confidence)
        .otherwise(0.5)
    )
    return map_columns(
        suggestions,
        "person_id",
        "split",
        predicted_sex=F.when(male_probability >= 0.5, MALE).otherwise(FEMALE),
        probability_1=male_probability,
    )


def suggest_appointment_types(run: Run) -> DataFrame:
    """Suggest a type for appointments without a known one, which also identifies surgeries."""
    types = map_columns(
        run.source["appointment_type"], appointment_type_id="id", known="id"
    )
    appointments = spread_join(
        run.source["appointment"], types, "appointment_type_id", "left"
    )
    examples = _build_examples(
        appointments, "appointment_id", F.col("known"), visit_tokens()
    )
    return _format_type_predictions(
        train_and_predict(run, APPOINTMENT_TYPES, examples), "split"
    )


def score_appointment_types(run: Run, appointments: DataFrame) -> DataFrame:
    """Suggest types for new appointments using the saved model, without retraining."""
    features = map_columns(appointments, "appointment_id", tokens=visit_tokens())
    return _format_type_predictions(
        predict(load_model(run, APPOINTMENT_TYPES), features)
    )


def suggest_file_routes(run: Run) -> DataFrame:
    """Classify files without a usable extension as scans or letters, based on their content."""
    extension = F.regexp_extract(F.lower("file_name"), r"\.[^.]*\z", 0)
    label = F.when(extension.isin(*SCAN_EXTENSIONS), SCAN.name).when(
        extension.isin(*LETTER_EXTENSIONS), LETTER.name
    )
    # Extract tokens before the join to avoid shuffling file contents.
    file_tokens = map_columns(
        run.source["file_store"], "file_path", tokens=content_tokens()
    )
    registered = run.source["attached_file"].withColumn(
        "file_path", sharded_path(F.col("hash"))
    )
    joined = spread_join(registered, file_tokens, "file_path")
    examples = _build_examples(joined, "attached_file_id", label, F.col("tokens"))
    return map_columns(
        train_and_predict(run, "file_routes", examples),
        "attached_file_id",
        "split",
        predicted_route=F.coalesce("predicted", F.lit(SCAN.name)),
        confidence="confidence",
    )


def _build_examples(
    df: DataFrame, key: str, label: Column, tokens: Column
) -> DataFrame:
    split = assign_split(F.col(key), label.isNotNull())
    return map_columns(df, key, split=split, label=label.cast("string"), tokens=tokens)


def _format_type_predictions(predictions: DataFrame, *extra_columns: str) -> DataFrame:
    return predictions.selectExpr(
        "appointment_id",
        *extra_columns,
        "bigint(predicted) AS predicted_type_id",
        "confidence",
    )


def impute_person_sex(spark: SparkSession, export_dir: str) -> DataFrame:
    """Suggest a sex for an export's held-out and unlabelled person records."""
    return suggest_sexes(open_dry_run(spark, export_dir))


def predict_appointment_type(spark: SparkSession, export_dir: str) -> DataFrame:
    """Suggest a type for an export's held-out and unlabelled appointments."""
    return suggest_appointment_types(open_dry_run(spark, export_dir))


def classify_unnamed_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Classify an export's held-out and unlabelled files as scans or letters."""
    return suggest_file_routes(open_dry_run(spark, export_dir))
