"""Edge-case tests for column expressions."""

from datetime import date, datetime

from pyspark.sql import functions as F

from chartferry.functions import dates, files, lineage, text


def assert_cases(spark, func, dtypes, cases):
    """Assert that ``func`` returns the expected value for each ``(*inputs, expected)`` case."""
    inputs = [case[:-1] for case in cases]
    df = spark.createDataFrame(
        inputs, ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(dtypes))
    )
    results = df.select("*", func(*map(F.col, df.columns))).collect()
    assert [tuple(row) for row in results] == cases


def test_clean_title_removes_dots_only_when_title_ends_with_dot(spark):
    cases = [
        ("Dr.", "Dr"),
        ("Ph.D.", "PhD"),
        ("Ph.D", "Ph.D"),
        ("Ms. ", "Ms. "),
        (None, None),
    ]
    assert_cases(spark, text.clean_title, ["string"], cases)


def test_strip_text_trims_unicode_whitespace(spark):
    cases = [("\t a  b\u00a0\n", "a  b"), ("\u2003", ""), (None, "")]
    assert_cases(spark, text.strip_text, ["string"], cases)


def test_name_key_preserves_tabs(spark):
    cases = [(" médecin ", "MÉDECIN"), ("gp\t", "GP\t"), (None, None)]
    assert_cases(spark, text.name_key, ["string"], cases)


def test_contact_names_tolerate_missing_parts(spark):
    cases = [
        ("Al", "B", "Cox", ["Al B", "Al B Cox"]),
        ("Al", None, "Cox", ["Al", "Al  Cox"]),
        (None, "B", "Cox", ["B", "B Cox"]),
        (None, None, None, ["", ""]),
    ]
    assert_cases(
        spark,
        lambda *parts: F.array(*text.lenient_names(*parts)),
        ["string"] * 3,
        cases,
    )


def test_patient_names_require_first_and_last_name(spark):
    cases = [
        ("Al", None, "Cox", ["Al", "Al Cox"]),
        (None, "B", "Cox", [None, None]),
        ("Al", "B", None, ["Al B", None]),
        ("", None, "Cox", ["", " Cox"]),
    ]
    assert_cases(
        spark, lambda *parts: F.array(*text.strict_names(*parts)), ["string"] * 3, cases
    )


def test_placeholder_phones_and_emails_have_null_keys(spark):
    # The phone number and email address are synthetic.
    phones = [
        ("(555) 01-00", "5550100"),
        ("000-000-0000", None),
        ("555", None),
        ("n/a", None),
    ]
    assert_cases(spark, text.phone_key, ["string"], phones)
    assert_cases(
        spark, text.email_key, ["string"], [(" A@B.test\t", "a@b.test"), ("none", None)]
    )


def test_file_extension_is_last_suffix_of_basename(spark):
    cases = [
        ("a.PDF", ".pdf"),
        ("x 1.2.2019", ".2019"),
        ("a.", "."),
        ("a.pdf ", ".pdf "),
        (".hidden", ""),
        ("..a.b", ".b"),
        ("dir.d/name", ""),
        ("dir.d\\name", ""),
        (None, ""),
    ]
    assert_cases(spark, files.file_extension, ["string"], cases)


def test_missing_or_unreliable_extensions_default_to_png(spark):
    cases = [
        (".jpg", "image_attachment", ".png"),
        (".jpg", "patient_photo", ".jpg"),
        (".docx", "image_attachment", ".docx"),
        (".2019", "image_notes", ".2019"),
        ("", "image_notes", ".png"),
        ("", None, ".png"),
    ]
    assert_cases(spark, files.repair_extension, ["string"] * 2, cases)


def test_filename_falls_back_to_note_only_when_empty(spark):
    cases = [
        ("", "Knee", "Knee.png"),
        ("", None, None),
        (None, "Knee", None),
        ("a", "Knee", "a"),
    ]
    assert_cases(spark, files.fallback_filename, ["string"] * 2, cases)


def test_path_with_null_component_is_null(spark):
    def build_path(patient_id, filename):
        return files.patient_file_path(patient_id, "letters", filename)

    assert_cases(
        spark,
        build_path,
        ["bigint", "string"],
        [(7, "9.doc", "7/letters/9.doc"), (None, "9", None)],
    )


def test_content_format_is_detected_from_magic_bytes(spark):
    cases = [
        (b"%PDF-1.4", "pdf"),
        (b"<HTML>", "html"),
        (bytes(128) + b"DICM", "dcm"),
        (b"", None),
    ]
    assert_cases(spark, files.content_format, ["binary"], cases)


def test_anchor_time_truncates_to_seconds_and_ignores_dst(spark):
    cases = [
        (datetime(2021, 3, 14, 2, 30, 59, 999_999), datetime(1970, 2, 1, 2, 30, 59)),
        (datetime(1969, 7, 20, 20, 17, 40, 500_000), datetime(1970, 2, 1, 20, 17, 40)),
        (None, None),
    ]
    assert_cases(spark, dates.anchor_time, ["timestamp_ntz"], cases)


def test_fallback_applies_only_to_zero_date(spark):
    fallback = date(2020, 5, 5)
    cases = [
        ("0000-00-00", fallback, fallback),
        ("2024-02-29", fallback, date(2024, 2, 29)),
        ("2023-02-29", fallback, None),
        ("2024-2-29", fallback, None),
        ("2024-02-29\n", fallback, None),
        (None, fallback, None),
    ]
    assert_cases(spark, dates.repair_zero_date, ["string", "date"], cases)


def test_status_is_derived_from_date_unless_cancelled_or_null(spark):
    today = date(2024, 1, 15)
    yesterday = date(2024, 1, 14)
    cases = [
        (2, today, 1),
        (1, yesterday, 4),
        (3, yesterday, 3),
        (None, today, None),
        (2, None, 2),
    ]
    assert_cases(
        spark,
        lambda s, day: dates.status_by_date(s, day, today),
        ["int", "date"],
        cases,
    )


def test_source_key_parses_only_canonical_decimal_integers(spark):
    cases = [
        ("7", 7),
        ("-7", -7),
        ("007", None),
        (" 7", None),
        ("7.0", None),
        ("9" * 30, None),
    ]
    assert_cases(spark, lineage.source_key, ["string"], cases)
