"""Detect credentials and distinguish copied examples from secrets that belong to one owner.

A value published by many unrelated owners is treated as a documentation example. One confined to a
single owner, in any number of repositories, may be live. Implemented entirely in Spark SQL.
"""

import string
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartferry.llm.batches import temp_column_name
from chartferry.llm.sieve import with_bloom_flag
from chartferry.operators.skew import spread_join
from chartferry.scratch import stage


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. Its matches are leftmost and do not overlap."""

    kind: str
    pattern: str
    # Base matches are always reported, others only if they look live.
    is_base: bool
    value_group: int = 0
    min_value_length: int = 1
    # Prefilter: every match contains one of these substrings, far cheaper to check than the regex.
    clues: tuple[str, ...] = ("",)
    # Whether the pattern also matches ordinary identifiers, which a heuristic then filters out.
    fits_names: bool = False


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        is_base=True,
        value_group=2,
        min_value_length=6,
        clues=(":", "="),
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", is_base=True, clues=("AKIA",)),
    Rule("hex", r"[0-9a-f]{24,}", is_base=True),
    # Documented token prefixes of code hosting, chat, payment and package services.
    Rule(
        "prefixed",
        r"\b(?:gh[opsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_"
        r"|(?:npm_|hf_|sk-)(?=[\w-]{0,12}[A-Za-z0-9]{20}))[\w-]{20,}",
        is_base=False,
        clues=("_", "-"),
    ),
    # A long token that mixes uppercase letters, lowercase letters and digits.
    Rule(
        "random",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*\d)(?=[\w+-]*[A-Z])(?=[\w+-]*[a-z])[\w+-]+",
        is_base=False,
        clues=tuple("0123456789"),
        fits_names=True,
    ),
)
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxxx"
)
MIN_DISTINCT_CHARACTERS = 6
REDACTION_MARKER = "[REDACTED]"
# In a random key, runs of one character class average two characters and rarely form a syllable.
MIN_RUN_OF_NAMES, MIN_SHARE_OF_WORDS = 3.2, 0.55


def scan_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    min_example_owners: int = 3,
    min_example_repos: int = 5,
) -> DataFrame:
    """Add each text's ``secrets``, and the ``redacted_text`` in which a marker replaces them.

    ``owner`` and ``repository`` are column names. Candidates are counted over the whole corpus by
    the hash of their value. The ``verdict`` is ``example`` with at least ``min_example_owners``
    distinct owners and ``min_example_repos`` distinct repositories, else ``placeholder`` for an
    obvious dummy value, else ``live``. A secret also has its ``kind``, ``is_base``, ``n_owners``,
    ``n_repositories``, and its ``start`` and exclusive ``end`` in code points. Secrets are ordered
    by start and then as in ``RULES``. Only texts that contain a candidate are staged and shuffled.

    A null text has no secrets and stays null. All null owners count as one, as do an owner's null
    repositories. Duplicate rows each get a result but do not affect the counts. Texts are scanned
    without truncation, existing columns with the output names are overwritten, and empty input
    gives empty output.
    """
    row_col = temp_column_name()
    findings_col = temp_column_name()
    has_match = F.coalesce(reduce(or_, map(_matches_rule, RULES)), F.lit(False))
    matched_docs = stage(
        docs.filter(has_match).withColumn(row_col, F.monotonically_increasing_id())
    )
    scan_input = matched_docs.select(
        F.col(row_col).alias("row"),
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        "text",
    )
    classified = _classify_candidates(
        stage(_extract_candidates(scan_input)), min_example_owners, min_example_repos
    )
    findings = _collect_secrets_per_row(
        classified.filter("is_base OR verdict = 'live'")
    ).toDF(row_col, findings_col)
    empty_secrets = F.array().cast(
        findings.schema[findings_col].dataType["secrets"].dataType
    )
    output_columns = {
        "secrets": F.coalesce(F.col(findings_col).secrets, empty_secrets),
        "redacted_text": F.coalesce(_redact_text(F.col(findings_col)), "text"),
    }
    scanned = (
        matched_docs.join(findings, row_col, "left")
        .withColumns(output_columns)
        .drop(row_col, findings_col)
    )
    # Only the texts that the Bloom filter cannot rule out are scanned a second time.
    flagged = with_bloom_flag(docs, F.col("text"), matched_docs.select("text"), row_col)
    unmatched_docs = flagged.filter(~F.col(row_col) | ~has_match).drop(row_col)
    passthrough = unmatched_docs.withColumns(
        {"secrets": empty_secrets, "redacted_text": F.col("text")}
    )
    return passthrough.unionByName(scanned)


def format_spans(secrets: Column) -> Column:
    """Format secrets as a comma-separated string of ``kind:start:end`` spans."""
    spans = F.transform(
        secrets, lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end)
    )
    return F.array_join(spans, ",")


def _matches_rule(rule: Rule) -> Column:
    text = F.col("text")
    return reduce(or_, map(text.contains, rule.clues)) & text.rlike(rule.pattern)


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per match, with offsets from a running sum of match and gap lengths."""
    matches = F.concat(*(_matches(rule, rank) for rank, rule in enumerate(RULES)))
    exploded = docs.select("row", "owner", "repository", F.inline(matches))
    window = Window.partitionBy("row", "rank").orderBy("turn")
    with_offsets = exploded.withColumns(
        {"end": F.sum("step").over(window), "byte_end": F.sum("byte_step").over(window)}
    )
    unused_chars = F.call_function(
        "translate", F.lit(string.printable), F.col("value"), F.lit("")
    )
    num_distinct = len(string.printable) - F.length(unused_chars)
    may_be_identifier = F.col("kind").isin(
        [rule.kind for rule in RULES if rule.fits_names]
    )
    return with_offsets.filter(
        F.col("is_long") & ~(may_be_identifier & _looks_like_identifier(F.col("value")))
    ).select(
        *("row", "owner", "repository", "kind", "rank", "is_base", "end", "byte_end"),
        (F.col("end") - F.col("length")).alias("start"),
        # The patterns match ASCII only, so a match has as many bytes as characters.
        (F.col("byte_end") - F.col("length")).alias("byte_start"),
        F.sha2("value", 256).alias("value_hash"),
        (
            F.col("value").rlike(PLACEHOLDER_PATTERN)
            | (num_distinct < MIN_DISTINCT_CHARACTERS)
        ).alias("made_up"),
    )


def _looks_like_identifier(value: Column) -> Column:
    """Check whether a value consists of words and numbers, like an identifier or a page title."""
    num_runs = F.regexp_count(value, F.lit(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+"))
    non_word_length = F.length(
        F.regexp_replace(value, r"[A-Z]?(?=[a-z]{0,3}[aeiouy])[a-z]{2,}", "")
    )
    length = F.length(value)
    is_mostly_words = length - non_word_length >= MIN_SHARE_OF_WORDS * length
    return is_mostly_words | (length >= MIN_RUN_OF_NAMES * num_runs)


def _matches(rule: Rule, rank: int) -> Column:
    matches = F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("match")
    gap_match_pairs = F.arrays_zip(F.split("text", rule.pattern).alias("gap"), matches)

    def build_match_struct(pair: Column, index: Column) -> Column:
        value = F.regexp_extract(pair.match, rule.pattern, rule.value_group)
        return F.struct(
            F.lit(rule.kind).alias("kind"),
            F.lit(rank).alias("rank"),
            F.lit(rule.is_base).alias("is_base"),
            index.alias("turn"),
            value.alias("value"),
            (F.length(value) >= rule.min_value_length).alias("is_long"),
            F.length(pair.match).alias("length"),
            (F.length(pair.gap) + F.length(pair.match)).alias("step"),
            (F.octet_length(pair.gap) + F.length(pair.match)).alias("byte_step"),
        )

    return F.transform(
        F.filter(gap_match_pairs, lambda pair: pair.match.isNotNull()),
        build_match_struct,
    )


def _classify_candidates(
    candidates: DataFrame, min_example_owners: int, min_example_repos: int
) -> DataFrame:
    occurrences = candidates.select("value_hash", "owner", "repository").distinct()
    ownership_counts = (
        occurrences.groupBy("value_hash", "owner")
        .count()
        .groupBy("value_hash")
        .agg(F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories"))
    )
    is_example = (F.col("n_owners") >= min_example_owners) & (
        F.col("n_repositories") >= min_example_repos
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("made_up"), "placeholder")
        .otherwise("live")
    )
    spans = candidates.drop("owner", "repository")
    return spread_join(spans, ownership_counts, "value_hash").withColumn(
        "verdict", verdict
    )


def _collect_secrets_per_row(reported: DataFrame) -> DataFrame:
    """Aggregate each row's secrets, the byte ranges that precede them, and the last end offset."""
    window = Window.partitionBy("row").orderBy("start", "rank")
    prev_max_end = F.max("byte_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    secret = F.struct(
        "start",
        "rank",
        "end",
        "kind",
        "is_base",
        "verdict",
        "n_owners",
        "n_repositories",
    )
    secrets = F.transform(
        F.sort_array(F.collect_list(secret)), lambda s: s.dropFields("rank")
    )
    gap = F.when(
        F.col("byte_start") >= F.col("covered"), F.struct("covered", "byte_start")
    )
    findings = F.struct(
        secrets.alias("secrets"),
        F.sort_array(F.collect_list(gap)).alias("gaps"),
        F.max("byte_end").alias("covered"),
    )
    return (
        reported.withColumn("covered", F.coalesce(prev_max_end, F.lit(0)))
        .groupBy("row")
        .agg(findings)
    )


def _redact_text(findings: Column) -> Column:
    """Redact secrets by byte offset, since indexing by code point scans from the start of the text."""

    def redact(text_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            part = F.substring(
                text_bytes, (start + 1).cast("int"), (end - start).cast("int")
            )
            return part.cast("string")

        segments = F.transform(
            findings.gaps, lambda gap: decode_slice(gap.covered, gap.byte_start)
        )
        return F.array_join(
            F.array_append(
                segments, decode_slice(findings.covered, F.length(text_bytes))
            ),
            REDACTION_MARKER,
        )

    # Pass the text as a lambda argument so it is cast to bytes once rather than once per secret.
    return F.transform(F.array(F.col("text").cast("binary")), redact)[0]
