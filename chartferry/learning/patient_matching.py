"""Record linkage: train on migrated patients to match manually entered ones to the source."""

from collections.abc import Iterable
from itertools import combinations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.dates import nullify_placeholder_birthday
from chartferry.functions.text import email_key, match_key, phone_key, strict_names
from chartferry.learning.classifier import (
    TEST,
    TRAIN,
    load_model,
    report_quality,
    save_model,
    assign_split,
)
from chartferry.operators.columns import map_columns
from chartferry.operators.similarity import MAX_EDITS, find_edit_candidates
from chartferry.operators.skew import spread_join
from chartferry.plans.patients import with_person
from chartferry.run import Run, open_dry_run
from chartferry.scratch import stage
from chartferry.session import map_concurrently, run_concurrently
from chartferry.sources.export import TableProvider

MODEL_NAME = "patient_matches"
NATIVE = "native"
MIN_SCORE = 0.5

FIELDS = ("first_name", "surname", "dob", "mobile", "emails")
# Given names are compared both in full and by their first token (the forename).
COMPARISON_FIELDS = ("forename", *FIELDS)
# Block on any two or more details, or on mobile number or email alone.
BLOCKING_RULES = tuple(
    fields
    for size in range(1, len(COMPARISON_FIELDS) + 1)
    for fields in combinations(COMPARISON_FIELDS, size)
    if ("first_name" not in fields or "forename" in fields)
    and (len(set(fields) - {"first_name"}) > 1 or fields in (("mobile",), ("emails",)))
)
# IDs of the rules that contain no other rule. All other rules produce sub-blocks of their blocks.
_BROADEST_RULE_IDS = tuple(
    i
    for i, rule in enumerate(BLOCKING_RULES)
    if not any(set(other) < set(rule) for other in BLOCKING_RULES)
)
# Rule ID for a null-safe exact match on all five raw fields.
_RAW_MATCH_RULE_ID = -1
# Also caps the negative training examples that one block contributes per patient.
SMALL_BLOCK_SIZE = 16
# Minimum log-odds gain of an exact or fuzzy match over a mismatch.
MIN_GAIN = 0.1
# Only field-presence weights may be negative. The bound is finite: a saved model cannot store inf.
_WEIGHT_LOWER_BOUNDS = [0.0] * (1 + len(FIELDS)) + [-1e3, MIN_GAIN, MIN_GAIN] * len(
    COMPARISON_FIELDS
)


def target_details() -> Column:
    """Return a target patient's five fields, both raw (``typed``) and normalised (``plain``)."""
    return _details_struct(*map(F.col, FIELDS))


def source_details(source: TableProvider) -> DataFrame:
    """Return ``patient_id`` and the details struct ``theirs`` for every source patient."""
    given_names = strict_names(
        F.col("first_name"), F.col("middle_name"), F.col("last_name")
    ).given
    details = _details_struct(
        given_names, *map(F.col, ("last_name", "birthday", "phone3", "email"))
    )
    return map_columns(with_person(source), "patient_id", theirs=details)


def generate_candidate_pairs(
    targets: DataFrame,
    source_patients: DataFrame,
    small_block_size: int = SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Pair ``targets`` (``id``, ``ours``) with candidate source patients and add ``evidence``.

    A block holds the source patients that match a target on a set of fields. In a block of up to
    ``small_block_size`` distinct patients, every member is a candidate. Larger blocks are refined:
    members within edit distance two of the target on another field are looked up in the sub-block
    for that spelling, repeating while the sub-block is still large. To the model, the remaining
    members differ only in their null fields and the raw values of the blocking fields, so the
    lowest ``patient_id`` represents each such pattern. No trained model scores the others higher,
    so ``small_block_size`` does not affect the matches, and a placeholder shared by millions adds
    only one pair per pattern. A pair is ``unusual`` if it is included only to represent its
    pattern. A pair's evidence includes the size of its narrowest block.

    Sub-blocks of a small block add no candidates, so they are never built.
    """
    spark = targets.sparkSession
    agg_exprs = ("min(patient_id) AS patient_id", "count(*) AS charts")
    distinct_patients = stage(
        source_patients.groupBy("theirs").agg(*map(F.expr, agg_exprs))
    )
    broad_blocks = _build_broadest_blocks(distinct_patients, "theirs").drop("theirs")
    broad_block_sizes, large_broad_blocks = _compute_block_sizes(
        broad_blocks, small_block_size
    )
    sub_blocks, target_sub_blocks = run_concurrently(
        spark,
        lambda: _build_sub_blocks(
            distinct_patients, "patient_id", "theirs", large_broad_blocks
        ),
        lambda: _build_sub_blocks(
            targets.select("id", "ours"), "id", "ours", large_broad_blocks
        ),
    )
    sub_block_sizes, large_sub_blocks = _compute_block_sizes(
        sub_blocks, small_block_size
    )
    members = broad_blocks.unionByName(sub_blocks).drop("charts")
    large_blocks = large_broad_blocks.union(large_sub_blocks)
    target_blocks = (
        _build_broadest_blocks(targets.select("id", "ours"), "ours")
        .drop("ours")
        .unionByName(target_sub_blocks)
    )

    def filter_to_large_blocks(keyed_df: DataFrame) -> DataFrame:
        return spread_join(keyed_df, large_blocks, "key", "left_semi")

    large_block_members, pending = run_concurrently(
        spark,
        lambda: stage(
            spread_join(members, large_blocks, "key").join(
                distinct_patients, "patient_id"
            )
        ),
        lambda: stage(
            filter_to_large_blocks(target_blocks).join(
                targets.select("id", "ours"), "id"
            )
        ),
    )
    target_keys = target_blocks.select("id", "key")
    source_keys = members.select("key", "patient_id")
    while not pending.isEmpty():
        corrected_blocks, corrected_members = _build_typo_corrected_blocks(
            pending, large_block_members
        )
        target_keys = target_keys.union(corrected_blocks.select("id", "key"))
        source_keys = source_keys.union(corrected_members)
        pending = stage(
            filter_to_large_blocks(corrected_blocks).join(
                targets.select("id", "ours"), "id"
            )
        )
    representatives = large_block_members.groupBy("key", "first", _field_pattern()).agg(
        F.min("patient_id").alias("patient_id")
    )
    block_index = representatives.selectExpr(
        "key", "patient_id", "patient_id != first AS unusual"
    ).unionByName(
        spread_join(source_keys, large_blocks, "key", "left_anti").withColumn(
            "unusual", F.lit(False)
        )
    )
    candidates = spread_join(target_keys, block_index, "key")
    pairs = candidates.groupBy("id", "patient_id").agg(
        F.min("unusual").alias("unusual")
    )
    pairs_with_details = pairs.join(distinct_patients, "patient_id").join(targets, "id")
    return _with_evidence(pairs_with_details, broad_block_sizes.union(sub_block_sizes))


def select_best_matches(
    model: PipelineModel | None, targets: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add each target's best source patient and score, or nulls if none reaches ``MIN_SCORE``."""
    if model is None:
        scored = pairs.withColumn("score", F.lit(0.0))
    else:
        predictions = model.transform(pairs.withColumn("features", _build_features()))
        scored = predictions.withColumn("score", vector_to_array("probability")[1])
    best_matches = (
        scored.filter(F.col("score") >= MIN_SCORE)
        .groupBy("id")
        .agg(
            F.expr("min_by(patient_id, (-score, patient_id)) AS predicted_patient_id"),
            F.max("score").alias("score"),
        )
    )
    return targets.drop("ours").join(best_matches, "id", "left")


def learn_matching(run: Run) -> DataFrame:
    """Train on most migrated patients and return matches for the held-out and native ones.

    Lineage provides the training labels and is not used for prediction. Saves the model and
    writes held-out precision and recall to the ``patient_matches_quality`` report.
    """
    source_patients = stage(source_details(run.source))
    lineage_id = F.col("src_patient_id")
    target_patients = map_columns(
        run.target["patients"],
        "id",
        "src_patient_id",
        split=assign_split(lineage_id, lineage_id.isNotNull(), unlabelled=NATIVE),
        ours=target_details(),
    )
    source_ids = map_columns(
        source_patients, src_patient_id="patient_id", labelled=F.lit(True)
    )
    flagged = spread_join(target_patients, source_ids, "src_patient_id", "left")
    targets = stage(
        flagged.filter(F.col("labelled") | lineage_id.isNull()).drop("labelled")
    )
    pairs = stage(generate_candidate_pairs(targets, source_patients))

    is_train = F.col("split") == TRAIN
    # Exclude unusual pairs: one negative per pattern would bias the model against rare patterns.
    model = _train(run, pairs.filter(is_train & ~F.col("unusual")))
    predictions = select_best_matches(
        model, targets.filter(~is_train), pairs.filter(~is_train)
    )
    matches = run.target.report(MODEL_NAME).replace(predictions)
    true_positives = "count_if(predicted_patient_id = src_patient_id)"
    metrics = matches.filter(F.col("split") == TEST).selectExpr(
        "count(*) AS test_rows",
        f"try_divide({true_positives}, count(predicted_patient_id)) AS precision",
        f"try_divide({true_positives}, count(*)) AS recall",
    )
    report_quality(run, MODEL_NAME, metrics)
    return matches.select("id", "split", "predicted_patient_id", "score")


def match_patients(
    run: Run, patients: DataFrame, small_block_size: int = SMALL_BLOCK_SIZE
) -> DataFrame:
    """Match additional target patients with the saved model, without retraining."""
    targets = map_columns(patients, "id", ours=target_details())
    pairs = generate_candidate_pairs(
        targets, stage(source_details(run.source)), small_block_size
    )
    return select_best_matches(load_model(run, MODEL_NAME), targets, pairs)


def _build_features() -> Column:
    """Encode ``evidence`` as features, with a large block and mismatched fields as the baseline."""
    evidence = [F.col("evidence")[i] for i in range(len(_WEIGHT_LOWER_BOUNDS))]
    features = [-evidence[0], *evidence[1 : 1 + len(FIELDS)]]
    for offset in range(len(features), len(evidence), 3):
        exact, fuzzy, mismatch = evidence[offset : offset + 3]
        features += [exact + fuzzy + mismatch, exact, fuzzy]
    return array_to_vector(F.array(*features))


def _train(run: Run, pairs: DataFrame) -> PipelineModel | None:
    """Fit and save a model constrained so a mismatch never outscores an exact or fuzzy match."""
    if pairs.isEmpty():
        return None
    label = F.expr("double(patient_id = src_patient_id)")
    examples = map_columns(pairs, features=_build_features(), label=label)
    regression = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=30, tol=1e-4
    )
    lower_bounds = Matrices.dense(1, len(_WEIGHT_LOWER_BOUNDS), _WEIGHT_LOWER_BOUNDS)
    regression.setLowerBoundsOnCoefficients(lower_bounds)
    save_model(run, MODEL_NAME, Pipeline(stages=[regression]).fit(examples))
    # Reload the model to drop the training summary, which would otherwise be serialised with it.
    return load_model(run, MODEL_NAME)


def _details_struct(
    given_names: Column, surname: Column, dob: Column, mobile: Column, email: Column
) -> Column:
    raw = (given_names, surname, dob, mobile, email)
    normalised = (
        F.substring_index(match_key(given_names), " ", 1),
        match_key(given_names),
        match_key(surname),
        nullify_placeholder_birthday(dob).cast("string"),
        phone_key(mobile),
        email_key(email),
    )

    def to_struct(fields: tuple[str, ...], values: tuple[Column, ...]) -> Column:
        return F.struct(*(value.alias(field) for field, value in zip(fields, values)))

    return F.struct(
        to_struct(FIELDS, raw).alias("typed"),
        to_struct(COMPARISON_FIELDS, normalised).alias("plain"),
    )


def _to_bitmask(fields: Iterable[str]) -> int:
    """Encode a set of comparison fields as a bitmask."""
    return sum(1 << COMPARISON_FIELDS.index(field) for field in fields)


def _key(details_col: str, bitmask_col: str) -> str:
    """Return SQL for the blocking key over the fields in ``bitmask_col``, null if any is null.

    The key is the XOR of the field hashes, so it can be extended with another field.
    """
    hashes = []
    for field in COMPARISON_FIELDS:
        value = f"{details_col}.plain.{field}"
        hash_expr = f"if({value} IS NULL, NULL, xxhash64('{field}', {value}))"
        hashes.append(
            f"if(({bitmask_col} & {_to_bitmask([field])}) = 0, 0L, {hash_expr})"
        )
    return " ^ ".join(hashes)


def _raw_details_hash_sql(details_col: str) -> str:
    values = (f"{details_col}.typed.{field}" for field in FIELDS)
    return f"xxhash64({', '.join(f'{value} IS NULL, {value}' for value in values)})"


def _build_broadest_blocks(df: DataFrame, details_col: str) -> DataFrame:
    """Emit a blocking ``key`` per broadest rule with no null fields, and one for the raw values."""
    rule_structs = [
        f"struct({_RAW_MATCH_RULE_ID}, 0)",
        *(f"struct({i}, {_to_bitmask(BLOCKING_RULES[i])})" for i in _BROADEST_RULE_IDS),
    ]
    exploded = df.selectExpr(
        "*", f"inline(array({', '.join(rule_structs)})) AS (agreement, bits)"
    )
    key_expr = f"if(agreement = {_RAW_MATCH_RULE_ID}, {_raw_details_hash_sql(details_col)}, {_key(details_col, 'bits')})"
    return exploded.selectExpr("* EXCEPT (bits)", f"{key_expr} AS key").filter(
        "key IS NOT NULL"
    )


def _build_sub_blocks(
    df: DataFrame, id_col: str, details_col: str, large_blocks: DataFrame
) -> DataFrame:
    """Emit a ``key`` per narrower rule whose broadest blocks are all in ``large_blocks``."""
    broad_blocks = _build_broadest_blocks(df, details_col).select(
        id_col, "agreement", "key"
    )
    large_blocks_by_id = spread_join(
        broad_blocks, large_blocks, "key", "left_semi"
    ).groupBy(id_col)
    flagged = df.join(
        large_blocks_by_id.agg(F.expr("bit_or(shiftleft(1L, agreement)) AS crowds")),
        id_col,
    )
    rule_structs = []
    for rule_id, fields in enumerate(BLOCKING_RULES):
        if rule_id not in _BROADEST_RULE_IDS:
            parent_mask = sum(
                1 << i
                for i in _BROADEST_RULE_IDS
                if set(BLOCKING_RULES[i]) < set(fields)
            )
            rule_structs.append(
                f"struct({rule_id}, {_to_bitmask(fields)}, {parent_mask}L)"
            )
    inline_expr = (
        f"inline(array({', '.join(rule_structs)})) AS (agreement, bits, around)"
    )
    sub_blocks = flagged.selectExpr("*", inline_expr).filter(
        "(crowds & around) = around"
    )
    keyed_df = sub_blocks.withColumn("key", F.expr(_key(details_col, "bits")))
    return stage(
        keyed_df.filter("key IS NOT NULL").drop(details_col, "crowds", "bits", "around")
    )


def _compute_block_sizes(
    members: DataFrame, small_block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return chart counts of multi-chart blocks, and the lowest patient ID of each large block."""
    block_stats = members.groupBy("key").agg(
        F.min("patient_id").alias("first"),
        F.sum("charts").alias("crowd"),
        (F.count("*") > small_block_size).alias("crowded"),
    )
    shared_blocks = stage(block_stats.filter("crowd > 1 OR crowded"))
    return shared_blocks.select("key", "crowd"), stage(
        shared_blocks.filter("crowded").select("key", "first")
    )


def _with_evidence(pairs: DataFrame, block_sizes: DataFrame) -> DataFrame:
    """Replace each pair's details structs with the comparison vector ``evidence``.

    A pair's narrowest block is keyed on all its matching fields. If that block is missing from
    ``block_sizes``, all its members are candidates for the same target, so those are counted.
    """
    comparisons = [f"ours.typed.{field} <=> theirs.typed.{field}" for field in FIELDS]
    is_raw_match = " AND ".join(comparisons)
    match_bits = [f"if({is_raw_match}, {1 << len(COMPARISON_FIELDS)}, 0)"]
    for field in COMPARISON_FIELDS:
        distance = f"levenshtein(ours.plain.{field}, theirs.plain.{field}, {MAX_EDITS})"
        comparisons += [f"{distance} = 0", f"{distance} > 0", f"{distance} < 0"]
        match_bits.append(
            f"if(ours.plain.{field} = theirs.plain.{field}, {_to_bitmask([field])}, 0)"
        )
    comparison_mask = " | ".join(
        f"if({condition}, {1 << i}, 0)" for i, condition in enumerate(comparisons)
    )
    compared = stage(
        pairs.withColumn("bits", F.expr(" | ".join(match_bits))).selectExpr(
            "* EXCEPT (ours, theirs)",
            f"{comparison_mask} AS signs",
            f"if({is_raw_match}, {_raw_details_hash_sql('ours')}, {_key('ours', 'bits')}) AS key",
        )
    )
    distinct_pairs = (
        compared.select("id", "patient_id", "bits", "key", "charts")
        .repartition("id")
        .distinct()
    )
    mask_counts = stage(
        distinct_pairs.groupBy("id", "bits", "key").agg(F.sum("charts").alias("charts"))
    )
    other_masks = mask_counts.selectExpr("id", "bits AS more_bits", "charts")
    supersets = (
        mask_counts.drop("charts")
        .join(other_masks, "id")
        .filter("(more_bits & bits) = bits")
    )
    candidate_counts = supersets.groupBy("id", "key").agg(
        F.sum("charts").alias("among_candidates")
    )
    narrowest_sizes = spread_join(
        candidate_counts, block_sizes, "key", "left", keys_like=mask_counts
    )
    evidence = ["ln(greatest(coalesce(crowd, among_candidates), 2))"]
    evidence += [f"double(getbit(signs, {i}))" for i in range(len(comparisons))]
    return compared.join(narrowest_sizes, ["id", "key"]).selectExpr(
        "* EXCEPT (key, bits, signs, charts, crowd, among_candidates)",
        f"array({', '.join(evidence)}) AS evidence",
    )


def _field_pattern() -> Column:
    """Hash a block member's null flags and the raw values of its null and blocking fields."""
    exprs = [
        f"theirs.plain.{field} IS NULL AS no_{field}" for field in COMPARISON_FIELDS
    ]
    for field in FIELDS:
        rule_ids = tuple(
            i for i, fields in enumerate(BLOCKING_RULES) if field in fields
        )
        include_raw = f"agreement IN {rule_ids} OR theirs.plain.{field} IS NULL"
        exprs.append(f"if({include_raw}, theirs.typed.{field}, NULL) AS {field}")
    return F.expr(f"xxhash64(to_json(struct({', '.join(exprs)}))) AS pattern")


def _build_typo_corrected_blocks(
    target_blocks: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Find the sub-blocks that targets fall into after correcting a typo in a non-blocking field.

    Returns the targets' new blocking keys and the source members of those blocks.
    """
    block_members = spread_join(
        members, target_blocks.select("key").distinct(), "key", "left_semi"
    )
    refined = _get_refinement_fields(block_members, "theirs").withColumn(
        "key", F.expr("key ^ added")
    )
    target_values, source_values = run_concurrently(
        target_blocks.sparkSession,
        lambda: stage(
            _get_refinement_fields(target_blocks, "ours").select(
                "id", "narrower", "block", "text"
            )
        ),
        lambda: stage(refined.select("block", "text", "key", "patient_id")),
    )
    probes = target_values.selectExpr("block", "text", "text AS typo").distinct()
    spellings = source_values.selectExpr(
        "block", "text", "text AS spelling", "key"
    ).distinct()
    candidates = find_edit_candidates(
        *map_concurrently(target_blocks.sparkSession, stage, [probes, spellings]),
        "block",
    )
    corrections = candidates.filter(F.levenshtein("typo", "spelling", MAX_EDITS) > 0)
    corrected_keys = stage(
        corrections.selectExpr("block", "typo AS text", "key").distinct()
    )
    corrected_blocks = spread_join(target_values, corrected_keys, ["block", "text"])
    corrected_members = spread_join(
        source_values, corrected_keys.select("key").distinct(), "key", "left_semi"
    )
    return run_concurrently(
        target_blocks.sparkSession,
        lambda: stage(
            corrected_blocks.selectExpr("id", "narrower AS agreement", "key").distinct()
        ),
        lambda: stage(corrected_members.select("key", "patient_id").distinct()),
    )


def _get_refinement_fields(keyed_df: DataFrame, details_col: str) -> DataFrame:
    """Emit a row per ``field`` that can refine a row's block, with its value as ``text``.

    ``narrower`` is the ID of the resulting rule, and ``added`` is the hash to XOR into the key.
    """
    rule_ids = {frozenset(fields): i for i, fields in enumerate(BLOCKING_RULES)}
    refinements = []
    for field in COMPARISON_FIELDS:
        extra_fields, key_delta = {
            field
        }, f"xxhash64('{field}', {details_col}.plain.{field})"
        if field == "first_name":
            extra_fields.add("forename")
            forename_rule_ids = tuple(
                i for rule, i in rule_ids.items() if "forename" in rule
            )
            forename_hash = f"xxhash64('forename', {details_col}.plain.forename)"
            key_delta += f" ^ if(agreement IN {forename_rule_ids}, 0, {forename_hash})"
        transitions = ", ".join(
            f"{rule_ids[rule]}, {rule_ids[rule | extra_fields]}"
            for rule in rule_ids
            if extra_fields - rule
        )
        transition_sql = f"try_element_at(map({transitions}), agreement) AS narrower, {key_delta} AS added"
        refinements.append(
            f"('{field}' AS field, {details_col}.plain.{field} AS text, {transition_sql})"
        )
    exploded = keyed_df.selectExpr("*", f"inline(array({', '.join(refinements)}))")
    return exploded.dropna(subset=["text", "narrower"]).withColumn(
        "block", F.xxhash64("key", "field")
    )


def learn_patient_matching(spark: SparkSession, export_dir: str) -> DataFrame:
    """Train on an export and return matches for its held-out and native patients."""
    return learn_matching(open_dry_run(spark, export_dir))
