"""Fuzzy name matching to detect duplicate patients and referrers."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartferry.functions.dates import nullify_placeholder_birthday
from chartferry.functions.text import match_key
from chartferry.operators.columns import map_columns, union_tagged
from chartferry.operators.similarity import (
    MAX_EDITS,
    find_edit_candidates,
    find_similar_texts,
)
from chartferry.operators.skew import spread_join
from chartferry.plans.patients import with_person
from chartferry.scratch import stage
from chartferry.session import estimate_task_count
from chartferry.sources.export import Export, TableProvider

SIMILARITY_THRESHOLD = Fraction(3, 5)
TILE_SIZE = 256
TILE_BYTES_PER_TASK = 1 << 20


def native_matches(source: TableProvider, target: TableProvider) -> DataFrame:
    """Match each manually entered target patient to the closest source patient.

    Birth dates must be equal, and the combined edit distance of first and last name at most two.
    ``candidates`` counts the qualifying source patients. Ties are broken by the lowest key.
    """

    def select_identities(
        df: DataFrame, key_col: str, last_name_col: str, dob_col: str
    ) -> DataFrame:
        first = match_key(F.col("first_name"))
        last = match_key(F.col(last_name_col))
        normalised = map_columns(
            df,
            key=key_col,
            born=nullify_placeholder_birthday(F.col(dob_col)),
            first=first,
            last=last,
        )
        return normalised.dropna()

    identity_cols = ["born", "first", "last"]
    native_patients = select_identities(
        target["patients"].filter("src_patient_id IS NULL"), "id", "surname", "dob"
    )
    source_patients = select_identities(
        with_person(source), "patient_id", "last_name", "birthday"
    )
    # Deduplicate identities so each is compared once, however many rows share it.
    identities = stage(
        union_tagged({"native": native_patients, "source": source_patients}, "side")
        .groupBy("side", *identity_cols)
        .agg(F.min("key").alias("src_patient_id"), F.count("*").alias("patients"))
    ).withColumn("text", F.concat("first", "last"))
    native_identities = identities.filter("side = 'native'").select(
        *identity_cols, "text"
    )
    source_identities = identities.filter("side = 'source'").withColumnsRenamed(
        {"first": "given", "last": "family"}
    )

    distances = [
        F.levenshtein("first", "given", MAX_EDITS),
        F.levenshtein("last", "family", MAX_EDITS),
    ]
    candidates = (
        find_edit_candidates(native_identities, source_identities, "born")
        # levenshtein returns -1 when the distance exceeds the threshold.
        .withColumn(
            "distance", F.when(F.least(*distances) >= 0, distances[0] + distances[1])
        )
        .filter(F.col("distance") <= MAX_EDITS)
        .select(*identity_cols, "src_patient_id", "patients", "distance")
        .distinct()
    )
    best_matches = candidates.groupBy(*identity_cols).agg(
        F.min(F.struct("distance", "src_patient_id")).alias("best"),
        F.sum("patients").alias("candidates"),
    )
    matched = spread_join(native_patients, best_matches, identity_cols)
    return matched.selectExpr(
        "key AS id", "best.src_patient_id", "best.distance", "candidates"
    )


def find_duplicate_referrers(
    source: TableProvider, threshold: Fraction = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all same-locality referrer pairs whose name trigram similarity meets ``threshold``."""
    referrers = map_columns(
        spread_join(source["referrals"], source["address"], "address_id"),
        "referrals_id",
        block="citystatezip_id",
        text=F.concat(
            match_key(F.col("first_name")), F.lit(" "), match_key(F.col("last_name"))
        ),
    ).dropna()
    # Compare each distinct name once, then expand only the matching pairs back to referrers.
    distinct_names = stage(
        referrers.groupBy("block", "text").agg(
            F.min("referrals_id").alias("id"), F.count("*").alias("uses")
        )
    )
    exact_matches = distinct_names.filter("uses > 1").selectExpr(
        "id", "id AS other_id", "1D AS similarity"
    )
    name_pairs = find_similar_texts(distinct_names, threshold).unionByName(
        exact_matches
    )
    # To avoid skew, hash each name's referrers into tiles and distribute tile pairs across tasks.
    tile = F.expr(f"pmod(xxhash64(referrals_id), uses div {TILE_SIZE} + 1)").alias(
        "tile"
    )
    referrers_by_tile = spread_join(
        referrers, distinct_names, ["block", "text"]
    ).groupBy("id", tile)
    tiles = stage(
        referrers_by_tile.agg(F.collect_list("referrals_id").alias("bearers"))
    )
    other_tiles = tiles.toDF("other_id", "other_tile", "others")
    tile_pairs = spread_join(
        spread_join(tiles, name_pairs, "id"),
        other_tiles,
        "other_id",
        keys_like=other_tiles,
    )
    referrer_pairs = (
        tile_pairs.repartition(
            estimate_task_count(tiles, TILE_BYTES_PER_TASK), "id", "tile", "other_tile"
        )
        .withColumn("referrals_id", F.explode("bearers"))
        .withColumn("other", F.explode("others"))
    )
    return referrer_pairs.filter("id != other_id OR referrals_id < other").selectExpr(
        "least(referrals_id, other) AS referrals_id",
        "greatest(referrals_id, other) AS other_referrals_id",
        "similarity",
    )


def match_native_patients(spark: SparkSession, export_dir: str) -> DataFrame:
    """Match an export's manually entered target patients to the source to avoid duplicate loads."""
    export = Export(spark, export_dir)
    return native_matches(export, export)


def similar_referrers(spark: SparkSession, export_dir: str) -> DataFrame:
    """Find referrers in an export that would be migrated as duplicate contacts."""
    return find_duplicate_referrers(Export(spark, export_dir))
