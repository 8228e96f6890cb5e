"""Link 64-bit fingerprints that are within a small Hamming distance.

The bits are split into segments that form a ring. By the pigeonring principle (Qin and Xiao, 2018),
two fingerprints within distance d have a starting segment from which every chain of l consecutive
segments, out of m, differs in at most l * d / m bits. Short chains have a budget of zero, so their
bits are a shuffle key. Longer chains prune a bucket's candidates before the full Hamming check.

A bucket too large for one task is linked through midpoints instead, which is also exact and
takes time linear in the bucket size.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartferry.llm.arrays import find_run_offsets
from chartferry.llm.batches import rebatch_by_group
from chartferry.operators.component_tasks import local_roots
from chartferry.operators.skew import spread_join
from chartferry.scratch import stage

FINGERPRINT_BITS = 64
MAX_DISTANCE = 4
_BUCKET_KEYS = ["start", "shared_bits"]


@dataclass(frozen=True)
class Ring:
    """Segment layout and error budgets for a given Hamming distance."""

    distance: int

    @property
    def segments(self) -> int:
        """Number of segments, chosen so that chains of up to three must match exactly."""
        return 3 * self.distance + 1

    @property
    def exact_length(self) -> int:
        return min(3, self.segments)

    def budget(self, length: int) -> int:
        """Return the number of bits in which a chain of ``length`` segments may differ."""
        return length * self.distance // self.segments

    def masks(self, length: int) -> np.ndarray:
        """Return the bitmask of the chain of ``length`` segments, for each starting segment."""
        segment = np.arange(FINGERPRINT_BITS) * self.segments // FINGERPRINT_BITS
        in_chain = (
            segment - np.arange(self.segments)[:, None]
        ) % self.segments < length
        return np.packbits(in_chain, axis=1, bitorder="little").view("<u8").ravel()


def find_hamming_edges(
    fingerprints: DataFrame, distance: int, bucket_limit: int
) -> DataFrame:
    """Return edges connecting exactly those nodes that are transitively linked within ``distance``.

    ``fingerprints`` has one ``node`` row per distinct ``fingerprint``, and is read several times.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must be between 0 and {MAX_DISTANCE} bits.")
    ring = Ring(distance)
    masks = ring.masks(ring.exact_length).view(np.int64).tolist()
    keys = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    bucketed = fingerprints.select(
        "node", "fingerprint", F.posexplode(keys).alias(*_BUCKET_KEYS)
    )
    hot_keys = stage(
        bucketed.groupBy(_BUCKET_KEYS).count().filter(F.col("count") > bucket_limit)
    )
    if hot_keys.isEmpty():
        return _link_by_chains(bucketed, ring)
    skewed = (
        spread_join(bucketed, hot_keys, _BUCKET_KEYS, "left_semi")
        .drop(*_BUCKET_KEYS)
        .distinct()
    )
    non_skewed = spread_join(bucketed, hot_keys, _BUCKET_KEYS, "left_anti")
    return _link_by_chains(non_skewed, ring).union(_link_by_midpoints(skewed, distance))


def _link_by_chains(bucketed: DataFrame, ring: Ring) -> DataFrame:
    partitioned = bucketed.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        *_BUCKET_KEYS
    )
    forest = partitioned.mapInArrow(
        partial(_spanning_forest, ring), "node long, root long, rank long"
    )
    return forest.filter("node != root").select("node", "root")


def _spanning_forest(
    ring: Ring, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one edge per linked node, so that a dense cluster's pairs never leave the task."""
    edges = (
        _find_close_pairs(ring, batch)
        for batch in rebatch_by_group(batches, *_BUCKET_KEYS)
    )
    return local_roots(0, chain.from_iterable(edges))


def _find_close_pairs(ring: Ring, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    nodes = batch["node"].to_numpy()
    starts = batch["start"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    bucket_offsets = find_run_offsets(starts, batch["shared_bits"].to_numpy())
    bucket_ends = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    chain_lengths = range(ring.exact_length + 1, ring.segments)
    chains = [(ring.masks(length), ring.budget(length)) for length in chain_lengths]
    rows = np.arange(len(nodes))
    for gap in count(1):
        rows = rows[rows + gap < bucket_ends[rows]]
        if not len(rows):
            return
        left = rows
        differences = fingerprints[rows] ^ fingerprints[rows + gap]
        for masks, budget in chains:
            within_budget = (
                np.bitwise_count(differences & masks[starts[left]]) <= budget
            )
            left = left[within_budget]
            differences = differences[within_budget]
        left = left[np.bitwise_count(differences) <= ring.distance]
        if len(left):
            yield pa.record_batch({"node": nodes[left], "other": nodes[left + gap]})


def _link_by_midpoints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Link fingerprints that reach the same midpoint when each flips half of their differing bits.

    A midpoint is reached by at most one fingerprint per flip mask, which bounds the group size.
    """
    flip_masks = [
        sum(1 << bit for bit in bits)
        for num_flips in range((distance + 1) // 2 + 1)
        for bits in combinations(range(FINGERPRINT_BITS), num_flips)
    ]
    mask_literals = ", ".join(
        f"{mask}L" for mask in np.array(flip_masks, np.uint64).view(np.int64)
    )
    probes = fingerprints.withColumn("flip", F.expr(f"explode(array({mask_literals}))"))
    midpoint_window = Window.partitionBy(F.col("fingerprint").bitwiseXOR(F.col("flip")))
    root = F.min(F.when(F.bit_count("flip") <= distance // 2, F.col("node"))).over(
        midpoint_window
    )
    return probes.select("node", root.alias("root")).filter("node != root")
