"""Link 64-bit fingerprints within a small Hamming distance using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into ``m`` segments arranged in a ring. If two fingerprints differ in at most ``d`` bits, there is a
starting segment from which every chain of ``l`` consecutive segments contains at most ``l * d / m`` differing bits.

These budgets force most segments of a chain to match exactly, so fingerprints are only compared within buckets keyed
by those segments. With the default five segments and chain length four, distance 2 gives the budgets 0, 0, 1, 1 and
ten buckets per fingerprint, each keyed by at least 38 bits. Unrelated texts therefore rarely collide, even among a
hundred billion. A candidate pair must satisfy the budget of every chain prefix before its full distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgrain.llm.components import EDGE_SCHEMA, Edges, contract_to_stars
from marketgrain.llm.workers import find_run_bounds, ship_library

ALL_BITS = (1 << 64) - 1

# Larger buckets are split recursively, using a ring over the bits that vary among their members.
LARGE_BUCKET_THRESHOLD = 64


class Probe(NamedTuple):
    """Bit masks for one way to satisfy a chain's budgets: the bits that must match, and each chain prefix."""

    equal_bits: int
    prefixes: tuple[int, ...]


@dataclass(frozen=True)
class PigeonringConfig:
    """Maximum Hamming distance for linking two fingerprints, and the parameters of the candidate filter.

    Filter parameters never affect the result. More segments and longer chains mean more buckets and fewer collisions.
    """

    max_distance: int = 2
    segments: int = 5
    chain_length: int = 4

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_distance < self.segments <= 64
            and 1 <= self.chain_length <= self.segments
        ):
            raise ValueError(
                "A ring needs 0 <= max_distance < segments <= 64 and 1 <= chain_length <= segments"
            )

    @property
    def budgets(self) -> list[int]:
        """Maximum number of differing bits allowed in each chain prefix, shortest prefix first."""
        return [
            length * self.max_distance // self.segments
            for length in range(1, self.chain_length + 1)
        ]

    def probes(self, mask: int = ALL_BITS) -> list[Probe]:
        """Build a probe over the bits in ``mask`` for each start segment and valid choice of differing segments."""
        positions = [bit for bit in range(64) if mask >> bit & 1]
        segments = [
            sum(1 << int(bit) for bit in part)
            for part in np.array_split(positions, self.segments)
        ]
        budgets, probes = self.budgets, []
        for start in range(self.segments):
            chain = (segments[start:] + segments[:start])[: self.chain_length]
            for differing in combinations(range(self.chain_length), budgets[-1]):
                if all(
                    num_diffs <= budgets[i] for num_diffs, i in enumerate(differing, 1)
                ):
                    probes.append(
                        Probe(
                            sum(chain) - sum(chain[i] for i in differing),
                            tuple(accumulate(chain)),
                        )
                    )
        return probes

    def close_pairs(self, values: np.ndarray, probe: Probe) -> Iterator[Edges]:
        """Yield the pairs within ``max_distance`` that one probe finds among distinct unsigned fingerprints."""
        values = values[np.argsort(values & probe.equal_bits, kind="stable")]
        starts, ends = find_run_bounds(values & probe.equal_bits)
        bucket_end = np.repeat(ends, ends - starts)
        for bucket in np.flatnonzero(ends - starts > LARGE_BUCKET_THRESHOLD):
            members = values[starts[bucket] : ends[bucket]]
            varying_bits = int(np.bitwise_or.reduce(members ^ members[0]))
            if varying_bits.bit_count() >= self.segments:
                bucket_end[starts[bucket] : ends[bucket]] = 0
                for sub_probe in self.probes(varying_bits):
                    yield from self.close_pairs(members, sub_probe)

        left_indices, offset = np.arange(len(values)), 1
        while (
            left_indices := left_indices[
                left_indices + offset < bucket_end[left_indices]
            ]
        ).size:
            yield self._verify(
                values[left_indices], values[left_indices + offset], probe
            )
            offset += 1

    def _verify(self, left: np.ndarray, right: np.ndarray, probe: Probe) -> Edges:
        for mask, budget in [
            *zip(probe.prefixes, self.budgets),
            (ALL_BITS, self.max_distance),
        ]:
            within_budget = np.bitwise_count((left ^ right) & mask) <= budget
            left = left[within_budget]
            right = right[within_budget]
        return left, right


def link_fingerprints(fingerprints: DataFrame, config: PigeonringConfig) -> DataFrame:
    """Return ``(node, other)`` edges between distinct ``fingerprint`` values.

    The edges have the same connected components as the graph of all pairs within ``max_distance``. Each task contracts
    its pairs to star graphs, so a dense cluster produces about one edge per member. A bucket contains distinct values
    that differ only outside its key bits, so its size is bounded regardless of corpus size.
    """
    ship_library(fingerprints.sparkSession)
    probes = config.probes()
    masks = (
        np.array([probe.equal_bits for probe in probes], np.uint64)
        .view(np.int64)
        .tolist()
    )
    keys = F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in masks]
    )
    entries = fingerprints.select(
        F.posexplode(keys).alias("probe", "key"), "fingerprint"
    )

    def find_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Edges]:
        for probe_ids, _, values in _rebatch_by_bucket(batches):
            for start, end in zip(*find_run_bounds(probe_ids)):
                yield from config.close_pairs(
                    values[start:end].view(np.uint64), probes[probe_ids[start]]
                )

    buckets = entries.repartition("probe", "key").sortWithinPartitions("probe", "key")
    return buckets.mapInArrow(
        lambda batches: contract_to_stars(find_pairs(batches)), EDGE_SCHEMA
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch the sorted probe, key and fingerprint columns so that no bucket spans two batches."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = buffer.shape[1] - np.count_nonzero(
            (buffer[:2] == buffer[:2, -1:]).all(axis=0)
        )
        yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    yield buffer
