"""Near-duplicate detection with SimHash, using a range join on a grid of segment popcounts.

Each 64-bit fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping one bit
moves the point one step, so the Manhattan distance between two points is a lower bound on the Hamming distance
between their fingerprints. Two points within distance r share a grid cell within about r/2 of each,
which turns the range join into an equi-join on that cell. Candidate pairs are verified by exact Hamming distance.

Fingerprints are deduplicated first, so exact duplicates add no cost, and skewed cells are joined in tiles.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hamsieve.llm.components import connected_components
from hamsieve.llm.expressions import text_or_empty
from hamsieve.operators.joins import broadcast_if_small, salted_left_join
from hamsieve.runtime import truncate_lineage

HASH_SEED = 42

_SHINGLES_PER_BATCH = 2**16


@dataclass(frozen=True)
class SimHash:
    """Texts are near-duplicates if their ``shingle_words``-gram fingerprints differ in at most ``max_bits`` bits.

    The other two settings affect performance only. With ``segment_bits`` of 4 and a distance of
    2, a point probes about 31 cells and collides with one in three million unrelated points. With 2 it probes about
    49 and collides with one in 45 billion, which is worthwhile above a billion distinct texts. A cell with more than
    ``tile_rows`` points is split into slices of about that size.
    """

    shingle_words: int = 3
    max_bits: int = 2
    segment_bits: int = 4
    tile_rows: int = 2048

    def __post_init__(self):
        if (
            self.segment_bits not in (2, 4, 8, 16)
            or self.shingle_words < 1
            or self.max_bits < 0
        ):
            raise ValueError(
                "segments have 2, 4, 8 or 16 bits, shingles at least a word, and distances no sign"
            )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ``text``. On bytes, ``lower`` and ``split`` only handle ASCII letters and whitespace."""
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """Return the SimHash as a signed integer: the bits set in over half of the text's XXH64 shingle hashes.

    A text shorter than one shingle is treated as a single shingle. Null texts and texts with no words hash to 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash(text_or_empty(text).cast("binary"))


def segment_popcounts(bits: Column, segment_bits: int) -> Column:
    """Map a fingerprint to its grid cell by replacing each segment with its popcount."""
    low_bit_mask = sum(1 << shift for shift in range(0, 64, segment_bits))
    bit_planes = [
        F.shiftrightunsigned(bits, shift).bitwiseAND(low_bit_mask)
        for shift in range(segment_bits)
    ]
    # A count of 2 in the top segment can overflow into the sign bit, so the first two planes are added bitwise.
    partial_sum = (
        bit_planes[0]
        .bitwiseXOR(bit_planes[1])
        .bitwiseOR(F.shiftleft(bit_planes[0].bitwiseAND(bit_planes[1]), 1))
    )
    return sum(bit_planes[2:], partial_sum)


def _adjacent_cells(cell: Column, segment_bits: int) -> Column:
    """Return ``cell`` and its neighbours one step along each axis. Out-of-bounds neighbours are null."""
    cells = [cell]
    for shift in range(0, 64, segment_bits):
        count = F.shiftrightunsigned(cell, shift).bitwiseAND(2**segment_bits - 1)
        for new_count, in_bounds in (
            (count - 1, count > 0),
            (count + 1, count < segment_bits),
        ):
            cells.append(
                F.when(
                    in_bounds,
                    cell.bitwiseXOR(F.shiftleft(count.bitwiseXOR(new_count), shift)),
                )
            )
    return F.array(*cells)


def _explode_probe_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Return ``node, bits, cell`` for each cell within Manhattan distance ``radius`` of a point."""
    base_cell = F.col("home")
    cells = _adjacent_cells(base_cell, segment_bits) if radius else F.array(base_cell)
    for _ in range(radius - 1):
        cells = F.array_distinct(
            F.flatten(
                F.transform(cells, lambda cell: _adjacent_cells(cell, segment_bits))
            )
        )
    with_base_cell = points.withColumn(
        "home", segment_popcounts(F.col("bits"), segment_bits)
    )
    return with_base_cell.select("node", "bits", F.explode(cells).alias("cell")).where(
        F.col("cell").isNotNull()
    )


def find_near_duplicate_edges(points: DataFrame, settings: SimHash) -> DataFrame:
    """Return edges ``node, other`` between points ``node, bits`` within Hamming distance ``max_bits``.

    Edges may repeat. ``bits`` must be unique, which bounds a node's degree by the ways to flip that many bits.
    """
    left_probes = _explode_probe_cells(
        points, (settings.max_bits + 1) // 2, settings.segment_bits
    )
    right_probes = _explode_probe_cells(
        points, settings.max_bits // 2, settings.segment_bits
    )
    n_slices = F.ceil(F.count("*") / settings.tile_rows).cast("int")
    skewed_cells = broadcast_if_small(
        truncate_lineage(
            left_probes.groupBy("cell")
            .agg(n_slices.alias("slices"))
            .where("slices > 1")
        )
    )

    def assign_tiles(probes: DataFrame) -> DataFrame:
        """Replicate each point to every tile containing its slice. A tile is an unordered pair of a cell's slices."""
        slices = F.coalesce("slices", F.lit(1))
        slice_id = F.pmod(F.xxhash64("bits"), slices).cast("int")
        replicated = probes.join(skewed_cells, "cell", "left").withColumn(
            "partner", F.explode(F.sequence(F.lit(0), slices - 1))
        )
        tile = F.least(slice_id, "partner").cast("bigint") * slices + F.greatest(
            slice_id, "partner"
        )
        return replicated.select("cell", tile.alias("tile"), "node", "bits")

    candidate_pairs = assign_tiles(left_probes).join(
        assign_tiles(right_probes).toDF("cell", "tile", "other", "other_bits"),
        ["cell", "tile"],
    )
    bits = F.col("bits")
    other_bits = F.col("other_bits")
    base_cell, other_base_cell = (
        segment_popcounts(side, settings.segment_bits) for side in (bits, other_bits)
    )
    # Points with the same base cell would otherwise produce duplicate pairs in every neighbouring cell.
    is_canonical_pair = (bits < other_bits) & (
        (base_cell != other_base_cell) | (base_cell == F.col("cell"))
    )
    is_near_duplicate = F.bit_count(bits.bitwiseXOR(other_bits)) <= settings.max_bits
    return candidate_pairs.where(is_near_duplicate & is_canonical_pair).select(
        "node", "other"
    )


def cluster_near_duplicates(
    docs: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` per row, labelling each connected component by its smallest id.

    Texts are read once and in full, and only ids and fingerprints are shuffled. Null, empty and blank
    texts have fingerprint 0 and are clustered like any other. Each id must map to a single text; duplicate rows all
    get the same result. A row with a null id creates no edges, but joins the cluster of an identical fingerprint if
    there is one. Empty input produces empty output, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    fingerprints = truncate_lineage(
        docs.select("doc_id", fingerprint("text", settings.shingle_words).alias("bits"))
    )
    points = truncate_lineage(
        fingerprints.dropna().groupBy("bits").agg(F.min("doc_id").alias("node"))
    )
    roots = connected_components(find_near_duplicate_edges(points, settings))
    clusters = points.join(roots, "node", "left").select(
        "bits", F.coalesce("root", "node").alias("component_id")
    )
    labelled = salted_left_join(fingerprints, clusters, "bits", spread_by="doc_id")
    return labelled.select("doc_id", F.col("bits").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep one row, with all columns, for the smallest ``doc_id`` in each cluster. Rows with a null id are dropped."""
    canonical_ids = (
        cluster_near_duplicates(docs, settings)
        .where(F.col("doc_id") == F.col("component_id"))
        .select("doc_id")
    )
    packed_docs = docs.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("rest")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    deduplicated = (
        packed_docs.withColumn("copy_no", row_number)
        .where("copy_no = 1")
        .join(canonical_ids, "doc_id", "left_semi")
    )
    return deduplicated.select(
        *(
            F.col("text") if name == "text" else F.col("rest")[name].alias(name)
            for name in docs.columns
        )
    )
