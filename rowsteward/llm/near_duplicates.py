"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

1. Sketch every text and deduplicate texts with identical shingle sets.
2. Assign texts whose sketches match in a band to the same bucket.
3. Pick the most central text of each bucket as its leader, and verify each text against its most frequent
   leader. This connects a cluster of near-duplicates with work linear in its size.
4. Exhaustively search, in tiles, the buckets that still span several components, so that no link is missed.
   In hot buckets caused by a shared template, an exact prefix filter first prunes unnecessary comparisons.

Every link is verified on full shingle sets, and a tile returns only a spanning forest of its links.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    least,
    length,
    lit,
    max_by,
    sequence,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from rowsteward.llm.components import connected_components, local_connected_components
from rowsteward.llm.shingles import ShingleSets
from rowsteward.llm.tiles import (
    TILE_KEYS,
    Tile,
    cut_into_tiles,
    map_tiles,
    take_rows,
    get_tile_sides,
    binary_to_matrix,
)
from rowsteward.llm.words import split_batches, map_text_batches
from rowsteward.operators.joins import lookup_join, salted_join
from rowsteward.plans.checkpoints import write_scratch_table, scratch_table_and_count

_BUCKET_KEYS = ("band", "bucket")

# A slice of a bucket holds up to 128 short texts, or fewer long ones.
_TEXT_OVERHEAD_SHINGLES = 2048
_SLICE_SHINGLES = 128 * _TEXT_OVERHEAD_SHINGLES

# A bucket is hot if its texts outside the largest component fill more than this many slices.
_HOT_BUCKET_SLICES = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters.

    Texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent``.

    With the default bands, the false negative rate is about two in a million for a pair at exactly 75%, and about
    five in a billion at 80%. A lower ``percent`` needs more bands or fewer rows; see ``miss_probability``.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    rows: int = 5

    @property
    def bins(self) -> int:
        return self.bands * self.rows

    @property
    def miss_probability(self) -> float:
        """Probability that a pair exactly at the threshold matches in no band."""
        return (1 - (self.percent / 100) ** self.rows) ** self.bands

    @property
    def least_agreement(self) -> float:
        """Minimum matching bins. By Hoeffding's bound, a linked pair has fewer with probability below 1e-6."""
        return self.bins * self.percent / 100 - math.sqrt(self.bins * math.log(1e6) / 2)


def find_near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept`` per ``doc_id``.

    Null texts and texts with no words are never linked. Rows with the same id are one document, linked through any
    of their texts; ``n_rows`` is their count, and ``n_shingles`` their maximum. Rows with a null id are excluded.
    The similarity threshold is inclusive. Empty input returns no rows, and a very long text is sketched on its own.
    """
    texts = documents.select(col("doc_id").cast("bigint"), "text").dropna(
        subset=["doc_id"]
    )
    schema = "doc_id bigint, n_shingles bigint, fingerprint binary, sketch binary"
    sketched = write_scratch_table(
        map_text_batches(texts, partial(_compute_sketches, similarity), schema)
    )
    by_fingerprint = sketched.filter(col("n_shingles") > 0).groupBy(
        "fingerprint", "n_shingles", "sketch"
    )
    representatives = write_scratch_table(
        by_fingerprint.agg(F.min("doc_id").alias("doc_id"))
    )

    members = write_scratch_table(_find_bucket_collisions(representatives, similarity))
    candidate_texts = write_scratch_table(
        lookup_join(
            texts, members.select("doc_id").distinct(), ["doc_id"], "semi"
        ).distinct()
    )
    links = write_scratch_table(
        _verify_candidates(
            _build_leader_tiles(members), ["leader"], candidate_texts, similarity
        )
    )
    grouped_members = _with_exclusion_group(
        write_scratch_table(_with_component(members, links)),
        candidate_texts,
        similarity,
    )
    candidate_tiles = _build_cross_component_tiles(
        grouped_members, representatives, similarity
    )
    links = links.union(
        _verify_candidates(candidate_tiles, _BUCKET_KEYS, candidate_texts, similarity)
    )

    components = _with_component(representatives, links).select(
        "fingerprint", "component"
    )
    return (
        salted_join(sketched.drop("sketch"), components, ["fingerprint"], "left")
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            least("doc_id", F.min("component")).alias("component_id"),
            count("*").alias("n_rows"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    If several rows share that id, the one with the longest text is kept. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(documents, similarity)
    duplicate_ids = groups.filter(~col("kept") | (col("n_rows") > 1)).select(
        "doc_id", "kept"
    )
    duplicate_ids, n_repeated_ids = scratch_table_and_count(duplicate_ids, col("kept"))
    keyed = documents.select("doc_id", struct("*").alias("row"))
    deduplicated = lookup_join(
        keyed, duplicate_ids.select("doc_id"), ["doc_id"], "anti"
    )
    if n_repeated_ids:
        repeated_rows = lookup_join(
            keyed, duplicate_ids.filter("kept").select("doc_id"), ["doc_id"], "semi"
        )
        deduplicated = deduplicated.union(
            repeated_rows.groupBy("doc_id").agg(
                max_by("row", struct(length("row.text"), "row.text"))
            )
        )
    return deduplicated.select("row.*")


def _find_bucket_collisions(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per text and bucket, with the bucket's ``count``, for buckets with more than one text."""
    band_bytes = 2 * similarity.rows
    banded = representatives.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    )
    bucket = xxhash64(substring("sketch", col("band") * band_bytes + 1, band_bytes))
    bucketed = banded.select("band", bucket.alias("bucket"), "doc_id", "n_shingles")
    return salted_join(
        bucketed,
        bucketed.groupBy(*_BUCKET_KEYS).count().filter(col("count") > 1),
        _BUCKET_KEYS,
    )


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each text with the most frequent leader of its buckets.

    Copies are more similar to their source than to each other, and the source is the text with the largest buckets.
    """
    # A text has one row per band, so this window is small.
    scored = members.withColumn(
        "centrality", F.sum("count").over(Window.partitionBy("doc_id"))
    )
    most_central = max_by("doc_id", struct("centrality", bitwise_not("doc_id"))).alias(
        "leader"
    )
    with_leader = salted_join(
        members,
        write_scratch_table(scored.groupBy(*_BUCKET_KEYS).agg(most_central)),
        _BUCKET_KEYS,
    )
    leader_counts = (
        with_leader.filter(col("doc_id") != col("leader"))
        .groupBy("doc_id", "n_shingles", "leader")
        .count()
    )
    top_leader = max_by("leader", struct("count", bitwise_not("leader"))).alias(
        "leader"
    )
    followers = write_scratch_table(
        leader_counts.groupBy("doc_id", "n_shingles").agg(top_leader)
    )
    leaders = followers.select(
        col("leader").alias("doc_id"), lit(0).alias("n_shingles"), "leader"
    ).distinct()
    combined = followers.unionByName(leaders).withColumn(
        "leads", col("doc_id") == col("leader")
    )
    tiled = cut_into_tiles(
        combined, ["leader"], "doc_id", _load(), _SLICE_SHINGLES, part="leads"
    )
    return tiled.withColumn("component", col("doc_id"))


def _with_exclusion_group(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add a ``part`` column that is equal for bucket members that do not need to be compared with each other.

    This applies within a component. It also applies to texts with too many unique shingles to be the smaller side
    of a linked pair, such as pages that share only a template. In a hot bucket, those texts get the same ``part``.
    """
    component = col("component")
    loads = (
        members.groupBy(*_BUCKET_KEYS, component)
        .agg(F.sum(_load()).alias("load"))
        .groupBy(*_BUCKET_KEYS)
    )
    bucket_stats = loads.agg(
        (F.sum("load") - F.max("load")).alias("rest"),
        max_by(component, "load").alias("largest"),
    )
    hot_buckets, n_hot_buckets = scratch_table_and_count(
        bucket_stats.filter(col("rest") > _HOT_BUCKET_SLICES * _SLICE_SHINGLES),
        lit(True),
    )
    if not n_hot_buckets:
        return members.withColumn("part", struct(component))
    with_largest = lookup_join(members, hot_buckets.drop("rest"), _BUCKET_KEYS, "left")
    hot_members = (
        with_largest.dropna(subset=["largest"]).select("doc_id", "component").distinct()
    )
    flagged = lookup_join(
        with_largest,
        _find_prunable_documents(texts.join(hot_members, "doc_id"), similarity),
        ["doc_id"],
        "left",
    )
    is_prunable = col("is_distinct") & (component != col("largest"))
    exclusion_group = struct(
        when(is_prunable, None).otherwise(component).alias("component")
    )
    return write_scratch_table(
        flagged.select(*members.columns, exclusion_group.alias("part"))
    )


def _find_prunable_documents(
    hot_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the documents in hot buckets that cannot be the smaller side of a cross-component link.

    At similarity ``t``, the smaller set shares at least ``2t / (1 + t)`` of its shingles. This is impossible if none
    of its prefix (the rarest shingles beyond that fraction) occurs in another component.
    """
    schema = "doc_id bigint, component bigint, shingles array<bigint>"
    shingle_sets = write_scratch_table(
        map_text_batches(hot_texts, partial(_list_shingles, similarity), schema)
    )
    exploded = shingle_sets.select(
        "doc_id",
        "component",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    is_common = (F.min("component") < F.max("component")).alias("is_common")
    common_shingles = (
        exploded.groupBy("shingle").agg(is_common).filter("is_common").select("shingle")
    )
    shared_counts = (
        lookup_join(exploded, common_shingles, ["shingle"], "left_semi")
        .groupBy("doc_id", "size")
        .count()
    )
    can_link = (100 + similarity.percent) * col(
        "count"
    ) >= 2 * similarity.percent * col("size").cast("bigint")
    prunable = (
        shingle_sets.select("doc_id")
        .distinct()
        .join(shared_counts.filter(can_link), "doc_id", "left_anti")
    )
    return prunable.withColumn("is_distinct", lit(True))


def _build_cross_component_tiles(
    members: DataFrame, representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles of the texts whose sketch is similar to one from another component in the same bucket."""
    tiled = cut_into_tiles(
        members.drop("count"),
        _BUCKET_KEYS,
        "doc_id",
        _load(),
        _SLICE_SHINGLES,
        part="part",
    )
    sketched = tiled.drop("part").join(
        representatives.drop("fingerprint"), ["doc_id", "n_shingles"]
    )
    return map_tiles(
        sketched,
        _BUCKET_KEYS,
        partial(_screen_tile, similarity),
        [*_BUCKET_KEYS, *TILE_KEYS, "doc_id", "component"],
    )


def _verify_candidates(
    tiled: DataFrame,
    group: Sequence[str],
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    with_text = tiled.select(*group, *TILE_KEYS, "doc_id", "component").join(
        texts, "doc_id"
    )
    return map_tiles(
        with_text, group, partial(_verify_tile, similarity), ["component", "linked_to"]
    )


def _with_component(rows: DataFrame, links: DataFrame) -> DataFrame:
    labelled = rows.join(
        connected_components(links).withColumnRenamed("node", "doc_id"),
        "doc_id",
        "left",
    )
    return labelled.withColumn("component", coalesce("component", "doc_id"))


def _load() -> Column:
    return col("n_shingles") + _TEXT_OVERHEAD_SHINGLES


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        shingle_sets = ShingleSets(chunk["text"], similarity.shingle_words)
        sketches = [
            sketch.tobytes() for sketch in shingle_sets.sketches(similarity.bins)
        ]
        columns = [
            chunk["doc_id"],
            shingle_sets.sizes,
            shingle_sets.fingerprints(),
            sketches,
        ]
        yield pa.record_batch(
            columns, names=["doc_id", "n_shingles", "fingerprint", "sketch"]
        )


def _list_shingles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        shingle_sets = ShingleSets(chunk["text"], similarity.shingle_words)
        shingle_lists = pa.ListArray.from_arrays(
            np.cumsum([0, *shingle_sets.sizes]), shingle_sets.hashes.view(np.int64)
        )
        yield chunk.select(["doc_id", "component"]).append_column(
            "shingles", shingle_lists
        )


def _screen_tile(similarity: SimilarityConfig, tile: Tile) -> Tile:
    """Return the rows with a candidate match in this tile. Each pair is handled only in its first matching band."""
    left, right, pair_mask = get_tile_sides(tile)
    sizes = tile["n_shingles"]
    components = tile["component"]
    smaller = np.minimum.outer(sizes[left], sizes[right])
    larger = np.maximum.outer(sizes[left], sizes[right])
    candidate_mask = (
        pair_mask
        & (components[left, None] != components[right])
        & (100 * smaller >= similarity.percent * larger)
    )
    sketches = binary_to_matrix(tile["sketch"], np.uint16)
    has_match = np.zeros(len(sketches), bool)
    for row, is_candidate in zip(left, candidate_mask):
        candidates = right[is_candidate]
        bin_matches = sketches[candidates] == sketches[row]
        band_matches = reduce(
            and_,
            (
                bin_matches[:, offset :: similarity.rows]
                for offset in range(similarity.rows)
            ),
        )
        is_first_band = band_matches.argmax(axis=1) == tile["band"][0]
        matches = candidates[is_first_band][
            bin_matches[is_first_band].sum(axis=1) >= similarity.least_agreement
        ]
        has_match[matches] = True
        has_match[row] |= len(matches) > 0
    return take_rows(tile, has_match)


def _verify_tile(similarity: SimilarityConfig, tile: Tile) -> Tile:
    shingle_sets = ShingleSets(
        pa.array(tile["text"], pa.large_string()), similarity.shingle_words
    )
    intersections = shingle_sets.overlaps()
    unions = np.add.outer(shingle_sets.sizes, shingle_sets.sizes) - intersections
    left, right = np.nonzero(
        (100 * intersections >= similarity.percent * unions) & (intersections > 0)
    )
    components, roots = local_connected_components(
        tile["component"][left], tile["component"][right]
    )
    return {"component": components, "linked_to": roots}
