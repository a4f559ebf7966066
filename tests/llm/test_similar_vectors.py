import math
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from rowsteward.llm.similar_vectors import (
    CELL_VECTORS,
    _may_have_neighbour,
    _pack_by_cell,
    blocks_of,
    find_similar_vector_groups,
)
from tests.llm.support import reference_components, table, with_conflicting_columns
from tests.support import collect_sorted

VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.string()}
)


@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "tile_vectors", "cell_vectors"),
    [
        (64, 0.98, 1024, CELL_VECTORS),
        (64, 0.98, 8, CELL_VECTORS),
        (64, 0.98, 8, 64),
        (11, 0.95, 16, 16),
        (20, 0.6, 64, 64),
        (3, 0.999, 16, 8),
    ],
)
def test_similarity_groups_match_brute_force(
    spark, dimensions, min_cosine, tile_vectors, cell_vectors
):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, dimensions))[
        np.minimum(rng.integers(0, 90, 400), 59)
    ]
    noisy_vectors = centres + rng.standard_normal(centres.shape) * math.sqrt(
        1 / min_cosine - 1
    )
    vectors = np.vstack([noisy_vectors, noisy_vectors[:30], 7 * noisy_vectors[:10]])
    labels = (rng.random(len(vectors)) < 0.2).astype(str)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= min_cosine) & (
        labels[:, None] == labels
    )
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum() - 1, components[i], components[i] == i)
        for i in range(len(vectors))
    ]
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    assert (
        collect_sorted(
            find_similar_vector_groups(
                vectors_df, min_cosine, tile_vectors, cell_vectors
            )
        )
        == expected
    )


@pytest.mark.parametrize("cell_vectors", [CELL_VECTORS, 2])
def test_handles_edge_case_rows(spark, as_if_huge, cell_vectors):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = (
        [(vector, "a") for vector in invalid_vectors * 2]
        + [([1.0, 2.0], None)] * 2
        + [([1.0, 2.0, 0.0], "a")]
    )
    similar_rows = [
        (-3, [1e-200, 2e-200], "a"),
        (-2, [1e200, 2e200], "a"),
        (-1, [1.0, 2.0], "a"),
        (-1, [1.0, 2.0], "a"),
    ]
    rows = [
        *similar_rows,
        (None, [1.0, 2.0], "a"),
        *((i, *row) for i, row in enumerate(singletons)),
    ]
    assert collect_sorted(
        find_similar_vector_groups(
            with_conflicting_columns(table(spark, VECTOR_SCHEMA, rows)),
            cell_vectors=cell_vectors,
        )
    ) == [
        *((vec_id, 2, -3, vec_id == -3) for vec_id in (-3, -2, -1)),
        *((i, 0, i, True) for i in range(len(singletons))),
    ]
    assert find_similar_vector_groups(table(spark, VECTOR_SCHEMA, [])).isEmpty()


def test_cosine_threshold_is_inclusive(spark):
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        [(1, [1.0, 0, 0, 0], "a"), (2, [1.0] * 4, "a"), (3, [-1e-9, 1.0, 0, 0], "a")],
    )
    assert collect_sorted(
        find_similar_vector_groups(vectors_df, min_cosine=0.5), "vec_id", "n_links"
    ) == [(1, 1), (2, 1), (3, 0)]


def test_pack_weight_with_dense_cluster_is_independent_of_row_order():
    points = np.rint(
        np.random.default_rng(2).standard_normal((2000, 64)) * 2000
    ).astype(np.int16)
    points[:200] = points[0]
    grid_fields = {"space": 0, "dimensions": 64, "vectors": 0, "deviation": 0}
    rows = [
        {"vec_id": i, **grid_fields, "point": point.tobytes()}
        for i, point in enumerate(points)
    ]

    def get_pack_weights(batch_rows: list[dict]) -> list[int]:
        packs = _pack_by_cell(
            partial(blocks_of, 0.98, CELL_VECTORS),
            len(batch_rows),
            [pa.RecordBatch.from_pylist(batch_rows)],
        )
        return [pack["weight"][0].as_py() for pack in packs]

    assert get_pack_weights(rows[200:]) == [1800] * 8
    assert (
        get_pack_weights(rows)
        == get_pack_weights(sorted(rows, key=lambda row: row["vec_id"] % 200))
        > [4000] * 8
    )


@pytest.mark.parametrize("is_two_sided", [False, True])
def test_prefilter_keeps_neighbours_at_exact_radius_far_from_origin(is_two_sided):
    rng = np.random.default_rng(3)
    corners = rng.permutation(1 << 16)[:300, None] >> np.arange(16) & 1
    points = (2 * corners - 1) * rng.integers(11_000, 11_300, corners.shape)
    neighbours = points[100:] + rng.choice([-400, 400], (200, 16))
    left, right = (
        (points, neighbours) if is_two_sided else [np.vstack([points, neighbours])] * 2
    )
    is_candidate = _may_have_neighbour(left, right, 1600, is_two_sided)
    assert is_candidate[100:].all() and not is_candidate[:100].any()
