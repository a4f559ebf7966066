"""Test bitmap blocks, Bloom filters, and incremental index maintenance."""

from datetime import timedelta
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowsteward import settings
from rowsteward.jobs.replication.indexed_sales import (
    indexed_sales_stream,
    look_up_sales,
    with_indexes,
)
from rowsteward.jobs.search.products import product_search_stream
from rowsteward.operators import bitmaps
from rowsteward.operators.bloom import BloomFilter
from rowsteward.operators.joins import lookup_join, salted_join
from rowsteward.operators.updates import update_from
from rowsteward.plans.checkpoints import write_scratch_table
from rowsteward.sources.inputs import read_tables
from rowsteward.sources.workspace import Workspace
from tests.support import (
    at,
    write_input_tables,
    collect_sorted,
    count_scanned_rows,
    measure_shuffle_bytes,
    open_stored_table,
)


def test_bitmap_blocks_round_trip_and_match_set_intersection(spark):
    rng = Random(1)
    boundary_ids = {0, 1, -1, 32_768, 32_769, -32_767, -32_768, 2**63 - 1, -(2**63)}
    ids = range(-40_000, 70_000)
    id_sets = {
        name: {*rng.sample(ids, size), *boundary_ids}
        for name, size in (("a", 50_000), ("b", 20_000), ("c", 900))
    }
    pairs = sorted(
        (name, member) for name, members in id_sets.items() for member in members
    )
    df = spark.createDataFrame(pa.table(list(zip(*pairs, *pairs[:99])), ["name", "id"]))
    blocks_df = write_scratch_table(bitmaps.pack_blocks(df, ["name"], "id"))
    assert collect_sorted(bitmaps.unpack_blocks(blocks_df, "id")) == pairs
    assert set(collect_sorted(blocks_df.filter("bitmap IS NOT NULL"), "name")) == {
        ("a",),
        ("b",),
    }
    for names in ("ab", "abc", "c", "ax"):
        intersection_df = bitmaps.intersect_blocks(
            blocks_df.filter(col("name").isin(*names)), len(names)
        )
        expected = set.intersection(*(id_sets.get(name, set()) for name in names))
        assert collect_sorted(bitmaps.unpack_blocks(intersection_df, "id")) == [
            (member,) for member in sorted(expected)
        ]


@pytest.mark.parametrize(
    ("most_bytes", "most_passing"), [(1 << 20, 0.01), (12_288, 0.2)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, most_bytes, most_passing
):
    df = spark.range(200_000).selectExpr("int(nullif(id, 1)) AS id")
    bloom = BloomFilter.of(spark.range(0, 200_000, 10), ["id"], 20_000, most_bytes)
    candidates_df = bloom.passing(df)
    assert (
        candidates_df.filter("id % 10 = 0").count() == 20_000
        and candidates_df.count() < 20_000 + 180_000 * most_passing
    )
    assert candidates_df.count() + bloom.failing(df).count() == 200_000
    assert 8 * bloom.pages.agg(F.sum(F.size("_words"))).first()[0] <= most_bytes
    assert BloomFilter.of(spark.range(20_000), ["id"], 20_000, 9000) is None


@pytest.fixture
def only_filters_fit(tune) -> None:
    tune("spark.sql.autoBroadcastJoinThreshold", 0)
    tune(settings.BROADCAST_BYTES.key, 2048)


@pytest.mark.parametrize("how", ["left_semi", "left_anti", "left", "inner"])
def test_bloom_join_matches_plain_join_with_less_shuffle(
    spark, only_filters_fit, record_property, how
):
    df = write_scratch_table(
        spark.range(50_000).selectExpr(
            "nullif(id div 2, 7) AS key", "'x' AS kind", "hash(id) AS v"
        )
    )
    lookup_df = spark.range(0, 25_000, 50).selectExpr(
        "id AS key", "'x' AS kind", "-id AS extra"
    )
    join_keys = ["key", "kind"]
    bloom_join_df = lookup_join(df, lookup_df, join_keys, how, few_match=True)
    plain_join_df = df.join(lookup_df, join_keys, how)
    record_property(
        "bytes",
        shuffle_bytes := (
            measure_shuffle_bytes(bloom_join_df),
            measure_shuffle_bytes(plain_join_df),
        ),
    )
    assert (
        collect_sorted(bloom_join_df) == collect_sorted(plain_join_df)
        and 10 * shuffle_bytes[0] < shuffle_bytes[1]
    )


def test_update_from_large_table_shuffles_less_than_semi_join(
    spark, only_filters_fit, medium_dir
):
    tickets_df, flights_df = read_tables(spark, medium_dir, "ticket_flights", "flights")
    disrupted_df = (
        flights_df.filter("status IN ('Delayed', 'Cancelled')")
        .select("flight_id")
        .distinct()
    )
    updated_df = update_from(tickets_df, disrupted_df, ["flight_id"], {})
    assert 3 * measure_shuffle_bytes(updated_df) < measure_shuffle_bytes(
        tickets_df.join(disrupted_df, "flight_id", "left_semi")
    )
    matched_df = tickets_df.join(disrupted_df, "flight_id", "left_semi")
    assert collect_sorted(
        updated_df.filter("is_updated"), *tickets_df.columns
    ) == collect_sorted(matched_df, *tickets_df.columns)
    assert collect_sorted(updated_df, *tickets_df.columns) == collect_sorted(tickets_df)


def test_salted_join_supports_map_and_variant_columns(spark, as_if_huge):
    skewed_df = spark.range(200).selectExpr(
        "least(id, 1) AS key", "struct(map('a', id)) AS nested", "parse_json('1') AS v"
    )
    assert salted_join(skewed_df, spark.range(2).toDF("key"), ["key"]).count() == 200


def write(
    seq: int,
    op: str,
    shop: str,
    sales_id: int | None,
    product_id: int | None = None,
    sales_time: str = "",
) -> dict:
    new_values = {
        "new_good_id": product_id,
        "new_sales_time": at(sales_time) if sales_time else None,
    }
    return {"seq": seq, "shop": shop, "op": op, "sales_id": sales_id, **new_values}


def test_indexes_match_table_after_every_batch(spark, inputs, output):
    def read_postings(index_name: str) -> list[tuple]:
        index_rows = collect_sorted(open_stored_table(spark, output, index_name).read())
        return sorted(
            (*key, 64 * word + bit)
            for *key, word, bits in index_rows
            for bit in range(64)
            if bits >> bit & 1
        )

    write_input_tables(
        inputs,
        good_sales=[
            (-1, "a", 2, at("2023-03-01")),
            (63, "a", 2),
            (64, "b", 2, at("1969-12-31 23:30")),
        ],
    )
    batches = [
        [
            write(10, "U", "a", 63, 3, "2023-03-04 23:59"),
            write(11, "I", "b", 63, 2),
            write(30, "I", "a", 5, 2),
        ],
        [
            write(20, "T", "a", None),
            write(9, "U", "b", 63, 8),
            write(21, "I", "a", -1, 2, "2023-03-01"),
        ],
        [
            write(10, "U", "a", 63, 3, "2023-03-04 23:59"),
            write(40, "D", "b", 64),
            write(41, "X", "b", 63),
        ],
    ]
    for batch in batches:
        result_df = indexed_sales_stream(
            spark, write_input_tables(inputs, sale_changes=batch), output
        )
        sales = collect_sorted(open_stored_table(spark, output, "sales").read())
        assert read_postings("by_product") == sorted(
            (row[2], *row[:2]) for row in sales
        )
        assert read_postings("by_hour") == sorted(
            (row[3].timestamp() // 3600 * 3600, *row[:2]) for row in sales if row[3]
        )
    assert collect_sorted(result_df, "lookup_name", "shop", "sales_id") == [
        ("both", "a", -1),
        ("product", "a", -1),
        ("product", "a", 5),
        ("product", "b", 63),
        ("time", "a", -1),
    ]


def test_batch_writes_only_index_deltas_and_lookup_skips_most_rows(
    spark, tune, inputs, output
):
    tune("spark.sql.adaptive.coalescePartitions.enabled", False)
    start = at("2023-01-01")
    sales = [
        (sales_id, "a", sales_id % 7, start + timedelta(minutes=sales_id))
        for sales_id in range(20_000)
    ]
    write_input_tables(
        inputs,
        good_sales=sales,
        sale_changes=[write(1, "U", "a", 30, 99, "2023-01-01 00:30")],
    )
    indexed_sales_stream(spark, inputs, output)
    assert [
        open_stored_table(spark, output, name).written_after(1).count()
        for name in ("by_product", "by_hour")
    ] == [2, 0]
    workspace = Workspace(spark, output)
    indexed_table = with_indexes(workspace, workspace.table("sales"))
    result_df = look_up_sales(
        indexed_table, 99, at("2023-01-01 00:29"), at("2023-01-01 00:31")
    )
    assert count_scanned_rows(result_df) < 20_000 / 3
    assert collect_sorted(result_df, "lookup_name", "sales_id") == [
        ("both", 30),
        ("product", 30),
        ("time", 29),
        ("time", 30),
    ]


def test_product_search_matches_only_latest_name(spark, tmp_path, inputs, output):
    def write_versions(*versions: tuple) -> None:
        write_input_tables(
            inputs, goods_history=[(*version, Decimal(1)) for version in versions]
        )

    write_versions(
        (1, 1, "Green tea"), (2, 200, "green TEAS, loose"), (9, 3, "Cherries")
    )
    product_search_stream(spark, inputs, output)
    write_versions((5, 1, "Black tea"), (4, 3, "Green tea"), (6, -7, "the"))
    queries = [
        "tea",
        "tea green",
        "The Green Tea",
        "cherry",
        "green coffee",
        "of the",
        "",
        None,
        "tea",
    ]
    spark.createDataFrame(
        [(query,) for query in queries], "search_text string"
    ).write.parquet(f"{tmp_path}/searches")
    assert collect_sorted(
        product_search_stream(spark, inputs, output, searches=f"{tmp_path}/searches")
    ) == [
        (None, 0, None, None),
        ("", 0, None, None),
        ("The Green Tea", 1, 200, 200),
        ("cherry", 1, 3, 3),
        ("green coffee", 0, None, None),
        ("of the", 0, None, None),
        ("tea", 2, 1, 200),
        ("tea green", 1, 200, 200),
    ]
