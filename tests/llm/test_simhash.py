import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from loadbay.llm import queries, simhash
from loadbay.llm.tiles import group_into_tiles
from loadbay.session import temporary_settings
from tests.support import find_connected_components, make_df, collect_rows


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^ \t-\r]+", lowercased)
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        f"{xxhash.xxh64(' '.join(s).encode(), 42).intdigest():064b}" for s in shingles
    ]
    bits = (
        "1" if 2 * votes.count("1") > len(hashes) else "0" for votes in zip(*hashes)
    )
    return int("0" + "".join(bits), 2)


def find_near_duplicate_groups(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize(("distance", "slice_rows"), [(4, 16), (7, 512)])
def test_components_match_brute_force_for_dense_clusters_and_bit_flips_in_distinct_bytes(
    spark, distance, slice_rows
):
    rng = random.Random(distance)

    def flip_bits(value, num_bits):
        return value ^ sum(
            1 << 8 * byte + rng.randrange(8) for byte in rng.sample(range(8), num_bits)
        )

    fingerprints = [rng.getrandbits(64)]
    fingerprints += [flip_bits(fingerprints[0], rng.randrange(4)) for _ in range(200)]
    for _ in range(400):
        fingerprints.append(
            flip_bits(fingerprints[-1], rng.choice([distance] * 3 + [distance + 1]))
        )
    fingerprints = list({value - 2**63 for value in fingerprints})
    df = make_df(spark, [(value,) for value in fingerprints * 2], "fingerprint BIGINT")
    edges = collect_rows(simhash.find_fingerprint_edges(df, distance, slice_rows))
    assert find_connected_components(fingerprints, edges) == find_near_duplicate_groups(
        fingerprints, distance
    )


@pytest.mark.parametrize(
    ("size", "lists"), [(0, 15), (10**6, 15), (10**9, 35), (10**11, 70)]
)
def test_near_duplicates_share_a_posting_list_at_every_corpus_size(size, lists):
    masks = simhash.position_masks(4, size)
    assert len(masks) == lists
    for changed_bytes in combinations(range(8), 4):
        assert any(
            mask & sum(1 << 8 * byte for byte in changed_bytes) == 0 for mask in masks
        )


def test_large_group_tiles_are_bounded_and_cover_all_pairs(spark):
    members = spark.range(120).withColumn("group", F.lit(0))
    tiles = group_into_tiles(members, ["group"], "id", 20).agg(
        F.sort_array(F.collect_list("id"))
    )
    tiles = [row[-1] for row in collect_rows(tiles)]
    assert max(map(len, tiles)) < 60
    assert {pair for tile in tiles for pair in combinations(tile, 2)} == set(
        combinations(range(120), 2)
    )


def test_deduplication_shuffles_text_column_once(spark, plan_of):
    docs = make_df(spark, [(1, "some text")], "doc_id BIGINT, text STRING")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(simhash.drop_near_duplicates(docs))
    assert len(re.findall(r"Exchange\nInput .*text#", plan)) == 1


def test_index_task_estimate_bounds_postings_per_task():
    assert simhash.estimate_index_tasks(0, cores=8) == 1
    assert simhash.estimate_index_tasks(3_000_000, cores=8) == 8
    num_postings = 10**10 * len(simhash.position_masks(4, 10**10))
    assert (
        num_postings / simhash.estimate_index_tasks(num_postings, cores=4000)
        < 10_000_000
    )
