from collections import Counter

import numpy as np
import pyarrow as pa

from sitecast.llm import bundles


def test_packing_and_delta_encoding_round_trip_boundary_values_and_empty_lists():
    values = np.array([0, 127, 128, 2**14, 2**56 - 1, 2**63 - 1, 5, 5, 2**62])
    offsets = np.array([0, 0, 6, 6, 9, 9])
    unpacked, unpacked_offsets = bundles.unpack(bundles.pack(values, offsets))
    assert (unpacked.tolist(), unpacked_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )
    assert (
        bundles.delta_decode(bundles.delta_encode(values, offsets)).tolist()
        == values.tolist()
    )


def test_shard_counts_are_exact_and_ids_are_independent_of_input_order():
    rng, num_shards = np.random.default_rng(1), 3
    pages = [
        np.unique(rng.integers(0, 12, (size, 2)) << 33, axis=0, return_counts=True)
        for size in (200, 0, 90, 1)
    ]
    bundled = pa.Table.from_batches(
        bundles.bundle_pairs(page, *pairs.T.copy(), counts, num_shards)
        for page, (pairs, counts) in enumerate(pages)
    )

    def count_pairs(table):
        shard_tables = (
            table.filter(table["shard"].to_numpy() == shard)
            for shard in range(num_shards)
        )
        return pa.concat_tables(
            bundles.count_shard(shard_table, 3, num_shards)
            for shard_table in shard_tables
        )

    def index_by_pair(table):
        return {
            (row["first_part"], row["second_part"]): row
            for row in table.to_pylist()
            if row["page"] is None
        }

    totals = sum(
        (
            Counter(dict(zip(map(tuple, pairs), counts, strict=True)))
            for pairs, counts in pages
        ),
        Counter(),
    )
    result = count_pairs(bundled)
    frequent = index_by_pair(result)
    assert {pair: row["count"] for pair, row in frequent.items()} == {
        pair: n for pair, n in totals.items() if n >= 3
    }
    assert len({row["id"] for row in frequent.values()}) == len(frequent)
    assert index_by_pair(count_pairs(bundled[::-1])) == frequent

    codes, ids = bundles.decode_frequent_ids(
        result.filter(result["page"].to_numpy() == 0)
    )
    expected = {
        code: frequent[pair]["id"]
        for code, pair in enumerate(map(tuple, pages[0][0]))
        if pair in frequent
    }
    assert dict(zip(codes.tolist(), ids.tolist(), strict=True)) == expected
