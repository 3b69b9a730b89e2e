"""Tests that pruning a large raw table shuffles few rows and removes only true duplicates."""

from barledger.functions.text import packed_hash
from barledger.plans.maintenance import prune_raw_duplicates
from barledger.schemas import RAW_BARS
from tests.rows import after, make_df, hash_fields, values


def test_distinct_hash_strings_pack_to_distinct_values():
    digest = hash_fields("a bar")
    hash_strings = [
        digest,
        digest.upper(),
        "0" + "b" * 63,
        "b" * 63,
        "61" * 32,
        "a" * 32,
    ]
    hash_strings += ["g" * 64, "é" * 32, "0" * 64, ""]
    raw_df = make_df(
        RAW_BARS, [{"row_hash": row_hash} for row_hash in [*hash_strings, None]]
    )
    packed = [value for (value,) in raw_df.select(packed_hash("row_hash")).collect()]
    assert len(set(packed)) == len(hash_strings) + 1
    assert (packed[0], packed[-1]) == (bytes.fromhex(digest), None)
