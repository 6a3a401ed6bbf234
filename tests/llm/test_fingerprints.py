from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df
from tillhouse.llm.fingerprints import MinHash, fingerprint_documents


def spark_hash(*values: bytes | int) -> int:
    hash_value = 42
    for value in values:
        data = (
            value
            if isinstance(value, bytes)
            else value.to_bytes(4, "little", signed=True)
        )
        hash_value = xxh64_intdigest(data, hash_value)
    return hash_value


def reference_fingerprint(text: str | None) -> str:
    words = (text or "").lower().encode().split()
    shingle_hashes = [
        spark_hash(*words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    ]
    min_hash_by_bin = {
        (hash_value ^ 2**63) >> 56: hash_value
        for hash_value in sorted(shingle_hashes, reverse=True)
    }

    def find_source_bin(bin_index: int) -> int:
        probes = [bin_index] + [
            spark_hash(bin_index, -attempt) >> 56 for attempt in range(1, 25)
        ]
        fallback_bin = min(
            min_hash_by_bin,
            key=lambda filled_bin: spark_hash(bin_index, filled_bin) ^ 2**63,
        )
        return next(
            (probe for probe in probes if probe in min_hash_by_bin), fallback_bin
        )

    return "".join(
        f"{min_hash_by_bin[find_source_bin(bin_index)] & 15:x}"
        for bin_index in range(256)
    )


def test_edge_case_fingerprints_match_reference_implementation(spark):
    fingerprints_df = fingerprint_documents(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS).withColumn("fingerprint", lit(1))
    )
    expected = [reference_fingerprint(text) for _, text in EDGE_CASE_DOCUMENTS]
    assert [row.fingerprint for row in fingerprints_df.collect()] == expected
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "minhash, size",
    [(MinHash(), 1000), (MinHash(), 20), (MinHash(bins=512, bits=1), 200)],
)
def test_jaccard_estimate_is_unbiased_even_when_most_bins_are_empty(
    spark, minhash, size
):
    def make_text(trial: int, start: int) -> str:
        return " ".join(f"{trial}w{i}" for i in range(start, start + size + 4))

    shifts = [0, size // 10, size // 2, size]
    pairs = [
        (shift, make_text(trial, 0), make_text(trial, shift))
        for shift in shifts
        for trial in range(40)
    ]
    pairs_df = spark.createDataFrame(pairs, "shift int, one string, other string")
    fingerprints_df = pairs_df.select(
        "shift",
        *[minhash.fingerprint(col(name)).alias(name) for name in ("one", "other")],
    )
    rows = fingerprints_df.select(
        "shift", minhash.likeness(col("one"), col("other"))
    ).collect()
    for shift in shifts:
        errors = np.array(
            [
                similarity - (size - shift) / (size + shift)
                for row_shift, similarity in rows
                if row_shift == shift
            ]
        )
        assert abs(errors.mean()) < 0.03 and errors.std() < 0.06
    assert {similarity for shift, similarity in rows if shift == 0} == {1.0}


def test_similarity_is_null_for_null_fingerprint(spark):
    assert (
        spark.range(1).select(MinHash().likeness(lit("0" * 256), lit(None))).first()[0]
        is None
    )
