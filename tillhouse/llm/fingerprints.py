"""Fixed-size document fingerprints by one-permutation MinHash, in built-in expressions only.

Each word shingle is hashed once. The hash's highest bits choose a bin, and each bin keeps its least hash (Li, Owen
and Zhang, 2012). An empty bin copies the first filled bin along a probe sequence of its own, which is the same for
all texts (Shrivastava, "Optimal Densification", 2017). Only the lowest bits of each bin are stored, so unrelated bins
agree by chance, and the likeness is corrected for that (Li and König, "b-Bit Minwise Hashing", 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_remove,
    bit_count,
    coalesce,
    col,
    concat,
    conv,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from tillhouse.functions.arrays import constant_array
from tillhouse.llm.expressions import bind_once

_PROBES = 24
_BITS_PER_WORD = 32
_DIGITS_PER_WORD = 8


@dataclass(frozen=True)
class MinHash:
    """Fingerprints of ``bins`` times ``bits`` bits over shingles of ``width`` words, written in hexadecimal."""

    bins: int = 256
    bits: int = 4
    width: int = 5

    def __post_init__(self) -> None:
        if (
            self.bins < 32
            or self.bins.bit_count() != 1
            or self.bits not in (1, 2, 4, 8, 16)
            or self.width < 1
        ):
            raise ValueError(
                "Use a power of two from 32 on for bins, 1, 2, 4, 8 or 16 bits, and a positive width"
            )

    def fingerprint(self, text: Column) -> Column:
        """The fingerprint of a whole text, in lower case and split at ASCII white space.

        Fewer words than the width are one shingle. Null, empty and blank texts share one fingerprint.
        """
        words = array_remove(split(lower(coalesce(text, lit(""))), r"\s+"), "")
        return bind_once(
            bind_once(
                self._minima(bind_once(words, self._shingle_hashes)), self._densified
            ),
            self._packed,
        )

    def likeness(self, one: Column, other: Column) -> Column:
        """The Jaccard similarity that two fingerprints suggest, from 0 to 1; null if either is null."""
        lowest_bits = sum(1 << place for place in range(0, _BITS_PER_WORD, self.bits))
        shifts = range(1, self.bits)

        def count_unequal(difference: Column) -> Column:
            smeared = reduce(
                lambda low, shift: low.bitwiseOR(shiftright(difference, shift)),
                shifts,
                difference,
            )
            return bit_count(smeared.bitwiseAND(lowest_bits))

        def add_word(total: Column, word: Column) -> Column:
            digits = (
                substring(each, word * _DIGITS_PER_WORD + 1, _DIGITS_PER_WORD)
                for each in (one, other)
            )
            left, right = (conv(each, 16, 10).cast("long") for each in digits)
            return total + bind_once(left.bitwiseXOR(right), count_unequal)

        agreement = (
            1 - aggregate(_index_sequence(self._words), lit(0), add_word) / self.bins
        )
        chance = 2.0**-self.bits
        corrected = greatest((agreement - chance) / (1 - chance), lit(0.0))
        return when(one.isNotNull() & other.isNotNull(), corrected)

    @property
    def _words(self) -> int:
        return self.bins * self.bits // _BITS_PER_WORD

    def _bin(self, hashed: Column) -> Column:
        return shiftrightunsigned(hashed, 65 - self.bins.bit_length()).cast("int")

    def _shingle_hashes(self, words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - self.width, lit(0)))
        return transform(
            starts,
            lambda at: xxhash64(*(get(words, at + step) for step in range(self.width))),
        )

    def _minima(self, hashes: Column) -> Column:
        """The least hash of each bin, or null. Each bin's lower edge is sorted in, and the next value is its least."""
        shift = 65 - self.bins.bit_length()
        edges = constant_array(range(-(2**63), 2**63, 2**shift))

        def is_edge(value: Column) -> Column:
            return value.bitwiseAND(2**shift - 1) == 0

        def after_edges(ordered: Column) -> Column:
            places = F.filter(
                sequence(lit(0), size(ordered) - 1),
                lambda place: is_edge(ordered[place]),
            )
            following = transform(places, lambda place: get(ordered, place + 1))
            return transform(following, lambda value: when(~is_edge(value), value))

        # Setting one bit above those that are stored keeps every hash off the edges.
        inside = transform(hashes, lambda hashed: hashed.bitwiseOR(1 << self.bits))
        return bind_once(sort_array(concat(edges, inside)), after_edges)

    def _densified(self, minima: Column) -> Column:
        """Fill the empty bins. If all its probes miss, a bin takes the filled bin that it ranks first by hash."""

        def fill(filled_bins: Column) -> Column:
            def donor(value: Column, number: Column) -> Column:
                probes = (
                    minima[self._bin(xxhash64(number, lit(-attempt)))]
                    for attempt in range(1, _PROBES + 1)
                )
                ranks = transform(
                    filled_bins,
                    lambda each: xxhash64(number, each).bitwiseAND(-self.bins) + each,
                )
                return coalesce(
                    value,
                    *probes,
                    minima[array_min(ranks).bitwiseAND(self.bins - 1).cast("int")],
                )

            return transform(minima, donor)

        return bind_once(
            F.filter(
                _index_sequence(self.bins), lambda number: minima[number].isNotNull()
            ),
            fill,
        )

    def _packed(self, values: Column) -> Column:
        per_word = _BITS_PER_WORD // self.bits

        def append(word: Column, value: Column) -> Column:
            return shiftleft(word, self.bits).bitwiseOR(
                value.bitwiseAND(2**self.bits - 1)
            )

        def digits(word: Column) -> Column:
            packed = aggregate(
                F.slice(values, word * per_word + 1, per_word),
                lit(0).cast("long"),
                append,
            )
            return lpad(F.hex(packed), _DIGITS_PER_WORD, "0")

        return lower(array_join(transform(_index_sequence(self._words), digits), ""))


def fingerprint_documents(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Every row and column, with ``fingerprint`` added or replaced. Nothing is shuffled."""
    return documents.withColumn("fingerprint", minhash.fingerprint(col("text")))


def _index_sequence(end: int) -> Column:
    return sequence(lit(0), lit(end - 1))
