"""Compact document fingerprints that estimate Jaccard similarity, as native Spark SQL expressions.

Every shingle is hashed once, the top bits of the hash select a bin, and each bin keeps its minimum
hash (Li, Owen and Zhang, *One Permutation Hashing*, NIPS 2012). An empty bin copies the first
non-empty bin in its own random probe order (Shrivastava, *Optimal Densification for Fast and
Accurate Minwise Hashing*, ICML 2017). Only a few low bits of each bin are stored, and comparisons
correct for the resulting collisions (Li and König, *b-Bit Minwise Hashing*, WWW 2010).

Nothing is shuffled and no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkset.llm.frames import WORD_PATTERN, bind_once, text_or_empty

# A fingerprint is a sequence of 32-bit groups, each encoded as eight hexadecimal digits.
_GROUP_BITS = 32
_GROUP_DIGITS = 8

# Number of bins probed one by one to fill an empty bin. If all are empty, few bins are likely to be
# filled, so it is cheaper to find which of those comes first in the rest of the probe order.
_NUM_PROBES = 12


@dataclass(frozen=True)
class Fingerprinter:
    """Builds fingerprints of ``bins`` values of ``bits`` bits from shingles of ``width`` words.

    Text is lower-cased and split on ASCII whitespace. A text with fewer than ``width`` words forms
    a single shingle, so null, empty and blank texts all have the same fingerprint.
    """

    bins: int = 256
    bits: int = 4
    width: int = 5

    def __post_init__(self) -> None:
        if self.bins < _GROUP_BITS or self.bins.bit_count() != 1:
            raise ValueError(
                f"bins must be a power of two from {_GROUP_BITS}, not {self.bins}"
            )
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError(f"bits must be 1, 2, 4, 8 or 16, not {self.bits}")
        if self.width < 1:
            raise ValueError(f"width must be at least 1, not {self.width}")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the fingerprint of the full text as ``bins * bits / 4`` hexadecimal digits."""
        words = F.regexp_extract_all(
            F.lower(text_or_empty(text)), F.lit(WORD_PATTERN), 0
        )
        binned = reduce(
            bind_once, (self._sorted_hashes, self._least_per_bin, self._by_bin), words
        )
        return reduce(bind_once, (self._densified, self._packed), binned)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints; null if either is null."""
        p_collision = 2.0**-self.bits

        def estimate(pair: Column) -> Column:
            xor_groups = F.zip_with(
                self._unpacked(pair[0]), self._unpacked(pair[1]), _bitwise_xor
            )
            n_mismatches = F.aggregate(
                xor_groups, F.lit(0), lambda acc, group: acc + self._n_non_zero(group)
            )
            return (1 - n_mismatches / self.bins - p_collision) / (1 - p_collision)

        similarity = bind_once(F.array(left, right), estimate)
        return bind_once(
            similarity, lambda value: F.when(value < 0, 0.0).otherwise(value)
        )

    def _sorted_hashes(self, words: Column) -> Column:
        """Return a 63-bit hash of every shingle in ascending order, which is also bin order."""

        def hash_shingle(start: Column) -> Column:
            shingle = F.concat_ws(
                " ", *(F.get(words, start + i) for i in range(self.width))
            )
            return F.shiftrightunsigned(F.xxhash64(shingle), 1)

        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - self.width, F.lit(0)))
        return F.sort_array(F.transform(starts, hash_shingle))

    def _least_per_bin(self, hashes: Column) -> Column:
        return F.filter(
            hashes, lambda hash_value, i: self._bins_since(hashes, hash_value, i) > 0
        )

    def _by_bin(self, min_hashes: Column) -> Column:
        """Return the min-hashes indexed by bin, with null for empty bins."""

        def pad_with_nulls(hash_value: Column, i: Column) -> Column:
            n_empty_bins = (self._bins_since(min_hashes, hash_value, i) - 1).cast("int")
            return F.array_append(
                F.array_repeat(F.lit(None).cast("long"), n_empty_bins), hash_value
            )

        return F.flatten(F.transform(min_hashes, pad_with_nulls))

    def _densified(self, by_bin: Column) -> Column:
        """Return a value for every bin. Rehashing with the bin index makes copies independent."""

        def compute_bin_value(non_empty: Column, bin_idx: Column) -> Column:
            probes = (
                F.pmod(F.hash(bin_idx, F.lit(attempt)), self.bins)
                for attempt in range(_NUM_PROBES)
            )
            ranked = F.transform(
                non_empty,
                lambda candidate: F.array(
                    F.xxhash64(bin_idx, self._bin(candidate)), candidate
                ),
            )
            min_hash = F.coalesce(
                *(F.get(by_bin, idx) for idx in (bin_idx, *probes)),
                F.array_min(ranked)[1],
            )
            return F.xxhash64(min_hash, bin_idx).bitwiseAND(2**self.bits - 1)

        def fill_bins(non_empty: Column) -> Column:
            bins = F.sequence(F.lit(0), F.lit(self.bins - 1))
            return F.transform(
                bins, lambda bin_idx: compute_bin_value(non_empty, bin_idx)
            )

        return bind_once(F.array_compact(by_bin), fill_bins)

    def _packed(self, values: Column) -> Column:
        values_per_group = _GROUP_BITS // self.bits

        def encode_group(group_idx: Column) -> Column:
            group_values = F.slice(
                values, group_idx * values_per_group + 1, values_per_group
            )
            packed = F.aggregate(
                group_values,
                F.lit(0).cast("long"),
                lambda acc, x: acc * 2**self.bits + x,
            )
            return F.lpad(F.hex(packed), _GROUP_DIGITS, "0")

        return F.lower(F.array_join(F.transform(self._groups(), encode_group), ""))

    def _unpacked(self, fingerprint: Column) -> Column:
        def decode_group(group_idx: Column) -> Column:
            digits = F.substring(
                fingerprint, group_idx * _GROUP_DIGITS + 1, _GROUP_DIGITS
            )
            return F.conv(digits, 16, 10).cast("long")

        return F.transform(self._groups(), decode_group)

    def _n_non_zero(self, group: Column) -> Column:
        """Count the non-zero values packed in a group."""
        folded = group
        for shift in range(1, self.bits):
            folded = folded.bitwiseOR(F.shiftright(group, shift))
        low_bit_mask = sum(1 << shift for shift in range(0, _GROUP_BITS, self.bits))
        return F.bit_count(folded.bitwiseAND(low_bit_mask))

    def _groups(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.bins * self.bits // _GROUP_BITS - 1))

    def _bin(self, hash_value: Column) -> Column:
        return F.shiftright(hash_value, 64 - self.bins.bit_length())

    def _bins_since(self, hashes: Column, hash_value: Column, i: Column) -> Column:
        """Return the difference in bin index between the hash at ``i`` and the previous hash."""
        return self._bin(hash_value) - F.coalesce(
            self._bin(F.get(hashes, i - 1)), F.lit(-1)
        )


def with_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add or replace a ``fingerprint`` column computed from ``text``.

    All rows are kept, including duplicates. Fingerprints are never null and depend only on the text.
    """
    return docs.withColumn("fingerprint", fingerprinter.fingerprint("text"))


def _bitwise_xor(left: Column, right: Column) -> Column:
    return left.bitwiseXOR(right)
