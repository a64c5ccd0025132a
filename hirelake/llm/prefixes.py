"""Prefix filtering: any two sets that meet a Jaccard threshold must share a signature.

Each set's tokens are sorted by ascending frequency. A set can miss only a bounded number of a
similar set's tokens, so their prefixes must overlap. A rare prefix token is a signature by itself.
A frequent one would generate many false candidate pairs, so frequent tokens are indexed as pairs
and very frequent ones as triples, and the prefix is extended to compensate (after Wang, Xiao, Qin,
Wang, Zhang and Ishikawa, "Local Similarity Search for Unstructured Text", 2016).

Each frequency class is hash-partitioned into buckets, and tokens combine only within a bucket. If
another set shares fewer than k of the n prefix tokens in a bucket, it misses at least n - k + 1 of
them. The prefix ends once these misses add up to more than the threshold allows. Larger sets get
more buckets, so the number of signatures grows linearly with set size.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations
from math import ceil
from operator import xor
from typing import NamedTuple


class PrefixScheme(NamedTuple):
    """Index tokens in up to ``class_limits[0]`` sets singly, up to the next limit as pairs, etc."""

    threshold: Fraction
    class_limits: Sequence[int]

    def signatures(
        self, size: int, tokens: Sequence[int], frequencies: Sequence[int]
    ) -> dict[int, int]:
        """Map each of a set's signatures to the maximum overlap with a set that first matches on it.

        ``tokens`` holds only tokens that also occur in other sets, sorted by frequency and then by
        value. Two sets are matched using the larger one's bucket count, so signatures are generated
        for every size tier that a larger similar set could fall in.
        """
        overlap_bounds: dict[int, int] = {}
        for tier in range(
            size.bit_length(), int(size / self.threshold).bit_length() + 1
        ):
            for signature, max_overlap in self._sign(
                size, tokens, frequencies, self._cells(tier)
            ):
                if max_overlap > overlap_bounds.get(signature, 0):
                    overlap_bounds[signature] = max_overlap
        return overlap_bounds

    def _cells(self, tier: int) -> int:
        """Return the bucket count per class, or 0 to index tokens singly if combining is too costly.

        Each bucket extends the prefix. Tiny sets and low thresholds allow so few buckets that each
        would generate too many combinations.
        """
        min_size = 1 << (tier - 1)
        max_extension = ceil(self.threshold * ceil(self.threshold * min_size)) - 1
        max_buckets = max_extension // max(1, sum(range(len(self.class_limits) + 1)))
        target_buckets = max(1, int((1 - self.threshold) * min_size))
        return (
            min(target_buckets, max_buckets) if 2 * max_buckets >= target_buckets else 0
        )

    def _sign(
        self,
        size: int,
        tokens: Sequence[int],
        frequencies: Sequence[int],
        num_buckets: int,
    ) -> Iterator[tuple[int, int]]:
        max_overlap = len(tokens)
        min_overlap = ceil(self.threshold * size)
        buckets = defaultdict(list)
        for token, frequency in zip(tokens, frequencies, strict=True):
            if max_overlap < min_overlap:
                return
            num_extra_tokens = (
                bisect_left(self.class_limits, frequency) if num_buckets else 0
            )
            if not num_extra_tokens:
                yield token, max_overlap
                max_overlap -= 1
                continue
            bucket = buckets[num_extra_tokens, token % num_buckets]
            if len(bucket) >= num_extra_tokens:
                for extra_tokens in combinations(bucket, num_extra_tokens):
                    yield reduce(xor, extra_tokens, token), max_overlap
                max_overlap -= 1
            bucket.append(token)
