"""Bit-packed character histograms for pruning candidate pairs before computing edit distance.

An edit changes either two counts by one, or one count and the length. Counts are stored in a
Johnson code, where each increment flips one bit, so the Hamming distance between two codes is a
lower bound on the difference between their counts. Counter collisions and wraparound only loosen
the bound.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.columns import let_bind
from tallyfold.llm.edit_distance import split_chars

_COUNTER_BITS, _PER_WORD, _WORDS = 16, 4, 8
_N_COUNTERS = _PER_WORD * _WORDS

# Above this length, counters wrap around too often for the histogram to be worth computing.
_MAX_HISTOGRAM_TEXT_LENGTH = 4096


def char_histogram(text: Column) -> Column:
    """Build the histogram for ``histograms_within_limit``. Long texts get null (never pruned)."""
    char_buckets = F.transform(
        split_chars(text), lambda char: F.ascii(char) % _N_COUNTERS
    )
    # Add one sentinel per bucket, plus a final one, so every bucket has a run in the sorted array
    # and another run after it.
    bucket_ids = F.sequence(F.lit(0), F.lit(_N_COUNTERS))
    sorted_buckets = F.sort_array(F.concat(char_buckets, bucket_ids))
    starts = let_bind(
        sorted_buckets,
        lambda arr: F.transform(bucket_ids, lambda n: F.array_position(arr, n)),
    )
    return F.when(
        F.length(text) <= _MAX_HISTOGRAM_TEXT_LENGTH, let_bind(starts, _pack_counters)
    )


def histograms_within_limit(
    left: Column, right: Column, length_diff: Column, limit: Column
) -> Column:
    """Check whether two histograms and a length difference allow an edit distance <= ``limit``."""
    bit_diffs = (F.bit_count(left[n].bitwiseXOR(right[n])) for n in range(_WORDS))
    return F.coalesce(sum(bit_diffs, F.abs(length_diff)) - limit <= limit, F.lit(True))


def _pack_counters(starts: Column) -> Column:
    def encode_counter(offset: Column, n: int) -> Column:
        count = (starts[offset + n + 1] - starts[offset + n]) % (2 * _COUNTER_BITS)
        unary_code = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), count.cast("int")) - 1
        )
        johnson_code = unary_code.bitwiseXOR(F.shiftright(unary_code, _COUNTER_BITS))
        return F.shiftleft(
            johnson_code.bitwiseAND((1 << _COUNTER_BITS) - 1), n * _COUNTER_BITS
        )

    def pack_word(offset: Column) -> Column:
        return reduce(
            Column.bitwiseOR, (encode_counter(offset, n) for n in range(_PER_WORD))
        )

    return F.transform(
        F.sequence(F.lit(0), F.lit(_N_COUNTERS - 1), F.lit(_PER_WORD)), pack_word
    )
