"""Bounded edit distance as a native Spark expression, with no Python UDFs on the executors."""

import codecs
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.errors import ConfigError
from tallyfold.functions.columns import let_bind, build_struct

# The band of 2 * max_edits + 1 diagonals, plus its carry bit, must fit in a signed 64-bit word.
_MAX_BAND_EDITS = 30
# Each diagonal costs one interpreted comparison per character, so wider bands are slow.
_NARROW_BAND_EDITS = 8
_PREFIX_MARGIN = 8
# Spark's levenshtein is quadratic, so prefixes exceed this length only when necessary.
_LONG_PREFIX_LENGTH = 1024
# Most near misses exceed the limit within this many characters per allowed edit.
_CHARS_PER_EDIT = 12
# Long strings are split at each chunk boundary whose following anchor occurs nearby in both.
_ANCHOR, _PIECE = 12, 24
# In UTF-8, no character starts with a byte in this range.
_CONTINUATION_BYTES = b"\x80", b"\xbf"


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance, in code points, is at most ``max_edits``."""

    def verify(stripped: Column) -> Column:
        a, b = stripped["a"], stripped["b"]
        is_candidate = _has_intact_inner_segment(a, b, max_edits)
        return is_candidate & (banded_edit_distance(a, b, max_edits) <= max_edits)

    return let_bind(_strip_common_affixes(left, right), verify)


def within_limit(left: Column, right: Column, limit: Column) -> Column:
    """Like ``within_edit_distance``, but with a per-row ``limit`` of any size.

    Narrow bands use the bit-parallel algorithm, and wider ones use Spark's ``levenshtein``. If most
    pairs are dissimilar, prefilter with ``prefixes_within_limit``.
    """

    def verify(stripped: Column) -> Column:
        a, b = stripped["a"], stripped["b"]
        in_band = banded_edit_distance(a, b, _NARROW_BAND_EDITS) <= limit
        prefixes = _truncate_to_prefixes(
            a, b, F.length(a) - F.length(b), _CHARS_PER_EDIT * limit
        )
        narrow_check = F.when(
            limit <= _NARROW_BAND_EDITS,
            _levenshtein_within_limit(*prefixes, limit) & in_band,
        )
        trivially_within = F.greatest(F.length(a), F.length(b)) <= limit
        wide_check = _chunked_within_limit(a, b, limit) | _levenshtein_within_limit(
            a, b, limit
        )
        return trivially_within | narrow_check.otherwise(wide_check)

    fast_path = F.when(limit == 2, within_edit_distance(left, right, 2))
    return F.coalesce(
        fast_path.otherwise(let_bind(_strip_common_affixes(left, right), verify)),
        F.lit(False),
    )


def text_prefix(text: Column, limit: Column) -> Column:
    """Return the prefix that ``prefixes_within_limit`` needs for limits of up to ``limit``."""
    return F.left(text, 3 * limit + _PREFIX_MARGIN)


def prefixes_within_limit(
    left: Column, right: Column, length_diff: Column, limit: Column
) -> Column:
    """Check whether strings with these prefixes could be within ``limit`` edits of each other.

    ``length_diff`` is the full left length minus the full right length. Distances never decrease
    along a diagonal, so prefixes alone reject nearly all dissimilar pairs. For large limits,
    prefixes that share a substring far from their start are rarely rejected, so they pass without
    a distance computation.
    """
    anchors = (
        F.substr(left, start + 1, F.lit(_ANCHOR)) for start in (limit, 2 * limit)
    )
    shares_anchor = (limit > _NARROW_BAND_EDITS) & reduce(
        operator.or_, map(right.contains, anchors)
    )
    prefixes = _truncate_to_prefixes(
        left, right, length_diff, 2 * limit + _PREFIX_MARGIN
    )
    return shares_anchor | _levenshtein_within_limit(*prefixes, limit)


def long_heads_within(
    left: Column, right: Column, length_diff: Column, limit: Column
) -> Column:
    """Like ``prefixes_within_limit``, for full strings that are often similar but rarely match.

    For large limits, it compares from the first mismatch until the edit budget is exhausted, which
    is faster than a failed full verification.
    """
    size = 2 * limit + _PREFIX_MARGIN

    def check_long_prefixes(stripped: Column) -> Column:
        prefixes = _truncate_to_prefixes(
            stripped["a"],
            stripped["b"],
            length_diff,
            F.greatest(size, F.lit(_LONG_PREFIX_LENGTH)),
        )
        return _levenshtein_within_limit(*prefixes, limit)

    wide_check = F.when(
        limit > _NARROW_BAND_EDITS,
        let_bind(_strip_common_affixes(left, right), check_long_prefixes),
    )
    return wide_check.otherwise(
        _levenshtein_within_limit(
            *_truncate_to_prefixes(left, right, length_diff, size), limit
        )
    )


def points_of(text: Column) -> Column:
    """Encode ``text`` as fixed-width UTF-32, so that substrings can be located without a scan."""
    return F.encode(text, "UTF-32")


def banded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the edit distance if it is at most ``max_edits``, and some larger value otherwise.

    Only diagonals within ``max_edits`` of the main diagonal can contain a short enough path. Each
    column of that band is stored as two bit vectors, marking its positive and negative deltas, and
    is updated with a few word operations per character. See Hyyrö, "A bit-vector algorithm for
    computing Levenshtein and Damerau edit distances" (2003).
    """
    if not 0 <= max_edits <= _MAX_BAND_EDITS:
        raise ConfigError(f"max_edits must be from 0 to {_MAX_BAND_EDITS}")
    width = 2 * max_edits + 1
    band_mask = _bigint_literal((1 << width) - 1)

    def compute_distance(inputs: Column) -> Column:
        rows = inputs["rows"]
        length_diff = inputs["surplus"]

        def build_match_mask(char: Column, column: Column) -> Column:
            matches = (
                F.get(rows, column + (bit - max_edits)) == char for bit in range(width)
            )
            bits = (
                F.when(match, _bigint_literal(1 << n)).otherwise(_bigint_literal(0))
                for n, match in enumerate(matches)
            )
            return reduce(Column.bitwiseOR, bits)

        def advance(state: Column, match_mask: Column) -> Column:
            vert_pos = state["rises"]
            vert_neg = state["falls"]
            carry = (match_mask.bitwiseAND(vert_pos) + vert_pos).bitwiseXOR(vert_pos)

            def next_state(diag_zero: Column) -> Column:
                horiz_pos = vert_neg.bitwiseOR(
                    F.bitwise_not(diag_zero.bitwiseOR(vert_pos))
                )
                shifted = F.shiftright(diag_zero, 1)
                new_vert_pos = diag_zero.bitwiseAND(vert_pos).bitwiseOR(
                    F.bitwise_not(shifted.bitwiseOR(horiz_pos))
                )
                return build_struct(
                    rises=new_vert_pos.bitwiseAND(band_mask),
                    falls=shifted.bitwiseAND(horiz_pos),
                    distance=state["distance"]
                    + 1
                    - F.getbit(diag_zero, length_diff + max_edits),
                )

            return let_bind(
                carry.bitwiseOR(match_mask).bitwiseOR(vert_neg).bitwiseAND(band_mask),
                next_state,
            )

        initial_state = build_struct(
            rises=_bigint_literal((1 << width) - (1 << max_edits)),
            falls=_bigint_literal(0),
            distance=F.greatest(length_diff, F.lit(0)),
        )
        final_state = F.aggregate(
            F.transform(inputs["columns"], build_match_mask), initial_state, advance
        )
        return F.when(F.abs(length_diff) > max_edits, F.abs(length_diff)).otherwise(
            final_state["distance"]
        )

    length_diff = F.length(left) - F.length(right)
    return let_bind(
        build_struct(
            rows=split_chars(left), columns=split_chars(right), surplus=length_diff
        ),
        compute_distance,
    )


def _truncate_to_prefixes(
    left: Column, right: Column, length_diff: Column, size: Column
) -> list[Column]:
    sides = ((left, length_diff), (right, -length_diff))
    return [F.left(text, size + F.greatest(extra, F.lit(0))) for text, extra in sides]


def _levenshtein_within_limit(a: Column, b: Column, limit: Column) -> Column:
    return F.call_function("levenshtein", a, b, limit) >= 0


def _chunked_within_limit(a: Column, b: Column, limit: Column) -> Column:
    """Check whether per-chunk edit distances sum to at most ``limit``. May give false negatives.

    This confirms almost all near-duplicates in linear time, whereas the full table is quadratic.
    """
    encoded = build_struct(
        a=points_of(a), b=points_of(b), a_end=F.length(a), b_end=F.length(b)
    )
    return let_bind(encoded, lambda pair: _remaining_edit_budget(pair, limit) >= 0)


def _remaining_edit_budget(pair: Column, limit: Column) -> Column:
    """Return ``limit`` minus the edit distances of all chunks, or -1 if it is exceeded."""
    a, b = pair["a"], pair["b"]

    def consume_chunk(state: Column, a_end: Column, b_end: Column) -> Column:
        bounds = ((a, state["a_end"], a_end), (b, state["b_end"], b_end))
        chunks = (
            _decode_code_points(_slice_code_points(code_points, start, end - start))
            for code_points, start, end in bounds
        )
        distance = F.call_function("levenshtein", *chunks, state["spare"])
        # Spark returns -1 when the distance exceeds the threshold.
        edits = F.pmod(distance, state["spare"] + 2)
        return build_struct(a_end=a_end, b_end=b_end, spare=state["spare"] - edits)

    def try_split(state: Column, a_end: Column) -> Column:
        size = a_end - state["a_end"]
        lookahead = size + _ANCHOR
        unchanged = _slice_code_points(
            a, state["a_end"], lookahead
        ) == _slice_code_points(b, state["b_end"], lookahead)
        skipped = build_struct(
            a_end=a_end, b_end=state["b_end"] + size, spare=state["spare"]
        )
        # The search radius grows until an anchor is found, so long insertions are handled too.
        radius = F.least(size, state["spare"]).cast("int")
        start = state["b_end"] + size - radius
        search_window = _decode_code_points(
            _slice_code_points(b, start, 2 * radius + _ANCHOR)
        )
        anchor_pos = F.position(
            _decode_code_points(_slice_code_points(a, a_end, F.lit(_ANCHOR))),
            search_window,
        )
        realigned = let_bind(
            anchor_pos,
            lambda pos: F.when(pos > 0, consume_chunk(state, a_end, start + pos - 1)),
        )
        next_state = F.when(unchanged, skipped).otherwise(F.coalesce(realigned, state))
        return F.when(state["spare"] < 0, state).otherwise(next_state)

    def finish(state: Column) -> Column:
        final_state = consume_chunk(state, pair["a_end"], pair["b_end"])
        return F.when(state["spare"] < 0, state).otherwise(final_state)["spare"]

    last_split = F.greatest(pair["a_end"] - _ANCHOR, F.lit(0))
    initial_state = build_struct(a_end=0, b_end=0, spare=limit.cast("bigint"))
    return F.aggregate(
        F.sequence(F.lit(0), last_split, F.lit(_PIECE)),
        initial_state,
        try_split,
        finish,
    )


def _slice_code_points(code_points: Column, start: Column, size: Column) -> Column:
    return F.substring(code_points, 4 * start + 1, 4 * size)


def _decode_code_points(code_points: Column) -> Column:
    # The decoder strips one byte order mark, so prepend one to preserve any in the text itself.
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), code_points), "UTF-32")


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Return both strings, as fields ``a`` and ``b``, without their common prefix and suffix.

    They are sliced as bytes, because Spark needs a linear scan to locate a character in a string.
    """
    encoded = build_struct(a=left.cast("binary"), b=right.cast("binary"))
    without_prefix = let_bind(
        encoded, lambda pair: _strip_common_affix(pair, from_start=True)
    )
    stripped = let_bind(
        without_prefix, lambda pair: _strip_common_affix(pair, from_start=False)
    )
    return stripped.cast("struct<a: string, b: string>")


def _strip_common_affix(pair: Column, from_start: bool) -> Column:
    """Strip the common prefix or suffix, found by binary search, from both byte strings."""
    a, b = pair["a"], pair["b"]
    min_length = F.least(F.length(a), F.length(b))

    def slice_bytes(text: Column, offset: Column, size: Column) -> Column:
        return F.substring(text, offset + 1 if from_start else -(offset + size), size)

    def extend_match(match_length: Column, power: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), power)
        is_match = (step <= min_length - match_length) & (
            slice_bytes(a, match_length, step) == slice_bytes(b, match_length, step)
        )
        return F.when(is_match, match_length + step).otherwise(match_length)

    def align_to_char_boundary(match_length: Column) -> Column:
        def null_unless_boundary(n: Column) -> Column:
            next_byte = F.substring(
                a, n + 1 if from_start else F.length(a) - n + 1, F.lit(1)
            )
            return F.when(~next_byte.between(*_CONTINUATION_BYTES), n)

        return F.coalesce(
            *(null_unless_boundary(match_length - i) for i in range(3)),
            match_length - 3,
        )

    def strip_bytes(n: Column) -> Column:
        return build_struct(
            a=slice_bytes(a, n, F.length(a) - n), b=slice_bytes(b, n, F.length(b) - n)
        )

    powers = F.sequence(F.log2(min_length + 1).cast("int"), F.lit(0), F.lit(-1))
    return let_bind(
        F.aggregate(powers, F.lit(0), extend_match, align_to_char_boundary), strip_bytes
    )


def _has_intact_inner_segment(a: Column, b: Column, max_edits: int) -> Column:
    """Pigeonhole filter: two edits go to the differing ends, so one inner segment must match."""
    n_segments = max(max_edits - 1, 1)
    size = F.floor((F.length(a) - 2) / n_segments).cast("int")
    segments = (F.substr(a, size * i + 2, size) for i in range(n_segments))
    return reduce(operator.or_, map(b.contains, segments))


def split_chars(text: Column) -> Column:
    return F.slice(F.split(text, ""), 1, F.length(text))


def _bigint_literal(value: int) -> Column:
    return F.lit(value).cast("bigint")
