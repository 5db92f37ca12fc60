"""Remove exact and near-duplicate lines using a partition-based edit-distance similarity join.

A line allowed k edits is split into k + 1 segments. At least one segment stays intact and shifts
only slightly, so a shorter near duplicate finds it by probing a segment index with a few
substrings. See Li, Deng, Wang and Feng, "Pass-Join: a partition-based method for similarity
joins" (2011).

Exact duplicates are aggregated map-side, and the search runs on hashes shuffled in packed arrays.
Text is fetched only for lines that share a segment, and the pairs in a large group are never
enumerated. Everything is a DataFrame expression.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallyfold.errors import ConfigError
from tallyfold.functions.columns import alias_columns, let_bind, named, evaluate_once
from tallyfold.llm.char_tallies import histograms_within_limit, char_histogram
from tallyfold.llm.corpus import deduplicate_by_key
from tallyfold.llm.edit_distance import (
    text_prefix,
    prefixes_within_limit,
    long_heads_within,
    points_of,
    within_limit,
)
from tallyfold.llm.repeated_keys import (
    KEYS_PER_TASK,
    RepeatedKeyFilter,
    estimate_hot_keys,
)
from tallyfold.operators.joins import skew_safe_join
from tallyfold.session import conf_defaults
from tallyfold.workspace import materialize, materialize_result, replace_stage

_ADDED_COLUMNS = ("n_lines", "n_lines_removed")

# Signatures are several times larger than their text, so they are shuffled in batches.
_CHARS_PER_PASS, _SHARES = 25_000_000, 10

# Small Parquet pages let a scan filtered by length skip nearly all other lines.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}

# Blocks are small but CPU-intensive, so AQE must not coalesce partitions by size.
_NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Number of low bits ``monotonically_increasing_id`` uses for the row number within a partition.
_ROW_BITS = 33

# A signature's ``holder`` packs its line ID and these role flags into one integer.
_INDEXED, _SOUGHT, _ROLE_BITS = 1, 2, 2

# Segments are aligned to the start (0) or the end (1) of a line.
_SIDES = (0, 1)

# Maximum row counts for a signature to count as rare and for a group to count as small.
_RARE_SIGNATURE, _SMALL_GROUP = 5, 32

# Lines in a large group are first compared with this many of its earliest lines (its leaders).
_N_LEADERS = 4


@dataclass(frozen=True)
class _EditTolerance:
    """Edit distance threshold: the greater of ``edits`` and a ``percent`` of the longer line."""

    edits: int
    percent: int

    def between(self, length: Column, other_length: Column) -> Column:
        relative_limit = (
            F.greatest(length, other_length).cast("bigint") * self.percent / 100
        )
        return F.greatest(relative_limit.cast("int"), F.lit(self.edits))

    def most(self, length: Column) -> Column:
        """Return the edit limit between a line and its longest possible match."""
        relative_limit = length.cast("bigint") * self.percent / (100 - self.percent)
        return F.greatest(relative_limit.cast("int"), F.lit(self.edits))

    def segment_size(self, length: Column) -> Column:
        """Return a size that gives lines of at least this length one more segment than edits."""
        relative_limit = length.cast("bigint") * self.percent / 100
        return (length / (F.greatest(relative_limit, F.lit(self.edits)) + 1)).cast(
            "int"
        )


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_near_length: int = 20,
    block_lines: int = 128,
    edit_percent: int = 0,
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` and ``n_lines_removed``.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. A line is removed if
    it is an exact or near duplicate of any earlier line, even a removed one. Blank lines are always
    kept, null stays null, and a document that loses all its lines has empty text. Rows are
    deduplicated as in ``deduplicate_by_key``. Other columns pass through, except those named like
    the two added columns, which are replaced.

    Args:
        max_edits: Maximum edit distance, in code points, between near duplicates.
        min_near_length: Shorter lines must match exactly, since a few edits change their meaning.
        block_lines: Approximate number of lines per block when searching lines that share a segment.
        edit_percent: Lines also match if their edit distance is at most this percentage of the
            longer line's length, with no cap. From 0 to 10; word substitutions need about 5.
    """
    if max_edits < 0 or not 0 <= edit_percent <= 10:
        raise ConfigError("max_edits is not negative, and edit_percent is from 0 to 10")
    tolerance = _EditTolerance(max_edits, edit_percent)
    docs = deduplicate_by_key(docs)
    texts = docs.select("doc_id", "text")
    lines_to_keep = materialize_result(
        docs.sparkSession,
        lambda: _find_lines_to_keep(texts, tolerance, min_near_length, block_lines),
    )
    doc_columns = [name for name in docs.columns if name.lower() not in _ADDED_COLUMNS]
    lines = F.col("lines")
    blank_line_nos = F.array_compact(
        F.transform(lines, lambda line, i: F.when(is_blank(line), i))
    )
    retained_line_nos = F.sort_array(
        F.concat(F.coalesce("line_nos", F.array()), blank_line_nos)
    )
    joined = (
        docs.select("doc_id", F.struct(*map(named, doc_columns)).alias("doc"))
        .join(lines_to_keep, "doc_id", "left")
        .withColumn("lines", _split_lines(F.col("doc.text")))
        .withColumn("staying", retained_line_nos)
    )
    text = F.array_join(F.transform("staying", lambda i: F.get(lines, i)), "\n")
    # Select the join key itself, so a later join on ``doc_id`` need not shuffle the texts again.
    overrides = {"doc_id": F.col("doc_id"), "text": text}
    return joined.select(
        *(overrides.get(name, F.col("doc")[name]).alias(name) for name in doc_columns),
        *alias_columns(
            n_lines=F.coalesce(F.array_size(lines), F.lit(0)),
            n_lines_removed=F.coalesce(
                F.array_size(lines) - F.array_size("staying"), F.lit(0)
            ),
        ),
    )


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only ASCII whitespace."""
    return F.ltrim(text, F.lit(" \t\n\v\f\r")) == ""


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _find_lines_to_keep(
    docs: DataFrame, tolerance: _EditTolerance, min_length: int, block_lines: int
) -> DataFrame:
    """Return the ``line_nos`` of the non-blank, non-duplicate lines for each ``doc_id``."""
    with conf_defaults(docs.sparkSession, _SMALL_PAGE_OPTIONS):
        materialized_lines = materialize(_find_first_occurrences(docs))
    distinct_lines = _compact_line_ids(materialized_lines)
    lines = distinct_lines.filter(F.col("length") >= min_length)
    lines = lines.select(
        "line_id", F.struct("doc_id", "line_no").alias("place"), "length", "line"
    )
    members = materialize_result(docs.sparkSession, lambda: _members(lines, tolerance))
    texts = materialize(lines.join(members.select("line_id"), "line_id", "semi"))
    positions = replace_stage(
        materialized_lines, distinct_lines.select("line_id", "doc_id", "line_no")
    )
    prefixes = texts.withColumn(
        "head", text_prefix(F.col("line"), tolerance.most(F.col("length")))
    )
    members = replace_stage(members, members.join(prefixes.drop("line"), "line_id"))
    near_duplicates = _find_near_duplicate_lines(members, texts, tolerance, block_lines)
    lines_to_keep = positions.join(near_duplicates, "line_id", "anti")
    return lines_to_keep.groupBy("doc_id").agg(
        F.collect_list("line_no").alias("line_nos")
    )


def _find_first_occurrences(docs: DataFrame) -> DataFrame:
    """Return each distinct ``line`` with its ``length``, a ``line_id`` and its first position."""
    line = F.col("line")
    return (
        docs.select(
            "doc_id", F.posexplode(_split_lines(F.col("text"))).alias("line_no", "line")
        )
        .filter(~is_blank(line))
        .groupBy(
            *alias_columns(
                high=F.xxhash64(line), low=F.xxhash64(F.octet_length(line), line)
            )
        )
        .agg(F.min(F.struct("doc_id", "line_no", "line")).alias("first"))
        .select("first.*", F.length("first.line").alias("length"))
        # Sort so that scans filtered by length can skip the other Parquet pages.
        .sortWithinPartitions("length")
        .withColumn("line_id", F.monotonically_increasing_id())
    )


def _compact_line_ids(lines: DataFrame) -> DataFrame:
    """Interleave ``line_id`` values across partitions so they use close to the minimum of bits."""
    partition_id = F.shiftright("line_id", _ROW_BITS)
    n_partitions = (lines.agg(F.max(partition_id)).first()[0] or 0) + 1
    row_no = F.col("line_id").bitwiseAND((1 << _ROW_BITS) - 1)
    return lines.withColumn("line_id", row_no * n_partitions + partition_id)


def _length_class(length: Column, max_edits: int) -> Column:
    """Round the length down by at most 20%. Near duplicates fall in equal or adjacent classes."""
    min_step = 1 << max(2 * max_edits - 1, 0).bit_length()
    bit_length = F.length(F.bin(F.greatest(length, F.lit(1))))
    return length - length % F.greatest(
        F.pow(2.0, bit_length - 3).cast("int"), F.lit(min_step)
    )


def _assign_length_classes(lines: DataFrame, tolerance: _EditTolerance) -> DataFrame:
    """Assign each line its own ``length_class`` (``class_no`` 0) and that of longer matches."""
    length, edits = F.col("length"), F.col("edits")
    classes = F.array(
        *(_length_class(n, tolerance.edits) for n in (length, length + edits))
    )
    return lines.withColumn("edits", tolerance.most(length)).select(
        "*", F.posexplode(F.array_distinct(classes)).alias("class_no", "length_class")
    )


def _build_segment_windows(
    lines: DataFrame, tolerance: _EditTolerance, sides: Sequence[int] = _SIDES
) -> DataFrame:
    """Return one row per window that may hold a match's segments ``first`` to ``last`` intact.

    All lines in a class use the same segment size, aligned from both ends. Some intact segment has
    no more edits than segments on either side of it, which bounds its shift. When shifts exceed the
    segment size, adjacent segments share a window, so the windows grow linearly with line length.
    """
    edits = F.col("edits")
    length_class = F.col("length_class")
    side, pitch, first = map(F.col, ("side", "pitch", "first"))
    n_segments = ((edits + 2 - side) / 2).cast("int")
    segments_per_window = F.greatest(
        (tolerance.most(length_class) / pitch).cast("int"), F.lit(1)
    )
    # The lambda separates later operators from each batch's filters, so all batches reuse the
    # same generated code.
    code_points = let_bind(F.col("line"), points_of)
    return (
        lines.withColumn("points", evaluate_once(code_points))
        .withColumn("size", tolerance.segment_size(length_class))
        .withColumn("pitch", F.greatest("size", F.lit(1)))
        .withColumn("side", F.explode(F.lit(list(sides))))
        .filter(n_segments > 0)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), n_segments - 1, segments_per_window)),
        )
        .withColumn("last", F.least(first + segments_per_window, n_segments) - 1)
    )


def _build_signatures(windows: DataFrame) -> DataFrame:
    """Return the hash ``key`` and ``holder`` of each substring that a line indexes or probes.

    A segment that may have shifted far is slightly truncated and indexed at its first ``stride``
    shifts. Probing every ``stride``-th position then hits one of them, wherever the segment is.
    A line shorter than its class uses up edits on the difference, so its segments shift less.
    """
    column_names = ("length", "size", "pitch", "first", "last", "stride", "shift")
    length, size, pitch, first, last, stride, shift = map(F.col, column_names)
    optimal_stride = F.least(F.sqrt(2 * first + 1), size / 4).cast("int")
    span = (last - first) * pitch + stride - 1
    width = size - stride + 1
    n_before = first * pitch
    n_after = length - first * pitch - width
    is_forward = F.col("side") == 0
    remaining_edits = F.col("edits") - F.greatest(
        F.col("length_class") - length, F.lit(0)
    )
    window_columns = alias_columns(
        zone=F.xxhash64("length_class", "side", "first"),
        owner=F.shiftleft("line_id", _ROLE_BITS),
        last_indexed=F.when(F.col("class_no") == 0, span).otherwise(-1),
        last_shift=F.least(span + F.least(last, remaining_edits - last), n_after),
        first_byte=4 * F.when(is_forward, n_before).otherwise(n_after) + 1,
        step=F.when(is_forward, 4).otherwise(-4),
        n_bytes=4 * width,
    )
    is_indexed = shift.between(0, F.col("last_indexed")) & (shift % pitch < stride)
    # The first probe hits the last indexed shift of a segment with the largest backward shift.
    first_shift = stride - 1 - first
    is_probe = (shift - first_shift) % stride == 0
    shifts = F.sequence(first_shift, F.greatest("last_shift", first_shift))
    roles = (
        F.when(~is_indexed, _SOUGHT)
        .when(is_probe, _INDEXED | _SOUGHT)
        .otherwise(_INDEXED)
    )
    substring = F.substring(
        "points", F.col("first_byte") + F.col("step") * shift, F.col("n_bytes")
    )
    signature = alias_columns(
        key=F.xxhash64("zone", substring), holder=F.col("owner").bitwiseOR(roles)
    )
    return (
        windows.withColumn("stride", F.greatest(optimal_stride, F.lit(1)))
        .select("points", "pitch", "first", "stride", *window_columns)
        .withColumn("shift", F.explode(shifts))
        .filter((is_probe | is_indexed) & (shift <= F.col("last_shift")))
        .select(*signature)
    )


def _collect_class_sizes(classified_lines: DataFrame) -> list[Row]:
    """Collect statistics per length class, in order. Each doubling of length adds a few rows."""
    aggregations = alias_columns(
        n_chars=F.sum("length"),
        shortest=F.min("length"),
        longest=F.max("length"),
        last_id=F.max("line_id"),
        n_tasks=F.count_distinct("task"),
    )
    with_partition_id = classified_lines.withColumn("task", F.spark_partition_id())
    return sorted(
        with_partition_id.groupBy("length_class").agg(*aggregations).collect()
    )


def _iter_signature_batches(
    classified_lines: DataFrame,
    class_stats: list[Row],
    batch_chars: int,
    tolerance: _EditTolerance,
) -> Iterator[DataFrame]:
    """Yield all signatures in batches of ``batch_chars`` characters, keeping equal keys together.

    A batch covers adjacent length classes, so it scans no other lines. A class is split only if it
    is too large for one batch: first by side, which computes no signature twice, then by hash.
    """
    groups: list[list[Row]] = []
    for row in class_stats:
        if not groups or _total_chars(groups[-1]) + row.n_chars > batch_chars:
            groups.append([])
        groups[-1].append(row)
    for group in groups:
        length_range = min(row.shortest for row in group), max(
            row.longest for row in group
        )
        in_group = F.col("length_class").between(
            group[0].length_class, group[-1].length_class
        )
        lines = classified_lines.filter(
            F.col("length").between(*length_range) & in_group
        )
        n_splits = math.ceil(_total_chars(group) / batch_chars)
        n_tasks = math.ceil(_total_chars(group) / n_splits / KEYS_PER_TASK)
        if n_tasks > max(row.n_tasks for row in group):
            lines = lines.repartition(n_tasks, "line_id")
        side_splits = [_SIDES] if n_splits % 2 else [[side] for side in _SIDES]
        for sides in side_splits:
            signatures = _build_signatures(
                _build_segment_windows(lines, tolerance, sides)
            )
            yield from _split_by_hash(signatures, n_splits // len(side_splits))
    if not groups:
        yield _build_signatures(_build_segment_windows(classified_lines, tolerance))


def _split_by_hash(signatures: DataFrame, n_splits: int) -> list[DataFrame]:
    split_id = F.pmod(F.hash("key"), n_splits)
    return (
        [signatures.filter(split_id == i) for i in range(n_splits)]
        if n_splits > 1
        else [signatures]
    )


def _total_chars(class_stats: list[Row]) -> int:
    return sum(row.n_chars for row in class_stats)


def _shared(signatures: DataFrame) -> DataFrame:
    """Return ``group``, ``line_id`` and ``roles`` for signatures on which two lines may match.

    Near duplicates share most of their signatures, so signatures with the same first line (and,
    if they are rare, the same last line) are merged into one group. This loses no candidate pair.
    """
    partitioned = signatures.repartition("key")
    both_roles = _INDEXED | _SOUGHT
    line_id = F.shiftright("holder", _ROLE_BITS)
    min_id, max_id = F.min(line_id), F.max(line_id)
    has_pair = (min_id < max_id) & (
        F.bit_or("holder").bitwiseAND(both_roles) == both_roles
    )
    group = F.xxhash64(min_id, F.when(F.count("*") <= _RARE_SIGNATURE, max_id))
    shared_keys = (
        partitioned.groupBy("key")
        .agg(*alias_columns(meets=has_pair, group=group))
        .filter("meets")
    )
    # The aggregation and the join reuse the same shuffle.
    joined = partitioned.join(shared_keys.drop("meets").hint("shuffle_hash"), "key")
    return joined.select(
        "group",
        *alias_columns(line_id=line_id, roles=F.col("holder").bitwiseAND(both_roles)),
    )


def _members(lines: DataFrame, tolerance: _EditTolerance) -> DataFrame:
    """Return the lines and ``roles`` of each candidate ``group``. Near duplicates share a group."""
    classified_lines = _assign_length_classes(lines, tolerance)
    class_stats = _collect_class_sizes(classified_lines)
    batch_chars = max(_CHARS_PER_PASS, math.ceil(_total_chars(class_stats) / _SHARES))
    key_filter = RepeatedKeyFilter(
        # A line has at most about one signature per character.
        n_keys=min(batch_chars, _total_chars(class_stats)),
        holder_bits=max((row.last_id for row in class_stats), default=0).bit_length()
        + _ROLE_BITS,
        frequent=estimate_hot_keys(
            classified_lines,
            "line_id",
            lambda sample: _build_signatures(_build_segment_windows(sample, tolerance)),
        ),
    )
    with key_filter.settings():
        batches = _iter_signature_batches(
            classified_lines, class_stats, batch_chars, tolerance
        )
        batch_members = [
            materialize(_shared(key_filter.repeated(batch))) for batch in batches
        ]
    members = reduce(DataFrame.union, batch_members).groupBy("group", "line_id")
    return members.agg(F.bit_or("roles").alias("roles"))


def _find_near_duplicate_lines(
    members: DataFrame, texts: DataFrame, tolerance: _EditTolerance, block_lines: int
) -> DataFrame:
    """Return the ``line_id`` of each line with at least one earlier near duplicate.

    Most near duplicates match a leader of their group, a step that also resolves all small groups.
    Lines in larger groups are stored once, in blocks. An unmatched line probes the first block of
    each candidate home group and only then the rest, so it is compared with no stored line twice.
    """
    duplicate_ids = materialize(_find_leader_matches(members, texts, tolerance))
    large_groups = (
        members.groupBy("group").count().filter(F.col("count") > _SMALL_GROUP)
    )
    blocked_members = materialize(
        _assign_blocks(
            skew_safe_join(members, large_groups, ["group"], "inner"), block_lines
        )
    )
    if blocked_members.isEmpty():
        return duplicate_ids
    block_ranges = _find_candidate_block_ranges(
        blocked_members, blocked_members.join(duplicate_ids, "line_id", "anti")
    )
    blocked_texts = texts.join(_homes(blocked_members), "line_id").join(
        block_ranges, "line_id", "left"
    )
    stored_lines = materialize(
        blocked_texts.withColumn("tally", char_histogram(F.col("line")))
    )

    first, last = F.col("first"), F.col("last")
    other_lines = _add_other_prefix(stored_lines.drop("reach"))
    same_block = F.expr("home = other_home AND block = other_block")
    prefix_filter = long_heads_within(
        F.col("line"),
        F.col("other_line"),
        _length_difference(),
        _pair_edit_limit(tolerance),
    )
    shorter_is_probe = F.when(
        _length_difference() > 0, F.arrays_overlap("indexed", "other_sought")
    ).otherwise(F.arrays_overlap("sought", "other_indexed"))
    histogram_filter = histograms_within_limit(
        F.col("tally"),
        F.col("other_tally"),
        _length_difference(),
        _pair_edit_limit(tolerance),
    )
    passes_filters = F.when(
        _is_candidate_pair(tolerance) & histogram_filter & shorter_is_probe,
        prefix_filter,
    )
    join_condition = same_block & F.when(passes_filters, _is_near_duplicate(tolerance))
    for blocks in (F.array(first), F.when(first < last, F.sequence(first + 1, last))):
        unmatched = stored_lines.filter("reach IS NOT NULL").join(
            duplicate_ids, "line_id", "anti"
        )
        probes = unmatched.select(
            *texts.columns, "tally", "indexed", "sought", F.inline("reach")
        )
        matches = probes.withColumn("block", F.explode(blocks)).join(
            other_lines, join_condition, "semi"
        )
        # Materialize each pass so its shuffle files are released before the next pass runs.
        with conf_defaults(members.sparkSession, _NO_COALESCE_CONF):
            duplicate_ids = replace_stage(
                duplicate_ids, duplicate_ids.union(matches.select("line_id"))
            )
    return duplicate_ids


def _find_leader_matches(
    members: DataFrame, texts: DataFrame, tolerance: _EditTolerance
) -> DataFrame:
    """Return the ``line_id`` of lines matching a leader. In a small group, all lines are leaders.

    Pairs that share a segment by chance grow faster than the line count, so they are filtered by
    prefix first.
    """
    group_window = Window.partitionBy("group")
    rank = F.row_number().over(group_window.orderBy("place.doc_id", "place.line_no"))
    earliest = members.withColumn("rank", rank).filter(
        F.col("rank") <= _SMALL_GROUP + 1
    )
    is_leader = (F.col("rank") <= _N_LEADERS) | (
        F.count("*").over(group_window) <= _SMALL_GROUP
    )
    leaders = (
        earliest.withColumn("leads", is_leader).filter("leads").select(*members.columns)
    )
    leaders = _add_other_prefix(leaders).withColumnRenamed("other_group", "group")
    role = F.when(_length_difference() > 0, _INDEXED).otherwise(_SOUGHT)
    required_roles = {"roles": role, "other_roles": _INDEXED + _SOUGHT - role}
    shorter_is_probe = (
        F.least(
            *(F.col(name).bitwiseAND(required_roles[name]) for name in required_roles)
        )
        > 0
    )
    prefix_filter = prefixes_within_limit(
        F.col("head"),
        F.col("other_head"),
        _length_difference(),
        _pair_edit_limit(tolerance),
    )
    passes_filters = F.when(
        _is_candidate_pair(tolerance) & shorter_is_probe, prefix_filter
    )
    pairs = skew_safe_join(members, leaders, ["group"], "inner").filter(passes_filters)
    pairs = pairs.select(F.col("line_id").alias("later_id"), "other_line_id").distinct()
    candidates = skew_safe_join(
        pairs, _add_other_prefix(texts), ["other_line_id"], "inner"
    )
    join_condition = F.expr("line_id = later_id") & _is_near_duplicate(tolerance)
    return texts.join(candidates, join_condition, "semi").select("line_id")


def _assign_blocks(members: DataFrame, block_lines: int) -> DataFrame:
    """Assign each line its ``home`` group and ``block``. ``members`` must have a group ``count``.

    A line's home is its largest group, so the lines of a large group span few distinct homes.
    """
    largest_group = F.max(F.struct("count", "group")).over(
        Window.partitionBy("line_id")
    )
    block = F.pmod(F.xxhash64("place"), F.ceil(F.col("largest.count") / block_lines))
    return members.withColumn("largest", largest_group).select(
        "group",
        "line_id",
        "roles",
        *alias_columns(home=F.col("largest.group"), block=block),
    )


def _homes(members: DataFrame) -> DataFrame:
    """Return each line's ``home`` and ``block``, and the groups it is indexed in or probes."""

    def collect_groups(role: int) -> Column:
        return F.collect_list(
            F.when(F.col("roles").bitwiseAND(role) > 0, F.col("group"))
        )

    groups_by_role = alias_columns(
        indexed=collect_groups(_INDEXED), sought=collect_groups(_SOUGHT)
    )
    return members.groupBy("line_id", "home", "block").agg(*groups_by_role)


def _find_candidate_block_ranges(
    members: DataFrame, probe_members: DataFrame
) -> DataFrame:
    """For each probing line, return the block range in every ``home`` of its groups' members."""
    block_range = alias_columns(first=F.min("first"), last=F.max("last"))
    blocks = members.withColumns({"first": F.col("block"), "last": F.col("block")})
    home_ranges = blocks.groupBy("group", "home").agg(*block_range)
    return (
        skew_safe_join(
            probe_members.select("line_id", "group"), home_ranges, ["group"], "inner"
        )
        .groupBy("line_id", "home")
        .agg(*block_range)
        .groupBy("line_id")
        .agg(F.collect_list(F.struct("home", "first", "last")).alias("reach"))
    )


def _add_other_prefix(lines: DataFrame) -> DataFrame:
    return lines.toDF(*(f"other_{name}" for name in lines.columns))


def _pair_edit_limit(tolerance: _EditTolerance) -> Column:
    return tolerance.between(F.col("length"), F.col("other_length"))


def _length_difference() -> Column:
    return F.col("length") - F.col("other_length")


def _is_candidate_pair(tolerance: _EditTolerance) -> Column:
    """Return whether the other line is earlier and the lengths differ by at most the edit limit."""
    return (F.abs(_length_difference()) <= _pair_edit_limit(tolerance)) & F.expr(
        "other_place < place"
    )


def _is_near_duplicate(tolerance: _EditTolerance) -> Column:
    return within_limit(F.col("line"), F.col("other_line"), _pair_edit_limit(tolerance))
