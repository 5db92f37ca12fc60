"""Native DataFrame implementations of the two Jaccard join steps that otherwise run in Python."""

import math
import string
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import (
    alias_columns,
    fingerprint,
    let_bind,
    evaluate_once,
)
from tallyfold.llm.corpus import find_remaining_ids
from tallyfold.operators.joins import skew_safe_join
from tallyfold.workspace import materialize

_HASH_BITS = 56


def ordered_shingle_sets(
    docs: DataFrame, width: int, min_shared: Fraction
) -> DataFrame:
    """Equivalent of ``shingle_sets.ordered_shingle_sets`` that uses different token hashes."""
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    isolated = materialize(
        _find_isolated_sets(_build_shingle_sets(docs, width), min_shared)
    )
    sets = materialize(
        _build_shingle_sets(
            docs.join(find_remaining_ids(docs, isolated), "doc_id", "semi"), width
        )
    )
    postings = sets.select(
        "doc_id", "n_shingles", F.explode_outer("shingles").alias("shingle")
    )
    rank = F.least(F.ceil(3 * F.log2("count")), F.lit(127))
    token = F.shiftleft(rank, _HASH_BITS).bitwiseOR(F.col("shingle")).alias("token")
    shared = (
        postings.groupBy("shingle").count().filter("count > 1").select("shingle", token)
    )

    tokens = F.col("tokens")
    is_candidate = F.size(tokens) >= F.greatest(_min_overlap(min_shared), F.lit(1))
    set_columns = {
        "tokens": F.when(is_candidate, tokens).otherwise(F.array()),
        "set_key": F.when(is_candidate, fingerprint("n_shingles", "tokens")),
    }
    return (
        skew_safe_join(postings, shared, ["shingle"])
        .groupBy("doc_id", "n_shingles")
        .agg(F.sort_array(F.collect_list("token")).alias("tokens"))
        .withColumns(set_columns)
        .unionByName(isolated.withColumn("tokens", F.array()), allowMissingColumns=True)
    )


def prefix_tokens(share: Fraction) -> Column:
    """Return the leading ``tokens`` for prefix filtering. Similar sets share at least one."""
    return F.slice(
        "tokens", 1, (F.size("tokens") - _min_overlap(share) + 1).cast("int")
    )


def connect_blocks(sets: DataFrame, meetings: DataFrame, share: Fraction) -> DataFrame:
    """Summarize each block pair (tile), preserving connectivity but not link counts.

    All sets similar to a probe are linked in a chain. Near-duplicates produce the same chains,
    so a tile emits a few rows per set instead of every similar pair.
    """
    member = F.struct(
        "node", "n_shingles", "tokens", prefix_tokens(share).alias("prefix")
    )
    blocks = sets.groupBy("block").agg(F.collect_list(member).alias("sets"))
    tiles = meetings.join(blocks.toDF("stored_block", "stored"), "stored_block")
    tiles = tiles.join(blocks.toDF("probe_block", "probes"), "probe_block")
    is_cross_block = F.col("stored_block") != F.col("probe_block")
    n_nodes = (F.size("stored") + F.size("probes")).cast("bigint")

    def build_chain(probe: Column, probe_index: Column) -> Column:
        def index_if_similar(stored: Column, stored_index: Column) -> Column:
            is_canonical_pair = is_cross_block | (stored["node"] < probe["node"])
            return F.when(
                is_canonical_pair & _is_similar(stored, probe, share), stored_index
            )

        def encode_links(matches: Column) -> Column:
            end = F.size("stored") + probe_index
            return F.transform(
                matches,
                lambda start, i: start * n_nodes
                + F.coalesce(F.get(matches, i + 1), end),
            )

        return let_bind(
            F.array_compact(F.transform("stored", index_if_similar)), encode_links
        )

    def build_links(nodes: Column) -> Column:
        def decode_link(code: Column) -> Column:
            return F.array(
                *(F.get(nodes, i.cast("int")) for i in (code / n_nodes, code % n_nodes))
            )

        return F.transform(
            F.array_distinct(F.flatten(F.transform("probes", build_chain))), decode_link
        )

    link = F.explode(
        let_bind(F.concat("stored.node", "probes.node"), build_links)
    ).alias("link")
    summary = alias_columns(n_links=F.lit(1).cast("bigint"), leader=F.array_min("link"))
    return tiles.select(link).select(F.explode("link").alias("node"), *summary)


def _min_overlap(share: Fraction) -> Column:
    return F.ceil(F.col("n_shingles") * share.numerator / share.denominator)


def _is_similar(a: Column, b: Column, share: Fraction) -> Column:
    def meets_threshold(overlap: Column) -> Column:
        total_size = a["n_shingles"] + b["n_shingles"]
        return (
            overlap.cast("bigint") * sum(share.as_integer_ratio())
            >= total_size * share.numerator
        )

    return (
        meets_threshold(F.least(F.size(a["tokens"]), F.size(b["tokens"])))
        & F.arrays_overlap(a["prefix"], b["prefix"])
        & meets_threshold(F.size(F.array_intersect(a["tokens"], b["tokens"])))
    )


def _build_shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return the distinct hashed ``shingles`` and their count ``n_shingles`` per ``doc_id``."""
    text = F.coalesce("text", F.lit(""))
    # ``lower`` is much faster, but also changes non-ASCII letters, so use it only on ASCII text.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )

    def build_shingles(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            shingle = (F.get(words, start + offset) for offset in range(width))
            return F.shiftrightunsigned(F.xxhash64(*shingle), 64 - _HASH_BITS)

        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
        hashes = F.array_distinct(F.transform(starts, hash_shingle))
        return F.when(F.size(words) > 0, hashes).otherwise(F.array())

    words = F.regexp_extract_all(lowered, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    sets = docs.select(
        "doc_id", evaluate_once(let_bind(words, build_shingles)).alias("shingles")
    )
    return sets.withColumn("n_shingles", F.size("shingles").cast("bigint"))


def _find_isolated_sets(sets: DataFrame, min_shared: Fraction) -> DataFrame:
    """Find sets that provably have too many unique shingles to be similar to any other set.

    Counting only part of the hash range is enough to prove this for most of them. The caller
    counts the remaining sets in full.
    """
    max_unique_fraction = 1 - min_shared
    unique_shingles = (
        sets.select("doc_id", "n_shingles", F.explode("shingles").alias("shingle"))
        .filter(
            F.col("shingle")
            < math.ceil(max_unique_fraction * 3 / 2 * (1 << _HASH_BITS))
        )
        .groupBy("shingle")
        .agg(
            *alias_columns(
                doc_id=F.min("doc_id"), n_shingles=F.min("n_shingles"), n=F.count("*")
            )
        )
        .filter("n = 1")
    )
    unique_counts = unique_shingles.groupBy("doc_id", "n_shingles").count()
    return unique_counts.filter(
        F.expr("n_shingles - count") < _min_overlap(min_shared)
    ).drop("count")
