"""Positional inverted index over documents, with phrase and proximity search.

The index is partitioned by document: each task writes the postings for the documents it read,
sorted by term. Building it does not shuffle the postings, and a term's posting list is never
collected into one partition. Implemented entirely with DataFrame expressions.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import ColumnOrName, alias_columns
from tallyfold.operators.joins import skew_safe_join
from tallyfold.workspace import materialize

# A word is a run of ASCII letters, ASCII digits or non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Non-word sentinel indexed after each document's last word, so its position is the word count.
_END_MARKER = " "

# The matched words of a phrase are tracked in a single bigint bitmask.
MAX_PHRASE_WORDS = 63
_POSITIONS_PER_BLOCK = 64


def split_raw_words(text: ColumnOrName) -> Column:
    """Split text into words without normalizing them. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)


def term_of(word: Column) -> Column:
    """Hash a word to its 64-bit term, ignoring case for ASCII letters only."""
    is_ascii = F.length(word) == F.octet_length(word)
    ascii_lowered = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.xxhash64(F.when(is_ascii, F.lower(word)).otherwise(ascii_lowered))


@dataclass(frozen=True)
class PositionalIndex:
    """Materialized ``postings`` with columns ``term``, ``doc_id`` and zero-based ``position``.

    Attributes:
        max_broadcast_rows: Narrow lookup tables are counted, and broadcast if they have at most
            this many rows. Larger ones use a shuffle join, with the same result.
    """

    postings: DataFrame
    max_broadcast_rows: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        terms: DataFrame | None = None,
        max_broadcast_rows: int = 2_000_000,
    ) -> "PositionalIndex":
        """Index the full text of documents with unique ids, optionally limited to ``terms.term``."""
        words = F.array_append(split_raw_words("text"), _END_MARKER)
        postings = docs.select(
            "doc_id", F.posexplode(words).alias("position", "word")
        ).select(term_of(F.col("word")).alias("term"), "doc_id", "position")
        if terms is not None:
            end_marker_df = docs.sparkSession.range(1).select(
                term_of(F.lit(_END_MARKER))
            )
            vocabulary = materialize(
                terms.select("term").union(end_marker_df).distinct()
            )
            postings = _join(postings, vocabulary, "term", "semi", max_broadcast_rows)
        return cls(
            materialize(postings.sortWithinPartitions("term")), max_broadcast_rows
        )

    def lengths(self) -> DataFrame:
        """Return the word count ``n_words`` for each indexed ``doc_id``."""
        end_markers = self.postings.filter(F.col("term") == term_of(F.lit(_END_MARKER)))
        return end_markers.select(
            "doc_id", F.col("position").cast("bigint").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, given as a unique ``phrase_id`` and its ``terms``.

        Each posting of a phrase's rarest term, minus that term's offset, is a candidate start.
        Intersecting with the second rarest term prunes nearly all candidates, so the long posting
        lists of the other terms are read only for the remaining documents.

        Args:
            slop: Maximum distance of each other word from its expected position relative to the
                rarest word.

        Returns:
            ``phrase_id``, ``doc_id``, ``start``, ``length`` and ``exact`` (no word is displaced).
        """
        ranked_terms = materialize(self._rarest_first(phrases))
        anchor_bit = _bit_mask(F.col("offset"))
        candidates = self._join(
            self.postings, ranked_terms.filter("rarity = 0"), "term", "inner"
        ).select(
            *("phrase_id", "doc_id", "length"),
            *alias_columns(
                start=F.col("position") - F.col("offset"),
                found=anchor_bit,
                in_place=anchor_bit,
            ),
        )
        second_rarest = ranked_terms.filter(
            F.col("rarity") == F.least(F.col("length") - 1, F.lit(1))
        )
        postings = self._join(
            self.postings, second_rarest.select("term"), "term", "semi"
        )
        candidates = materialize(
            self._intersect(candidates, second_rarest, postings, slop)
        )

        remaining_terms = ranked_terms.filter(
            F.col("rarity") >= F.least(F.col("length") - 1, F.lit(2))
        )
        candidate_doc_ids = materialize(candidates.select("doc_id").distinct())
        postings = self._join(self.postings, candidate_doc_ids, "doc_id", "semi")
        return (
            self._intersect(candidates, remaining_terms, postings, slop)
            .filter(F.bit_count("found") == F.col("length"))
            .select(
                *("phrase_id", "doc_id", "start", "length"),
                (F.col("in_place") == F.col("found")).alias("exact"),
            )
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Rank each phrase's terms by frequency. ``rarity`` 0 is the rarest; ties break by offset."""
        phrase_terms = phrases.select(
            "phrase_id", F.posexplode("terms").alias("offset", "term")
        )
        frequencies = self.postings.groupBy("term").count()
        sorted_terms = F.sort_array(F.collect_list(F.struct("count", "offset", "term")))
        return (
            skew_safe_join(phrase_terms, frequencies, ["term"])
            .groupBy("phrase_id")
            .agg(*alias_columns(words=sorted_terms, length=F.count("*").cast("int")))
            .select(
                "phrase_id", "length", F.posexplode("words").alias("rarity", "word")
            )
            .select("phrase_id", "length", "rarity", "word.offset", "word.term")
        )

    def _intersect(
        self,
        candidates: DataFrame,
        phrase_terms: DataFrame,
        postings: DataFrame,
        slop: int,
    ) -> DataFrame:
        """Keep candidates that match any of their ``phrase_terms`` within ``slop``, recording which.

        The join key includes a position block, so a word repeated throughout a long document does
        not become a hot key.
        """
        expected_pos = F.col("place")
        position = F.col("position")
        term_bit = _bit_mask(F.col("offset"))
        expected_df = (
            self._join(
                candidates,
                phrase_terms.select("phrase_id", "offset", "term"),
                "phrase_id",
                "inner",
            )
            .withColumn("place", F.col("start") + F.col("offset"))
            .withColumn(
                "block",
                F.explode(
                    F.sequence(
                        _block_index(expected_pos - slop),
                        _block_index(expected_pos + slop),
                    )
                ),
            )
        )
        exact_match_bit = F.when(position == expected_pos, term_bit).otherwise(0)
        return (
            expected_df.join(
                postings.withColumn("block", _block_index(position)),
                ["doc_id", "term", "block"],
            )
            .filter(F.abs(position - expected_pos) <= slop)
            .groupBy("phrase_id", "doc_id", "length", "start")
            .agg(
                F.bit_or(term_bit.bitwiseOR(F.col("found"))).alias("found"),
                F.bit_or(exact_match_bit.bitwiseOR(F.col("in_place"))).alias(
                    "in_place"
                ),
            )
        )

    def _join(
        self, df: DataFrame, lookup_df: DataFrame, join_key: str, how: str
    ) -> DataFrame:
        return _join(df, lookup_df, join_key, how, self.max_broadcast_rows)


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str,
    max_broadcast_rows: int,
) -> DataFrame:
    if lookup_df.count() <= max_broadcast_rows:
        return df.join(F.broadcast(lookup_df), join_key, how)
    return skew_safe_join(df, lookup_df, [join_key], how)


def _bit_mask(offset: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)


def _block_index(position: Column) -> Column:
    return F.floor(position / _POSITIONS_PER_BLOCK)
