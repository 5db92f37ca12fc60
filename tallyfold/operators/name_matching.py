"""Normalize and fuzzy-match business names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfold.functions.columns import ColumnOrName
from tallyfold.functions.text import non_empty
from tallyfold.operators.joins import skew_safe_join
from tallyfold.workspace import materialize

# Legal entity suffixes, which do not help identify a business.
_LEGAL_FORMS = (
    "co",
    "company",
    "corp",
    "corporation",
    "inc",
    "limited",
    "llc",
    "llp",
    "ltd",
)
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
_PLAIN = "aaaaaaceeeeiiiinooooouuuuyy"

# After a dash, these denote a branch. Any other word is part of the name, e.g. in a partnership.
_BRANCH_SUFFIXES = (
    "north",
    "south",
    "east",
    "west",
    "central",
    "main",
    "branch",
    "head office",
)

# Matches annotations after a name: text in parentheses or quotes, a branch or a care-of address.
_ANNOTATION_PATTERN = rf"""(?s)\([^()]*\)|,\s*"[^"]*"|\s-\s(?:{"|".join(_BRANCH_SUFFIXES)})\s*\z|\sc/o\s.*"""

_NGRAM_LENGTH = 3

# A key is a typo only if a candidate's rarest n-gram is this many times as frequent as its own.
_TYPO_ODDS = 2
# Distinct names often differ by one vowel, so any edit other than a deletion requires this higher
# ratio, unless the key has an n-gram that appears in no other name.
_OTHER_TYPO_ODDS = 10


def name_key(name: ColumnOrName) -> Column:
    """Lowercase a name and strip accents, punctuation, legal suffixes and annotations."""
    text = F.translate(F.lower(name), _ACCENTED, _PLAIN)
    without_annotations = F.regexp_replace(text, _ANNOTATION_PATTERN, " ")
    expanded = F.replace(without_annotations, F.lit("&"), F.lit(" and "))
    normalized = F.trim(F.regexp_replace(expanded, r"[^\p{L}\p{N}]+", " "))
    return non_empty(
        F.regexp_replace(normalized, rf"(?: (?:{'|'.join(_LEGAL_FORMS)}))+\z", "")
    )


def correct_typos(keys: DataFrame, reference_keys: DataFrame) -> DataFrame:
    """Map each distinct ``name_key`` to an ``intended_key``, changing only likely typos.

    A typo is a single deletion, insertion, substitution or transposition. Distinct names can also
    be one edit apart, so a key is corrected only if it contains a word found in no other name. The
    correction must occur at least as often, and its rarest n-gram must be much more frequent.
    Keys within one edit share a variant with at most one character deleted, which serves as the
    blocking key. An aggregation picks the best candidate per block, and only that one is compared.

    Args:
        reference_keys: Names that contribute to word and n-gram frequencies but are not matched.
    """
    reference_occurrences = reference_keys.select("name_key", F.lit(0).alias("n"))
    occurrences = keys.select("name_key", F.lit(1).alias("n")).union(
        reference_occurrences
    )
    key_counts = materialize(
        occurrences.dropna().groupBy("name_key").agg(F.sum("n").alias("n_uses"))
    )
    key_stats = materialize(
        key_counts.filter("n_uses > 0")
        .join(
            _min_part_frequency(
                key_counts, _char_ngrams(F.col("name_key")), "usualness"
            ),
            "name_key",
        )
        .join(
            _min_part_frequency(
                key_counts, F.array_distinct(F.split("name_key", " ")), "rarest_word"
            ),
            "name_key",
        )
    )

    variants = key_stats.withColumn(
        "form", F.explode(_deletion_variant_hashes(F.col("name_key")))
    )
    ranking_key = F.struct("n_uses", "usualness", "name_key")
    best_candidates = variants.groupBy("form").agg(F.max(ranking_key).alias("rival"))
    is_likely_typo = (F.length("name_key") < F.length("rival.name_key")) | (
        F.col("usualness") == 1
    )
    min_frequency_ratio = F.when(is_likely_typo, _TYPO_ODDS).otherwise(_OTHER_TYPO_ODDS)
    is_typo = (
        (F.col("rival.usualness") >= min_frequency_ratio * F.col("usualness"))
        & (F.col("rival.n_uses") >= F.col("n_uses"))
        & _is_one_edit_apart(F.col("name_key"), F.col("rival.name_key"))
    )
    typos = skew_safe_join(
        variants.filter("rarest_word = 1"), best_candidates, ["form"]
    ).filter(is_typo)
    corrections = typos.groupBy("name_key").agg(
        F.max("rival")["name_key"].alias("meant")
    )
    intended_key = F.coalesce("meant", "name_key").alias("intended_key")
    return key_stats.join(corrections, "name_key", "left").select(
        "name_key", intended_key
    )


def _is_one_edit_apart(key: Column, other: Column) -> Column:
    """Return whether two keys differ by one edit or one transposition of adjacent characters."""

    def is_transposition_at(pos: Column) -> Column:
        return F.overlay(key, F.reverse(F.substring(key, pos, 2)), pos) == other

    return (F.levenshtein(key, other, 1) == 1) | F.exists(
        _char_positions(key), is_transposition_at
    )


def _min_part_frequency(
    keys: DataFrame, tokens: Column, output_column: str
) -> DataFrame:
    """For each key, count the keys that contain the least frequent of its ``tokens``."""
    key_tokens = keys.select("name_key", F.explode(tokens).alias("part"))
    token_counts = key_tokens.groupBy("part").count()
    return (
        skew_safe_join(key_tokens, token_counts, ["part"])
        .groupBy("name_key")
        .agg(F.min("count").alias(output_column))
    )


def _char_positions(text: Column) -> Column:
    return F.sequence(F.lit(1), F.length(text))


def _char_ngrams(key: Column) -> Column:
    padded = F.concat(F.lit(" "), key, F.lit(" "))
    ngrams = F.transform(
        _char_positions(key), lambda start: F.substring(padded, start, _NGRAM_LENGTH)
    )
    return F.array_distinct(ngrams)


def _deletion_variant_hashes(key: Column) -> Column:
    """Hash the key and its single-deletion variants. Digits distinguish names, so they are kept."""
    non_digit_positions = F.filter(
        _char_positions(key), lambda pos: ~F.substring(key, pos, 1).between("0", "9")
    )
    variant_hashes = F.transform(
        non_digit_positions, lambda pos: F.xxhash64(F.overlay(key, F.lit(""), pos, 1))
    )
    return F.array_distinct(F.array_append(variant_hashes, F.xxhash64(key)))
