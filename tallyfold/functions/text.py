"""String expressions for IDs, account numbers and labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.columns import ColumnOrName, as_column

_WORD_CHARACTER = r"[\p{L}\p{N}_]"


def non_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    text = as_column(text)
    return F.when(text != "", text)


def tenant_scoped_id(
    company: ColumnOrName, source_id: ColumnOrName, separator: str = ""
) -> Column:
    """Prefix a source ID with the company code to make it globally unique. Nulls propagate."""
    return F.concat(company, F.lit(separator), source_id)


def line_key(
    entity: ColumnOrName, document_id: ColumnOrName, line_id: ColumnOrName
) -> Column:
    """Build a document line's composite key, such as ``B-ACME123-1``; null if any part is null."""
    return F.concat(
        F.substring(entity, 1, 1), F.lit("-"), document_id, F.lit("-"), line_id
    )


def parse_digits(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint; null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("bigint"))


def account_number(account: ColumnOrName) -> Column:
    """Extract the leading number from an account name such as ``410000 Wheat``; null if absent."""
    account = as_column(account)
    return F.when(
        account.contains(" "), parse_digits(F.substring_index(account, " ", 1))
    )


def find_label(text: ColumnOrName, labels: Sequence[str]) -> Column:
    """Return the label with the leftmost case-insensitive, whole-word match in ``text``."""
    pattern = "|".join(
        rf"\Q{label}\E" for label in sorted(labels, key=len, reverse=True)
    )
    matched = F.regexp_extract(
        text, rf"(?iu)(?<!{_WORD_CHARACTER})({pattern})(?!{_WORD_CHARACTER})", 1
    )
    label_map = F.map_from_arrays(
        F.lit([label.lower() for label in labels]), F.lit(list(labels))
    )
    return F.when(as_column(text) != "", F.try_element_at(label_map, F.lower(matched)))


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase sequences of letters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
