"""Bronze file paths and silver partition paths, relative to their storage root."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.columns import ColumnOrName, as_column

# Spark's partition directory name for a null or empty value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def folder_name(value: ColumnOrName) -> Column:
    """Escape a value for use as a single directory name, preventing path traversal.

    Ordinary codes, including those with spaces or ``+``, are unchanged. A leading dot or underscore
    is escaped because it would hide the directory. Spark decodes these escapes during partition
    discovery.
    """
    escaped = F.coalesce(F.nullif(value, F.lit("")), F.lit(HIVE_DEFAULT_PARTITION))
    for char in "%/\\:=":
        escaped = F.replace(escaped, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.regexp_replace(F.regexp_replace(escaped, r"\A\.", "%2E"), r"\A_", "%5F")


def decode_partition_value(name: ColumnOrName, in_uri: bool = True) -> Column:
    """Reverse :func:`folder_name`. With ``in_uri``, also undo the file URI's percent-encoding."""
    decoded = as_column(name)
    for _ in range(2 if in_uri else 1):
        decoded = F.coalesce(
            F.try_url_decode(F.replace(decoded, F.lit("+"), F.lit("%2B"))), decoded
        )
    return F.when(decoded == HIVE_DEFAULT_PARTITION, "").otherwise(decoded)


def quarter_file(company: ColumnOrName, start: ColumnOrName) -> Column:
    """Build the path ``<company>/<year>_<month>.json``. The month is not zero-padded."""
    return F.format_string("%s/%d_%d.json", company, F.year(start), F.month(start))


def month_partition_path(company: ColumnOrName, start: ColumnOrName) -> Column:
    """Build the path ``company=<company>/year=<yyyy>/month=<MM>``."""
    template = "company=%s/year=%04d/month=%02d"
    return F.format_string(template, company, F.year(start), F.month(start))


def month_file(company: ColumnOrName, start: ColumnOrName) -> Column:
    """Build the path ``company=<company>/year=<yyyy>/month=<MM>/raw.json``."""
    return F.concat(month_partition_path(company, start), F.lit("/raw.json"))


def fiscal_year_partition_path(
    company: ColumnOrName, fiscal_year: ColumnOrName
) -> Column:
    """Build the path ``company=<company>/fiscal_year=<year>``."""
    return F.format_string("company=%s/fiscal_year=%d", company, fiscal_year)
