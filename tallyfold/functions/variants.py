"""Helpers for parsing and inspecting JSON with an unknown schema as a ``VARIANT`` column.

``from_json`` cannot distinguish a missing key from a null or a type mismatch, and it does not
support recursive schemas. Report and page validation requires both.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.columns import ColumnOrName, as_column, map_values
from tallyfold.functions.dates import parse_instant
from tallyfold.functions.money import AMOUNT

# String forms of zero, false and empty containers. A JSON string with the same content is truthy.
FALSY_LITERALS = ("0", "0.0", "-0.0", "false", "[]", "{}")

_SCALAR_TYPES = {"STRING": "string", "VOID": "null", "BOOLEAN": "boolean"}

# Variants are limited to 128 MiB, and building one overflows the JVM stack at about 3,000 levels.
MAX_NESTING_DEPTH = 2_500
_MAX_SAFE_BYTES = 32 << 20
_UNLIMITED = 2**31 - 1


def parse_json_document(text: ColumnOrName) -> Column:
    """Parse exactly one JSON value; null if invalid. Access the result with :meth:`Json.document`.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash as a sentinel, which must be parsed as the second element.
    Valid JSON that is too deep or too large for a variant fails the job instead of becoming null.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    parsed = F.coalesce(F.try_parse_json(wrapped), _parse_with_relaxed_limits(wrapped))
    verified = F.filter(
        F.array(parsed), lambda x: Json(x)[1].cast("bigint") == sentinel
    )
    return F.get(verified, 0)


def _parse_with_relaxed_limits(text: Column) -> Column:
    """Retry rejected text with ``from_json``, the only parser with configurable limits."""
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"ended":true}'))

    def parse_field(name: str, data_type: str, max_depth: int) -> Column:
        options = {
            "maxNestingDepth": str(max_depth),
            "maxStringLen": str(_UNLIMITED),
            "maxNumLen": str(_UNLIMITED),
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
        }
        return F.from_json(wrapped, f"{name} {data_type}", options)[name]

    # Reading only the trailing field validates the value's syntax without materializing it.
    is_valid, within_depth = (
        parse_field("ended", "boolean", limit)
        for limit in (_UNLIMITED, MAX_NESTING_DEPTH)
    )
    exceeds_limits = F.isnull(within_depth) | (F.octet_length(text) > _MAX_SAFE_BYTES)
    message = "valid JSON of %d bytes is too deep or too large to be held; it begins %s"
    limit_error = F.raise_error(
        F.format_string(message, F.octet_length(text), text.substr(2, 200))
    )
    parsed = F.coalesce(
        parse_field("value", "variant", MAX_NESTING_DEPTH),
        F.when(exceeds_limits, limit_error),
    )
    return F.when(is_valid, parsed)


@dataclass(frozen=True, eq=False)
class Json:
    """A JSON path into a variant column, such as ``Json(node)["Rows"]["Row"]``.

    Extracting part of a variant copies it, so the predicates below inspect the value in place.
    They never return null.
    """

    root: Column
    path: str = "$"
    computed_prefix: Column | None = None

    @classmethod
    def document(cls, parsed: ColumnOrName) -> "Json":
        """Return the root of a document parsed by :func:`parse_json_document`."""
        return cls(as_column(parsed), "$[0]")

    def __getitem__(self, step: str | int) -> "Json":
        if isinstance(step, int):
            return replace(self, path=f"{self.path}[{step}]")
        return replace(
            self, path=self.path + (f".{step}" if step.isalnum() else f'["{step}"]')
        )

    def follow(self, subpath: Column) -> "Json":
        """Extend the path with a subpath computed per row, such as ``.Line[3]``."""
        return Json(self.root, "", F.concat(F.lit(self._full_path()), subpath))

    def cast(self, data_type: str) -> Column:
        """Cast the value to ``data_type``; null if it is missing or the cast fails."""
        return F.try_variant_get(self.root, self._full_path(), data_type)

    def items(self) -> Column:
        """Return the elements of an array as variants; null for other types."""
        return self.cast("array<variant>")

    def outline(self) -> Column:
        """Map an array's objects to empty structs and other elements to null; null if no array."""
        return self.cast("array<struct<>>")

    def exists(self) -> Column:
        """Check whether the path exists. A key with a JSON null value counts as existing."""
        return self.is_object() | F.isnotnull(self.cast("variant"))

    def is_object(self) -> Column:
        """Check whether the value is a JSON object."""
        return F.isnotnull(self.cast("struct<>"))

    def is_list(self) -> Column:
        """Check whether the value is a JSON array."""
        return F.isnotnull(self.outline())

    def is_string(self) -> Column:
        """Check whether the value is a JSON string."""
        return self._spark_type().eqNullSafe("STRING")

    def is_filled(self) -> Column:
        """Check whether the value is truthy: not missing, null, ``""``, 0, false or empty."""
        text = F.coalesce(self.cast("string"), F.lit(""))
        return F.when(text.isin(*FALSY_LITERALS), self.is_string()).otherwise(
            text != ""
        )

    def type_name(self) -> Column:
        """Return an existing value's JSON type: array, boolean, null, number, object or string."""
        return (
            F.when(self.is_object(), "object")
            .when(self.is_list(), "array")
            .otherwise(
                F.coalesce(
                    map_values(self._spark_type(), _SCALAR_TYPES), F.lit("number")
                )
            )
        )

    def text(self) -> Column:
        """Return the value of a JSON string; null for other types."""
        return F.when(self.is_string(), self.cast("string"))

    def amount(self) -> Column:
        """Return the value of a JSON number rounded to cents; null for other types."""
        return F.when(~self._spark_type().isin("STRING", "BOOLEAN"), self.cast(AMOUNT))

    def instant(self) -> Column:
        """Parse a JSON string as a timestamp; null if invalid."""
        return parse_instant(self.cast("string"))

    def _spark_type(self) -> Column:
        return F.schema_of_variant(self.cast("variant"))

    def _full_path(self) -> Column | str:
        if self.computed_prefix is None:
            return self.path
        return F.concat(self.computed_prefix, F.lit(self.path))
