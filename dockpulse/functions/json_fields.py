"""Strict JSON parsing and validation using Spark's VARIANT type.

``from_json`` cannot distinguish a missing field from an explicit null, and it silently coerces types. Both matter for
feeds: defaults apply only to missing fields, and a type mismatch invalidates the whole file.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.functions import ColumnOrName, clock


def parse_document(body: ColumnOrName) -> Column:
    """Parse ``body`` as a VARIANT. Return null unless it is exactly one JSON value with no duplicate object keys.

    Spark's parser ignores anything after the first value. To detect trailing content, the body is wrapped in an array
    with its own hash appended as a sentinel. The sentinel is at index 1 only if nothing follows the value.
    """
    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(',"'), sentinel, F.lit('"]'))
    )
    validated = F.filter(
        F.array(wrapped),
        lambda parsed: F.try_variant_get(parsed, "$[1]", "string") == sentinel,
    )
    return F.try_variant_get(F.get(validated, 0), "$[0]", "variant")


def cast(value: Column, data_type: str) -> Column:
    """Cast a VARIANT to a Spark type, returning null if the cast fails."""
    return F.try_variant_get(value, "$", data_type)


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type name: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    type_names = {
        "VOI": "null",
        "BOO": "boolean",
        "STR": "string",
        "ARR": "array",
        "OBJ": "object",
    }
    prefix_map = F.create_map(
        *(F.lit(text) for pair in type_names.items() for text in pair)
    )
    return F.coalesce(
        F.try_element_at(prefix_map, F.substring(F.schema_of_variant(value), 1, 3)),
        F.lit("number"),
    )


def is_truthy(value: Column) -> Column:
    """Return false for missing, null, false, zero or empty values, and true otherwise (including the string "0")."""
    return F.coalesce(
        ~F.to_json(value).isin("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}"),
        F.lit(False),
    )


@dataclass(frozen=True)
class Field:
    """Schema of a scalar JSON field: its Spark type, default when missing, and nullability.

    Methods take the parent object as a struct of VARIANT fields; see ``variant_struct_type``.
    """

    name: str
    kind: str
    default: str | int | bool | None = None
    nullable: bool = True

    def is_present(self, parent: Column) -> Column:
        """Return whether the field is present, even as an explicit null."""
        return parent[self.name].isNotNull()

    def stated(self, parent: Column) -> Column:
        """Return the typed value without applying the default, or null if the field is missing or null."""
        if self.kind == "timestamp_ntz":
            return clock.parse_iso_timestamp(cast(parent[self.name], "string"))
        if self.kind == "int":
            # Extracting bigint, VARIANT's native integer type, avoids building a cast for each value.
            return cast(parent[self.name], "bigint").try_cast("int")
        return cast(parent[self.name], self.kind)

    def value(self, parent: Column) -> Column:
        """Return the typed value, or the default if the field is missing. Explicit nulls are preserved."""
        if self.default is None:
            return self.stated(parent)
        return F.when(self.is_present(parent), self.stated(parent)).otherwise(
            self.default
        )

    def is_valid(self, parent: Column) -> Column:
        """Return whether the field is missing, an allowed null, or of the expected type. The result is never null."""
        variant = parent[self.name]
        actual_type = F.schema_of_variant(variant)
        if self.kind in ("string", "boolean"):
            type_matches = actual_type == self.kind.upper()
        elif self.kind == "timestamp_ntz":
            type_matches = self.stated(parent).isNotNull()
        else:
            type_matches = F.substring(actual_type, 1, 6).isin(
                "BIGINT", "DECIMA", "DOUBLE"
            )
            if self.kind != "double":
                int_value = self.stated(parent)
                is_integral = type_matches & int_value.cast("double").eqNullSafe(
                    cast(variant, "double")
                )
                type_matches = F.when(
                    actual_type == "BIGINT", int_value.isNotNull()
                ).otherwise(is_integral)
        valid = variant.isNull() | type_matches
        return valid | F.is_variant_null(variant) if self.nullable else valid


def variant_struct_type(*field_names: str) -> str:
    """Build the DDL type for a struct of VARIANT fields. Casting to it yields SQL null for missing fields."""
    return "struct<" + ",".join(f"{name}:variant" for name in field_names) + ">"


def is_valid_object(parent: Column, fields: Sequence[Field]) -> Column:
    """Return whether a value cast to ``variant_struct_type`` is an object whose fields are all valid."""
    return reduce(
        and_, (field.is_valid(parent) for field in fields), parent.isNotNull()
    )


def select_without_inlining(*columns: Column) -> Column:
    """Project named columns through a single-row generator to block predicate pushdown.

    The optimizer inlines a projected expression into every filter that references it, which would reparse the document
    for each filter. Filters on a generator's output are not pushed down.
    """
    return F.inline(F.array(F.struct(*columns)))
