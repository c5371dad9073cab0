"""Helpers for decoding the task tracker's custom fields, whose values can be arbitrary JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integers that overflow 64 bits are parsed as decimals with precision 19 or more and scale 0.
_INTEGER_TYPE_PATTERN = r"^(BIGINT|DECIMAL\((19|[23][0-9]),0\))$"


def get_custom_field(field_id: Column, fields_col: str = "custom_fields") -> Column:
    """Return the first ``(id, value)`` struct with this id, even if its value is null, or null if none matches."""
    return F.get(F.filter(fields_col, lambda field: field["id"] == field_id), 0)


def json_kind(value: Column) -> Column:
    """Return a variant's JSON type: null, object, array, string, boolean, integer or float."""
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return (
        F.when(
            spark_type.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), F.lower(spark_type)
        )
        .when(spark_type.rlike(_INTEGER_TYPE_PATTERN), "integer")
        .when(spark_type != "VOID", "float")
        .otherwise("null")
    )


def resolve_dropdown_label(
    value: Column, json_type: Column, option_ids: Column, option_names: Column
) -> Column:
    """Resolve a dropdown value to its option name, or null if it matches no option.

    The tracker sends an object with a name or an id, a bare id, or the option's zero-based index. So the
    integer ``1`` is an index, the string ``"1"`` is an id, and ``1.0`` is neither.
    """
    name = F.try_variant_get(value, "$.name", "variant")
    inline_name = F.when(
        F.schema_of_variant(name) == "STRING", F.nullif(name.cast("string"), F.lit(""))
    )
    option_id = F.when(json_type == "string", value.cast("string")).otherwise(
        F.try_variant_get(value, "$.id", "string")
    )
    option_index = F.when(
        json_type.isin("integer", "boolean"), F.try_variant_get(value, "$", "int")
    ).otherwise(F.array_position(option_ids, option_id).cast("int") - 1)
    return F.coalesce(inline_name, F.get(option_names, option_index))
