"""Strict JSON parsing that accepts only complete, standard objects and never coerces types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from skyledger.schemas import BOOLEAN, STRING, struct

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}

# Spark ignores trailing content after the first JSON value. To detect it, parse the input as the
# first element of an array and accept it only if the second element is this sentinel.
_END_SENTINEL = "__end_of_text"


def with_json(
    df: DataFrame, output_col: str, text: Column, schema: StructType
) -> DataFrame:
    """Parse `text` with `schema` into `output_col`.

    The result is null unless `text` is a JSON object, and fields with mismatched types are null.
    Spark marks both type mismatches and syntax errors as corrupt records, so only those rows are
    parsed a second time to distinguish the two.
    """
    envelope = F.concat(F.lit('{"items":'), _append_sentinel(text), F.lit("}"))
    items_type = ArrayType(struct(schema, **{_END_SENTINEL: BOOLEAN}))
    parsed = F.from_json(envelope, struct(items=items_type, flawed=STRING), _OPTIONS)

    payload, sentinel = (F.get(f"{output_col}.items", index) for index in (0, 1))
    corrupt_record = F.col(f"{output_col}.flawed")
    is_valid = sentinel[_END_SENTINEL] & (
        corrupt_record.isNull() | F.try_parse_json(corrupt_record).isNotNull()
    )
    return df.withColumn(output_col, parsed).withColumn(
        output_col, F.when(is_valid, payload)
    )


def with_json_variant(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse `text` of unknown schema into a variant column. Invalid JSON yields null."""
    is_valid = F.try_variant_get(output_col, f"$[1].{_END_SENTINEL}", "boolean")
    payload = F.when(is_valid, F.variant_get(output_col, "$[0]", "variant"))
    return df.withColumn(
        output_col, F.try_parse_json(_append_sentinel(text))
    ).withColumn(output_col, payload)


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Return a variant's value if it is an integer literal, otherwise null.

    Numbers written with a decimal point, exponent or quotes are not accepted.
    """
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def is_integer_at(text: Column, path: str) -> Column:
    """Check for an integer of any size at a dotted JSON `path`. Parses `text` twice."""
    matches_integer = F.get_json_object(text, f"$.{path}").rlike(r"\A-?\d+\z")
    value = F.try_variant_get(F.try_parse_json(text), f"$.{path}", "variant")
    return matches_integer & (json_type(value) == "number")


def json_members(value: Column) -> Column:
    """Return a variant's fields as a map if it is a JSON object, otherwise null."""
    return value.try_cast("map<string, variant>")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: object, array, string, boolean, null or number."""
    sql_to_json = {
        "OBJECT": "object",
        "ARRAY": "array",
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
    }
    lookup = F.map_from_arrays(
        F.lit(list(sql_to_json)), F.lit(list(sql_to_json.values()))
    )
    sql_type = F.coalesce(
        F.substring_index(F.schema_of_variant(value), "<", 1), F.lit("VOID")
    )
    return F.coalesce(F.try_element_at(lookup, sql_type), F.lit("number"))


def _append_sentinel(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":true}}]'))
