"""Profile every field path and JSON type in the raw lines to detect schema drift.

Each record is traversed as a variant, level by level, and only counts are shuffled. The rare record
nested deeper than ``_MAX_DEPTH`` falls back to a Python traversal, which has no depth limit.
"""

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    create_map,
    expr,
    lit,
    substring,
)

from gridrisk.operators.json_lines import with_json_value
from gridrisk.plans.cleaning import filter_data_lines
from gridrisk.session import materialize, runs_in_tasks

_MAX_DEPTH = 6

# Maps the first character of a value to its JSON type. Any other character indicates a number.
_JSON_TYPES_BY_PREFIX = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "N": "null",
}
_JSON_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[][{}]|[^][{}",:\s]+')
_FIELD_COUNT_SCHEMA = "source string, landed_at timestamp, field string, occurrences bigint, records bigint"

# Each level is an array of the nodes at one depth, with their path, value, members and elements.
_NODE_SQL_TEMPLATE = """named_struct(
    'path', {path}, 'value', {value},
    'members', try_cast({value} AS map<string, variant>),
    'elements', try_cast({value} AS array<variant>)
)"""
_MEMBER_NODE_SQL = _NODE_SQL_TEMPLATE.format(
    path="concat_ws('.', node.path, member.key)", value="member.value"
)
_ELEMENT_NODE_SQL = _NODE_SQL_TEMPLATE.format(path="node.path || '[]'", value="element")
_CHILD_NODES_SQL = f"""coalesce(
    transform(map_entries(node.members), member -> {_MEMBER_NODE_SQL}),
    transform(node.elements, element -> {_ELEMENT_NODE_SQL}),
    array()
)"""
# A field is encoded as a one-character type prefix followed by its path.
_FIELD_SQL = """CASE
    WHEN node.members IS NOT NULL THEN '{'
    WHEN node.elements IS NOT NULL THEN '['
    ELSE coalesce(
        map('STRING', '"', 'BOOLEAN', 't', 'VOID', 'n')[nvl(schema_of_variant(node.value), 'VOID')],
        '0'
    )
END || node.path"""


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count values and records per source, path and JSON type, with first and last seen times.

    Paths separate object keys with '.' and use '[]' for array elements.
    """
    counts_df = materialize(count_fields(lines), "field-tallies")
    deeply_nested_df = counts_df.filter("is_whole_line")
    counts_df = counts_df.filter("NOT is_whole_line")
    counts_df = counts_df.drop("is_whole_line")
    if not deeply_nested_df.isEmpty():
        counts_df = counts_df.unionByName(
            deeply_nested_df.mapInArrow(
                _count_deeply_nested_fields, _FIELD_COUNT_SCHEMA
            )
        )
    type_map = create_map(
        *(lit(item) for pair in _JSON_TYPES_BY_PREFIX.items() for item in pair)
    )
    json_type = coalesce(type_map[substring("field", 1, 1)], lit("number")).alias(
        "json_type"
    )
    return counts_df.groupBy(
        "source", expr("substring(field, 2) AS path"), json_type
    ).agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("records").alias("records"),
        F.min("landed_at").alias("first_seen"),
        F.max("landed_at").alias("last_seen"),
    )


def count_fields(lines: DataFrame) -> DataFrame:
    """Count fields per source and landing time. Lines past the depth limit are emitted whole."""
    records = with_json_value(filter_data_lines(lines)).selectExpr(
        "*",
        f"array({_NODE_SQL_TEMPLATE.format(path='string(NULL)', value='value')}) AS level_0",
    )
    records = records.withColumn(
        "level_0", expr("filter(level_0, n -> n.members IS NOT NULL)")
    )
    for depth in range(_MAX_DEPTH + 1):
        children_sql = f"flatten(transform(level_{depth}, node -> {_CHILD_NODES_SQL}))"
        records = records.withColumn(f"level_{depth + 1}", expr(children_sql))
    nodes_sql = " || ".join(f"level_{depth}" for depth in range(1, _MAX_DEPTH + 1))
    exceeds_depth_sql = f"size(level_{_MAX_DEPTH + 1}) > 0"
    fields_sql = f"IF({exceeds_depth_sql}, array(raw_text), sort_array(transform({nodes_sql}, node -> {_FIELD_SQL})))"
    # The array is sorted, so a field that differs from its predecessor is a first occurrence.
    flagged_fields_sql = "transform(fields, (field, at) -> struct(field, NOT field <=> get(fields, at - 1)))"
    return (
        records.selectExpr(
            "*", f"{exceeds_depth_sql} AS is_whole_line", f"{fields_sql} AS fields"
        )
        .selectExpr("*", f"{flagged_fields_sql} AS marked")
        .selectExpr("*", "inline_outer(marked) AS (field, first)")
        .filter("field IS NOT NULL")
        .groupBy("source", "landed_at", "is_whole_line", "field")
        .agg(count("*").alias("occurrences"), count_if("first").alias("records"))
    )


@runs_in_tasks
def _count_deeply_nested_fields(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index, line in enumerate(
            batch.select(["field", "records"]).to_pylist()
        ):
            counts = Counter(_iter_field_paths(_parse_type_tree(line["field"])))
            output_batch = batch.select(["source", "landed_at"]).take(
                [row_index] * len(counts)
            )
            yield (
                output_batch.append_column("field", list(counts))
                .append_column(
                    "occurrences", [n * line["records"] for n in counts.values()]
                )
                .append_column("records", [line["records"]] * len(counts))
            )


def _parse_type_tree(text: str) -> dict:
    """Parse a valid JSON object iteratively, replacing each scalar with its type name."""
    root, key = [], None
    stack = [root]
    for token in _JSON_TOKEN_PATTERN.findall(text):
        parent = stack[-1]
        if token in "]}":
            stack.pop()
        elif isinstance(parent, dict) and key is None:
            # Escape sequences can produce lone surrogates, which UTF-8 cannot encode.
            key = json.loads(token).encode(errors="replace").decode()
        else:
            value = (
                {}
                if token == "{"
                else (
                    []
                    if token == "["
                    else _JSON_TYPES_BY_PREFIX.get(token[0], "number")
                )
            )
            if key is None:
                parent.append(value)
            else:
                parent[key], key = value, None
            if token in "[{":
                stack.append(value)
    return root[0]


def _iter_field_paths(record: dict) -> Iterator[str]:
    prefixes_by_type = {
        json_type: prefix for prefix, json_type in _JSON_TYPES_BY_PREFIX.items()
    }
    queue = list(record.items())
    for path, value in queue:
        if isinstance(value, dict):
            queue += [(f"{path}.{key}", member) for key, member in value.items()]
            yield "{" + path
        elif isinstance(value, list):
            queue += [(f"{path}[]", element) for element in value]
            yield "[" + path
        else:
            yield prefixes_by_type.get(value, "0") + path
