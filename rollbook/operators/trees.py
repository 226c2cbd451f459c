"""Flatten JSON trees of any depth into rows."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.functions.json import is_object

_NODE_COLUMNS = "path string, depth int, node_id string, parent_id string, is_leaf boolean, descendants bigint"
_NODES_PER_BATCH = 10_000
_JSON_TOKEN = re.compile(r'"(?:[^"\\]|\\.)*+"|[\[\]{}]|[^\s,:\[\]{}]+')


def flatten_tree(
    trees: DataFrame, key_column: str, tree_column: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Return one row per node of the JSON trees in ``tree_column``, whose nodes nest under ``children``.

    Each row has the tree's ``key_column`` and the node's ``path`` (e.g. 1.3.2), ``depth``, ``node_id``, ``parent_id``,
    number of ``descendants`` and ``fields`` as strings. ``is_leaf`` marks a node without a children field.
    Malformed JSON produces no rows.

    Spark has no recursive types, and exploding one level per job would repeatedly parse deep trees, so
    each tree is traversed once in the task that reads it.
    """
    schema = StructType.fromDDL(
        ", ".join(
            [_NODE_COLUMNS, *(f"{name} string" for name in (key_column, *fields))]
        )
    )
    arrow_schema = to_arrow_schema(schema)

    # These functions are nested so that they are serialized with the task and executors need not import this package.
    def to_string(value: object) -> str | None:
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    def walk_tree(tree_key: str, root: dict) -> list[dict]:
        rows, edges, stack = [], [], [(root, "1", None)]
        while stack:
            node, path, parent = stack.pop()
            children = node.get("children")
            row = {name: to_string(node.get(name)) for name in fields} | {
                key_column: tree_key,
                "path": path,
                "depth": parent["depth"] + 1 if parent else 0,
                "node_id": to_string(node.get("identifier")),
                "parent_id": parent["node_id"] if parent else None,
                "is_leaf": children is None,
                "descendants": 0,
            }
            rows.append(row)
            if parent:
                edges.append((parent, row))
            for position, child in enumerate(
                children if isinstance(children, list) else [], 1
            ):
                if isinstance(child, dict):
                    stack.append((child, f"{path}.{position}", row))
        for parent, child in reversed(edges):
            parent["descendants"] += child["descendants"] + 1
        return rows

    def parse_json_iteratively(text: str) -> dict:
        """Parse valid JSON without recursion."""
        stack = [[]]
        for token in _JSON_TOKEN.findall(text):
            if token in ("{", "["):
                stack.append([])
            elif token in ("}", "]"):
                items = stack.pop()
                stack[-1].append(
                    items
                    if token == "]"
                    else dict(zip(items[::2], items[1::2], strict=True))
                )
            else:
                stack[-1].append(json.loads(token))
        return stack[0][0]

    def parse_json(text: str) -> dict:
        try:
            return json.loads(text)
        except RecursionError:
            return parse_json_iteratively(text)

    def iter_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for record in batch.to_pylist():
                with suppress(ValueError):
                    yield from walk_tree(
                        record[key_column], parse_json(record[tree_column])
                    )

    def flatten_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = iter_nodes(batches)
        while rows := list(islice(nodes, _NODES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return (
        trees.select(key_column, tree_column)
        .where(is_object(tree_column))
        .mapInArrow(flatten_batches, schema)
    )
