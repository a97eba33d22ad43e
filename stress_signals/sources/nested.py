"""Record objects at any depth of JSON bodies, found where each body is read.

Parsed variants sort the keys of objects, so the walk reads the text itself to
keep document order. It runs in Arrow batches, one pass for each body, with a
stack of its own instead of recursion. Numbers keep the text that they have in
the body. A body that can't be read gives no records but a reason, never an error.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from json.encoder import encode_basestring

import pyarrow as pa
from pyspark.sql import DataFrame

KEYS = ("response_id", "entity_id", "request_id")
KEY_SCHEMA = "response_id bigint, entity_id bigint, request_id string"


class Number(str):
    """A number as the body writes it, whatever its size."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def json_text(value: object) -> str:
    """Compact JSON text of a parsed value."""
    if isinstance(value, dict):
        return "{" + ",".join([encode_basestring(k) + ":" + json_text(v) for k, v in value.items()]) + "}"
    if isinstance(value, list):
        return "[" + ",".join([json_text(v) for v in value]) + "]"
    if isinstance(value, Number):
        return value
    return encode_basestring(value) if isinstance(value, str) else json.dumps(value)


def shallow_text(record: dict) -> str:
    """A record whose members are all plain: numbers but zero, arrays and objects become strings of their text."""

    def plain(value: object) -> object:
        if isinstance(value, Number):
            return value if float(value) == 0 else str(value)
        return json_text(value) if isinstance(value, (dict, list)) else value

    return json_text({k: plain(v) for k, v in record.items()})


def walk_records(tree: object) -> Iterator[tuple[str, int, dict]]:
    """Path, depth and value of each record, in document order.

    The elements of a non-empty array of objects are records and come together;
    then every element is searched in turn.
    """
    stack = [("$", 0, tree)]
    while stack:
        path, depth, node = stack.pop()
        if isinstance(node, dict):
            below = [(f"{path}.{key}", depth + 1, value) for key, value in node.items()]
        else:
            below = [(f"{path}[{i}]", depth + 1, value) for i, value in enumerate(node)] if isinstance(node, list) else []
            if below and all(isinstance(value, dict) for value in node):
                yield from below
        stack += [x for x in reversed(below) if isinstance(x[2], (dict, list))]


def read_body(body: str | None, shallow: bool = False) -> tuple[list[tuple[str, int, str]], str | None]:
    """The records of a body with path, depth and JSON text, and the reason if it can't be read.

    Of a repeated key the last value counts.
    """
    write = shallow_text if shallow else json_text
    try:
        tree = json.loads(body or "", parse_int=Number, parse_float=Number, parse_constant=_no_constant)
        found = [(path, depth, write(record)) for path, depth, record in walk_records(tree)]
        for path, _, text in found:
            (path + text).encode()
    except RecursionError:
        return [], "body is nested too deeply"
    except UnicodeEncodeError:
        return [], "body has half a surrogate pair"
    except ValueError:
        return [], "body is not valid JSON"
    return found, None


def search_records(responses: DataFrame, shallow: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One row per record with its ``position`` in the body, its path, depth and compact JSON text.

    With ``shallow`` the text has plain members only, which any JSON parser reads.
    ``keep`` names further columns of the responses that the rows carry.
    """
    keys = [*KEYS, *keep]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, body in enumerate(batch["body"]):
                for position, record in enumerate(read_body(body.as_py(), shallow)[0]):
                    rows.append(row)
                    found.append((position, *record))
            columns = [batch[c].take(pa.array(rows, pa.int64())) for c in keys]
            values = zip(*found, strict=True) if found else ([], [], [], [])
            columns += [pa.array(list(v), t) for v, t in zip(values, (pa.int64(), pa.string(), pa.int32(), pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays(columns, [*keys, "position", "path", "depth", "record"])

    schema = responses.select(*keys).schema
    for name, kind in (("position", "long"), ("path", "string"), ("depth", "integer"), ("record", "string")):
        schema = schema.add(name, kind)
    return responses.select(*keys, "body").mapInArrow(search, schema)


def unreadable_bodies(responses: DataFrame) -> DataFrame:
    """The responses whose body the search gives up on, each with a ``reason``."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reasons = pa.array([read_body(body.as_py())[1] for body in batch["body"]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in KEYS), reasons], [*KEYS, "reason"]).filter(reasons.is_valid())

    return responses.select(*KEYS, "body").mapInArrow(judge, f"{KEY_SCHEMA}, reason string")
