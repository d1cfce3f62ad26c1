"""Inventory of the JSON key paths present in payloads, to spot schema drift."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.hashing import parse_payload
from quotelake.session import checkpoint_root

# A merged type that hides the keys inside it (arrays whose elements differ in type).
OPAQUE_TYPE = "VARIANT"


def key_paths(responses: DataFrame, body: str = "body", time_col: str = "received_at") -> DataFrame:
    """One row per distinct key path: responses holding it, first and last seen.

    A path joins object keys from the root with '.', and writes '[]' after
    a key whose value is an array whose elements are searched (array
    positions are not distinguished). Keys with a null value count.

    Spark parses each body once and infers its type (``schema_of_variant``,
    which merges the elements of an array). Responses are counted per type,
    and a small vectorised function lists the paths of each distinct type.
    Only when the type hides keys (an array mixing objects with other values
    merges to ``VARIANT``) does the function receive the body and walk it.
    """
    checkpoint_root(responses.sparkSession)
    payload = parse_payload(body)
    kind = F.schema_of_variant(payload)
    typed = responses.select(F.col(time_col).alias("_t"), kind.alias("_type"), F.when(
        kind.contains(OPAQUE_TYPE), F.col(body)).alias("_body")).where("_type IS NOT NULL").checkpoint()
    per_type = typed.where("_body IS NULL").groupBy("_type").agg(
        F.count("*").alias("n"), F.min("_t").alias("first"), F.max("_t").alias("last"),
        F.lit(None).cast("string").alias("_body"))
    opaque = typed.where("_body IS NOT NULL").select(
        "_type", F.lit(1).cast("bigint").alias("n"), F.col("_t").alias("first"), F.col("_t").alias("last"), "_body")
    listed = per_type.unionByName(opaque).select("n", "first", "last", _paths_function()("_type", "_body").alias("_paths"))
    return listed.select("n", "first", "last", F.explode(F.array_distinct("_paths")).alias("path")).groupBy("path").agg(
        F.sum("n").alias("responses"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


def _paths_function():
    """Vectorised key-path lister that python workers run without importing this package."""
    import json

    def from_value(value, prefix, out):
        if isinstance(value, dict):
            for k, v in value.items():
                p = k if prefix == "" else f"{prefix}.{k}"
                out.add(p + "[]" if isinstance(v, list) else p)
                from_value(v, p, out)
        elif isinstance(value, list):
            for v in value:
                from_value(v, prefix + "[]", out)

    def from_type(text):
        # Type strings look like OBJECT<a: BIGINT, `b c`: ARRAY<OBJECT<x: VOID>>>.
        pos = 0

        def parse_type():
            nonlocal pos
            if text.startswith("OBJECT<", pos):
                pos += len("OBJECT<")
                fields = []
                while text[pos] != ">":
                    name = parse_name()
                    pos += 2  # ": "
                    fields.append((name, parse_type()))
                    if text.startswith(", ", pos):
                        pos += 2
                pos += 1
                return ("object", fields)
            if text.startswith("ARRAY<", pos):
                pos += len("ARRAY<")
                element = parse_type()
                pos += 1
                return ("array", element)
            depth = 0
            start = pos
            while pos < len(text) and (depth > 0 or text[pos] not in ",>"):
                depth += {"(": 1, ")": -1}.get(text[pos], 0)
                pos += 1
            return ("scalar", text[start:pos])

        def parse_name():
            nonlocal pos
            if text[pos] == "`":
                pos += 1
                chars = []
                while True:
                    if text[pos] == "`" and text.startswith("``", pos):
                        chars.append("`")
                        pos += 2
                    elif text[pos] == "`":
                        pos += 1
                        return "".join(chars)
                    else:
                        chars.append(text[pos])
                        pos += 1
            end = text.index(":", pos)
            name = text[pos:end]
            pos = end
            return name

        def walk(node, prefix, out):
            kind, inner = node
            if kind == "object":
                for name, child in inner:
                    p = name if prefix == "" else f"{prefix}.{name}"
                    out.add(p + "[]" if child[0] == "array" else p)
                    walk(child, p, out)
            elif kind == "array":
                walk(inner, prefix + "[]", out)

        out = set()
        walk(parse_type(), "", out)
        return out

    def paths(types: pd.Series, bodies: pd.Series) -> pd.Series:
        result = []
        for type_text, body_text in zip(types, bodies):
            found = set()
            if body_text is not None and not (isinstance(body_text, float)):
                from_value(json.loads(body_text), "", found)
            else:
                found = from_type(type_text)
            result.append(sorted(found))
        return pd.Series(result)

    return F.pandas_udf(paths, "array<string>")
