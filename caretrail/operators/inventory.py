"""Discover the fields of JSON payloads without a predefined schema, to track schema drift."""

import json
import struct
from collections.abc import Iterator
from hashlib import blake2b
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    inline,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    md5,
    posexplode,
    sha2,
    sort_array,
    substring,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from caretrail.functions.measures import percent
from caretrail.operators.changelog import CHANGE_ORDER, DOCUMENT_NAME_COL, is_deletion
from caretrail.operators.skew import lookup_join
from caretrail.sources.workspace import stage

ROOT_PATH = "$"

# Each task clears its cache of already emitted shapes once it exceeds this size.
MAX_KNOWN_SHAPES = 200_000

# A document's shapes are merged in chunks of this size, so that no single row has to collect them all.
SHAPES_PER_PIECE = 256

_JSON_TYPES = {
    dict: "OBJECT",
    list: "ARRAY",
    str: "STRING",
    float: "NUMBER",
    bool: "BOOLEAN",
    type(None): "NULL",
}
_FIELDS_TYPE = pa.list_(
    pa.struct(
        {"json_path": pa.string(), "json_type": pa.string(), "occurrences": pa.int64()}
    )
)
_SHAPE_TYPE = pa.struct(
    {"id": pa.struct({"high": pa.int64(), "low": pa.int64()}), "fields": _FIELDS_TYPE}
)
_PATH_TYPE_COLUMNS = ("json_path", "json_type")
_FIELD_KEY = ("collection", "field_id")


def payload_shape(payload: Column) -> Column:
    """Infer a payload's shape: its ``fields`` (``json_path``, ``json_type``, ``occurrences``) and their hash ``id``.

    Paths use ``.name`` for object members and ``[]`` for each array level, and the root is included. For
    duplicate keys, the last value is used. Anything other than a complete JSON object gets a null id. Within
    a task, ``fields`` is normally populated only for the first payload with a given id.

    Parsing runs in Python because Spark's parsers either require a schema or cannot distinguish ``7`` from ``"7"``.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is no JSON")

    def sanitize_key(name: str) -> str:
        """Replace lone surrogates, which JSON escapes can produce but UTF-8 cannot encode."""
        return name.encode(errors="replace").decode()

    def extract_fields(
        text: str | None, decoder: json.JSONDecoder
    ) -> list[tuple[str, str, int]] | None:
        try:
            root = decoder.decode(text or "null")
        except (ValueError, RecursionError):
            return None
        if not isinstance(root, dict):
            return None
        field_counts, stack = {}, [(ROOT_PATH, root)]
        while stack:
            path, value = stack.pop()
            json_type = _JSON_TYPES[type(value)]
            field_counts[path, json_type] = field_counts.get((path, json_type), 0) + 1
            if json_type == "OBJECT":
                for name, child in value.items():
                    stack.append(
                        (
                            f"{path}.{name if name.isascii() else sanitize_key(name)}",
                            child,
                        )
                    )
            elif json_type == "ARRAY":
                for element in value:
                    stack.append((f"{path}[]", element))
        return sorted(
            [
                (path, json_type, occurrences)
                for (path, json_type), occurrences in field_counts.items()
            ]
        )

    @arrow_udf(
        "struct<id: struct<high: long, low: long>,"
        " fields: array<struct<json_path: string, json_type: string, occurrences: long>>>"
    )
    def infer_shapes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = set()
        decoder = json.JSONDecoder(parse_int=float, parse_constant=reject_constant)
        for batch in batches:
            shapes = []
            for text in batch:
                fields = extract_fields(text.as_py(), decoder)
                digest = fields and struct.unpack(
                    "<qq", blake2b(json.dumps(fields).encode(), digest_size=16).digest()
                )
                shapes.append((digest, None if digest in seen else fields))
                seen.add(digest)
            yield pa.array(shapes, _SHAPE_TYPE)
            if len(seen) > MAX_KNOWN_SHAPES:
                seen.clear()

    return infer_shapes(make_valid_utf8(payload))


def payload_inventory(changes: DataFrame) -> DataFrame:
    """Count values, versions and documents per ``collection``, path and type, with first and last seen timestamps.

    ``changes`` are envelope rows with ``collection`` and ``is_stored``. Versions are deduplicated, preferring
    stored rows to changelog rows. Deletions and unparseable versions are excluded.

    Versions and documents are aggregated by shape id first, and only those counts are exploded by path.
    Long document names are replaced by hashes as wide as a shape id, and each path and type by a numeric id,
    so that tasks do not sort or hash path strings once per shape.
    """
    shape = payload_shape(when(~is_deletion(), col("json_data"))).alias("shape")
    name_hash = unhex(substring(sha2(DOCUMENT_NAME_COL, 256), 1, 32)).alias(
        DOCUMENT_NAME_COL
    )
    parsed = stage(
        changes.select("collection", name_hash, *CHANGE_ORDER, "is_stored", shape),
        "payload-shapes",
    )
    shapes, field_lookup = _assign_field_ids(
        stage(parsed.select("shape.*").filter(isnotnull("fields")), "spelled-shapes")
    )
    # Aggregate the id as two longs, because a struct would force a sort-based aggregation.
    id_parts = (
        max_by(f"shape.id.{part}", "is_stored").alias(part) for part in ("high", "low")
    )
    versions = (
        parsed.groupBy("collection", DOCUMENT_NAME_COL, *CHANGE_ORDER)
        .agg(*id_parts)
        .dropna(subset="high")
    )
    versions = versions.select(
        "collection",
        DOCUMENT_NAME_COL,
        "changed_at",
        F.struct("high", "low").alias("id"),
    )

    shape_stats = versions.groupBy("collection", "id").agg(
        F.count("*").alias("versions"),
        F.min("changed_at").alias("first_seen_at"),
        F.max("changed_at").alias("last_seen_at"),
    )
    exploded_fields = inline(arrays_zip("fields.ids", "fields.occurrences")).alias(
        "field_id", "occurrences"
    )
    shape_fields = shape_stats.join(shapes, "id").select(
        *shape_stats.columns, exploded_fields
    )
    field_stats = shape_fields.groupBy(*_FIELD_KEY).agg(
        F.sum(col("occurrences") * col("versions")).alias("occurrences"),
        F.sum("versions").alias("versions"),
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
    )
    fields = field_stats.join(
        _count_documents_per_field(versions, shapes), list(_FIELD_KEY)
    ).join(field_lookup, "field_id")
    fields = fields.select(
        "collection",
        *_PATH_TYPE_COLUMNS,
        "occurrences",
        "versions",
        "documents",
        "first_seen_at",
        "last_seen_at",
    )
    fields = stage(fields, "fields")

    is_root = col("json_path") == ROOT_PATH
    totals = fields.filter(is_root).select(
        "collection", col("versions").alias("all_versions")
    )
    fields_with_totals = lookup_join(
        fields.filter(~is_root), totals, "collection", ["json_path"]
    )
    return fields_with_totals.select(
        *fields.columns, percent("versions", "all_versions").alias("coverage_pct")
    )


def _field_id(seed: int, *name: Column | str) -> Column:
    return xxhash64(lit(seed), *name)


def _assign_field_ids(raw_shapes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return distinct shapes with field ``ids`` and ``occurrences``, and a path and type lookup by ``field_id``.

    Field ids are hashes computed with the first seed that produces no collisions. Both tables compress so well
    that Spark badly underestimates their size, so merge hints prevent them from being broadcast.
    """
    distinct_fields = stage(
        raw_shapes.select(inline("fields")).select(*_PATH_TYPE_COLUMNS).distinct(),
        "field-names",
    )
    for seed in count():
        field_lookup = distinct_fields.withColumn(
            "field_id", _field_id(seed, *_PATH_TYPE_COLUMNS)
        )
        if field_lookup.groupBy("field_id").count().filter(col("count") > 1).isEmpty():
            break
    field_ids = transform(
        "fields",
        lambda field: _field_id(
            seed, *(field[column] for column in _PATH_TYPE_COLUMNS)
        ),
    )
    fields = F.struct(
        field_ids.alias("ids"),
        col("fields.occurrences").cast("array<int>").alias("occurrences"),
    )
    # Repartition first: few shapes repeat within a task, so sorting them before the shuffle would waste memory.
    shapes = (
        raw_shapes.select("id", fields.alias("fields"))
        .repartition("id")
        .dropDuplicates(["id"])
    )
    return shapes.hint("merge"), field_lookup.hint("merge")


def _count_documents_per_field(versions: DataFrame, shapes: DataFrame) -> DataFrame:
    """Count documents per field. Documents with the same set of shapes share their fields, so are counted together."""
    per_document = versions.groupBy("collection", DOCUMENT_NAME_COL).agg(
        sort_array(collect_set("id")).alias("ids")
    )
    set_counts = per_document.groupBy("collection", "ids").agg(
        F.count("*").alias("documents")
    )
    set_columns = ["collection", "set_id", "documents"]
    shape_sets = set_counts.withColumn("set_id", unhex(md5(to_json("ids"))))
    members = shape_sets.select(*set_columns, posexplode("ids").alias("place", "id"))
    chunk_id = floor(col("place") / SHAPES_PER_PIECE).alias("piece")
    member_fields = members.join(shapes, "id").select(
        *set_columns, chunk_id, col("fields.ids").alias("field_ids")
    )
    # Merge each set's field ids as arrays to avoid shuffling or buffering one row per set and field.
    merged_ids = array_distinct(flatten(collect_list("field_ids"))).alias("field_ids")
    set_fields = (
        member_fields.groupBy(*set_columns, "piece")
        .agg(merged_ids)
        .groupBy(*set_columns)
        .agg(merged_ids)
    )
    exploded = set_fields.select(
        "collection", "documents", explode("field_ids").alias("field_id")
    )
    return exploded.groupBy(*_FIELD_KEY).agg(F.sum("documents").alias("documents"))
