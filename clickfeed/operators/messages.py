"""Message building for the feeds: keys, JSON values, contract checks, framing,
publishing and delivery audits.  Each step is a DataFrame-to-DataFrame transform
made of built-in expressions, so it runs inside the executors, in batch or stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfeed.operators.ordering import rank_within_groups

# Spark's variant type names for each JSON Schema type of a contract.
_JSON_TYPES = {
    "string": ["STRING"],
    "number": ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL"],
    "integer": ["BIGINT", "INT", "SMALLINT", "TINYINT"],
    "boolean": ["BOOLEAN"],
    "object": ["OBJECT"],
    "array": ["ARRAY"],
    "null": ["VOID"],
}

# Canonical lower-case version-4 UUID text.
UUID4_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$"

# A JSON-style decimal literal: optional sign, digits, optional fraction and exponent.
DECIMAL_LITERAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def encode_json(fields: list[str | Column]) -> Column:
    """One JSON object of ``fields`` in the given order, null fields written as null."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def random_key() -> Column:
    """A fresh random UUID per row, as canonical lower-case text."""
    return F.expr("uuid()")


def frame(json: Column, schema_id: int) -> Column:
    """The wire frame: byte 0, the schema id as 4 big-endian bytes, then UTF-8 JSON."""
    if not 0 <= schema_id < 2 ** 32:
        raise ValueError("schema id must fit in 4 unsigned bytes")
    header = F.unhex(F.lit(f"00{schema_id:08X}"))
    return F.concat(header, F.encode(json, "UTF-8"))


def unframe(framed: Column) -> tuple[Column, Column, Column]:
    """Split a framed value into (header hex, payload text, total length in bytes)."""
    return (F.hex(F.substring(framed, 1, 5)),
            F.decode(F.substring(framed, 6, 2 ** 31 - 1), "UTF-8"),
            F.octet_length(framed))


def _type_of(v: Column) -> Column:
    """Spark's variant type name of ``v`` without parameters ('DECIMAL(3,1)' -> 'DECIMAL')."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def contract_violations(payload: Column, contract: dict) -> Column:
    """Names of the contract fields a JSON payload violates (empty when valid).

    A required field must be present (JSON null counts as present).  A declared
    field, when present, must have one of its allowed JSON types.  Undeclared fields
    pass.  A payload that is not a JSON object violates '$'.  As one Column the
    payload is parsed once per field; over a DataFrame use ``with_contract_violations``,
    which parses it once per row.
    """
    v = F.try_parse_json(payload)
    is_object = F.coalesce(_type_of(v) == "OBJECT", F.lit(False))
    required = set(contract.get("required", []))
    checks = []
    for name, kinds in contract["properties"].items():
        value = F.try_variant_get(v, f"$['{name}']", "variant")
        allowed = [t for k in kinds for t in _JSON_TYPES[k]]
        present = value.isNotNull()
        ok = F.when(present, _type_of(value).isin(*allowed)).otherwise(F.lit(name not in required))
        checks.append(F.when(~ok, F.lit(name)))
    return F.when(~is_object, F.array(F.lit("$"))).otherwise(
        F.filter(F.array(*checks), lambda x: x.isNotNull()))


def with_contract_violations(df: DataFrame, payload: str, contract: dict,
                             name: str = "violations") -> DataFrame:
    """Add ``name``: the contract fields each JSON payload violates (empty when valid).

    Same rules as ``contract_violations``, written as a DataFrame transform so the
    payload is parsed once per row (into its own column) and each field's type is
    read once, however many fields the contract declares.
    """
    required = set(contract.get("required", []))
    fields = list(contract["properties"])
    parsed = df.withColumn("_payload", F.try_parse_json(F.col(payload)))
    kinds = parsed.select(
        "*", _type_of(F.col("_payload")).alias("_root"),
        *[_type_of(F.try_variant_get(F.col("_payload"), f"$['{f}']", "variant")).alias(f"_k{i}")
          for i, f in enumerate(fields)])
    checks = []
    for i, f in enumerate(fields):
        kind = F.col(f"_k{i}")
        allowed = [t for k in contract["properties"][f] for t in _JSON_TYPES[k]]
        ok = F.when(kind.isNotNull(), kind.isin(*allowed)).otherwise(F.lit(f not in required))
        checks.append(F.when(~ok, F.lit(f)))
    is_object = F.coalesce(F.col("_root") == "OBJECT", F.lit(False))
    out = kinds.withColumn(name, F.when(~is_object, F.array(F.lit("$"))).otherwise(
        F.filter(F.array(*checks), lambda x: x.isNotNull())))
    return out.drop("_payload", "_root", *[f"_k{i}" for i in range(len(fields))])


# Spark types that satisfy each JSON Schema type when a message is built from columns.
_SPARK_TYPES = {
    "string": ("string",),
    "number": ("bigint", "int", "smallint", "tinyint", "double", "float", "decimal"),
    "integer": ("bigint", "int", "smallint", "tinyint"),
    "boolean": ("boolean",),
    "object": ("map", "struct"),
    "array": ("array",),
}


def schema_violations(schema, contract: dict) -> list[str]:
    """Contract fields that a message schema cannot satisfy, checked once per plan.

    When a message is built from typed columns, each field's JSON type is fixed by
    its column type, so checking the schema is equivalent to checking every row,
    at no cost per row.  A required field must be a column; a declared column must
    have a type allowed by the contract (null is always representable).
    """
    types = {f.name: f.dataType.simpleString().split("(")[0].split("<")[0] for f in schema.fields}
    bad = [n for n in contract.get("required", []) if n not in types]
    for name, kinds in contract["properties"].items():
        if name in types:
            allowed = {t for k in kinds if k != "null" for t in _SPARK_TYPES[k]}
            if types[name] not in allowed and types[name] != "void":
                bad.append(name)
    return bad


def assert_schema_valid(df: DataFrame, fields: list[str], contract: dict) -> None:
    """Fail before anything runs if messages built from ``fields`` can break the contract."""
    bad = schema_violations(df.select(*fields).schema, contract)
    if bad:
        raise ValueError(f"message fields violate their contract: {bad}")


def number_from_text(text: Column) -> tuple[Column, Column]:
    """Convert a text cell destined for a JSON number.

    Returns (value as double, violation flag).  The cell is trimmed; null or empty
    gives a null value and no violation; a decimal literal gives its number; any
    other text is a violation with a null value.
    """
    t = F.trim(text, F.lit(" \t\n\r\f\u000b"))
    blank = text.isNull() | (t == "")
    literal = t.rlike(DECIMAL_LITERAL)
    value = F.when(~blank & literal, t.try_cast("double"))
    return value, ~blank & ~literal


def assert_valid(messages: DataFrame, violations: str = "violations") -> None:
    """Fail before anything is published if any message violates its contract."""
    bad = messages.where(F.size(violations) > 0).limit(1).count()
    if bad:
        sample = messages.where(F.size(violations) > 0).limit(5).collect()
        raise ValueError(f"messages violate their contract, e.g. {sample}")


def to_topic_records(messages: DataFrame, topic: str | Column, key: str = "key",
                     value: str = "framed", keep: tuple[str, ...] = ()) -> DataFrame:
    """The (topic, key, value) binary records a topic sink expects, followed by columns in ``keep``."""
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    return messages.select(topic_col.alias("topic"),
                           F.encode(F.col(key), "UTF-8").alias("key"),
                           F.col(value).cast("binary").alias("value"), *keep)


def publish(records: DataFrame, fmt: str = "kafka", options: dict | None = None,
            path: str | None = None, mode: str = "append") -> None:
    """Write (topic, key, value) records to a sink.

    With ``fmt="kafka"`` and the connector on the classpath, options carry the
    brokers and security settings; executors write in parallel, batching per task.
    Any other format (for example parquet) writes a topic log to ``path``.
    """
    writer = records.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode(mode).save(path)


def delivery_audit(sent: DataFrame, log: DataFrame) -> DataFrame:
    """Match sent messages to topic records, one to one.

    ``sent`` has position, topic, key (binary or text) and value (binary); ``log``
    has topic, key, value, partition and offset.  Messages are equal when topic, key
    (null-safe) and value bytes are equal; k identical sends need k records.  Each
    side is numbered inside its group of identical messages (spread over sub-groups,
    so one huge group does not land in one task) and the numbers are joined.
    Returns position, key (text), delivered, partition and offset.
    """
    group = ["topic", "key", "value"]
    # Values are compared by their SHA-256, so whole messages are never shuffled.
    sent, log = (side.withColumn("value", F.sha2("value", 256)) for side in (sent, log))
    s = rank_within_groups(sent.select("position", *group), group, ["position"], "_k")
    lg = rank_within_groups(log.select(*group, "partition", "offset"), group, ["offset"], "_k")
    records = lg.select(F.struct(*group).alias("_m"), F.col("_k").alias("_lk"),
                        "partition", "offset")
    matched = s.join(records, (F.struct(*group) == F.col("_m")) & (F.col("_k") == F.col("_lk")),
                     "left")
    return matched.select("position", F.col("key").cast("string").alias("key"),
                          F.col("_m").isNotNull().alias("delivered"),
                          F.col("partition").cast("int"), F.col("offset").cast("bigint"))


def store_delivery(audit: DataFrame, out_dir: str) -> None:
    """Keep a run's delivery report (``out_dir``/delivery) and totals (``out_dir``/delivery_totals)."""
    audit.write.parquet(f"{out_dir}/delivery")
    stored = audit.sparkSession.read.parquet(f"{out_dir}/delivery")
    audit_totals(stored).write.parquet(f"{out_dir}/delivery_totals")


def audit_totals(audit: DataFrame) -> DataFrame:
    """One row: sent, delivered and missing message counts."""
    return audit.agg(F.count(F.lit(1)).alias("sent"),
                     F.count(F.when(F.col("delivered"), 1)).alias("delivered"),
                     F.count(F.when(~F.col("delivered"), 1)).alias("missing"))
