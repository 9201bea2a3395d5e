"""Decoding Avro values with Spark column expressions.

A decode is planned once from the schema catalog and runs as a chain of
projections, so it stays inside whole-stage code generation, needs no
shuffle and works the same on batch and streaming DataFrames.

For every writer schema the plan reads the body field by field: a varint is
matched on the hex of the next ten bytes, a string is its length then that
many bytes.  Each writer's columns only see rows framed with that writer
(the body is nulled for the others), so a row pays for one schema's work.
Then the writer record is resolved into the reader schema by Avro's rules:
fields matched by name, extras dropped, missing ones defaulted, numbers
promoted.  Bodies with arrays or maps go through ``nested`` instead.

Errors are names, never exceptions, checked in this order:

``bad_frame``
    empty, shorter than its header, or neither magic ``00`` nor ``C3 01``;
``unknown_schema``
    the frame names an id or fingerprint the catalog has no value schema for;
``incompatible_schema``
    the writer schema does not resolve to the reader schema, or is to be read
    as it is but contains itself, for which there is no Spark type;
``malformed_body``
    the body ends early, a varint runs past ten bytes, or a length or union
    index is invalid;
``trailing_bytes``
    bytes remain after the record.

A null value is a tombstone: no record and no error.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from framelake.functions import avro_schema
from framelake.functions.binary import sql_string, unzigzag_sql, utf8_text, varint_digits_sql, varint_from_digits_sql
from framelake.functions.defaults import default_column
from framelake.operators import framing, nested
from framelake.operators.catalog import SchemaCatalog

BAD_FRAME = "bad_frame"
UNKNOWN_SCHEMA = "unknown_schema"
INCOMPATIBLE_SCHEMA = "incompatible_schema"
MALFORMED_BODY = "malformed_body"
TRAILING_BYTES = "trailing_bytes"
ERROR_ORDER = (BAD_FRAME, UNKNOWN_SCHEMA, INCOMPATIBLE_SCHEMA, MALFORMED_BODY, TRAILING_BYTES)

# How the value is framed.
FRAMED = "framed"  # registry or single-object frame required
LENIENT = "lenient"  # frames where present, otherwise a bare body
SKIP_HEADER = "skip_header"  # drop five bytes unchecked, one fixed schema

_P = "__fl_"
KIND, WRITER, BODY, END, ERROR = (_P + n for n in ("kind", "writer", "body", "end", "error"))


class _Stages:
    """Columns added in dependency order; each level is one projection.

    A column is given as SQL text (parsed once by Spark) or as a Column.
    """

    def __init__(self):
        self.levels: list[dict[str, Column | str]] = []

    def put(self, level: int, name: str, col: Column | str) -> str:
        while len(self.levels) <= level:
            self.levels.append({})
        self.levels[level][name] = col
        return name

    def apply(self, df: DataFrame) -> DataFrame:
        for level in self.levels:
            if level:
                df = df.withColumns({n: F.expr(c) if isinstance(c, str) else c for n, c in level.items()})
        return df


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def _q(name: str) -> str:
    return f"`{name}`"


class _BodyReader:
    """Builds the column program, as SQL text, that reads one Avro value."""

    def __init__(self, stages: _Stages, strict_text: bool = False):
        self.s, self.strict_text = stages, strict_text

    def varint(self, tag: str, body: str, pos: str, level: int) -> tuple[str, str, int]:
        d = self.s.put(level, tag + "_d", varint_digits_sql(_q(body), _q(pos)))
        zz, nb = varint_from_digits_sql(_q(d))
        z = self.s.put(level + 1, tag + "_z", zz)
        n = self.s.put(level + 1, tag + "_n", nb)
        return z, n, level + 2

    def read(self, node: Any, tag: str, body: str, pos: str, level: int) -> tuple[str, str, int]:
        """Returns (value column, end position column, next free level)."""
        kind = avro_schema.type_name(node)
        s = self.s
        b, p = _q(body), _q(pos)
        if kind == "null":
            v = s.put(level, tag + "_v", "CAST(NULL AS STRING)")
            e = s.put(level, tag + "_e", p)
            return v, e, level + 1
        if kind in ("long", "int"):
            z, n, lv = self.varint(tag, body, pos, level)
            ok = f"{_q(n)} > 0"
            value = unzigzag_sql(_q(z))
            if kind == "int":
                ok = f"{ok} AND {_q(n)} <= 5 AND {value} BETWEEN {-(2**31)} AND {2**31 - 1}"
                value = f"CAST({value} AS INT)"
            logical = avro_schema.logical_type(node)
            if logical == "date":
                value = f"date_from_unix_date({value})"
            elif logical == "timestamp-millis":
                ok = f"{ok} AND {value} BETWEEN {-avro_schema.MOST_MILLIS} AND {avro_schema.MOST_MILLIS}"
                value = f"timestamp_millis({value})"
            elif logical == "timestamp-micros":
                value = f"timestamp_micros({value})"
            v = s.put(lv, tag + "_v", f"CASE WHEN {ok} THEN {value} END")
            e = s.put(lv, tag + "_e", f"CASE WHEN {ok} THEN {p} + {_q(n)} END")
            return v, e, lv + 1
        if kind in ("string", "bytes"):
            z, n, lv = self.varint(tag, body, pos, level)
            ln = s.put(lv, tag + "_l", unzigzag_sql(_q(z)))
            st = s.put(lv, tag + "_s", f"CASE WHEN {_q(n)} > 0 THEN {p} + {_q(n)} END")
            lv += 1
            ok = f"{_q(ln)} >= 0 AND {_q(ln)} <= octet_length({b}) - {_q(st)} + 1"
            raw = f"substr({b}, {_q(st)}, CAST({_q(ln)} AS INT))"
            if self.strict_text and kind == "string":
                ok = f"{ok} AND is_valid_utf8(CAST({raw} AS STRING))"
            value = f"make_valid_utf8(CAST({raw} AS STRING))" if kind == "string" else raw
            v = s.put(lv, tag + "_v", f"CASE WHEN {ok} THEN {value} END")
            e = s.put(lv, tag + "_e", f"CASE WHEN {ok} THEN {_q(st)} + CAST({_q(ln)} AS INT) END")
            return v, e, lv + 1
        if kind in ("float", "double"):
            size = 4 if kind == "float" else 8
            ok = f"octet_length({b}) - {p} + 1 >= {size}"
            bits = s.put(level, tag + "_bits", f"CASE WHEN {ok} THEN {_ieee_bits_sql(b, p, size)} END")
            v = s.put(level + 1, tag + "_v", _ieee_value_sql(_q(bits), kind))
            e = s.put(level + 1, tag + "_e", f"CASE WHEN {_q(bits)} IS NOT NULL THEN {p} + {size} END")
            return v, e, level + 2
        if kind == "boolean":
            byte = f"CAST(conv(hex(substr({b}, {p}, 1)), 16, 10) AS INT)"
            v = s.put(level, tag + "_v", f"{byte} = 1")
            e = s.put(level, tag + "_e", f"CASE WHEN {byte} IS NOT NULL THEN {p} + 1 END")
            return v, e, level + 1
        if kind == "fixed":
            size = int(node["size"])
            ok = f"octet_length({b}) - {p} + 1 >= {size}"
            v = s.put(level, tag + "_v", f"CASE WHEN {ok} THEN substr({b}, {p}, {size}) END")
            e = s.put(level, tag + "_e", f"CASE WHEN {ok} THEN {p} + {size} END")
            return v, e, level + 1
        if kind == "enum":
            symbols = node["symbols"]
            z, n, lv = self.varint(tag, body, pos, level)
            idx = unzigzag_sql(_q(z))
            ok = f"{_q(n)} > 0 AND {idx} BETWEEN 0 AND {len(symbols) - 1}"
            table = "array(" + ", ".join(sql_string(x) for x in symbols) + ")"
            v = s.put(lv, tag + "_v", f"CASE WHEN {ok} THEN element_at({table}, CAST({idx} + 1 AS INT)) END")
            e = s.put(lv, tag + "_e", f"CASE WHEN {ok} THEN {p} + {_q(n)} END")
            return v, e, lv + 1
        if kind == "union":
            return self._union(node, tag, body, pos, level)
        if kind == "record":
            values = []
            cur, lv = pos, level
            for j, f in enumerate(node["fields"]):
                v, cur, lv = self.read(f["type"], f"{tag}_{j}", body, cur, lv)
                values.append((f["name"], v))
            fields = ", ".join(f"{sql_string(name)}, {_q(v)}" for name, v in values)
            v = s.put(lv, tag + "_v", f"named_struct({fields})")
            e = s.put(lv, tag + "_e", _q(cur))
            return v, e, lv + 1
        raise NotImplementedError(
            f"Avro type {kind!r} is not decoded by column expressions; decode it with Spark's from_avro"
        )

    def _union(self, node: dict, tag: str, body: str, pos: str, level: int) -> tuple[str, str, int]:
        s = self.s
        branches = node["branches"]
        z, n, lv = self.varint(tag, body, pos, level)
        idx = unzigzag_sql(_q(z))
        ok = f"{_q(n)} > 0 AND {idx} BETWEEN 0 AND {len(branches) - 1}"
        i = s.put(lv, tag + "_i", f"CASE WHEN {ok} THEN {idx} END")
        p = s.put(lv, tag + "_p", f"CASE WHEN {ok} THEN {_q(pos)} + {_q(n)} END")
        lv += 1
        reads = []
        top = lv + 1
        for bi, branch in enumerate(branches):
            masked = s.put(lv, f"{tag}_b{bi}", f"CASE WHEN {_q(i)} = {bi} THEN {_q(body)} END")
            v, e, blv = self.read(branch, f"{tag}_u{bi}", masked, p, lv + 1)
            reads.append((bi, branch, v, e))
            top = max(top, blv)
        non_null = [(bi, v) for bi, br, v, _ in reads if avro_schema.type_name(br) != "null"]
        if len(non_null) == 1:
            b0, v0 = non_null[0]
            value = f"CASE WHEN {_q(i)} = {b0} THEN {_q(v0)} END"
        else:
            members = ", ".join(
                f"'member{k}', CASE WHEN {_q(i)} = {bi} THEN {_q(v)} END" for k, (bi, v) in enumerate(non_null)
            )
            value = f"named_struct({members})"
        end = "CASE " + " ".join(f"WHEN {_q(i)} = {bi} THEN {_q(e)}" for bi, _, _, e in reads) + " END"
        v = s.put(top, tag + "_v", value)
        e = s.put(top, tag + "_e", end)
        return v, e, top + 1


def _ieee_bits_sql(body: str, pos: str, size: int) -> str:
    """The little-endian IEEE 754 word at ``pos`` as a signed 64-bit integer."""
    hx = f"hex(substr({body}, {pos}, {size}))"
    big_endian = "concat(" + ", ".join(f"substr({hx}, {2 * i + 1}, 2)" for i in reversed(range(size))) + ")"
    return f"CAST(conv({big_endian}, 16, -10) AS BIGINT)"


def _ieee_value_sql(bits: str, kind: str) -> str:
    """SQL text turning IEEE 754 bits into the number, exactly: the
    significand and the power of two are each exact in a double."""
    if kind == "double":
        sign_bit, exp_bits, frac_bits, bias = 63, 11, 52, 1023
    else:
        sign_bit, exp_bits, frac_bits, bias = 31, 8, 23, 127
    exp_max = (1 << exp_bits) - 1
    exp = f"(shiftrightunsigned({bits}, {frac_bits}) & {exp_max}L)"
    frac = f"({bits} & {(1 << frac_bits) - 1}L)"
    magnitude = (
        f"CASE WHEN {exp} = {exp_max} THEN CASE WHEN {frac} = 0 THEN CAST('Infinity' AS DOUBLE) ELSE CAST('NaN' AS DOUBLE) END "
        f"WHEN {exp} = 0 THEN CAST({frac} AS DOUBLE) * power(2D, {1 - bias - frac_bits}) "
        f"ELSE (1D + CAST({frac} AS DOUBLE) / power(2D, {frac_bits})) * power(2D, {exp} - {bias}) END"
    )
    negative = f"(shiftrightunsigned({bits}, {sign_bit}) & 1L) = 1"
    value = f"CASE WHEN {negative} THEN -({magnitude}) ELSE {magnitude} END"
    if kind == "float":
        value = f"CAST({value} AS FLOAT)"
    return f"CASE WHEN {bits} IS NOT NULL THEN {value} END"


@dataclass
class Decoded:
    """A DataFrame carrying decode columns, with accessors for the results."""

    df: DataFrame
    catalog: SchemaCatalog
    reader: Any
    writer_fields: dict[int, dict[str, str]]  # writer id -> field name -> column
    value_col: str
    resolved: frozenset[int] = frozenset()  # writers whose columns are the reader's fields already

    @property
    def error(self) -> Column:
        return _c(ERROR)

    @property
    def writer_id(self) -> Column:
        return _c(WRITER)

    @property
    def frame(self) -> Column:
        return _c(KIND)

    @property
    def ok(self) -> Column:
        """Decoded without error (tombstones excluded)."""
        return _c(self.value_col).isNotNull() & self.error.isNull()

    def field(self, name: str, reader_id: int | None = None) -> Column:
        """A field of the record resolved into a static reader schema."""
        reader_id = self.reader if reader_id is None else reader_id
        if not isinstance(reader_id, int):
            raise ValueError("field() needs a static reader schema id")
        rnode = self.catalog.node(reader_id)
        rfield = next(f for f in rnode["fields"] if f["name"] == name)
        rtype = avro_schema.spark_type(rfield["type"])
        cases = None
        for w, cols in self.writer_fields.items():
            plan = avro_schema.resolve(self.catalog.node(w), rnode)
            if plan is None:
                continue
            fp = next(p for p in plan if p.name == name)
            if w in self.resolved:
                expr = _c(cols[name])
            elif fp.writer_index is None:
                expr = default_column(rfield["type"], fp.default)
            else:
                written = self.catalog.node(w)["fields"][fp.writer_index]
                expr = _promote(_c(cols[written["name"]]), written["type"], rfield["type"])
            cond = self.writer_id == w
            cases = F.when(cond, expr) if cases is None else cases.when(cond, expr)
        if cases is None:
            return F.lit(None).cast(rtype)
        return F.when(self.error.isNull(), cases)

    def record(self, reader_id: int | None = None) -> Column:
        reader_id = self.reader if reader_id is None else reader_id
        names = [f["name"] for f in self.catalog.node(reader_id)["fields"]]
        return F.when(self.ok, F.struct(*[self.field(n, reader_id).alias(n) for n in names]))

    def writer_field(self, name: str, as_type: str | None = None) -> Column:
        """A field of the record read with its own writer schema.

        Writers without the field give null; ``as_type`` casts each writer's
        value so that writers declaring different types line up.
        """
        cases = None
        for w, cols in self.writer_fields.items():
            if name not in cols:
                continue
            expr = _c(cols[name])
            if as_type is not None:
                expr = expr.cast(as_type)
            cond = self.writer_id == w
            cases = F.when(cond, expr) if cases is None else cases.when(cond, expr)
        if cases is None:
            return F.lit(None).cast(as_type or "string")
        return F.when(self.error.isNull(), cases)

    def writer_field_of_kind(self, name: str, kinds: tuple[str, ...], as_type: str | None = None) -> Column:
        """``writer_field`` restricted to writers declaring ``name`` with an
        Avro type among ``kinds`` (other writers give null)."""
        cases = None
        for w, cols in self.writer_fields.items():
            wf = next((f for f in self.catalog.node(w)["fields"] if f["name"] == name), None)
            if wf is None or avro_schema.type_name(wf["type"]) not in kinds:
                continue
            expr = _c(cols[name]) if as_type is None else _c(cols[name]).cast(as_type)
            cond = self.writer_id == w
            cases = F.when(cond, expr) if cases is None else cases.when(cond, expr)
        if cases is None:
            return F.lit(None).cast(as_type or "string")
        return F.when(self.error.isNull(), cases)

    def writer_json(self) -> Column:
        """Compact JSON of every writer field, nulls written as null."""
        cases = None
        for w, cols in self.writer_fields.items():
            names = [f["name"] for f in self.catalog.node(w)["fields"]]
            js = F.to_json(F.struct(*[_c(cols[n]).alias(n) for n in names]), {"ignoreNullFields": "false"})
            cond = self.writer_id == w
            cases = F.when(cond, js) if cases is None else cases.when(cond, js)
        return F.when(self.ok, cases)

    def select(self, *cols) -> DataFrame:
        return self.df.select(*cols)


def _only_type(node: Any) -> Any:
    """The type of a union of null and one type; other types as they are."""
    if avro_schema.type_name(node) != "union":
        return node
    types = [b for b in node["branches"] if avro_schema.type_name(b) != "null"]
    return types[0] if len(types) == 1 else node


def _promote(col: Column, writer: Any, reader: Any) -> Column:
    """A value written as ``writer`` as the reader's type holds it."""
    writer, reader = _only_type(writer), _only_type(reader)
    wtype, rtype = avro_schema.spark_type(writer), avro_schema.spark_type(reader)
    if isinstance(wtype, T.BinaryType) and isinstance(rtype, T.StringType):
        return utf8_text(col)
    if avro_schema.type_name(writer) == avro_schema.type_name(reader) == "record" and writer is not reader:
        # Inner records are matched by field name and take defaults too, as a cast would not do.
        types = {f["name"]: f["type"] for f in reader["fields"]}
        fields = []
        for plan in avro_schema.resolve(writer, reader):
            if plan.writer_index is None:
                fields.append(default_column(types[plan.name], plan.default).alias(plan.name))
            else:
                written = writer["fields"][plan.writer_index]
                fields.append(_promote(col[written["name"]], written["type"], types[plan.name]).alias(plan.name))
        return F.when(col.isNotNull(), F.struct(*fields))
    return col if wtype == rtype else col.cast(rtype)


def frame_writer(value: Column, catalog: SchemaCatalog, kind: Column | None = None) -> Column:
    """Id of the value schema that a frame names; null if there is no frame or no such schema."""
    kind = framing.frame_kind(value) if kind is None else kind
    named = framing.registry_schema_id(value, kind)
    from_print = F.lit(None)
    if known := catalog.by_fingerprint():
        from_print = F.try_element_at(F.create_map(*[F.lit(x) for pair in known.items() for x in pair]), framing.fingerprint_hex(value, kind))
    writer = F.when(kind == framing.REGISTRY, F.when(named.isin(list(catalog.value_schemas)), named))
    return writer.when(kind == framing.SINGLE_OBJECT, from_print).cast("bigint")


def decode(
    df: DataFrame,
    catalog: SchemaCatalog,
    reader: int | Column | None = 2,
    *,
    value: str = "value",
    framing_mode: str = FRAMED,
    bare_schema: int = 2,
    fixed_schema: int | None = None,
    strict_text: bool = False,
) -> Decoded:
    """Plan the decode of ``df[value]`` against ``catalog``.

    ``reader`` is a schema id (every row resolved into it), a column holding
    a schema id per row (errors only), or None to read each record with its
    own writer schema.  ``framing_mode`` is FRAMED, LENIENT (bare bodies are
    written with ``bare_schema``) or SKIP_HEADER (five bytes dropped
    unchecked, body written with ``fixed_schema``, leftover bytes ignored).
    With ``strict_text`` a string that isn't valid UTF-8 makes its body malformed;
    otherwise its invalid bytes are replaced.
    """
    v = _c(value)
    writers = catalog.value_schemas
    st = _Stages()

    # A column of its own, as the writer, the body and the errors all depend on it.
    df = df.withColumn(KIND, framing.frame_kind(v))
    kind = _c(KIND)
    if framing_mode == SKIP_HEADER:
        if fixed_schema is None:
            raise ValueError("SKIP_HEADER needs fixed_schema")
        bad_frame = F.lit(False)
        writer = F.when(v.isNotNull(), F.lit(fixed_schema).cast("bigint"))
        body = framing.tail(v, framing.REGISTRY_HEADER_BYTES + 1)
        candidates = [fixed_schema]
    else:
        writer = frame_writer(v, catalog, kind)
        body = framing.body(v, kind)
        if framing_mode == LENIENT:
            bare = (kind == framing.UNFRAMED) & (F.octet_length(v) > 0) & ~F.coalesce(framing.starts_like_frame(v), F.lit(False))
            writer = F.when(bare, F.lit(bare_schema).cast("bigint")).otherwise(writer)
            bad_frame = (kind == framing.UNFRAMED) & ~bare
        else:
            bad_frame = kind == framing.UNFRAMED
        if isinstance(reader, int):
            candidates = [w for w in writers if catalog.can_read(w, reader)]
        else:
            candidates = list(writers)

    st.put(0, WRITER, writer.cast("bigint"))
    st.put(0, BODY, body)
    st.put(0, _P + "badframe", bad_frame)

    reader_prog = _BodyReader(st, strict_text)
    writer_fields: dict[int, dict[str, str]] = {}
    ends = {}
    resolved: set[int] = set()
    # A record that contains itself has no Spark type to be read into.
    endless = [w for w in candidates if nested.contains_itself(catalog.node(w)) and not isinstance(reader, int)]
    candidates = [w for w in candidates if w not in endless]
    # Writers whose bodies are laid out alike share one program, so that the plan
    # does not grow with every version of a schema.
    alike: dict[str, list[int]] = {}
    for w in candidates:
        node = catalog.node(w)
        target = catalog.node(reader) if isinstance(reader, int) else node
        in_python = nested.contains(node, ("array", "map")) or nested.contains(target, ("array", "map"))
        layout = f"writer {w}" if in_python else repr([f["type"] for f in node["fields"]])
        alike.setdefault(layout, []).append(w)
    for layout, same in alike.items():
        w, writers_in = same[0], ", ".join(map(str, same))
        node = catalog.node(w)
        wbody = st.put(1, f"{_P}w{w}_body", f"CASE WHEN {_q(WRITER)} IN ({writers_in}) THEN {_q(BODY)} END")
        pos = st.put(1, f"{_P}w{w}_pos0", f"CASE WHEN {_q(WRITER)} IN ({writers_in}) THEN 1 END")
        cols = {}
        cur, lv = pos, 2
        target = catalog.node(reader) if isinstance(reader, int) else node
        if layout == f"writer {w}":
            whole = st.put(2, f"{_P}w{w}_whole", nested.body_reader(node, target, strict_text)(_c(wbody)))
            for j, f in enumerate(target["fields"]):
                cols[f["name"]] = st.put(3, f"{_P}w{w}_{j}_v", _c(whole)["record"][f["name"]])
            writer_fields[w] = cols
            ends[w] = st.put(3, f"{_P}w{w}_end", _c(whole)["next"])
            resolved.add(w)
            continue
        values = []
        for j, f in enumerate(node["fields"]):
            vcol, cur, lv = reader_prog.read(f["type"], f"{_P}w{w}_{j}", wbody, cur, lv)
            values.append(vcol)
        for own in same:
            writer_fields[own] = {f["name"]: v for f, v in zip(catalog.node(own)["fields"], values)}
            ends[own] = cur

    final = len(st.levels)
    end = None
    for w, e in ends.items():
        cond = _c(WRITER) == w
        end = F.when(cond, _c(e)) if end is None else end.when(cond, _c(e))
    end = (end if end is not None else F.lit(None)).cast("int")
    st.put(final, END, end)

    if isinstance(reader, Column):
        pairs = [(_c(WRITER) == w) & reader.isin(catalog.readers_of(w)) for w in writers]
        compatible = F.coalesce(reduce(lambda a, b: a | b, pairs), F.lit(False)) if pairs else F.lit(False)
        no_reader = reader.isNull()
    elif isinstance(reader, int):
        readable = [w for w in candidates]
        compatible = _c(WRITER).isin(readable) if readable else F.lit(False)
        no_reader = F.lit(False)
    else:
        compatible = F.lit(True)
        no_reader = F.lit(False)
    if endless:
        compatible = compatible & ~_c(WRITER).isin(endless)

    err = (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(_c(_P + "badframe"), F.lit(BAD_FRAME))
        .when(no_reader | _c(WRITER).isNull(), F.lit(UNKNOWN_SCHEMA))
        .when(~compatible, F.lit(INCOMPATIBLE_SCHEMA))
        .when(_c(END).isNull(), F.lit(MALFORMED_BODY))
    )
    if framing_mode != SKIP_HEADER:
        err = err.when(_c(END) - 1 < F.octet_length(_c(BODY)), F.lit(TRAILING_BYTES))
    # The decode is a deep chain of projections.  A filter above it would be
    # pushed down through every level, each level inlining its column
    # definitions into the condition, which grows exponentially.  An
    # always-true but non-deterministic guard on the error column stops
    # filters at this projection; everything below it is still fused by
    # whole-stage code generation.
    barrier = F.spark_partition_id() >= 0
    st.put(final + 1, ERROR, F.when(barrier, err))

    out = st.apply(df)
    return Decoded(out, catalog, reader, writer_fields, value, frozenset(resolved) if isinstance(reader, int) else frozenset())
