"""Conformance of drifting source files to declared table schemas.

Source files drift: headers gain spaces or capitals, columns are renamed
between exports, numbers arrive as text.  Conformance trims and lower-cases
the header, resolves each declared column through an ordered alias list
(first present name wins), keeps only declared columns and casts leniently:
a value that does not parse becomes NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from credence.sources.schemas import TABLE_SCHEMAS, TableSchema


def first_present(columns: Iterable[str], candidates: Sequence[str]) -> str | None:
    """The first candidate name present in ``columns``, or None."""
    have = set(columns)
    for name in candidates:
        if name in have:
            return name
    return None


def normalize_header(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def normalize_table(df: DataFrame, status_cols: Sequence[str] = ()) -> DataFrame:
    """Trim and lower-case the header and the values of the given status columns."""
    df = normalize_header(df)
    return df.withColumns({c: F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", "")) for c in status_cols if c in df.columns})


def check_rows(raw: DataFrame, schema: TableSchema, blank_is_missing: bool = True) -> DataFrame:
    """The declared columns of a source, typed, with ``reasons`` why a row cannot be loaded and its ``source``.

    A reason is ``missing_<column>`` for a required value that is NULL, and ``bad_<column>`` for text
    that does not parse as the declared type; a row without reasons can be loaded. Blank text is a missing number or date, and
    also a missing text if ``blank_is_missing``. ``source`` holds the columns as they came, NULL without reasons.
    """
    df = resolve_columns(normalize_header(raw), schema.aliases)
    checks = []
    for field, typed in zip(schema.struct.fields, _typed_exprs(df, schema)):
        name, required = field.name, field.name in schema.required
        if name not in df.columns:
            if required:
                checks.append(F.lit(f"missing_{name}"))
            continue
        text = df.schema[name].dataType == StringType() and (field.dataType != StringType() or blank_is_missing)
        absent = F.col(name).isNull() | (F.trim(F.regexp_replace(name, r"\s", " ")) == "") if text else F.col(name).isNull()
        if required:
            checks.append(F.when(absent, F.lit(f"missing_{name}")))
        if df.schema[name].dataType != field.dataType:
            checks.append(F.when(~absent & typed.isNull(), F.lit(f"bad_{name}")))
    reasons = F.array_sort(F.array_compact(F.array(*checks)))
    typed = [e.alias(f.name) for f, e in zip(schema.struct.fields, _typed_exprs(df, schema))]
    return df.select(*typed, reasons.alias("reasons"), F.when(F.size(reasons) > 0, F.struct(*df.columns)).alias("source"))


def quarantine_rows(raw: DataFrame, schema: TableSchema) -> tuple[DataFrame, DataFrame]:
    """Split a source into loadable typed rows and quarantined rows: the columns as they came, with ``reasons``."""
    checked = check_rows(raw, schema)
    good = checked.where(F.size("reasons") == 0).select(*schema.columns)
    return good, checked.where(F.size("reasons") > 0).select("source.*", "reasons")


def resolve_columns(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rename, for each declared column, the first present alias to the declared name."""
    renames = {}
    for target, candidates in aliases.items():
        if target in df.columns:
            continue
        found = first_present(df.columns, candidates)
        if found is not None and found not in renames:
            renames[found] = target
    return df.withColumnsRenamed(renames) if renames else df


def conform(df: DataFrame, schema: TableSchema, strict: bool = False) -> DataFrame:
    """Conform one source frame to ``schema``.

    Missing required columns raise (always); missing optional columns are
    added as NULL unless ``strict``.  Unknown columns are dropped.  Values are
    cast with ``try_cast``, text is kept as is.
    """
    df = resolve_columns(normalize_header(df), schema.aliases)
    missing_required = [c for c in schema.required if c not in df.columns]
    if missing_required:
        raise ValueError(f"{schema.name}: missing required columns {', '.join(missing_required)}")
    if strict:
        absent = [f.name for f in schema.struct.fields if f.name not in df.columns]
        if absent:
            raise ValueError(f"{schema.name}: missing column {absent[0]}")
    return df.select(*[e.alias(f.name) for f, e in zip(schema.struct.fields, _typed_exprs(df, schema))])


def _typed_exprs(df: DataFrame, schema: TableSchema, prefix: str = ""):
    """One lenient cast per declared column (NULL for absent ones); unparseable values become NULL."""
    out = []
    for field in schema.struct.fields:
        if field.name not in df.columns:
            out.append(F.lit(None).cast(field.dataType))
            continue
        source = F.col(prefix + field.name)
        kind = field.dataType.simpleString()
        if df.schema[field.name].dataType == field.dataType:
            out.append(source)
        elif kind in ("date", "timestamp_ntz"):
            text = F.regexp_replace(source.cast("string"), r"^\s+|\s+$", "")
            out.append(F.try_to_timestamp(text).cast("date") if kind == "date" else text.try_cast("timestamp_ntz"))
        else:
            out.append(F.regexp_replace(source.cast("string"), r"^\s+|\s+$", "").try_cast(field.dataType)
                       if kind != "string" else source)
    return out


def conform_sources(frames: Mapping[str, DataFrame], schemas: Mapping[str, TableSchema] = TABLE_SCHEMAS) -> dict[str, DataFrame]:
    """Conform every frame whose name has a declared schema."""
    return {name: conform(df, schemas[name]) for name, df in frames.items() if name in schemas}
