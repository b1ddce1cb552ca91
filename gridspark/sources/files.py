"""Readers of landed grid files into canonical load columns.

Formats: delimited text (``;`` with header, the grid operator's layout),
JSON (a list of records or a ``{"data": [...]}`` envelope), XML (children
of the root as rows) and zip archives of CSV/JSON members.  Delimited files
may differ in the number and order of their columns: those with the same header
line are read together, by column name.  They are decoded as UTF-8 unless they
contain byte sequences that are not valid UTF-8; those are read as Latin-1.
"""

from __future__ import annotations

import io
import re
import zipfile
from functools import reduce
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOAD_FILE_SCHEMA = ("id_subsistema string, nom_subsistema string, din_instante string, "
                    "val_cargaenergiamwmed string")
CANONICAL = ["id_subsistema", "nom_subsistema", "din_instante", "val_cargaenergiamwmed",
             "source_file", "format"]
TIME_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd/MM/yyyy HH:mm")


def canonical(df: DataFrame, fmt: str) -> DataFrame:
    """Typed canonical load columns: instant (UTC) and value (point or comma decimal)."""
    from gridspark.functions.codes import parse_decimal
    t = F.col("din_instante").cast("string")
    ts = F.coalesce(*[F.try_to_timestamp(t, F.lit(f)) for f in TIME_FORMATS])
    return df.select(
        F.col("id_subsistema").cast("string").alias("id_subsistema"),
        F.col("nom_subsistema").cast("string").alias("nom_subsistema"),
        ts.alias("din_instante"),
        parse_decimal(F.col("val_cargaenergiamwmed").cast("string")).alias("val_cargaenergiamwmed"),
        F.col("source_file"), F.lit(fmt).alias("format"))


def read_delimited(spark: SparkSession, paths: list[str], schema: str = LOAD_FILE_SCHEMA, sep: str = ";") -> DataFrame:
    """Rows of delimited files and folders of them, with the columns of ``schema`` and ``source_file``.

    Columns are matched by the names in each file's header line; one that a file lacks is null, and others are
    ignored.  What reaches the driver is the names of the files, by header line and encoding.
    """
    columns = StructType.fromDDL(schema)
    if not paths:
        return spark.createDataFrame([], schema + ", source_file string")
    lines = spark.read.option("recursiveFileLookup", True).text(paths).select(
        "value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("line"))
    first = F.when(F.col("file_block_start") == 0, F.col("line"))
    files = lines.groupBy("file_path").agg(F.min_by("value", first).alias("header"), F.bool_or(~F.is_valid_utf8("value")).alias("latin1"))
    parts = []
    for group in files.groupBy("header", "latin1").agg(F.collect_list("file_path").alias("files")).collect():
        rows = spark.read.option("header", True).option("sep", sep).option("escape", '"').option(
            "encoding", "ISO-8859-1" if group.latin1 else "UTF-8").csv([unquote(f) for f in group.files])
        own = {c.strip("\ufeff ").lower(): F.col(f"`{c}`") for c in rows.columns}
        parts.append(rows.select(*[own.get(c.name.lower(), F.lit(None)).cast(c.dataType).alias(c.name) for c in columns],
                                 F.input_file_name().alias("source_file")))
    return reduce(DataFrame.unionByName, parts)


def read_json(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Records of JSON files: a top-level list, or the ``data`` list of an envelope."""
    raw = spark.read.option("multiLine", True).json(paths).withColumn("source_file", F.input_file_name())
    if "data" in raw.columns:
        enveloped = raw.filter(F.col("data").isNotNull()).select(
            F.explode("data").alias("r"), "source_file").select("r.*", "source_file")
        plain = [c for c in raw.columns if c not in ("data",)]
        rows = raw.filter(F.col("data").isNull()).select(*plain) if len(plain) > 1 else None
        return enveloped if rows is None else enveloped.unionByName(rows, allowMissingColumns=True)
    return raw


def read_xml(spark: SparkSession, paths: list[str], row_tag: str = "record", schema: str | None = None) -> DataFrame:
    """Rows of XML files; without a ``schema``, all files are read once more to find their columns."""
    reader = spark.read.format("xml").option("rowTag", row_tag)
    return (reader.schema(schema) if schema else reader).load(paths).withColumn("source_file", F.input_file_name())


def _zip_members(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                for name in zf.namelist():
                    kind = name.rsplit(".", 1)[-1].lower()
                    if kind not in ("csv", "json"):
                        continue
                    data = zf.read(name)
                    try:
                        text = data.decode("utf-8")
                    except UnicodeDecodeError:
                        text = data.decode("latin-1")
                    out.append((path, name, kind, re.split(r"\r?\n", text, maxsplit=1)[0] if kind == "csv" else None, text))
        yield pd.DataFrame(out, columns=["path", "member", "kind", "header", "text"])


def read_zip(spark: SparkSession, paths: list[str], sep: str = ";") -> DataFrame:
    """Rows of every CSV and JSON member of the zip files."""
    return read_archives(spark.read.format("binaryFile").load(paths), sep)


def read_archives(archives: DataFrame, sep: str = ";") -> DataFrame:
    """Rows of every CSV and JSON member of zip archives given as (path, content)."""
    members = (archives.select("path", "content").mapInPandas(
        _zip_members, "path string, member string, kind string, header string, text string"))
    # The header comes as a column of its own: taken from the text here, it would be looked up again for every line.
    csv_lines = (members.filter(F.col("kind") == "csv")
                 .select("path", "member", F.split("header", sep, -1).alias("names"), F.posexplode(F.split("text", r"\r?\n")).alias("i", "line"))
                 .filter((F.col("i") > 0) & (F.length("line") > 0)))
    named = F.map_from_arrays("names", F.slice(F.split("line", sep, -1), 1, F.size("names")))
    parsed_csv = csv_lines.filter(F.size(F.split("line", sep, -1)) >= F.size("names")).select(
        *[named[c.name].alias(c.name) for c in StructType.fromDDL(LOAD_FILE_SCHEMA)],
        F.concat_ws("!", "path", "member").alias("source_file"))
    json_rows = (members.filter(F.col("kind") == "json")
                 .select(F.from_json("text", f"array<struct<{LOAD_FILE_SCHEMA.replace(' string', ':string')}>>")
                         .alias("a"), F.concat_ws("!", "path", "member").alias("source_file"))
                 .select(F.explode("a").alias("r"), "source_file").select("r.*", "source_file"))
    return parsed_csv.unionByName(json_rows)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed load file under ``folder`` (by extension; no extension = delimited)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
             .select("path"))
    names = [r.path for r in files.collect()]  # the landed file list, not their rows
    by_kind: dict[str, list[str]] = {"csv": [], "json": [], "xml": [], "zip": []}
    for n in names:
        base = n.rsplit("/", 1)[-1]
        if base.startswith(("_", ".")):
            continue
        ext = base.rsplit(".", 1)[-1].lower() if "." in base else "csv"
        by_kind.get(ext if ext in by_kind else "csv").append(n)
    parts = []
    if by_kind["csv"]:
        parts.append(canonical(read_delimited(spark, by_kind["csv"]), "csv"))
    if by_kind["json"]:
        parts.append(canonical(read_json(spark, by_kind["json"]), "json"))
    if by_kind["xml"]:
        parts.append(canonical(read_xml(spark, by_kind["xml"]), "xml"))
    if by_kind["zip"]:
        parts.append(canonical(read_zip(spark, by_kind["zip"]), "zip"))
    if not parts:
        raise ValueError(f"no landed files under {folder}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
