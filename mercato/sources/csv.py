"""CSV in and out.

Raw tables may arrive as UTF-8 CSV files with a header.  They are read with every
column as text (types are the contracts' business), quoted fields may span lines and
double their quotes, a leading byte-order mark is dropped and column names are
cleaned.  Exports write one folder per table that reads back to the same rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.text import NULL_TOKENS, clean_column_name, null_if_token
from mercato.sources.files import file_sizes, list_children

# Text written for zone-less timestamps in exports.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"

READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    # Records are split on LF only, so a CR/LF inside a quoted field is kept exactly
    # (left to detect the separator, the parser rewrites it to LF).  The CR that a
    # CR/LF record end leaves on the last field is removed after parsing.
    "lineSep": "\n",
}

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_TEXT,
    "timestampFormat": TIMESTAMP_TEXT,
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
}

# Only an unquoted empty field is NULL; a quoted "" stays an empty string.
EXPORT_READ_OPTIONS = READ_OPTIONS | {
    "ignoreLeadingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "timestampNTZFormat": TIMESTAMP_TEXT,
}

# A larger CSV file is read in parts of this size, one task each.
PART_BYTES = 64 * 1024 * 1024

# A line that starts a field and ends inside its quotes.  Only a quote at a field's start
# opens it; what follows the closing quote belongs to the field up to the next comma.
# There is one way to match; the possessive "*+" only spares Java's stack on long lines.
_SPACE = r"[\x00-\x20]"
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
LEFT_OPEN = (rf'\A(?:{_SPACE}*+(?:{_QUOTED}"(?!")[^,]*+|(?!"|{_SPACE})[^,]*+),)*+'
             rf'{_SPACE}*+{_QUOTED}(?![\s\S])')
_LEFT_OPEN = re.compile(LEFT_OPEN.replace("*+", "*"))
_BLANKS = "".join(map(chr, range(33)))


def clean_headers(df: DataFrame) -> DataFrame:
    """Drop byte-order marks and outer white space from every column name."""
    return df.toDF(*[clean_column_name(c) for c in df.columns])


def normalise_tokens(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Null tokens become NULL in every text column."""
    text = [n for n, kind in df.dtypes if kind == "string"]
    return df.withColumns({c: null_if_token(c, tuple(tokens)) for c in text})


def read_csv_table(spark: SparkSession, path: str, multiline: bool = True,
                   part_bytes: int = PART_BYTES) -> DataFrame:
    """Read a UTF-8 CSV file or folder with a header, all columns as text.

    Quoted fields keep commas, doubled quotes, line breaks and outer spaces; spaces
    before an unquoted field are dropped; empty fields and null tokens become NULL.
    Files larger than ``part_bytes`` are read by several tasks.  They are scanned first
    for fields with line breaks; pass ``multiline=False`` for tables known to have none,
    which saves that scan.
    """
    options = dict(READ_OPTIONS)
    options["multiLine"] = "true" if multiline else "false"
    raw = spark.read.options(**options).csv(path)
    if multiline and _is_large(spark, path, part_bytes):
        lines = spark.read.option("lineSep", "\n").text(path)
        if lines.where(F.col("value").rlike(LEFT_OPEN)).isEmpty():
            raw = spark.read.options(**options | {"multiLine": "false"}).csv(path)
        else:
            records = _whole_records(_lines_in_parts(spark, path, part_bytes))
            raw = (spark.read.options(**options | {"header": "false"}).schema(raw.schema)
                   .csv(records))
    raw = clean_headers(raw)
    last = raw.columns[-1]
    raw = raw.withColumn(last, F.regexp_replace(F.col(last), "\r\\z", ""))
    return normalise_tokens(raw)


def _is_large(spark: SparkSession, path: str, part_bytes: int) -> bool:
    """Whether ``path`` is a file, or a folder of files only, with one above
    ``part_bytes``.  Hadoop takes a comma for the end of a path, so such paths are left out."""
    sizes = file_sizes(spark, path)
    return "," not in path and None not in sizes and max(sizes, default=0) > part_bytes


def _lines_in_parts(spark: SparkSession, path: str, part_bytes: int) -> RDD:
    """(byte offset in its file, text) of every line, in file order, one task per part.
    Every job over these lines sees the same parts."""
    return spark.sparkContext.newAPIHadoopFile(
        path, "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text",
        conf={"textinputformat.record.delimiter": "\n",
              "mapreduce.input.fileinputformat.split.minsize": str(part_bytes),
              "mapreduce.input.fileinputformat.split.maxsize": str(part_bytes)})


def _stays_open(line: str, is_open: bool) -> bool:
    """Whether a quoted field is open after ``line``, given whether one was before it."""
    if '"' not in line:
        return is_open
    return _LEFT_OPEN.match('"' + line if is_open else line) is not None


def _open_at_end(lines: Iterable[tuple[int, str]]) -> Iterator[tuple[bool, bool]]:
    """Whether a part ends inside a field if it starts outside one, and if inside one."""
    outside, inside = False, True
    for offset, line in lines:
        if offset == 0:
            outside = inside = False
        same = outside == inside
        outside = _stays_open(line, outside)
        inside = outside if same else _stays_open(line, inside)
    yield outside, inside


def _rest_of_field(lines: Iterable[tuple[int, str]]) -> Iterator[tuple[list[str], bool]]:
    """The first lines of a part that starts inside a field, up to the end of that record,
    and whether it ends in this part."""
    rest = []
    for offset, line in lines:
        if offset == 0:
            yield rest, True
            return
        rest.append(line)
        if not _stays_open(line, True):
            yield rest, True
            return
    yield rest, False


def _whole_records(lines: RDD) -> RDD:
    """The records of CSV files without their headers, in file order, from their lines.

    Where a part starts inside a quoted field depends on all parts before it.  So each
    part first tells how it ends in either case, which settles every start.  The driver
    then gets, per part, two flags and the end of the record that the part's start cuts.
    """
    starts, is_open = [], False
    for outside, inside in lines.mapPartitions(_open_at_end).collect():
        starts.append(is_open)
        is_open = inside if is_open else outside
    cut = [part for part, inside in enumerate(starts) if inside]
    found = lines.context.runJob(lines, _rest_of_field, cut) if cut else []
    rests: dict[int, list[str]] = {}
    for part, (rest, ends) in reversed(list(zip(cut, found, strict=True))):
        rests[part - 1] = rest if ends else rest + rests.get(part, [])
    return lines.mapPartitionsWithIndex(_join_lines(starts, rests))


def _join_lines(starts: list[bool], rests: dict[int, list[str]]
                ) -> Callable[[int, Iterable[tuple[int, str]]], Iterator[str]]:
    def records(part: int, lines: Iterable[tuple[int, str]]) -> Iterator[str]:
        record, is_open = [], starts[part]
        skip = is_open  # the record that a part before this one began, or a header
        for offset, line in lines:
            if offset == 0:
                if record and not skip:
                    yield _as_record(record)
                record, is_open, skip = [], False, True
            record.append(line)
            is_open = _stays_open(line, is_open)
            if not is_open:
                if len(record) > 1 or line.strip(_BLANKS):
                    if not skip:
                        yield _as_record(record)
                    skip = False
                record = []
        if record and not skip:
            yield _as_record(record + rests.get(part, []))

    return records


def _as_record(lines: list[str]) -> str:
    """One record with its line end, which Spark's parser takes for the end of a field."""
    return "\n".join(lines) + "\n"


def write_csv_table(df: DataFrame, path: str, drop: Sequence[str] = (),
                    quote_all: bool = False) -> None:
    """Write ``df`` as a UTF-8 CSV folder with one header line, replacing ``path``.

    NULL is written as an empty field and an empty string as ``""``, so the two stay
    apart on reading back; timestamps are written as 'yyyy-MM-dd HH:mm:ss'.  With
    ``quote_all`` every field is quoted, which keeps outer spaces even for readers that
    drop spaces before unquoted fields, but writes NULL as ``""`` too (right for raw
    extracts, where both mean "no value").
    """
    out = df.drop(*[c for c in drop if c in df.columns])
    writer = out.write.mode("overwrite").options(**WRITE_OPTIONS)
    if quote_all:
        writer = writer.option("quoteAll", "true")
    writer.csv(path)


def read_csv_export(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read back a folder written by :func:`write_csv_table`."""
    reader = spark.read.options(**EXPORT_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def table_name_of(file_name: str, prefix: str = "", suffix: str = "",
                  extension: str = ".csv") -> str | None:
    """Table name from a file name: stem less ``prefix`` and ``suffix``; None when the
    file does not have the extension."""
    if not file_name.lower().endswith(extension):
        return None
    stem = file_name[: -len(extension)]
    if prefix and stem.startswith(prefix):
        stem = stem[len(prefix):]
    if suffix and stem.endswith(suffix):
        stem = stem[: -len(suffix)]
    return stem


def directory_ingest(spark: SparkSession, folder: str, prefix: str = "", suffix: str = "",
                     extension: str = ".csv",
                     single_line: Collection[str] = ()) -> dict[str, DataFrame]:
    """Load every CSV file of ``folder`` as a table named after its file stem.

    Only file names are listed on the driver; each table is read by the executors, a large
    file by several tasks.  Name in ``single_line`` the tables whose fields hold no line
    breaks, to save the scan for them.
    """
    tables = {}
    for name, is_dir in sorted(list_children(spark, folder)):
        table = None if is_dir else table_name_of(name, prefix, suffix, extension)
        if table:
            tables[table] = read_csv_table(spark, f"{folder.rstrip('/')}/{name}",
                                           multiline=table not in single_line)
    return tables
