"""Reads one large CSV file with many tasks, although its quoted fields hold line breaks.

Spark splits a text file at line breaks, and a line alone does not tell whether it starts inside
a quoted field.  The number of quotes before it does.  A first pass counts the quotes of each split;
their running sum says for each split whether it starts inside a field, and which record comes first.  A second pass reads the
records.  Only records that cross the border of a split are put together behind a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.session import ship_package
from newsprism.workspace import materialize

#: A quoted field with doubled inner quotes, or a bare one, and the comma or end behind it.
_FIELD = re.compile(r'(?:"([^"]*(?:""[^"]*)*)"|((?!")[^,]*))(,|\Z)')


def split_record(record: str, width: int) -> list[str | None]:
    """The fields of a record; empty ones are null.  Raises ValueError if there are not ``width`` of them."""
    fields, at = [], 0
    while True:
        found = _FIELD.match(record, at)
        if not found:
            raise ValueError(f"text behind a closing quote at place {at} of the record {record[:80]!r}")
        fields.append((found[2] or None) if found[1] is None else (found[1].replace('""', '"') or None))
        at = found.end()
        if not found[3]:
            break
    if len(fields) != width:
        raise ValueError(f"{len(fields)} fields instead of {width} in the record {record[:80]!r}")
    return fields


def _quotes_before(lines: pa.Array) -> np.ndarray:
    """For each line and the place behind the last one, the quotes before it."""
    return np.concatenate([[0], np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False))])


def _by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array]]:
    """The lines of each batch, parted where the next split of the file begins."""
    for batch in batches:
        starts = batch["start"].to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(starts)) + 1).tolist(), len(starts)]
        for a, b in zip(bounds, bounds[1:]):
            if a < b:
                yield int(starts[a]), batch["value"].slice(a, b - a)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: its lines, its quotes, and the lines that have an even number of the split's quotes before them."""
    counts: dict[int, list[int]] = {}
    for start, lines in _by_split(batches):
        total = counts.setdefault(start, [0, 0, 0])
        before = total[1] + _quotes_before(lines)
        total[0] += len(lines)
        total[1] = int(before[-1])
        total[2] += int((before[:-1] % 2 == 0).sum())
    yield pa.RecordBatch.from_pylist([dict(zip(("start", "lines", "quotes", "even"), (start, *total))) for start, total in counts.items()], _COUNTS)


_COUNTS = pa.schema([("start", pa.int64()), ("lines", pa.int64()), ("quotes", pa.int64()), ("even", pa.int64())])


def read_large_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """(row_no, *columns): the records of one UTF-8 CSV file with a header, as strings, numbered from 1 by their place in the file.

    Records end with a line feed; fields are quoted if they hold a comma, a quote or a line break, and inner quotes are doubled.  An empty
    field is null, and every other text stays as it is.  The size of the splits (``spark.sql.files.maxPartitionBytes``) never changes
    a row.  A file without records gives no rows.
    """
    ship_package(spark)
    # Checkpointed, as both passes need the same splits and a cluster that changes its size would choose others.
    lines = materialize(spark.read.option("lineSep", "\n").text(path).select(F.col("_metadata.file_block_start").alias("start"), "value"))
    carry, quotes, records = {}, 0, 0
    for row in sorted(lines.mapInArrow(_count, "start BIGINT, lines BIGINT, quotes BIGINT, even BIGINT").collect()):
        carry[row["start"]] = quotes % 2, records
        records += row["even"] if quotes % 2 == 0 else row["lines"] - row["even"]
        quotes += row["quotes"]

    def records_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, held, out = None, [], []

        def close(complete: bool) -> None:
            """Pass on the lines held, as a record or as a part of one."""
            if held and number:
                text = "\n".join(held)
                whole = complete and starts_here
                out.append({"row_no": number - 1, "start": split, "part": None if whole else text, "fields": split_record(text, len(columns)) if whole else None})
            held.clear()

        for start, values in _by_split(batches):
            if start != split:
                close(complete=split is not None and quotes % 2 == 0)
                split, (quotes, number), starts_here = start, carry[start], False
            before = quotes + _quotes_before(values)
            for text, inside in zip(values.to_pylist(), before[:-1] % 2):
                if not inside:
                    close(complete=True)
                    number, starts_here = number + 1, True
                held.append(text)
            quotes = int(before[-1])
            if len(out) > 1000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out.clear()
        if split is not None:
            close(complete=quotes % 2 == 0)
        yield pa.RecordBatch.from_pylist(out, schema)

    schema = pa.schema([("row_no", pa.int64()), ("start", pa.int64()), ("part", pa.string()), ("fields", pa.list_(pa.string()))])
    found = materialize(lines.mapInArrow(records_of, "row_no BIGINT, start BIGINT, part STRING, fields ARRAY<STRING>"))
    parts = found.where("part is not null").groupBy("row_no").agg(F.array_sort(F.collect_list(F.struct("start", "part"))).alias("parts"))
    joined = parts.select("row_no", F.array_join(F.col("parts.part"), "\n").alias("record"))
    crossing = joined.select("row_no", F.udf(lambda record: split_record(record, len(columns)), "array<string>")("record").alias("fields"))
    rows = found.where("part is null").select("row_no", "fields").unionByName(crossing).where("row_no > 0")
    return rows.select("row_no", *[F.col("fields")[i].alias(name) for i, name in enumerate(columns)])
