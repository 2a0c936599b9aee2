"""One CSV file read in pieces of any size."""

import csv
import random

import pytest

from newsprism.sources.large_csv import read_large_csv, split_record

COLUMNS = ["title", "content", "note"]


def made_up_rows(n=60):
    rng = random.Random(3)
    pieces = ['"', '""', ",", "\n", "\n\n", "\r\n", "\r", "é", "😀", " ", "\t", "NA", "null", "word", "", "'", '",', '"\n"']
    rows = [["".join(rng.choice(pieces) for _ in range(rng.randint(0, 9))) for _ in COLUMNS] for _ in range(n)]
    return rows + [["", "", ""], ["x" * 3000 + "\n" * 40, '"', "end"], ["last", "", "\n"]]


@pytest.fixture
def splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {name: spark.conf.get(name) for name in names}
    yield lambda size: [spark.conf.set(name, str(size)) for name in names]
    for name, value in before.items():
        spark.conf.set(name, value)


def test_pieces_never_change_a_row(spark, tmp_path, splits):
    rows = made_up_rows()
    quote = lambda text: '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text
    path = tmp_path / "rows.csv"
    path.write_bytes("".join(",".join(map(quote, row)) + "\n" for row in [COLUMNS, *rows]).encode())
    want = [(i + 1, *(text or None for text in row)) for i, row in enumerate(rows)]
    for size in (97, 700, 1 << 27):
        splits(size)
        assert sorted(map(tuple, read_large_csv(spark, str(path), COLUMNS).collect())) == want


def test_empty_files(spark, tmp_path):
    for name, text in (("empty", ""), ("header", "title,content,note\n")):
        (tmp_path / name).write_text(text)
        assert read_large_csv(spark, str(tmp_path / name), COLUMNS).count() == 0


def test_records_are_split_as_the_csv_module_does():
    for record in ('a,"b ""c"" ,",', '"",x,"\n"', " a , b,c "):
        assert split_record(record, 3) == [field or None for field in next(csv.reader([record]))]
    for broken in ("a,b", 'a,"b"c,d'):
        with pytest.raises(ValueError):
            split_record(broken, 3)
