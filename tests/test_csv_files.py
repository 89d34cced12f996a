"""Loading extracts from real CSV files in a folder gives the same staging tables."""

from __future__ import annotations

import os

import golden
from martflow.sources import csv_files, staging


def _write_folder(base: str, files: dict[str, str]) -> str:
    folder = os.path.join(base, "landing", "Data", "drop-1")
    os.makedirs(folder)
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text + "\r\n")
    with open(os.path.join(base, "landing", "notes.txt"), "w") as fh:
        fh.write("not an extract\n")
    return os.path.join(base, "landing")


def test_stream_new_files_takes_data_csv_only(spark, tmp_dir):
    folder = _write_folder(tmp_dir, {"customers.csv": golden.FILES["customers.csv"]})
    other = os.path.join(folder, "other")
    os.makedirs(other)
    with open(os.path.join(other, "y.csv"), "w") as fh:
        fh.write("a\n")
    out = csv_files.stream_new_files(spark, folder, os.path.join(tmp_dir, "out"),
                                     os.path.join(tmp_dir, "ckpt"))
    assert {r.file_name for r in out.collect()} == {"customers.csv"}
    assert all("\r" not in r.line for r in out.collect())


def test_newest_file_wins_whatever_the_case_of_its_name(spark, tmp_dir):
    base = os.path.join(tmp_dir, "Data-mount", "up")
    layout = {"Data/a/orders.csv": 100, "Data/b/Orders.CSV": 200, "data/c/orders.csv": 300,
              "Data/b/products.CSV": 50, "Data/b/notes.txt": 400, "Data/b/other.csv": 500}
    for rel, mtime in layout.items():
        path = os.path.join(base, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("h\n" + "x" * mtime)
        os.utime(path, (1_700_000_000 + mtime, 1_700_000_000 + mtime))
    got = {r.table_name: (r.file_path, r.bytes) for r in csv_files.newest_files(spark, base).collect()}
    assert got == {"Orders": ("/Data/b/Orders.CSV", 202), "Products": ("/Data/b/products.CSV", 52)}
