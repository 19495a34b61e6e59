"""The landing zone read from a real folder: nested folders, CRLF lines, files without
a final newline, empty and hidden files, and files read by several tasks. All files
are made up for the test."""

import os
import tempfile

import pytest

from tillroll.operators import audit, conform
from tillroll.plans.folder_ingest import ingest_folder
from tillroll.sources.folder import _Folder, landing_from_folder

HEADER = "customer_id,store_id,product_name,sales_date,sales_person_id,price,quantity,total_cost"
SALE = '1,100,"rice, long",2024-01-05,1,50,2,100.50'
FILES = {
    "/2024/01/a.csv": HEADER + "\r\n" + SALE + "\r\n",
    "/2024/02/deep er/b+1%20é.csv": HEADER + "\n2,101,oil\rcan,2024-02-01,2,10,1,10\n\n3,101,oil,2024-02-0",
    "/2024/02/readme.txt": "export notes\n",
    "/empty.csv": "",
    "/_late.csv": HEADER + "\n" + SALE + "\n" + SALE + "\n",
    "/.parts/_x=1/c.csv": HEADER + "\n" + SALE,
    "/.ready": "",
}


@pytest.fixture(scope="module")
def folder():
    root = tempfile.mkdtemp(prefix="landing zone-")
    for path, text in FILES.items():
        os.makedirs(os.path.dirname(root + path), exist_ok=True)
        with open(root + path, "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return root


def _lines(text):
    return text.removesuffix("\n").split("\n") if text else []


@pytest.mark.parametrize("split_bytes", [30, 10_000])
def test_every_file_and_line(spark, folder, split_bytes):
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        zone = landing_from_folder(spark, folder)
        lines = [tuple(r) for r in zone.lines.select("path", "line_no", "line").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {r.path: r.length for r in zone.files.collect()} == {p: len(t.encode()) for p, t in FILES.items()}
    assert sorted(lines) == sorted((p, n, x) for p, t in FILES.items() for n, x in enumerate(_lines(t)))
    rows = conform.conform_columns(zone).collect()
    assert sorted(r.product_name for r in rows) == ["oil", "oil\rcan"] + ["rice, long"] * 4
    assert {r.verdict for r in audit.schema_audit(zone).collect()} == {"ok", "empty"}


def test_mounted_folder_is_listed_by_the_system(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="landing zone-")
    os.makedirs(root + "/.a/b é")
    for name in ("/.a/b é/x+1.csv", "/.x.csv.crc", "/_empty", "/y.crc"):
        with open(root + name, "w") as f:
            f.write(name[2:6])
    found = _Folder(spark, root)
    through_hadoop = sorted(found._remote_files())
    monkeypatch.delattr(_Folder, "_entries")
    assert sorted(found.files()) == through_hadoop and len(through_hadoop) == 3


def test_report_of_each_file(spark, folder):
    fact = tempfile.mkdtemp(prefix="fact-") + "/sales"
    got = {r.path: (r.length, r.verdict, r.loaded_rows, str(r.loaded_amount)) for r in ingest_folder(spark, folder, fact).collect()}
    loads = {"/2024/01/a.csv": (1, "100.50"), "/_late.csv": (2, "201.00"), "/.parts/_x=1/c.csv": (1, "100.50")}
    loads["/2024/02/deep er/b+1%20é.csv"] = (2, "10.00")
    verdicts = {"/2024/02/readme.txt": "not_csv", "/.ready": "not_csv", "/empty.csv": "empty"}
    assert got == {
        p: (len(t.encode()), verdicts.get(p, "ok"), *loads.get(p, (0, "0.00"))) for p, t in FILES.items()
    }
    assert spark.read.parquet(fact).count() == 6
