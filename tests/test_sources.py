"""Sources and sinks by exact round trip: landed order pages, CSV lookups,
HTML page folders, CSV export and snapshots."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

from pyspark.sql import functions as F

from carebook.sources import sinks
from carebook.sources.tables import ORDER_DOCUMENT, read_html_pages, read_lookup, read_order_pages

from conftest import assert_same_rows


def _as_json_text(df):
    return [tuple(r) for r in df.select(*[F.to_json(F.struct(c)).alias(c) for c in df.columns]).collect()]


def test_order_pages_round_trip(spark, tiny):
    import json
    docs = spark.read.parquet(f"{tiny}/order_documents.parquet").select(*ORDER_DOCUMENT.fieldNames())
    lines_folder = tempfile.mkdtemp(prefix="pages-") + "/lines"
    docs.repartition(3).write.json(lines_folder)
    back = read_order_pages(spark, lines_folder, multiline=False)
    assert back.schema == ORDER_DOCUMENT
    assert_same_rows(_as_json_text(back), _as_json_text(docs), "json lines")
    # API pages: each file one JSON array of documents.
    pages_folder = tempfile.mkdtemp(prefix="pages-")
    records = [json.loads(x) for x in docs.toJSON().collect()]
    for i in range(0, len(records), 50):
        with open(f"{pages_folder}/page-{i // 50}.json", "w", encoding="utf-8") as fh:
            json.dump(records[i:i + 50], fh, ensure_ascii=False)
    pages = read_order_pages(spark, pages_folder)
    assert_same_rows(_as_json_text(pages), _as_json_text(docs), "array pages")
    cut = docs.agg(F.percentile_approx("date_modified", 0.5)).first()[0]
    later = read_order_pages(spark, pages_folder, after=cut)
    assert later.count() == docs.where(F.col("date_modified") > F.lit(cut)).count()


def test_lookup_drops_blank_keys(spark):
    path = tempfile.mkdtemp(prefix="lookup-") + "/genders.csv"
    # Names made up for the test.
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(["booked_for", "gender"])
        w.writerows([["NGUYEN AN", "Male"], ["", "Female"], ["  ", "Male"], ["TRAN BINH", ""]])
    got = read_lookup(spark, path, "booked_for string, gender string", ["booked_for"]).collect()
    assert sorted((r.booked_for, r.gender) for r in got) == [("NGUYEN AN", "Male"), ("TRAN BINH", None)]


def test_html_folder_one_row_per_file(spark):
    folder = tempfile.mkdtemp(prefix="html-")
    texts = {"a.html": "<p>một</p>\n<p>two</p>", "b.html": "<div>ba</div>"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    got = {os.path.basename(r.page_id): r.html for r in read_html_pages(spark, folder).collect()}
    assert got == texts


def test_csv_export_labels_order_and_escape(spark):
    df = spark.createDataFrame([(3, "0012", None), (1, "x", "y"), (2, None, "z")], "id int, code string, note string")
    path = tempfile.mkdtemp(prefix="export-") + "/sheet"
    sinks.export_csv(df, path, labels={"id": "ID", "code": "Code"}, escape=["code"], order_by=[F.col("id").desc()])
    lines = []
    for part in sorted(glob.glob(path + "/part-*.csv")):
        with open(part, encoding="utf-8") as fh:
            rows = list(csv.reader(fh))
        lines.extend(rows[1:])
        header = rows[0]
    assert header == ["ID", "Code", "note"]
    assert lines == [["3", "'0012", ""], ["2", "", "z"], ["1", "'x", "y"]]


def test_snapshot_reads_back_equal(spark, tiny):
    src = {"invoices": spark.read.parquet(f"{tiny}/invoices.parquet"),
           "clinics": spark.read.parquet(f"{tiny}/clinics.parquet")}
    staged = sinks.snapshot(src, tempfile.mkdtemp(prefix="snap-"))
    for name, df in src.items():
        assert staged[name].schema == df.schema
        assert_same_rows([tuple(r) for r in staged[name].collect()], [tuple(r) for r in df.collect()], name)
