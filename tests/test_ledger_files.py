"""Ledger documents: import of earlier runs' JSON files, and the export round trip."""

import json
import os
import tempfile
from datetime import date, datetime

from dormancy.operators.ledger import ledger_export_rows, ledger_state
from dormancy.sources.ledger_files import (
    current_ledger,
    import_ledger_files,
    read_json_documents,
    read_ledger_documents,
    write_ledger_documents,
)
from dormancy.sources.tables import LEDGER_FILES

WRITTEN = datetime(2024, 6, 30, 3, 0, 0)


def docs(spark, items):
    rows = [(i + 1, WRITTEN, name, content) for i, (name, content) in enumerate(items)]
    return spark.createDataFrame(rows, LEDGER_FILES)


def imported(spark, items):
    rows, quarantine = import_ledger_files(docs(spark, items))
    return rows.collect(), quarantine.collect()


def test_pending_and_removal_maps(spark):
    rows, bad = imported(spark, [("expired.json", '{"7":"15-07-2024"}'), ("remove.json", '{"9":""}')])
    got = {(r["entity_id"], r["status"], r["deadline"]) for r in rows}
    assert got == {(7, "pending", date(2024, 7, 15)), (9, "removable", None)}
    assert bad == []


def test_list_is_read_by_position(spark):
    rows, _ = imported(spark, [("expired.json", '["15-07-2024"]')])
    assert [(r["entity_id"], r["deadline"]) for r in rows] == [(0, date(2024, 7, 15))]


def test_empty_documents(spark):
    rows, bad = imported(spark, [("expired.json", "null"), ("remove.json", " [] "), ("remove.json", None)])
    assert rows == [] and bad == []


def test_broken_documents_are_quarantined(spark):
    # Deliberately truncated JSON, made up for the test.
    rows, bad = imported(spark, [("remove.json", '{"90":""'), ("expired.json", "{bad")])
    assert rows == []
    assert sorted(r["file_id"] for r in bad) == [1, 2]
    assert all(r["reason"] == "unreadable document" for r in bad)


def test_repeated_keys_keep_the_last_and_bad_keys_are_set_aside(spark):
    rows, bad = imported(spark, [("expired.json", '{"5":"01-06-2024", "x5":"02-06-2024", "5":"03-06-2024"}')])
    assert [(r["entity_id"], r["raw_value"]) for r in rows] == [(5, "03-06-2024")]
    assert [(r["entity_key"], r["reason"]) for r in bad] == [("x5", "key is not a decimal integer")]


def test_deadlines_are_read_strictly(spark):
    content = '{"1":"2024-06-05", "2":"", "3":"31-02-2024", "4":"1-06-2024", "5":"29-02-2024"}'
    rows, _ = imported(spark, [("expired.json", content)])
    got = {r["entity_id"]: r["deadline"] for r in rows}
    assert got == {1: None, 2: None, 3: None, 4: None, 5: date(2024, 2, 29)}


def test_removable_wins_in_ledger_state(spark):
    rows, _ = import_ledger_files(docs(spark, [("expired.json", '{"3":"15-07-2024"}'), ("remove.json", '{"3":""}')]))
    state = ledger_state(rows.select("entity_id", "status", "deadline")).collect()
    assert [(r["entity_id"], r["status"], r["deadline"]) for r in state] == [(3, "removable", None)]


def test_export_round_trip(spark):
    ledger = spark.createDataFrame(
        [(1, "pending", date(2024, 7, 15)), (22, "pending", date(2024, 8, 1)), (3, "removable", None)],
        "entity_id bigint, status string, deadline date",
    )
    folder = tempfile.mkdtemp(prefix="dormancy-export-")
    write_ledger_documents(ledger_export_rows(ledger), folder)
    back, bad = import_ledger_files(read_ledger_documents(spark, folder))
    assert bad.collect() == []
    got = {(r["entity_id"], r["status"], r["deadline"]) for r in back.collect()}
    assert got == {(1, "pending", date(2024, 7, 15)), (22, "pending", date(2024, 8, 1)), (3, "removable", None)}


def test_parts_of_a_large_export_form_one_object_in_order_of_name(spark):
    ledger = spark.range(2000).selectExpr("id AS entity_id", "'pending' AS status", "DATE '2024-07-15' AS deadline")
    folder = tempfile.mkdtemp(prefix="dormancy-export-")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        write_ledger_documents(ledger_export_rows(ledger), folder)
    finally:
        spark.conf.set(coalesce, before)
    parts = sorted(n for n in os.listdir(os.path.join(folder, "expired.json")) if n.startswith("part-"))
    assert len(parts) > 1
    text = "".join(open(os.path.join(folder, "expired.json", n), encoding="utf-8").read() for n in parts)
    assert json.loads(text) == {str(i): "15-07-2024" for i in range(2000)}
    pending = read_ledger_documents(spark, folder).where("file_name = 'expired.json'").first()
    assert pending.content == text


def test_export_of_an_empty_ledger_writes_two_empty_maps(spark):
    ledger = spark.createDataFrame([], "entity_id bigint, status string, deadline date")
    folder = tempfile.mkdtemp(prefix="dormancy-export-")
    write_ledger_documents(ledger_export_rows(ledger), folder)
    texts = [r["content"] for r in read_ledger_documents(spark, folder).collect()]
    assert [json.loads(t) for t in texts] == [{}, {}]


def test_ledger_files_on_disk(spark):
    folder = tempfile.mkdtemp(prefix="dormancy-files-")
    with open(os.path.join(folder, "expired.json"), "w") as f:
        f.write('{"7":"15-07-2024","8":"16-07-2024"}')
    rows, bad = import_ledger_files(read_json_documents(spark, os.path.join(folder, "expired.json"), "expired.json"))
    assert sorted((r["entity_id"], r["deadline"]) for r in rows.collect()) == [(7, date(2024, 7, 15)), (8, date(2024, 7, 16))]
    missing = read_json_documents(spark, os.path.join(folder, "remove.json"), "remove.json")
    assert missing.count() == 0


def test_unreadable_documents_are_quarantined_whole(spark):
    # Deliberately broken documents, made up for this test.
    broken = ['{"1":"01-06-2026"} xyz', '{"1":"01-06-2026"}{"2":""}', "[1] xx", "{'1':'01-06-2026'}", '{"1":"a\x01b"}']
    rows, bad = imported(spark, [("expired.json", text) for text in broken])
    assert rows == [] and [r["file_id"] for r in sorted(bad)] == [1, 2, 3, 4, 5]


def test_white_space_around_an_empty_map(spark):
    rows, bad = imported(spark, [("expired.json", "null\n"), ("expired.json", "\t[]\r\n")])
    assert rows == [] and bad == []


def test_current_ledger_takes_the_newest_readable_document_of_each_kind(spark):
    found = current_ledger(
        docs(
            spark,
            [
                ("expired.json", '{"1":"01-07-2024","2":"02-07-2024"}'),
                ("expired.json", '{"2":"02-07-2024","3":"soon"}'),
                ("expired.json", '{"4":'),
                ("remove.json", '{"9":""}'),
                ("remove.json", "[]"),
            ],
        )
    )
    assert sorted(map(tuple, found.collect())) == [(2, "pending", date(2024, 7, 2)), (3, "pending", None)]


def test_numbers_keep_their_text(spark):
    content = r'{"1": 1.50, "2": 1e3, "3": "2.50", "4": {"a": [1.0], "b": "c\"3.0\\"}, "5": -7, "6": true, "7": null}'
    rows, bad = imported(spark, [("expired.json", content), ("remove.json", "[1.10, [2E5]]")])
    got = {(r["file_id"], r["entity_id"]): r["raw_value"] for r in rows}
    nested = r'{"a":[1.0],"b":"c\"3.0\\"}'
    assert [got[1, i] for i in range(1, 8)] == ["1.50", "1e3", "2.50", nested, "-7", "true", "null"]
    assert [got[2, i] for i in range(2)] == ["1.10", "[2E5]"] and bad == []
