"""Round trip: JSON-lines files written here are read, classified and counted."""

import gzip
import os

from termsift.operators import counts as C
from termsift.operators.ingest import file_documents, ingest_lines
from termsift.sources.review_files import read_review_files
from termsift.sources.stop_list import stop_list


def test_files_round_trip(spark, out_dir):
    folder = f"{out_dir}/landed"
    os.makedirs(folder)
    # Invented landed files: a byte-order mark, a \r line end, a cut-off line and a repeated key.
    with open(f"{folder}/a.json", "w", encoding="utf-8", newline="") as fh:
        fh.write('{"category":"Audio","reviewText":"deep bass"}\r\n')
        fh.write('{"category":"Audio","reviewText":"cut\n')
        fh.write('{"category":"Toys","reviewText":"x","reviewText":"great puzzle"}\n')
    with open(f"{folder}/b.json", "w", encoding="utf-8", newline="") as fh:
        fh.write('﻿{"category":"Toys","reviewText":"bom"}\n')
        fh.write('{"category":"Toys","reviewText":"red puzzle"}\n')
    lines = read_review_files(spark, folder)
    assert lines.count() == 5
    ingested = ingest_lines(lines, keys=("line_id", "file_name"))
    kept = sorted((r["category"], r["review_text"]) for r in ingested.kept.collect())
    assert kept == [("Audio", "deep bass"), ("Toys", "great puzzle"), ("Toys", "red puzzle")]
    # The byte-order mark at the start of b.json belongs to its first line.
    malformed = ['{"category":"Audio","reviewText":"cut', '\ufeff{"category":"Toys","reviewText":"bom"}']
    assert sorted(r["value"] for r in ingested.quarantine.collect()) == malformed
    counts = C.count_table(C.document_counts(file_documents(ingested.classified), stop=stop_list([])))
    table = {(r["kind"], r["term"], r["category"]): r["count"] for r in counts.collect()}
    assert table[("total", None, None)] == 3 and table[("term", "puzzle", None)] == 2


def test_marks_return_to_the_first_lines_only(spark, out_dir):
    folder = f"{out_dir}/marked"
    os.makedirs(folder)
    # Made-up files: the first line repeats, one is compressed, one has no last line feed.
    texts = {"a.json": "\ufeff{}\nx\n{}\n{}\n", "b.json": "{}\nx\n", "c.json": "\ufeff{}", "d.json": "x"}
    for name, text in texts.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    with gzip.open(f"{folder}/e.json.gz", "wt", encoding="utf-8", newline="") as fh:
        fh.write("{}\n" * 3)
    rows = read_review_files(spark, folder).collect()
    got = sorted((os.path.basename(r["file_name"]), r["value"]) for r in rows)
    lines = [(name, line) for name, text in texts.items() for line in text.removesuffix("\n").split("\n")]
    assert got == sorted(lines + [("e.json.gz", "{}")] * 3)
    assert len({r["line_id"] for r in rows}) == len(rows)
