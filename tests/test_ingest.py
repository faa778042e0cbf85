"""Parsing landed CSV lines: quoting, line ends, headers and malformed lines."""

from __future__ import annotations

from keelson.sources.landed_csv import LABELLED_HEADER, UNLABELLED_HEADER, parse_lines, quarantined_lines, typed_rows


def _lines(spark, rows):
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def test_quoted_fields_crlf_bom_and_repeats(spark):
    # Landed files made up for the test: one labelled with CRLF and a byte-order mark, one unlabelled.
    a, b = "landing/raw/2026-03-01/a.csv", "landing/raw/2026-03-02/b.csv"
    rows = [
        (a, 1, "﻿" + LABELLED_HEADER + "\r"),
        (a, 2, '7,1,3,"Doe, Mr. Al ""Bud""",male,22,1,0,TST 100,11.5,,S\r'),
        (a, 3, "\r"),
        (a, 4, LABELLED_HEADER + "\r"),
        (a, 5, '8,0,1,"Roe, Mrs. Bo",female,,0,0,TST 200,64.5,B7,C\r'),
        (a, 5, '8,0,1,"Roe, Mrs. Bo",female,,0,0,TST 200,64.5,B7,C\r'),
        (a, 6, '9,1,3,"Unclosed, Miss. X,female,,0,0,1,7.9,,S\r'),
        (a, 7, "10,1,3,Nobody, Mr. Y,male,,0,0,1,7.9,,S\r"),
        (a, 8, '11,2,3,"Z, Mr. Q",male,,0,0,1,7.9,,S\r'),
        (a, 9, '12,1,3,"Z, Mr. Q",male,abc,0,0,1,7.9,,S\r'),
        (a, 10, '13,1,3,"Z, Mr. Q",male,,0,0,1,7.9,,S,extra\r'),
        (b, 1, UNLABELLED_HEADER),
        (b, 2, '501,3,"Poe, Mr. Ulf",male,31.5,0,0,TST 300,9.25,,Q'),
        (b, 3, '502,3,"Moe, Mrs. Ulf (Ida Zed)",female,44,1,0,TST 301,7,, S'),
        (b, 4, '503,x,"Loe, Mr. Ove",male,58,0,0,TST 302,8.5,,Q'),
    ]
    parsed = parse_lines(_lines(spark, rows))
    good = {(r.source_file, r.line_no): r for r in typed_rows(parsed).collect()}
    assert sorted(good) == [(a, 2), (a, 5), (b, 2), (b, 3)]
    r = good[(a, 2)]
    assert (r.labelled, r.passenger_id, r.survived, r.name, r.age, r.cabin, r.embarked) == (
        True, 7, 1, 'Doe, Mr. Al "Bud"', 22.0, None, "S"
    )
    r = good[(b, 3)]
    assert (r.labelled, r.survived, r.age, r.fare, r.embarked) == (False, None, 44.0, 7.0, " S")
    bad = sorted((q.source_file, q.line_no) for q in quarantined_lines(parsed).collect())
    assert bad == [(a, 6), (a, 7), (a, 8), (a, 9), (a, 10), (b, 4)]


def test_lines_of_a_file_without_header_are_quarantined(spark):
    rows = [("landing/raw/x.csv", 2, '1,1,3,"A, Mr. B",male,,0,0,1,7.9,,S')]
    parsed = parse_lines(_lines(spark, rows))
    assert typed_rows(parsed).count() == 0
    assert quarantined_lines(parsed).count() == 1


def test_one_carriage_return_goes_and_oversized_numbers_are_quarantined(spark):
    # Lines made up for the test.
    rows = [
        ("f.csv", 1, UNLABELLED_HEADER),
        ("f.csv", 2, '1,3,"Poe, Mr. A",male,,0,0,T 1,7.5,,S\r\r'),
        ("f.csv", 3, '99999999999999999999999,3,"Poe, Mr. B",male,,0,0,T 2,7.5,,S'),
        ("f.csv", 4, '2,3,"Poe, Mr. C",male,,3000000000,0,T 3,7.5,,S'),
    ]
    parsed = parse_lines(_lines(spark, rows))
    assert [(r.passenger_id, r.embarked) for r in typed_rows(parsed).collect()] == [(1, "S\r")]
    assert sorted(r.line_no for r in quarantined_lines(parsed).collect()) == [3, 4]
