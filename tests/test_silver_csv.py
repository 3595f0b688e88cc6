"""Silver CSV objects: header, CRLF, quotes, blank lines and bad lines."""

import datetime as dt

from stratolake.sources.silver_csv import clean_lines, scan_silver_files

D = dt.date
T = dt.datetime
SCHEMA = "file_id long, location_id long, run_date date, object_key string, written_at timestamp, body string"
# Made-up CSV objects covering the spellings the scan accepts and rejects.
FILES = [
    (1, 1, D(2024, 1, 1), "k", T(2024, 1, 1, 1),
     'timestamp,temperature,humidity\r\n2024-01-01 00:00:00,1.5,80\r\n"2024-01-01T01:00","2.5","80.0"\r\n\r\n'),
    (2, 1, D(2024, 1, 1), "k", T(2024, 1, 1, 0), "2024-01-01 00:00:00,99,99\n"),
    (3, 2, D(2024, 1, 1), "k", T(2024, 1, 1, 0), "2024-01-01 00:00:00,,70\nnot a time,1,2\n2024-01-01T02:00:30,3,4\n"),
]


def test_scan_lines(spark):
    rows = sorted(tuple(r) for r in scan_silver_files(spark.createDataFrame(FILES, SCHEMA)).collect())
    assert rows == [
        (1, D(2024, 1, 1), 1, True, T(2024, 1, 1, 0), 1.5, 80.0),
        (1, D(2024, 1, 1), 2, True, T(2024, 1, 1, 1), 2.5, 80.0),
        (2, D(2024, 1, 1), 1, True, T(2024, 1, 1, 0), None, 70.0),
        (2, D(2024, 1, 1), 2, False, None, None, None),
        (2, D(2024, 1, 1), 3, True, T(2024, 1, 1, 2, 0, 30), 3.0, 4.0),
    ]


def test_objects_with_a_bad_line_are_skipped(spark):
    rows = clean_lines(spark.createDataFrame(FILES, SCHEMA)).collect()
    assert {r.location_id for r in rows} == {1}
