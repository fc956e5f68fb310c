"""CSV line parsing checked against a character-by-character parser written for the test."""

import datetime as dt
import os

import duckdb
import pyarrow.parquet as pq

from dimtrail.plans import inspect
from tests.compare import assert_same_rows, sql_file

INT64_MIN, INT64_MAX = -(1 << 63), (1 << 63) - 1


def brute_parse(line_no: int, line: str):
    """Return ('skip', None), ('reject', reason) or ('record', (key, name, address))."""
    text = line[:-1] if line.endswith("\r") else line
    if line_no == 1:
        return "skip", None
    if text == "":
        return "skip", None
    fields, raw, val, inq, i = [], "", "", False, 0
    while i < len(text):
        ch = text[i]
        raw += ch
        if inq:
            if ch == '"':
                if i + 1 < len(text) and text[i + 1] == '"':
                    val += '"'
                    raw += '"'
                    i += 2
                    continue
                inq = False
            else:
                val += ch
        elif ch == '"':
            inq = True
        elif ch == ",":
            fields.append((raw[:-1], val))
            raw, val = "", ""
        else:
            val += ch
        i += 1
    fields.append((raw, val))
    if inq:
        return "reject", "open_quote"
    if len(fields) != 3:
        return "reject", "field_count"
    vals = [None if r == "" else v for r, v in fields]
    k = vals[0]
    if k is not None:
        digits = k[1:] if k.startswith("-") else k
        if not (digits.isascii() and digits.isdigit()) or not INT64_MIN <= int(k) <= INT64_MAX:
            return "reject", "bad_key"
        k = int(k)
    return "record", (k, vals[1], vals[2])


def brute_all(folder):
    t = pq.read_table(os.path.join(folder, "batch_csv_lines.parquet")).to_pylist()
    recs, rejs = [], []
    for r in t:
        line = r["line"]
        if r["line_no"] == 1 and line.startswith("\ufeff"):
            line = line[1:]
        kind, v = brute_parse(r["line_no"], line)
        if kind == "record":
            recs.append((r["file_name"], r["line_no"], r["load_date"], *v))
        elif kind == "reject":
            rejs.append((r["file_name"], r["line_no"], r["line"], v))
    return recs, rejs


def test_whole_table_matches_brute_force(spark, sf01):
    recs, rejs = brute_all(sf01)
    assert_same_rows(inspect.csv_records(spark, sf01).collect(), recs, "records")
    assert_same_rows(inspect.csv_quarantine(spark, sf01).collect(), rejs, "rejects")


def test_csv_drop_merge_matches_sql(spark, sf01):
    recs, _ = brute_all(sf01)
    con = duckdb.connect()
    con.execute("CREATE TABLE parsed (file_name VARCHAR, line_no BIGINT, load_date DATE, "
                "Customer_id BIGINT, Name VARCHAR, Address VARCHAR)")
    con.executemany("INSERT INTO parsed VALUES (?, ?, ?, ?, ?, ?)", recs)
    con.execute(f"CREATE VIEW customer_scd2 AS SELECT * FROM "
                f"read_parquet('{os.path.join(sf01, 'customer_scd2.parquet')}')")
    sql = sql_file("type2_after_csv_drop")
    expected = [tuple(r) for r in con.execute(sql).fetchall()]
    assert_same_rows(inspect.type2_after_csv_drop(spark, sf01).collect(), expected, "csv load")
