"""Field splitting against Python's csv module, and very wide or unclosed lines."""

import csv
import random

from tillroll.functions.csv_text import strip_cr, with_fields


def test_random_lines(spark):
    rnd = random.Random(4)
    rows = [[rnd.choice(["", "a", "b c", 'say "x"', "1,5", '"', " ,", "é"]) for _ in range(rnd.randrange(1, 9))] for _ in range(500)]
    lines = []
    for row in rows:
        lines.append(",".join(f'"{v.replace(chr(34), chr(34) * 2)}"' if set(v) & set(',"') else v for v in row))
    assert all((next(csv.reader([x])) or [""]) == r for x, r in zip(lines, rows))
    frame = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i long, line string")
    got = {r.i: r.fields for r in with_fields(frame, "line").collect()}
    assert got == dict(enumerate(rows))


def test_wide_quoted_and_unclosed_lines(spark):
    # Deliberately malformed lines, made up for the test.
    lines = ["a" + "," * 21_000, '"' + 'x""' * 100_000 + '",b', 'a,"total_cost', None]
    frame = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i long, line string")
    got = {r.i: r.fields for r in with_fields(frame, "line").collect()}
    assert got[0] == ["a"] + [""] * 21_000
    assert got[1] == ['x"' * 100_000, "b"]
    assert got[2] == ["a", "total_cost"]
    assert got[3] is None


def test_one_carriage_return_goes(spark):
    frame = spark.createDataFrame([("a\r",), ("a\r\r",), ("\r",), ("",), ("a\rb",), (None,)], "line string")
    assert [r[0] for r in frame.select(strip_cr(frame.line)).collect()] == ["a", "a\r", "", "", "a\rb", None]
