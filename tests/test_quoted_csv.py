"""CSV whose quoted text runs over several lines, in whole files and in small pieces."""

import pytest

from strata.sources.quoted_csv import read_quoted_csv

# Texts made up for the test.
TEXTS = ["plain", " lead", "trail ", "a,b", 'say "so"', '"', "one\ntwo", '\n"\n,\n', "cr\rx", "crlf\r\nx", "\n", "\r", " ", "\t", "back\\slash",
         '\\"', " x\x85", "é漢", "", None, "1,2,3\n4,5,6\n" * 30, "last\r"]


def field(text):
    if text is None:
        return ""
    return '"' + text.replace('"', '""') + '"' if not text or any(c in text for c in ',"\n\r') else text


@pytest.mark.parametrize("piece", [64, 1 << 27])
def test_line_breaks_in_quotes_start_no_record(spark, tmp_path, piece):
    (tmp_path / "a.csv").write_bytes("".join(["id,text,lang\n", *(f"{i},{field(t)},en\n" for i, t in enumerate(TEXTS))]).encode())
    # Another order of columns, one missing, Windows line ends, and no line end after the last record.
    (tmp_path / "b.csv").write_bytes(b'"text",id\r\n"x\r\ny",100\r\n,101')
    (tmp_path / "c.csv").write_bytes(b"id,text\n")
    settings = {"spark.sql.files.maxPartitionBytes": str(piece), "spark.sql.files.openCostInBytes": "0"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        rows = read_quoted_csv(spark, str(tmp_path), {"id": "bigint", "text": "string", "lang": "string"}).collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sorted((r.id, r.text, r.lang) for r in rows) == [
        *((i, t, "en") for i, t in enumerate(TEXTS)), (100, "x\r\ny", None), (101, None, None)]
