"""Upload contract and row review on made-up supplier files."""

from datetime import datetime

import pytest
from shelfcheck.sources.upload import parse_upload_text

T = datetime(2026, 3, 1)

# Supplier files below are made up for the test.
GOOD = "\ufeffbarcode,sku,name,extra\r\n3017620422003,S1,\"Pâte, à tartiner\",x\r\n\r\n96385074,S1,=cmd,\n12345,,  Biscuit  ,\n"
CASES = [
    ("sku,barcode\n", "empty"),
    ("", "missing_columns"),
    ("\nsku,barcode\n1,2\n", "missing_columns"),
    ("SKU,barcode\n1,2\n", "missing_columns"),
    (" sku,barcode\n1,2\n", "missing_columns"),
    ("sku,barcode,sku\n1,2,3\n", "duplicate_columns"),
    ("sku,barcode\n1,2,3\n", "too_many_values"),
    ("sku,barcode\n1," + "x" * 2001 + "\n", "field_too_long"),
    ("sku,barcode\n" + "1,2\n" * 5001, "too_many_rows"),
    ("sku,barcode\n" + "1,2\n" * 5000, None),
    ("sku,barcode\n\"a\nb\",2\n", None),
]


@pytest.mark.parametrize("text,problem", CASES)
def test_upload_contract(text, problem):
    assert parse_upload_text(text)[0] == problem


def test_quoted_line_breaks_and_fewer_values():
    problem, header, records = parse_upload_text('sku,barcode,name\n"a\nb",2\n"c ""q""",3,"n,1"\n')
    assert problem is None and records == [["a\nb", "2"], ['c "q"', "3", "n,1"]]
