"""CSV drops: columns bound by header name, tricky quoting, text kept as text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.sources.csv_drops import read_order_line_csv

# Made up for the test: headers in the source system's spelling, in a different
# order, a product name with a comma and doubled quotes, an unpadded date, a
# postal code with a leading zero, an empty quoted field and a missing value.
CSV_TEXT = '''Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Country,City,State,\
Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit,Source File,Loaded At
1,O-1,1/3/2014,1/5/2014,Ground,C-1,"Doe, Jane",Consumer,United States,Springfield,Ohio,01040,East,P-1,Furniture,\
Chairs,"Chair ""Deluxe"", black",12.3400,2,0.1000,-1.5000,drop_a.csv,2014-01-04T02:00:00.123456Z
2,O-2,n/a,,Same Day,,"",Corporate,United States,Springfield,Ohio,,West,P-2,Office,Paper,Paper & Pens,0.0000,1,,0,\
drop_a.csv,2014-01-04T02:00:00Z
'''


@pytest.fixture
def drops(tmp_path):
    folder = tmp_path / "drops"
    folder.mkdir()
    (folder / "drop_a.csv").write_text(CSV_TEXT, encoding="utf-8")
    return str(folder)


def test_fields_are_bound_by_header_and_typed(spark, drops):
    rows = sorted(read_order_line_csv(spark, drops).collect(), key=lambda r: r.row_id)
    first, second = rows
    assert first.customer_name == "Doe, Jane"
    assert first.product_name == 'Chair "Deluxe", black'
    assert first.postal_code == "01040"
    assert first.order_date == "1/3/2014"
    assert (first.sales, first.quantity, first.discount, first.profit) == (
        Decimal("12.3400"), 2, Decimal("0.1000"), Decimal("-1.5000"))
    assert first.loaded_at == dt.datetime(2014, 1, 4, 2, 0, 0, 123456)
    assert second.customer_id is None
    assert second.customer_name == ""
    assert second.ship_date is None
    assert second.discount is None
    assert second.order_date == "n/a"


def test_missing_drop_name_comes_from_the_file(spark, tmp_path):
    folder = tmp_path / "nodrop"
    folder.mkdir()
    header, body = CSV_TEXT.split("\n", 1)
    keep = header.split(",")[:-2]
    lines = [",".join(keep)] + [line.rsplit(",", 2)[0] for line in body.strip().split("\n")]
    (folder / "drop_b.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = read_order_line_csv(spark, str(folder)).collect()
    assert {r.source_file for r in rows} == {"drop_b.csv"}
    assert {r.loaded_at for r in rows} == {None}


def test_a_missing_required_column_fails(spark, tmp_path):
    folder = tmp_path / "bad"
    folder.mkdir()
    (folder / "x.csv").write_text("Row ID,Sales\n1,2\n", encoding="utf-8")
    with pytest.raises(ValueError):
        read_order_line_csv(spark, str(folder))
