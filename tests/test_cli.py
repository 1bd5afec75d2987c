"""End-to-end CLI tests, from a directory of workbooks or extracts to KPIs and a database."""

import pytest

from churnhouse.cli import main
from churnhouse.model import STAGING
from churnhouse.warehouse.store import Warehouse
from tests.support import values


def test_staging_fails_only_when_no_valid_delivery_exists(spark, tmp_path):
    delivery_dir = tmp_path / "delivery"
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    delivery_dir.mkdir()
    # Intentionally not a valid workbook.
    (delivery_dir / "core.xlsx").write_text("junk")
    csv_text = 'Churn,Other, Customer ID\r\nYes,,"a,\r\n""b""",x\r\n,,,x\r\nNo\r\n'
    (delivery_dir / "core.csv").write_bytes(csv_text.encode("utf-8-sig"))
    with pytest.raises(SystemExit, match="No delivery"):
        main(["etl", str(delivery_dir), *warehouse_args])
    for _ in range(2):
        main(["etl", str(delivery_dir), "--format", "csv", *warehouse_args])
    staged_df = Warehouse(spark, warehouse_args[1]).read(STAGING)
    assert values(staged_df, "customer_id", "churn_flag") == [
        (None, 0),
        ('a,\r\n"b"', 1),
    ]
