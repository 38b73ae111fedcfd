"""Report folders and dated snapshots of the shards, on made-up files and small tables."""

from __future__ import annotations

import csv
import datetime as dt
from decimal import Decimal

import pytest

from meterbook.config import SHARDS
from meterbook.plans import scorecard
from meterbook.plans.snapshot import SNAPSHOT_TABLES, snapshot_shards, snapshot_table
from meterbook.sources.report_files import load_usage_reports
from meterbook.sources.tables import read_table

ORDER = ["customer_id", "Customer Name", "Customer State", "Customer Type", "Licensed Users", "Users with at least 1 device", "Storage_Used_In_GB", "S3_Usage_In_GB", "region"]


def test_report_files_land_once_whatever_their_order_of_columns(spark, tmp_path):
    # Made-up customers: quotes, line breaks of both kinds, outer spaces, a repeated record, empty fields.
    rows = [["c1", 'Acme, "Inc"\r\nLtd\n', "Active", "Paid", " 10 ", "n/a", "1.5", "4.2e+02", "eu"], ["c2", "  Ünï ", "", "Eval", "", "", "", "", ""]]
    folder, table = tmp_path / "in", str(tmp_path / "usage")
    folder.mkdir()
    files = {"us0_Complete_Report_2025-03-03.csv": (ORDER, [*rows, rows[0]]), "us0_Complete_Report_2025-03-03 (1+1).csv": (ORDER[::-1], [r[::-1] for r in rows]), "gov [x].csv": (ORDER[:2], [])}
    for name, (header, records) in files.items():
        with open(folder / name, "w", newline="") as out:
            csv.writer(out, lineterminator="\n").writerows([header, *records])
    for _ in range(2):
        loaded = load_usage_reports(spark, str(folder), table).collect()
    one = ("c1", 'Acme, "Inc"\r\nLtd\n', "eu", "Active", "Paid", Decimal(10), Decimal(0), Decimal("1.5"), Decimal(420))
    two = ("c2", "  Ünï ", None, None, "Eval", *[Decimal(0)] * 4)
    dated, undated = ("us0_Complete_Report_2025-03-03.csv", dt.date(2025, 3, 3)), ("us0_Complete_Report_2025-03-03 (1+1).csv", None)
    assert sorted(map(tuple, loaded), key=str) == sorted([(*dated, *one), (*dated, *one), (*dated, *two), (*undated, *one), (*undated, *two)], key=str)
    assert spark.read.parquet(table).count() == 5


def test_scorecard_over_a_snapshot_equals_that_over_the_tables(spark, sf0001, tmp_path):
    date, path = dt.date(2025, 7, 1), str(tmp_path / "snapshots")
    sources = {shard: str(tmp_path / shard) for shard in SHARDS}
    tables = {name: read_table(spark, sf0001, name) for name in SNAPSHOT_TABLES}
    for name, df in tables.items():
        for shard, folder in sources.items():
            if name != "resource_stat":
                df.filter(df.shard == shard).drop("shard").write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(Exception, match="resource_stat"):
        snapshot_shards(spark, sources, path, date)
    assert not (tmp_path / "snapshots").exists()
    for shard, folder in sources.items():
        tables["resource_stat"].filter(tables["resource_stat"].shard == shard).drop("shard").write.parquet(f"{folder}/resource_stat.parquet")
    manifest = {(r["source_table"], r["shard"]): r for r in snapshot_shards(spark, sources, path, date).collect()}
    assert len(manifest) == 14 and manifest["device", "ap1"]["rows"] == tables["device"].filter("shard = 'ap1'").count()
    # The next day's tenants are gone; the first date stays as it was.
    tables["tenant"].drop("shard").limit(0).write.mode("overwrite").parquet(f"{sources['ap1']}/tenant.parquet")
    for _ in range(2):
        later = {(r["source_table"], r["shard"]): r for r in snapshot_shards(spark, sources, path, dt.date(2025, 7, 2)).collect()}
    assert (later["tenant", "ap1"]["rows"], later["tenant", "ap1"]["customers"], later["tenant", "ap1"]["latest_change"]) == (0, 0, None)
    copies = [snapshot_table(spark, path, name, date) for name in SNAPSHOT_TABLES]
    cards = [sorted(map(tuple, scorecard.monthly_workload_scorecard(*seven).collect())) for seven in (copies, tables.values())]
    assert cards[0] == cards[1]
