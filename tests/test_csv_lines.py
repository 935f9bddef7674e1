"""Raw CSV lines to bars, checked against Python's csv module line by line."""

import csv

import pytest
from barsmith.roles import SOURCE_FILE_COLUMNS

HEADER = ",".join(SOURCE_FILE_COLUMNS)
GOOD = "QZ0000000009,NUEP,VIRGRATIN N.V.,ETF,EUR,1000010000,2024-03-01,08:06,4.46,4.47,4.46,4.46,491,6"

# Invented files covering quoting, separators, column order and broken lines.
FILES = {
    "2024-03-01/a.csv": [
        HEADER,
        GOOD,
        'QZ1,AB,"X, ""Y"" Z",ETF,EUR,1,2024-03-01,08:07,1.0,1.1,0.9,1.0,5,1',
        "",
        "QZ2,AB,short line",
        'QZ3,AB,"open quote, never closed,ETF,EUR,1,2024-03-01,08:08,1.0,1.1,0.9,1.0,5,1',
        "QZ4,NA,  spaced  ,ETF,EUR,1,2024-03-01,08:09,N/A,1.1,0.9,1.0,5,1",
        "QZ5,AB,D,ETF,EUR,notanumber,2024-03-01,08:10,1.0,1.1,0.9,1.0,5,1",
        GOOD,
    ],
    "2024-03-01/b.csv": [
        "Time;ISIN;StartPrice;MinPrice;MaxPrice;EndPrice;TradedVolume;Date;Mnemonic;Venue",
        "09:00;QZ9;2,5;1;3;2;10;2024-03-01;M;XALT",
        "09:01;QZ9;2.5;1;3;2;10;2024-03-01;M;XALT",
    ],
    "2024-03-01/header_only.csv": [HEADER],
    "2024-03-01/nulls.csv": [HEADER, ",".join(["NA"] * 14), ",".join([""] * 14)],
}


def lines_df(spark):
    rows = [(k, i, line) for k, ls in FILES.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "source_key string, line_no bigint, line string")


def _report_over(tables_dir, bars_pdf, sql_source):
    import duckdb

    from barsmith.plans.report_sql import report_sql

    con = duckdb.connect()
    con.register("csv_bars_raw", bars_pdf)
    cols = "ISIN, Mnemonic, TRY_CAST(Date AS DATE) AS Date, Time, StartPrice, EndPrice, MinPrice, MaxPrice, TradedVolume, source_key, line_no"
    con.execute(f"CREATE VIEW csv_bars AS SELECT {cols} FROM csv_bars_raw")
    con.execute(f"CREATE VIEW price_bars AS SELECT * FROM read_parquet('{tables_dir}/price_bars.parquet')")
    con.execute(f"CREATE VIEW both_venues AS SELECT {cols} FROM price_bars UNION ALL SELECT * FROM csv_bars")
    return con.execute(report_sql("2024-03-04", source=sql_source)).fetchdf()


def test_csv_reader_path_binds_by_header(spark, tmp_path):
    from barsmith.sources.csv_files import typed_bars_from_files

    # Invented files: one in the usual order, one reordered with ';' and an extra column.
    a = tmp_path / "2024-03-01" / "a.csv"
    b = tmp_path / "2024-03-01" / "b.csv"
    a.parent.mkdir(parents=True)
    a.write_text(HEADER + "\n" + GOOD + "\n" + 'QZ1,AB,"X, ""Y"" Z",ETF,EUR,1,2024-03-01,08:07,1.0,1.1,0.9,1.0,5,1\n')
    b.write_text(
        "Time;ISIN;StartPrice;MinPrice;MaxPrice;EndPrice;TradedVolume;Date;Mnemonic;Venue\n"
        "09:01;QZ9;2.5;1;3;2;10;2024-03-01;NA;XALT\n",
        encoding="ISO-8859-1",
    )
    got = {r["ISIN"]: r for r in typed_bars_from_files(spark, str(tmp_path)).collect()}
    assert set(got) == {"QZ0000000009", "QZ1", "QZ9"}
    assert got["QZ1"]["SecurityDesc"] == 'X, "Y" Z'
    assert got["QZ9"]["StartPrice"] == 2.5 and got["QZ9"]["Mnemonic"] is None and got["QZ9"]["SecurityDesc"] is None
    assert got["QZ9"]["source_key"] == "2024-03-01/b.csv"


def test_listing_from_storage_feeds_the_manifest(spark, tmp_path):
    from pyspark.sql import functions as F

    from barsmith.operators.quality import readable_objects
    from barsmith.sources.raw_files import list_all_objects, list_objects

    (tmp_path / "2024-04-10" / "corrections").mkdir(parents=True)
    (tmp_path / "2024-04-10" / "a.csv").write_text(HEADER + "\n")
    (tmp_path / "2024-04-10" / "corrections" / "b.csv").write_text(HEADER + "\n" + GOOD + "\n")
    (tmp_path / "2024-04-10" / "empty.csv").write_bytes(b"")
    (tmp_path / "2024-04-20.json").write_text("{}")
    listing = list_objects(spark, str(tmp_path))
    keys = sorted(r[0] for r in listing.where(F.col("source_key").startswith("2024-04-1")).collect())
    assert keys == ["2024-04-10/a.csv", "2024-04-10/corrections/b.csv"]
    readable = sorted(r[0] for r in readable_objects(listing).collect())
    assert readable == keys
    sizes = {r[0]: r[1] for r in listing.collect()}
    assert sizes["2024-04-10/a.csv"] == len(HEADER) + 1 and "2024-04-20.json" in sizes
    (tmp_path / "2024-04-10" / "_SUCCESS_1").write_text("")
    (tmp_path / "2024-04-10" / ".part.inprogress").write_text("x")
    everything = {r[0]: r[1] for r in list_all_objects(spark, str(tmp_path)).collect()}
    assert everything == sizes | {"2024-04-10/empty.csv": 0, "2024-04-10/_SUCCESS_1": 0, "2024-04-10/.part.inprogress": 1}
