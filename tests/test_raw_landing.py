"""Raw JSON-lines files become typed tables; what they say of each file is counted."""

import gzip
import json
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from revsight.plans import jobs
from revsight.sources.landing import EmptyInputError, read_landing

TIP = {"user_id": "u1", "business_id": "b1", "text": 'tabs\t, "quotes", [lists] and\nlines é 😀 ', "date": "2022-01-01 00:00:00", "compliment_count": 2**62}


def write(folder, name, lines):
    path = Path(folder) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as file:
        file.write("\n".join(lines))


def by_name(path):
    return F.regexp_extract(path, r"([^/]*)$", 1)


@pytest.fixture
def tips():
    """A folder of made-up tip files, some with deliberately broken lines."""
    folder = tempfile.mkdtemp(prefix="run-")
    line = json.dumps(TIP)
    write(folder, "2022/a.json.gz", [line, "", line, "   ", line.replace("u1", "U1"), "{}"])
    broken = [line[:40], "{'user_id': 'u1'}", f"{line} x", f"{line}{line}", f"{line},{line}", f"[{line}]", '"text"', "7", f"{line}] [{line}"]
    write(folder, "2022/b.json.gz", [*broken, '{"user_id": "u2"}', '{"user_id": "u3", "compliment_count": "many"}'])
    return folder, broken


def test_every_line_lands_and_broken_ones_are_counted(spark, tips):
    folder, broken = tips
    root = tempfile.mkdtemp(prefix="run-")
    report = {r["landing_file"]: tuple(r)[2:] for r in jobs.land_raw_files(spark, {"tip": folder}, root, by_name).collect()}
    assert report == {"a.json.gz": (4, 0, 3), "b.json.gz": (11, len(broken), 2)}
    table = spark.read.parquet(f"{root}/tip_feed.parquet")
    assert {r["corrupt_record"] for r in table.where("corrupt_record is not null").collect()} == set(broken)
    good = [r.asDict() for r in table.where("user_id = 'u1' and corrupt_record is null").collect()]
    assert [{k: row[k] for k in TIP} for row in good] == [TIP, TIP]
    assert table.where("corrupt_record is not null and user_id is not null").count() == 0


def test_landed_values_are_those_written(spark, sf0001):
    """Reviews written as JSON lines and read again, with a column that some lines lack."""
    fields = "review_id string, stars double, useful bigint, text string, client_lang string"
    names = [f.split()[0] for f in fields.split(", ")]
    feed = spark.read.parquet(f"{sf0001}/review_feed.parquet").where("corrupt_record is null").select(*names)
    folder = tempfile.mkdtemp(prefix="run-") + "/raw"
    feed.select(F.to_json(F.struct("*"))).write.option("compression", "gzip").text(folder)
    landed = read_landing(spark, folder, fields)
    assert landed.where("corrupt_record is not null").count() == 0
    assert landed.select(*names).exceptAll(feed).count() == 0
    assert landed.count() == feed.count()


def test_a_file_without_lines_is_refused_by_name(spark, tips):
    folder, _ = tips
    write(folder, "2022/c.json.gz", ["", "  "])
    with pytest.raises(EmptyInputError, match="c.json.gz"):
        jobs.land_raw_files(spark, {"tip": folder}, tempfile.mkdtemp(prefix="run-"), by_name)
