"""The landed-file stream: a later workbook replaces its CSV, restarts repeat nothing."""

from __future__ import annotations

import glob
import os

from equiscore.plans.jobs import harmonize_landed
from equiscore.streaming.landed_stream import published_observations, start_landed_stream

from compare import canonical_rows
from landed_samples import LANDED, dimension_frames, landed_frame, workbook


def _run(spark, landing, output, checkpoint, aliases, catalog):
    query = start_landed_stream(spark, landing, output, aliases, catalog, checkpoint,
                                files_per_trigger=1, available_now=True)
    query.awaitTermination()


def test_stream_replaces_csv_rows_by_later_workbook_and_survives_restart(spark, tmp_path):
    aliases, catalog = dimension_frames(spark)
    landing, output, checkpoint = (str(tmp_path / n) for n in ("landing", "output", "checkpoint"))
    first = [r for r in LANDED if r[0] != 2]  # everything but the workbook
    landed_frame(spark, first).write.parquet(landing)
    _run(spark, landing, output, checkpoint, aliases, catalog)
    before = published_observations(spark, output)
    csv_rows = before.where(before.indicator_id == "SDG_4.2.2").count()
    assert csv_rows == 8  # the portal CSV, three sex lines of one area included

    landed_frame(spark, [r for r in LANDED if r[0] == 2]).write.mode("append").parquet(landing)
    _run(spark, landing, output, checkpoint, aliases, catalog)
    after = canonical_rows(tuple(r) for r in published_observations(spark, output).collect())
    whole = canonical_rows(tuple(r) for r in harmonize_landed(landed_frame(spark), aliases, catalog).collect())
    assert after == whole

    _run(spark, landing, output, checkpoint, aliases, catalog)  # nothing new: nothing changes
    again = canonical_rows(tuple(r) for r in published_observations(spark, output).collect())
    assert again == whole


def _files(output):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{output}/observations/*/*/*.parquet")}


def test_a_batch_replaces_only_the_places_it_fills(spark, tmp_path):
    aliases, catalog = dimension_frames(spark)
    landing, output, checkpoint = (str(tmp_path / n) for n in ("landing", "output", "checkpoint"))
    # The same indicator comes from two folders; file 3 is replaced by a workbook without rows later.
    landed_frame(spark, [r for r in LANDED if r[0] in (3, 7, 1)]).write.parquet(landing)
    _run(spark, landing, output, checkpoint, aliases, catalog)
    before = _files(output)
    assert len(before) == 3
    bare = (20, "raw/unesco/load_1/SDG_4.c.1_prim.xlsx", workbook([[("A1", "Country", "inline"), ("B1", "2019", "inline")]], []))
    late = (21, "raw/unesco/load_2/SDG_4.2.2.csv", LANDED[0][2])
    landed_frame(spark, [bare, late]).write.mode("append").parquet(landing)
    _run(spark, landing, output, checkpoint, aliases, catalog)
    after = _files(output)
    assert len(before.items() & after.items()) == 2
    all_files = [r for r in LANDED if r[0] in (3, 7, 1)] + [bare, late]
    want = harmonize_landed(landed_frame(spark, all_files), aliases, catalog)
    assert canonical_rows(map(tuple, published_observations(spark, output).collect())) == canonical_rows(map(tuple, want.collect()))


def test_many_small_landing_files_make_one_batch(spark, tmp_path):
    aliases, catalog = dimension_frames(spark)
    landing, output, checkpoint = (str(tmp_path / n) for n in ("landing", "output", "checkpoint"))
    notes = [(100 + i, f"raw/unesco/load_{i}/README.txt", b"made up") for i in range(70)]
    landed_frame(spark, LANDED[:1] + notes).coalesce(1).write.option("maxRecordsPerFile", 1).parquet(landing)
    assert len(glob.glob(f"{landing}/*.parquet")) == 71
    start_landed_stream(spark, landing, output, aliases, catalog, checkpoint, available_now=True).awaitTermination()
    assert len(glob.glob(f"{output}/_state/listing/batch_id=*")) == 1
    assert published_observations(spark, output).count() == 8
