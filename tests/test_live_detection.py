"""Streams that repair records, judge them, and close sessions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from flowwatch.plans import detection
from flowwatch.sources import feed as fd
from flowwatch.sources.tables import read_table
from flowwatch.streaming import feed as sf
from tests.oracle import assert_same
from tests.test_streaming import _files, _land, _lines_table

FILLS = [None, *map(float, range(1, 38))]


def test_single_cells_are_filled(spark, sf0001):
    lines = read_table(spark, sf0001, "feed_lines")
    plain, repaired = fd.parse_feed_table(lines), fd.parse_lines(fd.with_file_layout(lines), FILLS)
    found = fd.filled_records(repaired)
    assert_same(found.filter("filled = 0").drop("filled").collect(), fd.ingested_records(plain).select(*fd.FILLED_COLUMNS[:-1]).collect())
    spoiled = fd.quarantined_lines(plain).filter("reason = 'bad_number'").select("file_name", "line_no").collect()
    assert spoiled and sorted(spoiled) == sorted(found.filter("filled > 0").select("file_name", "line_no").collect())
    left = fd.quarantined_lines(plain).filter("reason <> 'bad_number'")
    assert left.exceptAll(fd.quarantined_lines(repaired)).isEmpty() and left.count() == fd.quarantined_lines(repaired).count()


def test_a_missing_value_gets_its_own_feature_s(spark):
    """Made-up lines: the first feature has no fill value, the third is spoiled."""
    (name, lines, at), *_ = _files()
    cells = lines[1].split(",")
    cells[3], cells[5] = "-", "1.2.3"
    found = fd.filled_records(fd.parse_lines(fd.with_file_layout(_lines_table(spark, [(name, [lines[0], ",".join(cells)], at)])), FILLS)).first()
    assert found.filled == 2 and found.features[0] is None and found.features[2] == 2.0
    assert found.features[1] == float(cells[4]) and found.features[3:] == [float(c) for c in cells[6:-1]]


def test_a_failed_batch_leaves_nothing_lost_or_repeated(spark, sf0001, scratch):
    """The stream fails after its verdicts and before its alerts, and goes on."""
    files = _files()
    judge, fills = detection.live_hybrid(spark, sf0001), detection.saved_fill_values(spark, sf0001)
    run = lambda f, out: sf.start_hybrid_detection(spark, f, fills, f"{scratch}/landing", scratch, f"{scratch}/{out}", f"{scratch}/chk-{out}").awaitTermination()
    calls = []

    def fail_once(records):
        calls.append(1)
        found = judge(records)
        return found.withColumn("verdict", F.raise_error(F.lit("made up"))) if len(calls) == 2 else found

    _land(scratch, files[:2])
    with pytest.raises(Exception, match="made up"):
        run(fail_once, "broken")
    run(fail_once, "broken")
    _land(scratch, files[2:])
    run(fail_once, "broken")
    run(judge, "whole")
    tables = {out: {t: sf.read_batches(spark, f"{scratch}/{out}/{t}") for t in ("verdicts", "alerts", "quarantine")} for out in ("broken", "whole")}
    for name, rows in tables["broken"].items():
        assert_same(rows.collect(), tables["whole"][name].collect())
    verdicts = tables["broken"]["verdicts"]
    records = fd.filled_records(fd.parse_lines(fd.with_file_layout(_lines_table(spark, files)), fills))
    assert sorted(r.conn_id for r in verdicts.collect()) == sorted(r.conn_id for r in records.select("conn_id").distinct().collect())
    assert verdicts.filter("verdict <> 'normal'").count() == tables["broken"]["alerts"].count()
    assert_same(verdicts.collect(), judge(records.dropDuplicates(["conn_id"])).collect())
