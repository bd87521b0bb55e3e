"""Text-file jobs: read files one record per line, write text lines."""

import os

from eddyflow.plans import groups, population, text
from eddyflow.sources.text import text_scan


def write(folder, name, lines, final_newline=True):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + ("\n" if final_newline else ""))
    return path


def read_lines(spark, path):
    return [r["value"] for r in spark.read.text(path).collect()]


def test_text_scan_numbers_lines_per_file(spark, scratch):
    write(scratch, "a.txt", ["one", "", "three"])
    write(scratch, "b.txt", ["x", "y"], final_newline=False)
    rows = [(r["line_id"], os.path.basename(r["file"]), r["line_no"], r["line"])
            for r in text_scan(spark, scratch).orderBy("line_id").collect()]
    assert rows == [(0, "a.txt", 1, "one"), (1, "a.txt", 2, ""), (2, "a.txt", 3, "three"),
                    (3, "b.txt", 1, "x"), (4, "b.txt", 2, "y")]


def test_text_scan_across_file_splits(spark, scratch):
    lines = [f"line {i} " + "w" * (i % 50) for i in range(20000)]
    write(scratch, "big.txt", lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = text_scan(spark, scratch)
        assert df.rdd.getNumPartitions() > 1
        got = {r["line_no"]: r["line"] for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {i + 1: s for i, s in enumerate(lines)}


def test_long_word_jobs_write_lines(spark, scratch):
    src = write(scratch, "words.txt", ["oar", "lantern", "reeds", "ab  "])
    out = os.path.join(scratch, "out")
    text.run_long_word_upper(spark, src, out)
    assert sorted(read_lines(spark, out)) == ["LANTERN", "ab  ", "reeds"]
    out2 = os.path.join(scratch, "out2")
    text.run_word_count(spark, src, out2)
    assert "(lantern,1)" in read_lines(spark, out2)
    out3 = os.path.join(scratch, "out3")
    text.run_long_word_filter(spark, src, out3)
    assert sorted(read_lines(spark, out3)) == ["ab  ", "lantern", "reeds"]


def test_group_and_population_jobs_write_lines(spark, scratch):
    src = write(scratch, "lists.txt", ["North;Arvel, Arvel", "South;Coru"])
    out = os.path.join(scratch, "members")
    groups.run_member_running_count(spark, src, out)
    assert sorted(read_lines(spark, out)) == ["(Arvel,1)", "(Arvel,2)", "(Coru,1)"]
    other = write(scratch, "other.txt", ["West;Fennow"])
    out2 = os.path.join(scratch, "comap")
    groups.run_co_map_group_feeds(spark, src, other, out2)
    assert sorted(read_lines(spark, out2)) == ["(North,Arvel, Arvel)", "(South,Coru)", "(West,Fennow)"]
    reports = write(scratch, "reports.txt", ["North;Arvel, 20500000, 0.1", "North;Bryn, 60500000, 0.2"])
    out3 = os.path.join(scratch, "labels")
    population.run_region_avg_population_labelled(spark, reports, out3)
    assert sorted(read_lines(spark, out3)) == ["North: 2.05E7", "North: 4.05E7"]
    out4 = os.path.join(scratch, "tuples")
    population.run_region_running_avg_population(spark, reports, out4)
    assert sorted(read_lines(spark, out4)) == ["(North,2.05E7)", "(North,4.05E7)"]
