"""Line numbers of text files that several tasks read in parts."""

from __future__ import annotations

import os

import pytest

from shelfrank import session
from shelfrank.sources.text_files import read_text_lines


@pytest.fixture()
def small_parts(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_of_split_files(spark, scratch_dir, small_parts):
    files = {
        "a.txt": [f"line {i} 洗发水" for i in range(400)],
        "b.txt": ["", "only\r", "", "x" * 3000, ""],
        "c.txt": [],
    }
    for name, lines in files.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8", newline="") as out:
            out.write("".join(line + "\n" for line in lines))
    with open(os.path.join(scratch_dir, "d.txt"), "w") as out:
        out.write("no final\nline break")
    files["d.txt"] = ["no final", "line break"]
    read = read_text_lines(spark, scratch_dir)
    assert spark.read.text(f"{scratch_dir}/a.txt").rdd.getNumPartitions() > 5
    found = sorted((os.path.basename(r.file_name), r.line_no, r.text) for r in read.collect())
    assert found == [(name, i + 1, line) for name, lines in sorted(files.items()) for i, line in enumerate(lines)]


def test_several_files_of_one_name(spark, scratch_dir, small_parts):
    lines = spark.range(500).selectExpr("'f' AS file_name", "id + 1 AS line_no", "concat('text ', id) AS text")
    ordered = lines.repartitionByRange(6, "line_no").sortWithinPartitions("file_name", "line_no")
    ordered.select("file_name", "text").write.partitionBy("file_name").text(f"{scratch_dir}/files")
    assert len([f for f in os.listdir(f"{scratch_dir}/files/file_name=f") if f.endswith(".txt")]) == 6
    found = read_text_lines(spark, f"{scratch_dir}/files")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, lines.collect()))


def test_cluster_needs_a_shared_checkpoint_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.require_checkpoint_dir(Session())
