"""Round trips through quoted files; all texts are made up."""

import random

from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from featurewright.sources.quoted import import_table, quoted_records, read_quoted

SCHEMA = StructType().add("id", LongType()).add("text", StringType()).add("share", DoubleType())


def quote(value):
    return "" if value is None else '"' + str(value).replace('"', '""') + '"'


def written(path, rows, header="share,extra,id,text", ending="\n"):
    lines = [header] + [",".join([quote(r[2]), "x", str(r[0]), quote(r[1])]) for r in rows]
    path.write_text(ending.join(lines) + ending, encoding="utf-8", newline="")


def rows(seed, n):
    draw = random.Random(seed)
    parts = ["\n", "\r\n", "\r", '"', '""', ",", " ", "\\", "\\n", "ü", "漢", "a", "NULL", "\t", "x,y\n1,2,3"]
    texts = [None, "", " ", "\n", '"', "id"] + ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(n)]
    return [(seed * 1000 + i, t, draw.choice([None, 0.1, -2.5e-300, 1 / 3])) for i, t in enumerate(texts)]


def test_text_comes_back_to_the_letter(spark, tmp_path):
    first, second = rows(1, 300), rows(2, 20)
    written(tmp_path / "a.csv", first)
    written(tmp_path / "b.csv", second, ending="\r\n")
    found = read_quoted(spark, str(tmp_path), SCHEMA).collect()
    assert sorted(map(tuple, found)) == first + second


def test_one_file_is_read_by_several_tasks(spark, tmp_path):
    """Blocks of 200 bytes, so that borders fall inside fields and some records span several blocks."""
    expected = rows(3, 200) + [(9999, "long\n" * 300, None)]
    written(tmp_path / "a.csv", expected)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 5
        found = read_quoted(spark, str(tmp_path), SCHEMA).collect()
        assert quoted_records(spark, str(tmp_path)).count() == len(expected)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(map(tuple, found)) == sorted(expected)


def test_importing_again_replaces_the_table(spark, tmp_path):
    (tmp_path / "in").mkdir()
    written(tmp_path / "in" / "a.csv", rows(4, 3))
    for n in (3, 5):
        written(tmp_path / "in" / "a.csv", rows(4, n))
        import_table(spark, str(tmp_path / "in"), SCHEMA, "imported_again")
        assert spark.sql("select count(*) n from imported_again").first()["n"] == n + 6


def test_header_alone_gives_no_rows(spark, tmp_path):
    written(tmp_path / "a.csv", [])
    assert read_quoted(spark, str(tmp_path), SCHEMA).collect() == []
