import math

import pytest
from featurewright.sources.delimited import read_delimited


def test_read_delimited_keeps_strings(spark, tmp_path):
    # A small file made up for the test.
    p = tmp_path / "stats.csv"
    p.write_text("_c0;PLAYER;AGE\n0;A; 31\n1;B;x\n")
    df = read_delimited(spark, str(p), sep=";")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] * 3
    assert df.count() == 2
