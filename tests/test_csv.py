"""CSV files written and read back keep every value, including the awkward ones."""

import math

from tabclassify.sources.csv import read_csv, write_csv


def test_round_trip_keeps_nulls_empties_spaces_and_nan(spark, tmp_path):
    # Made-up sample rows with the awkward values sites send.
    rows = [(11000000001, "B", 1.5, 1017), (11000000002, "", float("nan"), 1017),
            (11000000003, None, None, 1002), (11000000004, " M ", 2.25, 1003),
            (11000000005, "Benign, probably", -0.0, 1004)]
    df = spark.createDataFrame(rows, "id long, diagnosis string, radius_mean double, site_id int")
    back = read_csv(spark, write_csv(df, str(tmp_path / "samples")))
    assert back.schema.simpleString() == "struct<id:bigint,diagnosis:string,radius_mean:double,site_id:int>"
    got = sorted(tuple(r) for r in back.collect())
    for a, b in zip(got, sorted(rows)):
        assert a[0] == b[0] and a[1] == b[1] and a[3] == b[3]
        assert (a[2] is None and b[2] is None) or (math.isnan(a[2]) and math.isnan(b[2])) or a[2] == b[2]
