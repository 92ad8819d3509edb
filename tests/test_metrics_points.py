"""Window metrics, bundles and point formatting on hand-built rows."""

import datetime as dt


from vigil.operators import  points

UTC = dt.timezone.utc


def test_line_protocol_escaping(spark):
    t = dt.datetime(2024, 3, 1, tzinfo=UTC)
    schema = ("measurement STRING, time TIMESTAMP, tags ARRAY<STRUCT<name: STRING, value: STRING>>, field STRING, "
              "string_value STRING, long_value BIGINT, double_value DOUBLE, bool_value BOOLEAN")
    rows = [("al arm", t, [("k,1", "a=b c")], "f", 'say "hi" \\', None, None, None),
            ("m", None, [], "n", None, 5, None, None),
            ("m", t, [], "d", None, None, 1.0e-7, None),
            ("m", t, [], "none", None, None, None, None)]
    lines = [r["line"] for r in points.line_protocol(spark.createDataFrame(rows, schema)).collect()]
    assert lines == ['al\\ arm,k\\,1=a\\=b\\ c f="say \\"hi\\" \\\\" 1709251200000', "m n=5i",
                     "m d=0.0000001 1709251200000"]
