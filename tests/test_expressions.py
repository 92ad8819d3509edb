from vigil.functions.expressions import bind_names, frame_aggregates, key_label_sql, split_placeholders


def test_placeholders_pairs_and_unpaired_tail():
    assert split_placeholders("Check @ devEUI @ @ s @") == [(False, "Check "), (True, "devEUI"), (False, " "), (True, "s")]
    assert split_placeholders("a @ b") == [(False, "a "), (False, "@ b")]
    assert split_placeholders("@x@@y@") == [(True, "x"), (True, "y")]


def test_frame_aggregates_only_touches_aggregate_calls():
    text = "sum(try_cast(object['x'] AS DOUBLE)) > 3 AND object['count('] = 'sum(' AND count(*) >= 2"
    out = frame_aggregates(text, "OVER w")
    assert out == ("sum(try_cast(object['x'] AS DOUBLE)) OVER w > 3 AND object['count('] = 'sum(' "
                   "AND count(*) OVER w >= 2")
    assert frame_aggregates("try_cast(a AS INT) < 10", "OVER w") == "try_cast(a AS INT) < 10"
    assert frame_aggregates("g.max(x)", "OVER w") == "g.max(x)"


def test_bind_names_and_labels(spark):
    df = spark.createDataFrame([(1, 5.0, None)], "s INT, v DOUBLE, n STRING")
    out = df.selectExpr(f"{bind_names('s > 4', [('s', 'v')])} AS c",
                        f"{key_label_sql(['s', 'n', 's > 0'])} AS label").first()
    assert out["c"] is True
    assert out["label"] == "{s=1;n=null;s > 0=true}"
    assert df.selectExpr(f"{key_label_sql([])} AS l").first()["l"] == "{}"


def test_names_are_bound_as_columns_unless_they_may_mean_something_else(spark):
    df = spark.createDataFrame([(7, 5.0, [1, 9])], "s INT, v DOUBLE, xs ARRAY<INT>")
    bound = lambda sql, name="s": bind_names(sql, [(name, "v")])
    assert "transform" not in bound("s > 4 AND s < 6 OR `s` IS NULL")
    for sql, name, value in (("s > 4 AND S < 6", "s", True), ("concat('s', s)", "s", "s5.0"), ("exists(xs, s -> s = 9)", "s", True), ("named_struct('s', 3).s + s", "s", 8.0),
                             ("struct(xs[0] AS s).s", "s", 1), ("1L + xs[0]", "l", 2), ("CAST(double AS double)", "double", 5.0), ("r'a' = 'a'", "r", True)):
        assert df.selectExpr(f"{bound(sql, name)} AS c").first()["c"] == value, sql
