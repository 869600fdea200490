"""A parser for nested records, which column expressions can't follow."""

from rillet.operators.transforms import flat_map_rows


def nested(text):
    """(path, depth, value) for every ``name=value`` in ``a=1 b(c=2 d(e=3))``."""
    path, word = [], ""
    for sign in (text or "") + " ":
        if sign == "(":
            path.append(word)
            word = ""
        elif sign in ") ":
            if "=" in word:
                name, value = word.split("=")
                yield ".".join([*path, name]), len(path), float(value)
            word = ""
            if sign == ")":
                path.pop()
        else:
            word += sign


def test_a_parser_gives_typed_rows(spark):
    lines = [(1, "a=1 b(c=2 d(e=3.5) f=4)", "x"), (2, "nothing here", "x"), (3, None, "x"), (4, "", "x"), (5, "a=7", "x")]
    df = spark.createDataFrame(lines, "id long, line string, path string")
    got = flat_map_rows(df, "line", nested, "path string, depth int, value double", keep=["id"])
    assert got.dtypes == [("id", "bigint"), ("path", "string"), ("depth", "int"), ("value", "double")]
    assert sorted(map(tuple, got.collect())) == [
        (1, "a", 0, 1.0), (1, "b.c", 1, 2.0), (1, "b.d.e", 2, 3.5), (1, "b.f", 1, 4.0), (5, "a", 0, 7.0)]
    # Many rows from one line, kept columns of any name.
    long = spark.createDataFrame([("a=1 " * 30_000, 9)], "line string, parsed int")
    assert flat_map_rows(long, "line", nested, "path string, depth int, value double", keep=["parsed", "line"]).where("parsed = 9").count() == 30_000
