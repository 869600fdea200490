"""Column expressions checked against plain Python versions on generated lines."""

import random
import re

from pyspark.sql import functions as F

from rillet.functions.parsing import parse_game_log
from rillet.functions.text import normalized_words, raw_tokens, space_pieces, words

# Characters to build lines from: ASCII word characters, separators, controls,
# accented and CJK letters, and the Kelvin sign (whose lower case is ASCII).
ALPHABET = list("abcXYZ019_") + [" ", " ", "\t", ",", ".", "-", "'", "\n", "\x01"] + ["é", "ñ", "中", "文", "K", "İ"]


def _lines(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    out = ["", " ", ",,", " lead", "trail  ", "a  b"]
    for _ in range(n):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 30))))
    return out


def _java_split(line: str, sep: str) -> list[str]:
    """String.split semantics: trailing empty pieces dropped; "" gives [""]."""
    if line == "":
        return [""]
    parts = re.split(sep, line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokenizers_match_python(spark):
    lines = _lines(3000, 7)
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, value string")
    got = {r.i: r for r in df.select("i", words("value").alias("w"), normalized_words("value").alias("nw"),
                                     raw_tokens("value").alias("raw"), space_pieces("value").alias("sp")).collect()}
    for i, s in enumerate(lines):
        ws = re.findall(r"[A-Za-z0-9_]+", s)
        assert got[i].w == ws, s
        assert got[i].nw == [w.lower() for w in ws], s
        assert got[i].raw == _java_split(s, r"[^A-Za-z0-9_]+"), s
        assert got[i].sp == _java_split(s, " "), s


def _parse_python(line: str):
    ws = "".join(chr(c) for c in range(0x21))
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()

    def as_int(t: str, bits: int):
        if not re.fullmatch(r"[+-]?[0-9]+", t):
            return None
        v = int(t)
        return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None

    if len(fields) >= 4:
        score, ts = as_int(fields[2].strip(ws), 32), as_int(fields[3].strip(ws), 64)
        if score is not None and ts is not None:
            return (fields[0].strip(ws), fields[1].strip(ws), score, ts, False)
    return ("bad", "bad", 1, 0, True)


def test_game_log_parser_matches_python(spark):
    rng = random.Random(11)
    pieces = ["u1", " u2 ", "\tteam", "Red", "", " ", "7", "+7", "-3", "007", "7.0", "2147483647", "2147483648",
              "-2147483648", "1772409600137", "99999999999999999999", "x", "\x02 5 \x03", "bad"]
    lines = ["", ",,,,", "a,b,1,2", "a,b,1,2,,,", "a,b,1,,", "a;b;1;2"]
    for _ in range(3000):
        lines.append(",".join(rng.choice(pieces) for _ in range(rng.randint(0, 7))))
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, value string")
    got = {r.i: tuple(r.p) for r in df.select("i", parse_game_log("value").alias("p")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == _parse_python(s), s


def test_integer_text_rejects_trailing_newline(spark):
    from rillet.functions.parsing import is_integer_text
    df = spark.createDataFrame([("5",), ("5\n",), ("+5",), (" 5",), ("5 ",)], "t string")
    assert [r.ok for r in df.select(is_integer_text(F.col("t")).alias("ok")).collect()] == [True, False, True, False, False]


def test_pruned_top_n_equals_full_ranking(spark):
    from rillet.operators.windows import sliding_count, top_n_per_window, top_n_sliding_count
    rng = random.Random(5)
    rows = []
    for _ in range(4000):
        item = rng.choice([rng.randint(1, 8), rng.randint(1, 400)])  # a few frequent items and a long tail
        rows.append((item, rng.randint(0, 6 * 3600)))
    df = spark.createDataFrame(rows, "item_id long, ts long")
    full = sliding_count(df, "item_id", "ts", out="views")
    for n in (1, 3, 5):
        want = top_n_per_window(full, "window_end", [F.desc("views"), F.asc("item_id")], n)
        want = want.select("window_end", F.col("rank").cast("int").alias("rank"), "item_id", "views")
        got = top_n_sliding_count(df, "item_id", "ts", n)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
