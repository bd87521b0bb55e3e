from pyspark.sql import functions as F

from eddyflow.functions import (
    compact_bytes,
    java_split,
    java_string,
    java_trim,
    to_double,
    to_int32,
    to_int64,
    tokens,
    tuple_line,
    utf16_length,
)


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("x")).first()["x"]


def test_java_split_drops_trailing_empty_pieces(spark):
    cases = {
        "X;a,,b,,": ["X", "a,,b,,"],
        "a;;b;;": ["a", "", "b"],
        ";x": ["", "x"],
        "R;": ["R"],
        ";;": [],
        "": [""],
        "nodelim": ["nodelim"],
    }
    for text, expected in cases.items():
        assert one(spark, java_split(F.col("s"), ";"), text) == expected, text


def test_java_split_of_member_lists(spark):
    assert one(spark, java_split(F.col("s"), ","), "a,,b,,") == ["a", "", "b"]
    assert one(spark, java_split(F.col("s"), ","), ",") == []
    # A double space leaves an empty piece between the two.
    assert one(spark, java_split(F.col("s"), " "), "7  1 2 ") == ["7", "", "1", "2"]


def test_java_trim_strips_control_characters(spark):
    assert one(spark, java_trim(F.col("s")), "\t a b \x01\n") == "a b"
    assert one(spark, java_trim(F.col("s")), " x ") == " x "


def test_utf16_length_counts_astral_characters_twice(spark):
    assert one(spark, utf16_length(F.col("s")), "ab") == 2
    assert one(spark, utf16_length(F.col("s")), "\U0001d11e") == 2
    assert one(spark, utf16_length(F.col("s")), "ß€") == 2


def test_tokens_split_on_non_ascii_word_characters(spark):
    assert one(spark, tokens(F.col("s")), "Café_1 l'été") == ["caf", "_1", "l", "t"]
    assert one(spark, tokens(F.col("s")), "  \t ") == []
    assert one(spark, tokens(F.col("s")), "--To be, or NOT--") == ["to", "be", "or", "not"]


def test_strict_number_parsing(spark):
    assert one(spark, to_int32(F.col("s")), "+42") == 42
    assert one(spark, to_int32(F.col("s")), " 7") is None
    assert one(spark, to_int32(F.col("s")), "7.0") is None
    assert one(spark, to_int32(F.col("s")), "3000000000") is None
    assert one(spark, to_int64(F.col("s")), "3000000000") == 3000000000
    assert one(spark, to_double(F.col("s")), "12.5E6") == 12.5e6
    assert one(spark, to_double(F.col("s")), "22,80") is None
    assert one(spark, to_double(F.col("s")), "n/a") is None
    assert one(spark, to_double(F.col("s")), "NaN") is None
    assert one(spark, to_double(F.col("s")), "-.5") == -0.5


def test_compact_bytes(spark):
    expected = {0: "00", 127: "7F", 128: "0080", 256: "0100", 32768: "008000", 1: "01"}
    for n, hexed in expected.items():
        assert one(spark, F.hex(compact_bytes(F.col("s"))), n, "s bigint") == hexed


def test_java_number_strings(spark):
    assert one(spark, java_string(F.col("s")), 11539878.0, "s double") == "1.1539878E7"
    assert one(spark, java_string(F.col("s")), 812.5, "s double") == "812.5"
    assert one(spark, java_string(F.col("s")), 0.0001, "s double") == "1.0E-4"
    assert one(spark, tuple_line(F.col("s"), F.lit(1)), "Europe") == "(Europe,1)"
