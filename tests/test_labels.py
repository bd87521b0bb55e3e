"""Labelled averages: 'region: average' with the average in the shortest form."""

import os
from decimal import Decimal

import pytest

from eddyflow.plans import population


def shortest_text(x: float) -> str:
    """The shortest decimal that reads back to ``x``, laid out plainly with at
    least one fraction digit when 0.001 <= |x| < 10^7, else as d.dddE<n>."""
    if x == 0:
        return "0.0" if str(x)[0] != "-" else "-0.0"
    sign = "-" if x < 0 else ""
    digits, exponent = Decimal(repr(abs(x))).normalize().as_tuple()[1:]
    text = "".join(map(str, digits))
    point = len(text) + exponent  # position of the decimal point
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            whole, frac = "0", "0" * -point + text
        elif point >= len(text):
            whole, frac = text + "0" * (point - len(text)), "0"
        else:
            whole, frac = text[:point], text[point:]
        return f"{sign}{whole}.{frac}"
    mantissa = text[0] + "." + (text[1:] or "0")
    return f"{sign}{mantissa}E{point - 1}"


def test_shortest_text_examples():
    assert shortest_text(11539878.0) == "1.1539878E7"
    assert shortest_text(812.5) == "812.5"
    assert shortest_text(0.0001) == "1.0E-4"
    assert shortest_text(248210447.0) == "2.48210447E8"
    assert shortest_text(0.001) == "0.001"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_every_label_is_the_shortest_form(spark, data_root, scale):
    rows = population.region_avg_population_labelled_query(spark, os.path.join(data_root, scale)).collect()
    assert rows
    for r in rows:
        assert r["label"] == f"{r['region']}: {shortest_text(r['average'])}", r
