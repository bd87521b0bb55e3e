"""Declarative line layouts: typed tables in, quarantine of rejected lines out.

A layout names the delimiter and, for each wanted field, its piece index, its
type and whether it is trimmed or required.  ``parse_lines`` adds the typed
columns and a validity flag in one projection; ``split_valid`` turns that into
the accepted table and the quarantine table.  Parsing never fails a job: a
malformed line is either skipped or quarantined, as the caller chooses.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddyflow.functions.parse import to_double, to_int32, to_int64
from eddyflow.functions.text import java_split, java_trim, piece

VALID = "_valid"

# Epoch milliseconds of the years 1 to 9999, which timestamps can hold.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _epoch_ms(text: Column) -> Column:
    ms = to_int64(text)
    return F.when(ms.between(FIRST_MS, LAST_MS), ms)


_PARSERS = {
    "int": to_int32,
    "long": to_int64,
    "epoch_ms": _epoch_ms,
    "double": to_double,
    "string": lambda c: c,
}


@dataclass(frozen=True)
class Field:
    """One typed field: piece ``index`` of the line, parsed as ``kind``.

    ``trim`` strips characters at or below U+0020 before parsing.  An
    optional field may be absent (null), but when present it must parse.
    """

    name: str
    index: int
    kind: str = "string"
    trim: bool = True
    required: bool = True


@dataclass(frozen=True)
class Layout:
    delimiter: str
    fields: tuple[Field, ...] = field(default_factory=tuple)


def parse_lines(df: DataFrame, layout: Layout, line: str = "line") -> DataFrame:
    """Add one typed column per field and a boolean ``_valid`` column.

    Three steps keep each line's work to one pass: a projection cuts the
    line and trims the pieces (Spark eliminates the repeated cut there); a
    one-row ``inline`` generator parses each trimmed piece once; the validity
    flag is computed from the parsed values.  A later filter on ``_valid``
    cannot move below the generator, so the optimizer never copies the parse
    expressions into the filter condition.
    """
    pieces = java_split(F.col(line), layout.delimiter)
    texts: list[Column] = []
    present: list[Column] = []
    for i, f in enumerate(layout.fields):
        raw = piece(pieces, f.index)
        texts.append((java_trim(raw) if f.trim else raw).alias(f"_text{i}"))
        if not f.required:
            present.append(raw.isNotNull().alias(f"_present{i}"))
    cut = df.select("*", *texts, *present)
    record = F.struct(*[_PARSERS[f.kind](F.col(f"_text{i}")).alias(f.name) for i, f in enumerate(layout.fields)])
    parsed = cut.select(*cut.columns, F.inline(F.array(record)))
    valid = F.lit(True)
    for i, f in enumerate(layout.fields):
        ok = F.col(f.name).isNotNull()
        valid = valid & (ok if f.required else (~F.col(f"_present{i}") | ok))
    return parsed.select(*df.columns, *[f.name for f in layout.fields], valid.alias(VALID))


def split_valid(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows) of a parsed frame, without the flag."""
    cols = [c for c in parsed.columns if c != VALID]
    return parsed.where(F.col(VALID)).select(*cols), parsed.where(~F.col(VALID)).select(*cols)


def accepted(df: DataFrame, layout: Layout, line: str = "line") -> DataFrame:
    """Rows whose line fits ``layout``, with the typed fields added."""
    return split_valid(parse_lines(df, layout, line))[0]


def rejected(df: DataFrame, layout: Layout, line: str = "line") -> DataFrame:
    """Rows whose line does not fit ``layout`` (the quarantine), as given."""
    return parse_lines(df, layout, line).where(~F.col(VALID)).select(*df.columns)


def write_ingest(
    df: DataFrame,
    layout: Layout,
    table_path: str,
    quarantine_path: str,
    keep: list[str],
    line: str = "line",
    mode: str = "errorifexists",
) -> None:
    """Write accepted rows (``keep`` columns) and the quarantine as parquet.

    The parsed frame is written to both outputs from one scan per output;
    parsing is a narrow projection, so it is recomputed rather than cached.
    """
    parsed = parse_lines(df, layout, line)
    parsed.where(F.col(VALID)).select(*keep).write.mode(mode).parquet(table_path)
    parsed.where(~F.col(VALID)).select(*df.columns).write.mode(mode).parquet(quarantine_path)


# Layouts of the feeds -------------------------------------------------------

# Sensor line "<sensor_id> <gen_ts> <temperature> [<event_ms>]".
SENSOR_READING = Layout(
    " ",
    (
        Field("sensor_id", 0, "int"),
        Field("gen_ts", 1, "long"),
        Field("temperature", 2, "double"),
        Field("event_ms", 3, "long", required=False),
    ),
)
# Only the id and temperature, as the windowed and running jobs read them.
SENSOR_TEMPERATURE = Layout(" ", (Field("sensor_id", 0, "int"), Field("temperature", 2, "double")))
# The same for jobs that also ask for a whole counter.
SENSOR_COUNTED = Layout(
    " ", (Field("sensor_id", 0, "int"), Field("gen_ts", 1, "long"), Field("temperature", 2, "double"))
)
# Id, temperature and event time, as the event-time jobs read them.
SENSOR_EVENT = Layout(
    " ",
    (Field("sensor_id", 0, "int"), Field("temperature", 2, "double"), Field("event_ms", 3, "epoch_ms")),
)
# Readings of jobs that cannot use a line without its event time.
SENSOR_TIMED = Layout(" ", (*SENSOR_COUNTED.fields, Field("event_ms", 3, "epoch_ms")))
# The producer counter (field 1) read as a number.
SENSOR_COUNTER = Layout(" ", (Field("value", 1, "double"),))
# The temperature alone.
SENSOR_VALUE = Layout(" ", (Field("value", 2, "double"),))

# Country line "<country_id>,<country>"; the id is not trimmed.
COUNTRY_LINE = Layout(
    ",", (Field("country_id", 0, "int", trim=False), Field("name", 1, "string"))
)
# People line "<person_id>,<name>,<country_id>"; the person id is not read.
PEOPLE_LINE = Layout(",", (Field("name", 1, "string"), Field("country_id", 2, "int")))
