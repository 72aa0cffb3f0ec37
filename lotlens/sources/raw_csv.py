"""Parsing raw CSV drops stored one physical line per row, distributed.

Input: ``(file_id, line_no, line)``.  A record can span lines when a quoted
field holds a line break, so whether a line starts a record depends on the
quote state left by every earlier line of its file.  Funnelling a whole file
through one task would let a single huge drop stall the job, so the state is
found with a two-level prefix scan instead:

1. A small scanner (Arrow-batched) gives each line its transition: the state
   at its end when it starts outside quotes, and when it starts inside a quoted
   field.  Two states make four possible transitions (reset-to-outside,
   reset-to-inside, keep, flip), and their composition is associative.
2. Within fixed-size blocks of lines, running window aggregates over the
   transitions give each line's start state for both possible block starts.
3. Each block's composed transition is scanned across the blocks of its file
   (one short row per block), giving every block's true start state.

Record numbers are a second two-level prefix count of record-starting lines.
Lines are then grouped per record (a record is a few lines) and the record
text is split into fields by the same scanner.  Quoting rules: comma
separator, double-quote quoting, a doubled quote inside quotes is a literal
quote, quoted fields may hold commas and line breaks; a closing quote followed
by anything but a comma or the record end is a quoting error that ends the
record at its line end; a quote inside an unquoted field is literal.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType
from pyspark.sql.window import Window

DEFAULT_BLOCK_LINES = 8192


def scan_csv(text: str, in_quote: bool = False) -> tuple[list[str], bool, bool]:
    """Split CSV text into fields.

    Returns ``(fields, ends_in_quote, quote_error)``.  ``in_quote`` starts the scan
    inside a quoted field.  After a quoting error the rest of the text is read
    leniently (up to the next comma) so the field count stays meaningful, and
    the text is taken to end the record.
    """
    fields: list[str] = []
    buf: list[str] = []
    i, n = 0, len(text)
    state = "quoted" if in_quote else "start"
    error = False
    while True:
        if state == "start":
            if i >= n:
                fields.append("".join(buf))
                return fields, False, error
            c = text[i]
            if c == '"':
                state = "quoted"
                i += 1
            elif c == ",":
                fields.append("".join(buf))
                buf = []
                i += 1
            else:
                state = "unquoted"
        elif state == "unquoted":
            j = text.find(",", i)
            if j < 0:
                buf.append(text[i:])
                fields.append("".join(buf))
                return fields, False, error
            buf.append(text[i:j])
            fields.append("".join(buf))
            buf = []
            i = j + 1
            state = "start"
        elif state == "quoted":
            j = text.find('"', i)
            if j < 0:
                buf.append(text[i:])
                fields.append("".join(buf))
                return fields, not error, error
            buf.append(text[i:j])
            if j + 1 < n and text[j + 1] == '"':
                buf.append('"')
                i = j + 2
            else:
                i = j + 1
                state = "closed"
        else:  # closed: just after a closing quote
            if i >= n:
                fields.append("".join(buf))
                return fields, False, error
            if text[i] == ",":
                fields.append("".join(buf))
                buf = []
                i += 1
                state = "start"
            else:
                error = True
                state = "unquoted"


_TRANSITION = StructType([StructField("from_outside", BooleanType()), StructField("from_inside", BooleanType())])
_RECORD = StructType([StructField("fields", ArrayType(StringType())), StructField("bad_quote", BooleanType())])


@pandas_udf(_TRANSITION)
def _line_transitions(lines: pd.Series) -> pd.DataFrame:
    """For each line: does it end inside a quoted field when started outside / inside one?"""
    out_n, out_q = [], []
    for text in lines:
        out_n.append(scan_csv(text, False)[1])
        out_q.append(scan_csv(text, True)[1])
    return pd.DataFrame({"from_outside": out_n, "from_inside": out_q})


@pandas_udf(_RECORD)
def _record_fields(records: pd.Series) -> pd.DataFrame:
    """Fields of each record text, and whether it had a quoting error or an unclosed quote."""
    fields, bad = [], []
    for text in records:
        f, open_at_end, error = scan_csv(text, False)
        fields.append(f)
        bad.append(bool(error or open_at_end))
    return pd.DataFrame({"fields": fields, "bad_quote": bad})


def _prefix_states(df: DataFrame, part: list[str], order: str, f_out: str, f_in: str, prefix: str) -> DataFrame:
    """Add ``{prefix}_from_out`` / ``{prefix}_from_in``: the state before each row for both run starts.

    ``f_out`` / ``f_in`` are the row's end states (1 = inside quotes) when it
    starts outside / inside.  Rows are ordered by ``order`` within ``part``.
    """
    before = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    is_const = F.col(f_out) == F.col(f_in)
    is_flip = (F.col(f_out) == 1) & (F.col(f_in) == 0)
    df = df.withColumn("_flips_before", F.coalesce(F.sum(is_flip.cast("int")).over(before), F.lit(0)))
    last_reset = F.max(F.when(is_const, F.struct(F.col(order).alias("pos"), F.col(f_out).alias("val"),
                                                 F.col("_flips_before").alias("flips")))).over(before)
    df = df.withColumn("_last_reset", last_reset)

    def state(start: int) -> Column:
        no_reset = (F.lit(start) + F.col("_flips_before")) % 2
        after_reset = (F.col("_last_reset.val") + F.col("_flips_before") - F.col("_last_reset.flips")) % 2
        return F.when(F.col("_last_reset").isNull(), no_reset).otherwise(after_reset).cast("int")

    return df.withColumn(f"{prefix}_from_out", state(0)).withColumn(f"{prefix}_from_in", state(1)) \
        .drop("_flips_before", "_last_reset")


def line_states(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Each line with ``text`` (one trailing CR removed), ``blk`` and ``start_state`` (1 = inside quotes)."""
    base = lines.select(
        "file_id", "line_no", F.regexp_replace("line", "\r\\z", "").alias("text"),
        F.floor(F.col("line_no") / F.lit(block_lines)).alias("blk"),
    )
    t = base.withColumn("_t", _line_transitions("text")).select(
        "file_id", "line_no", "text", "blk",
        F.col("_t.from_outside").cast("int").alias("f_out"), F.col("_t.from_inside").cast("int").alias("f_in"),
    )
    t = _prefix_states(t, ["file_id", "blk"], "line_no", "f_out", "f_in", "s")
    end_from_out = F.when(F.col("s_from_out") == 0, F.col("f_out")).otherwise(F.col("f_in"))
    end_from_in = F.when(F.col("s_from_in") == 0, F.col("f_out")).otherwise(F.col("f_in"))
    blocks = t.groupBy("file_id", "blk").agg(
        F.max_by(F.struct(end_from_out.alias("g_out"), end_from_in.alias("g_in")), F.col("line_no")).alias("g")
    ).select("file_id", "blk", "g.g_out", "g.g_in")
    blocks = _prefix_states(blocks, ["file_id"], "blk", "g_out", "g_in", "b").select(
        "file_id", "blk", F.col("b_from_out").alias("block_start")
    )
    joined = t.join(blocks, ["file_id", "blk"], "inner")
    start = F.when(F.col("block_start") == 0, F.col("s_from_out")).otherwise(F.col("s_from_in"))
    return joined.select("file_id", "line_no", "text", "blk", start.alias("start_state"))


def _running_count(df: DataFrame, flag: str, out: str) -> DataFrame:
    """Two-level running count of ``flag`` per file in line order, including the current line."""
    upto = Window.partitionBy("file_id", "blk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_in_blk", F.sum(F.col(flag).cast("int")).over(upto))
    totals = df.groupBy("file_id", "blk").agg(F.sum(F.col(flag).cast("int")).alias("_blk_total"))
    earlier = Window.partitionBy("file_id").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("file_id", "blk", F.coalesce(F.sum("_blk_total").over(earlier), F.lit(0)).alias("_off"))
    return df.join(offsets, ["file_id", "blk"], "inner").withColumn(out, F.col("_off") + F.col("_in_blk")) \
        .drop("_in_blk", "_off")


def parse_drops(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Records of raw CSV drops with their fields and header.

    Columns: ``file_id``, ``record_no`` (0 for the header, then 1, 2, … over later
    records, blank lines not counted), ``first_line``, ``text``, ``fields``,
    ``n_fields``, ``bad_quote``, ``header`` (the header's fields), ``header_fields``
    (their count) and ``is_header_copy`` (a later record equal to the header).
    """
    states = line_states(lines, block_lines)
    flagged = states.withColumn("is_start", (F.col("start_state") == 0) & (F.col("text") != ""))
    kept = flagged.filter(F.col("is_start") | (F.col("start_state") == 1))
    numbered = _running_count(kept, "is_start", "rec_index")
    records = numbered.groupBy("file_id", "rec_index").agg(
        F.min("line_no").alias("first_line"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda s: s["text"]),
                     "\n").alias("text"),
    )
    parsed = records.withColumn("_p", _record_fields("text")).select(
        "file_id", (F.col("rec_index") - 1).cast("int").alias("record_no"), "first_line", "text",
        F.col("_p.fields").alias("fields"), F.col("_p.bad_quote").alias("bad_quote"),
    ).withColumn("n_fields", F.size("fields"))
    headers = parsed.filter(F.col("record_no") == 0).select(
        "file_id", F.col("fields").alias("header"), F.col("n_fields").alias("header_fields")
    )
    return parsed.join(headers, "file_id", "inner").withColumn(
        "is_header_copy", (F.col("record_no") > 0) & (F.col("fields") == F.col("header"))
    )


def good_records(records: DataFrame) -> DataFrame:
    """Later records with the header's field count, no quoting error, and not a header copy."""
    return records.filter(
        (F.col("record_no") > 0) & ~F.col("is_header_copy") & ~F.col("bad_quote")
        & (F.col("n_fields") == F.col("header_fields"))
    )


def malformed_records(records: DataFrame) -> DataFrame:
    """Later records that are broken: ``bad_quote``, else ``short`` or ``long`` against the header."""
    reason = F.when(F.col("bad_quote"), "bad_quote") \
        .when(F.col("n_fields") < F.col("header_fields"), "short") \
        .when(F.col("n_fields") > F.col("header_fields"), "long")
    return records.filter((F.col("record_no") > 0) & ~F.col("is_header_copy")) \
        .select("file_id", "record_no", reason.alias("reason"), "n_fields", "header_fields") \
        .filter(F.col("reason").isNotNull())


def field_by_name(name: str) -> Column:
    """The record's field under a header name, an empty field as null; null if the header lacks it."""
    pos = F.array_position(F.col("header"), F.lit(name))
    value = F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))
    return F.when(value != "", value)


def field_at(index: int) -> Column:
    """The record's field at a 0-based position, an empty field as null."""
    value = F.get(F.col("fields"), index)
    return F.when(value != "", value)


def header_has(names: tuple[str, ...]) -> Column:
    return F.forall(F.array(*[F.lit(n) for n in names]), lambda x: F.array_contains(F.col("header"), x))
