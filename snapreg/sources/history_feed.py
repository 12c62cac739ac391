"""Parse the yearly history feed from its raw CSV lines.

The feed lands as part files ``across_time_YYYYMMDD/part-NNNNN.csv`` and is
stored one physical line per row.  The dialect: comma separator; a double
quote opens a quoted field only at the field's start; inside, a doubled quote
stands for one quote, a single one closes the field, and a line break
continues the record on the next line.  Any other quote is plain text.

Whether a line starts inside a quoted field depends on the lines before it, so
each line is first judged alone, for both cases: does it end inside quotes if
it starts outside, and if it starts inside?  Only lines that can change the
state are put in order, a few bytes each and block by block; the state follows
from the last line that forces one and the number of reversals since.  Blocks
compose in the same way, so no task needs a whole file.  Lines that are records of
their own never leave their task, only continued records are grouped, and a
quote that is never closed is reported without gathering the rest of its file.

A record is malformed when it ends inside an open quote or its field count
differs from its file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapreg.functions.numbers import parse_integer
from snapreg.functions.text import normalize_header_col, normalized_names, null_token_to_null, strip_white
from snapreg.operators.joins import join_small
from snapreg.sources.snapshots import landing_dir

BLOCK_LINES = 1 << 16

# Possessive loops never backtrack, so a field may have any length.
QUOTED = r'(?:[^"]++|"")*+'
# One field with the comma before it; a comma is put in front of every record.
FIELD_PATTERN = rf',("{QUOTED}"?[^,]*+|[^,]*+)'
CLOSED_FIELDS = rf'(?:,(?:"{QUOTED}"[^,]*+|[^",][^,]*+|(?=,|\z)))*+'
ENDS_OPEN = rf'\A{CLOSED_FIELDS},"{QUOTED}\z'
STAYS_OPEN = rf'\A{QUOTED}(?:\z|"[^,]*+{CLOSED_FIELDS},"{QUOTED}\z)'


def split_fields(record: Column) -> Column:
    """Array of field values of one CSV record, unquoted."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        inner = F.regexp_extract(f, rf'\A"({QUOTED})', 1)
        rest = f.substr(F.length(inner) + 3, F.length(f))
        return F.when(f.startswith('"'), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(f)

    return F.transform(raw, unquote)


def _composed(rows: DataFrame, within: list[str], order: str) -> DataFrame:
    """Add outside_to and inside_to: the state after all rows up to this one, if the first row starts outside or inside quotes.

    ``opens`` and ``stays`` say the same of each row alone.
    """
    in_order = Window.partitionBy(*within).orderBy(order)
    rows = rows.withColumn("swaps", F.sum(F.expr("int(opens and not stays)")).over(in_order))
    forced = F.when(F.col("opens") == F.col("stays"), F.struct(order, "opens", "swaps"))
    rows = rows.withColumn("forced", F.max(forced).over(in_order))
    swapped = (F.col("swaps") - F.coalesce("forced.swaps", F.lit(0))) % 2 == 1
    return rows.withColumns({f"{start}_to": F.coalesce("forced.opens", F.lit(start == "inside")) != swapped
                             for start in ("outside", "inside")}).drop("swaps", "forced")


def open_spans(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Records over several lines: file_name, first, last (null if the quote is never closed).

    Lines are put in order within blocks of ``block_lines``.  A block as a whole
    acts like one line, so a scan over the few rows of a file's blocks gives the
    state in which each block starts.
    """
    opens, stays = F.concat(F.lit(","), "line").rlike(ENDS_OPEN), F.col("line").rlike(STAYS_OPEN)
    turns = lines.select("file_name", F.floor(F.col("line_no") / block_lines).alias("block"), "line_no",
                         opens.alias("opens"), stays.alias("stays")).where("opens or not stays")
    turns = _composed(turns, ["file_name", "block"], "line_no").drop("opens", "stays")
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no")
    blocks = turns.groupBy("file_name", "block").agg(
        F.max_by("outside_to", "line_no").alias("opens"), F.max_by("inside_to", "line_no").alias("stays"))
    in_file = Window.partitionBy("file_name").orderBy("block")
    starts = _composed(blocks, ["file_name"], "block").select(
        "file_name", "block", F.lag("outside_to", 1, False).over(in_file).alias("start"))
    turns = turns.join(starts, ["file_name", "block"])
    turns = turns.withColumn("inside", F.when(F.col("start"), F.col("inside_to")).otherwise(F.col("outside_to")))
    turns = turns.withColumn("before", F.coalesce(F.lag("inside").over(in_block), "start")).where("inside != before")
    turns = turns.withColumn("next", F.lead("line_no").over(in_block)).select("file_name", "block", "line_no", "inside", "next")
    later = turns.groupBy("file_name", "block").agg(F.min("line_no").alias("first")).select(
        "file_name", "block", F.min("first").over(in_file.rowsBetween(1, Window.unboundedFollowing)).alias("later"))
    return turns.where("inside").join(later, ["file_name", "block"]).select(
        "file_name", F.col("line_no").alias("first"), F.coalesce("next", "later").alias("last"))


def assemble_records(lines: DataFrame) -> DataFrame:
    """Rebuild CSV records from physical lines.

    Returns file_name, line_no (first line), last_line_no, record (lines
    joined by newlines) and open_quote (the record ends inside quotes; its
    text is the first line only).  Lines outside quotes that are empty or
    white space are no records.
    """
    lines = lines.select("file_name", "line_no", "line")
    spans = open_spans(lines)
    closed = spans.where("last is not null").select(
        "file_name", F.col("first").alias("start"), F.explode(F.sequence("first", "last")).alias("line_no"))
    ends = lines.groupBy("file_name").agg(F.max("line_no").alias("end"))
    unclosed = spans.where("last is null").join(ends, "file_name").select(
        "file_name", F.col("first").alias("lost_from"), "end")
    tagged = join_small(join_small(lines, unclosed, "file_name", "left"), closed, ["file_name", "line_no"], "left")
    single = tagged.where("start is null and (lost_from is null or line_no <= lost_from)").where(
        ~F.col("line").rlike(r"\A\s*\z")).select(
        "file_name", "line_no", F.when(F.col("line_no") == F.col("lost_from"), F.col("end")).otherwise(
            F.col("line_no")).alias("last_line_no"), F.col("line").alias("record"),
        F.coalesce(F.col("line_no") == F.col("lost_from"), F.lit(False)).alias("open_quote"))
    multi = tagged.where("start is not null").groupBy("file_name", "start").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"), F.max("line_no").alias("last_line_no"))
    return single.unionByName(multi.select(
        "file_name", F.col("start").alias("line_no"), "last_line_no",
        F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("record"), F.lit(False).alias("open_quote")))


def file_headers(lines: DataFrame) -> DataFrame:
    """Each file's header, its lowest line: file_name, header_line, header (raw names), columns (normalised)."""
    heads = lines.groupBy("file_name").agg(F.min(F.struct("line_no", "line")).alias("h"))
    return heads.select("file_name", F.col("h.line_no").alias("header_line"), split_fields(F.col("h.line")).alias("header")).withColumn(
        "columns", F.transform("header", normalize_header_col))


def parsed_records(lines: DataFrame) -> DataFrame:
    """Records with their fields and their file's header.

    Adds fields (array), header (raw names), columns (normalised names),
    is_header and malformed.
    """
    recs = assemble_records(lines).withColumn("fields", split_fields(F.col("record")))
    joined = join_small(recs, file_headers(lines), "file_name", "left")
    return joined.withColumn("is_header", F.col("line_no") == F.col("header_line")).withColumn(
        "malformed", F.col("open_quote") | (F.size("fields") != F.size("header"))).drop("header_line")


def newest_landing_lines(lines: DataFrame) -> DataFrame:
    """Lines of every part file under the greatest landing directory."""
    d = lines.where(F.col("file_name").contains("/"))
    newest = d.agg(F.max(landing_dir(F.col("file_name"))).alias("d")).first()["d"]
    if newest is None:
        return d.limit(0)
    return d.where(F.col("file_name").startswith(newest + "/"))


def header_layout(headers: DataFrame) -> list[str]:
    """Normalised column names over all files, in first-seen order.

    Header names are tiny metadata (one list per file); a collision inside
    one header raises.
    """
    rows = headers.select("file_name", "header").orderBy("file_name").collect()
    names: list[str] = []
    for r in rows:
        for n in normalized_names(list(r["header"])):
            if n not in names:
                names.append(n)
    return names


def typed_records(records: DataFrame, names: list[str]) -> DataFrame:
    """Well-formed data records as one text column per header name."""
    good = records.where(~F.col("is_header") & ~F.col("malformed"))
    by_name = F.map_from_arrays(F.col("columns"), F.col("fields"))
    return good.select("file_name", "line_no",
                       *[null_token_to_null(by_name[F.lit(n)]).alias(n) for n in names])


def facility_years(lines: DataFrame) -> DataFrame:
    """Well-formed records that state an id and a whole-number year, from files with any column order.

    Columns: file_name, line_no, facility_id (without surrounding white space), year, and the text of
    fac_type, county_name, beds_licensed, status and notes, null where the file lacks the column.
    """
    good = parsed_records(lines).where(~F.col("is_header") & ~F.col("malformed"))

    def value(name: str) -> Column:
        place = F.array_position("columns", name).cast("int") - 1
        return null_token_to_null(F.get("fields", place))

    return good.select(
        "file_name", "line_no", strip_white(value("facility_id")).alias("facility_id"), parse_integer(value("year"), "int").alias("year"),
        *[value(n).alias(n) for n in ("fac_type", "county_name", "beds_licensed", "status", "notes")]).where(
        "facility_id != '' and year is not null")


def malformed_records(records: DataFrame) -> DataFrame:
    """Quarantine rows: file_name, first and last line numbers, record text and reason."""
    bad = records.where(~F.col("is_header") & F.col("malformed"))
    reason = F.when(F.col("open_quote"), "open_quote").otherwise("field_count")
    return bad.select("file_name", "line_no", "last_line_no", "record", reason.alias("reason"),
                      F.size("fields").alias("fields"), F.size("header").alias("header_fields"))
