"""Hourly weather station files: decoding, layout discovery and parsing.

Each landed file (one station, one year) is a row of ``path`` and ``content``
bytes.  A file starts with ``KEY:;value`` metadata lines, then a ``;`` header
whose column order, spelling and encoding vary between files, then one row per
UTC hour.  Because the layout differs per file, a CSV reader cannot express it;
instead every file is handled as one row with array functions: decode, split
into lines, find the header, resolve the needed columns by name, then explode
the data lines.  Parallelism comes from the number of files, and all of it is
JVM-side built-in expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions.columns import DECIMAL_CHARS, fold_text, only_chars, strip_space

# Readings that stand for a missing value, compared after trimming.
MISSING_READINGS = ["", "-9999", "-9999,0", "-9999.0", "null"]

WEATHER_COLUMNS = ["date", "hour_utc", "station", "state", "precip_mm", "temp_c"]

# Lines searched for the header before the whole file is scanned.
HEADER_SEARCH_LINES = 64


def _first_match(fields: str, predicate) -> Column:
    """1-based index of the first array element matching ``predicate``, 0 when none."""
    return F.array_position(F.transform(fields, predicate), True).cast("int")


def _positive(c: str) -> Column:
    return F.when(F.col(c) > 0, F.col(c))


def _meta_value(entries: str, key: str) -> Column:
    """Value of the last metadata entry with ``key`` (a later repeat wins)."""
    matching = F.filter(entries, lambda e: e["key"] == F.lit(key))
    return F.try_element_at(matching, F.lit(-1))["value"]


def describe_files(files: DataFrame) -> DataFrame:
    """One row per file: decoded lines, metadata and resolved column positions.

    Columns: path, modification_time, encoding, lines (array), header_line,
    station, state, station_name, date_pos, hour_pos, precip_pos, temp_pos, bad.
    Each step below reads the previous one's columns, so the decoded lines and
    every per-line scan are computed once per file.
    """
    as_text = F.col("content").cast("string")
    valid = F.is_valid_utf8(as_text)
    # Parsing is CPU-bound per file, and a few large files often share one
    # input split: spread the files over the cluster's task slots first.
    spread = files.repartition(files.sparkSession.sparkContext.defaultParallelism, "path")
    lines = F.split(F.when(valid, as_text).otherwise(F.decode("content", "ISO-8859-1")), r"\r?\n")
    # The always-true partition-id test anchors the decoding after the spread:
    # a filter on any derived column (station, header) is then applied to the
    # decoded files instead of being pushed below the shuffle, where it would
    # decode every file a second time inside the scan.
    decoded = spread.select(
        "path",
        "modification_time",
        F.when(valid, F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")).alias("encoding"),
        F.when(F.spark_partition_id() >= 0, lines).alias("lines"),
    )
    def is_header(line: Column) -> Column:
        return fold_text(line).startswith("DATA;")

    # The header sits near the top: look there first and scan the whole file
    # only when it is not found (coalesce evaluates the fallback lazily).
    head = F.array_position(F.transform(F.slice("lines", 1, HEADER_SEARCH_LINES), is_header), True)
    found = decoded.withColumn(
        "_hp",
        F.coalesce(F.when(head > 0, head), F.array_position(F.transform("lines", is_header), True)).cast("int"),
    ).withColumn("header_line", _positive("_hp"))
    n_meta = F.coalesce(F.col("header_line") - 1, F.size("lines"))
    entries = F.transform(
        F.filter(F.slice("lines", 1, n_meta), lambda l: l.contains(";")),
        lambda l: F.struct(
            strip_space(
                F.regexp_replace(fold_text(F.split_part(l, F.lit(";"), F.lit(1))), ":$", "")
            ).alias("key"),
            strip_space(F.regexp_extract(l, r"^[^;]*;(.*)$", 1)).alias("value"),
        ),
    )
    header_fields = F.transform(
        F.split(F.try_element_at("lines", F.col("header_line")), ";"), lambda f: fold_text(f)
    )
    parts = found.select(
        "path", "modification_time", "encoding", "lines", "header_line",
        entries.alias("_meta"), header_fields.alias("_fields"),
    )
    raw_pos = parts.select(
        "path", "modification_time", "encoding", "lines", "header_line",
        F.coalesce(
            _meta_value("_meta", "CODIGO (WMO)"), _meta_value("_meta", "CODIGO"), F.lit("")
        ).alias("station"),
        _meta_value("_meta", "UF").alias("state"),
        _meta_value("_meta", "ESTACAO").alias("station_name"),
        _first_match("_fields", lambda f: f.contains("DATA")).alias("_date"),
        _first_match("_fields", lambda f: f.rlike(r"\bHORA\b")).alias("_hour"),
        _first_match("_fields", lambda f: f.contains("PRECIPITA")).alias("_precip"),
        _first_match(
            "_fields", lambda f: f.contains("TEMPERATURA DO AR") & f.contains("BULBO SECO")
        ).alias("_dry_bulb"),
        _first_match("_fields", lambda f: f.contains("TEMPERATURA DO AR")).alias("_air"),
    )
    described = raw_pos.select(
        "path", "modification_time", "encoding", "lines", "header_line",
        "station", "state", "station_name",
        _positive("_date").alias("date_pos"),
        _positive("_hour").alias("hour_pos"),
        _positive("_precip").alias("precip_pos"),
        F.coalesce(_positive("_dry_bulb"), _positive("_air")).alias("temp_pos"),
    )
    bad = (
        F.col("header_line").isNull()
        | F.col("date_pos").isNull()
        | F.col("precip_pos").isNull()
        | F.col("temp_pos").isNull()
    )
    return described.withColumn("bad", bad)


def weather_file_metadata(files: DataFrame) -> DataFrame:
    """Per file: encoding, 1-based header line number and station metadata."""
    return describe_files(files).select(
        "path", "encoding", "header_line", "station", "state", "station_name"
    )


def resolve_weather_columns(files: DataFrame) -> DataFrame:
    """Per file: header positions of date, hour, precipitation and temperature."""
    return describe_files(files).select("path", "date_pos", "hour_pos", "precip_pos", "temp_pos")


def reading(c: Column) -> Column:
    """A reading as a double: trimmed, sentinels to NULL, a decimal comma as a point."""
    t = strip_space(c)
    comma = F.instr(t, ",")
    number = F.when(comma > 0, F.overlay(t, F.lit("."), comma, F.lit(1))).otherwise(t)
    return F.when(
        ~F.lower(t).isin(MISSING_READINGS)
        & ~number.isin(MISSING_READINGS)
        & only_chars(number, DECIMAL_CHARS),
        number.try_cast("double"),
    )


def weather_date(c: Column) -> Column:
    """``YYYY/MM/DD`` or ``YYYY-MM-DD`` text as a date, else NULL."""
    t = strip_space(c)
    seps = F.translate(t, "0123456789", "")
    shaped = (
        (F.length(t) == 10)
        & seps.isin("//", "--")
        & (F.substring(t, 5, 1) == F.substring(seps, 1, 1))
        & (F.substring(t, 8, 1) == F.substring(seps, 1, 1))
    )
    return F.when(shaped, F.try_to_date(F.translate(t, "/", "-"), "yyyy-MM-dd"))


def _rows(described: DataFrame) -> DataFrame:
    data_lines = F.slice(
        "lines",
        F.col("header_line") + 1,
        F.greatest(F.size("lines") - F.col("header_line"), F.lit(0)),
    )
    message = F.concat(F.lit("unreadable weather file (no header or required column): "), F.col("path"))
    data_lines = F.when(F.col("bad"), F.raise_error(message).cast("array<string>")).otherwise(data_lines)
    exploded = (
        described.select(
            "path", "station", "state", "date_pos", "hour_pos", "precip_pos", "temp_pos",
            F.explode(data_lines).alias("line"),
        )
        .where(strip_space("line") != "")
        .withColumn("_f", F.split("line", ";"))
    )

    def field(pos: str) -> Column:
        return F.try_element_at("_f", F.col(pos))

    return exploded.select(
        "path",
        weather_date(field("date_pos")).alias("date"),
        field("hour_pos").alias("hour_utc"),
        "station",
        "state",
        reading(field("precip_pos")).alias("precip_mm"),
        reading(field("temp_pos")).alias("temp_c"),
    )


def parse_weather(files: DataFrame) -> DataFrame:
    """Every data row of every file, typed and tagged with its path; no window filter.

    A file without a header, date, precipitation or temperature column fails
    the job, naming its path.
    """
    return _rows(describe_files(files))


def hourly_weather(files: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Hourly readings dated inside ``[start, end]``; repeats are kept.

    A file without a header, date, precipitation or temperature column fails
    the job, naming its path.
    """
    rows = _rows(describe_files(files))
    return rows.where(F.col("date").between(F.lit(start), F.lit(end))).select(*WEATHER_COLUMNS)


def _fold_sql(x: str) -> str:
    return f"regexp_replace(upper(strip_accents({x})), '^\\s+|\\s+$', '', 'g')"


def _trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _reading_sql(x: str) -> str:
    t = _trim_sql(x)
    num = f"regexp_replace({t}, '^([^,]*),', '\\1.')"
    missing = ", ".join(f"'{m}'" for m in MISSING_READINGS)
    return (
        f"(CASE WHEN lower({t}) NOT IN ({missing}) AND {num} NOT IN ({missing}) "
        f"AND regexp_matches({num}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') "
        f"THEN TRY_CAST({num} AS DOUBLE) END)"
    )


def _date_sql(x: str) -> str:
    t = _trim_sql(x)
    return (
        f"(CASE WHEN regexp_matches({t}, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$') "
        f"OR regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN CAST(TRY_STRPTIME(replace({t}, '/', '-'), '%Y-%m-%d') AS DATE) END)"
    )


# Reference SQL (DuckDB dialect): per-file layout and typed rows of the landed files.
# Latin-1 bytes are decoded one byte per code point from the hex of the content.
WEATHER_LINES_SQL = """
SELECT path, encoding, unnest(lines) AS line, generate_subscripts(lines, 1) AS n
FROM (SELECT path,
             CASE WHEN try(decode(content)) IS NOT NULL THEN 'UTF-8' ELSE 'ISO-8859-1' END AS encoding,
             regexp_split_to_array(
               coalesce(try(decode(content)),
                        array_to_string(list_transform(regexp_extract_all(hex(content), '..'),
                                                       lambda b: chr(CAST('0x' || b AS INTEGER))), '')),
               '\\r?\\n') AS lines
      FROM weather_files)
"""

WEATHER_FILE_METADATA_SQL = f"""
SELECT p.path, p.encoding, h.header_line,
       coalesce(m.wmo, m.code, '') AS station, m.uf AS state, m.station_name
FROM (SELECT DISTINCT path, encoding FROM weather_lines) p
LEFT JOIN (SELECT path, CAST(min(n) AS INTEGER) AS header_line FROM weather_lines
           WHERE starts_with({_fold_sql('line')}, 'DATA;') GROUP BY path) h ON h.path = p.path
LEFT JOIN (
  SELECT path,
         arg_max(value, n) FILTER (WHERE key = 'CODIGO (WMO)') AS wmo,
         arg_max(value, n) FILTER (WHERE key = 'CODIGO') AS code,
         arg_max(value, n) FILTER (WHERE key = 'UF') AS uf,
         arg_max(value, n) FILTER (WHERE key = 'ESTACAO') AS station_name
  FROM (SELECT l.path, l.n,
               {_trim_sql(f"regexp_replace({_fold_sql('split_part(l.line, chr(59), 1)')}, ':$', '')")} AS key,
               {_trim_sql("substr(l.line, strpos(l.line, chr(59)) + 1)")} AS value
        FROM weather_lines l
        LEFT JOIN (SELECT path, min(n) AS header_line FROM weather_lines
                   WHERE starts_with({_fold_sql('line')}, 'DATA;') GROUP BY path) hh ON hh.path = l.path
        WHERE l.n < coalesce(hh.header_line, 1000000000) AND contains(l.line, ';')) kv
  GROUP BY path) m ON m.path = p.path
"""

RESOLVE_WEATHER_COLUMNS_SQL = f"""
SELECT m.path,
       CAST(min(i) FILTER (WHERE contains(f, 'DATA')) AS INTEGER) AS date_pos,
       CAST(min(i) FILTER (WHERE regexp_matches(f, '\\bHORA\\b')) AS INTEGER) AS hour_pos,
       CAST(min(i) FILTER (WHERE contains(f, 'PRECIPITA')) AS INTEGER) AS precip_pos,
       CAST(coalesce(min(i) FILTER (WHERE contains(f, 'TEMPERATURA DO AR') AND contains(f, 'BULBO SECO')),
                     min(i) FILTER (WHERE contains(f, 'TEMPERATURA DO AR'))) AS INTEGER) AS temp_pos
FROM weather_file_metadata m
LEFT JOIN (SELECT path, {_fold_sql('unnest(string_split(line, chr(59)))')} AS f,
                  generate_subscripts(string_split(line, chr(59)), 1) AS i
           FROM weather_lines l JOIN weather_file_metadata h USING (path)
           WHERE l.n = h.header_line) x ON x.path = m.path
GROUP BY m.path
"""

PARSE_WEATHER_SQL = f"""
SELECT l.path,
       {_date_sql('string_split(l.line, chr(59))[c.date_pos]')} AS date,
       string_split(l.line, chr(59))[c.hour_pos] AS hour_utc,
       m.station, m.state,
       {_reading_sql('string_split(l.line, chr(59))[c.precip_pos]')} AS precip_mm,
       {_reading_sql('string_split(l.line, chr(59))[c.temp_pos]')} AS temp_c
FROM weather_lines l
JOIN weather_file_metadata m ON m.path = l.path
JOIN resolve_weather_columns c ON c.path = l.path
WHERE l.n > m.header_line AND {_trim_sql('l.line')} <> ''
"""

HOURLY_WEATHER_SQL = """
SELECT date, hour_utc, station, state, precip_mm, temp_c FROM parse_weather
WHERE date BETWEEN DATE '{start}' AND DATE '{end}'
"""
