"""Stored snapshot pages to typed observations.

A ticker's daily snapshot page lists the alerts that fired (rows of exactly
four cells: count, -, name, -) and filter metrics (rows of more than four
cells: name, -, first value, second value unless it is a link). Pages can be
fetched many times; the latest fetch of a day is current, and a ticker-month
is saved only when every day of it has a usable current page.

Plan shape. The latest fetch per (ticker, day) is a ``max_by`` aggregate with
a map-side partial step, so a ticker re-fetched all day long collapses to one
row per task before the shuffle. The page body is not carried through that
shuffle: only a usable flag is, and bodies are re-joined by the unique
``page_id``. Rows and cells are cut out of the markup with built-in
expressions.
"""

from __future__ import annotations

import datetime as dt
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.functions.parsing import parse_number
from panelfit.sources.observations import NUMBER_SQL, TYPED_OBSERVATIONS_CTE

# A row ends at its end tag, at the next row or with its table; a cell at its end tag or at the next cell.
ROW_PATTERN = r"(?i)<tr\b[^>]*>([^<]*+(?:(?!</?tr\b|</table\b)<[^<]*+)*+)"
CELL_PATTERN = r"(?i)<t[dh]\b[^>]*>([^<]*+(?:(?!</?t[dh]\b)<[^<]*+)*+)"
TABLE_PARTS = r"(?i)(?=</?(?:table|tr|t[dh])\b)"
TAG_PATTERN = r"<[^>]*>"
LINK_PATTERN = r"(?is)<[a-z][^>]*\shref\s*="

DEFAULT_AS_OF = dt.date(2024, 7, 12)
DEFAULT_ZONE = "America/New_York"
URL_TEMPLATE = ("https://snap.example.invalid/stocks/similar?symbol={ticker}&start_date={epoch}"
                "&start_hours=10&start_minutes=30&time=60")


def usable(status: Column, html: Column) -> Column:
    """A fetch is usable when it returned 200 with a non-empty body that contains ``</html>``."""
    return F.coalesce((status == 200) & html.isNotNull() & (html != "") & html.contains("</html>"),
                      F.lit(False))


def latest_page_per_day(pages: DataFrame) -> DataFrame:
    """One row per (ticker, snap_date): the latest fetch and the fetch history counts."""
    order = F.struct("requested_at", "page_id")
    latest = F.max_by(F.struct("page_id", "status", "requested_at", "usable"), order)
    return (pages.select("ticker", "snap_date", "page_id", "status", "requested_at",
                         usable(F.col("status"), F.col("html")).alias("usable"))
            .groupBy("ticker", "snap_date")
            .agg(latest.alias("l"), F.count(F.lit(1)).alias("fetches"),
                 F.count_if(F.col("status") != 200).alias("failed"))
            .select("ticker", "snap_date", "l.page_id", "l.status", "l.requested_at",
                    "fetches", "failed", "l.usable"))


def _month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def planned_days(ticker_months: DataFrame, as_of: dt.date) -> DataFrame:
    """Every calendar day of each (ticker, month_start), capped at ``as_of``."""
    last = F.least(F.last_day("month_start"), F.lit(as_of))
    return (ticker_months
            .select("*", F.explode(F.sequence("month_start", F.greatest(last, F.col("month_start"))))
                    .alias("day"))
            .where(F.col("day") <= F.lit(as_of)))


def complete_months(pages: DataFrame, as_of: dt.date = DEFAULT_AS_OF, tickers: DataFrame | None = None,
                    months: DataFrame | None = None) -> DataFrame:
    """Per ticker and month: planned days, usable days, completeness and the first missing day.

    Tickers are those with any page and months those of any ``snap_date``,
    unless ``tickers`` (column ``ticker``) or ``months`` (column
    ``month_start``) name them; the month set is bounded by the date span, so
    it is broadcast.
    """
    latest = latest_page_per_day(pages)
    tickers = tickers if tickers is not None else pages.select("ticker").distinct()
    months = months if months is not None else \
        pages.select(_month_start(F.col("snap_date")).alias("month_start")).distinct()
    grid = planned_days(tickers.crossJoin(F.broadcast(months)), as_of)
    good = latest.where("usable").select("ticker", F.col("snap_date").alias("day"), F.lit(True).alias("ok"))
    j = grid.join(good, ["ticker", "day"], "left")
    out = (j.groupBy("ticker", "month_start")
           .agg(F.count("day").cast("int").alias("days_planned"),
                F.count("ok").cast("int").alias("days_usable"),
                F.min(F.when(F.col("ok").isNull(), F.col("day"))).alias("first_missing")))
    # A month that starts after as_of plans no day.
    empty = (tickers.crossJoin(F.broadcast(months)).where(F.col("month_start") > F.lit(as_of))
             .select("ticker", "month_start", F.lit(0).alias("days_planned"), F.lit(0).alias("days_usable"),
                     F.lit(None).cast("date").alias("first_missing")))
    return (out.unionByName(empty)
            .select("ticker", F.date_format("month_start", "yyyyMM").alias("month"),
                    "days_planned", "days_usable",
                    (F.col("days_usable") == F.col("days_planned")).alias("complete"), "first_missing"))


def missing_snapshots(pages: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                      start: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """Planned ticker-days without a usable current fetch, with the reason."""
    latest = (pages.select("ticker", "snap_date", "page_id", "status", "requested_at", "html")
              .withColumn("_ord", F.struct("requested_at", "page_id")))
    cur = (latest.groupBy("ticker", "snap_date")
           .agg(F.max_by(F.struct(
               "status",
               (F.col("html").isNull() | (F.col("html") == "")).alias("empty"),
               F.coalesce(F.col("html").contains("</html>"), F.lit(False)).alias("closed")), "_ord").alias("l")))
    tickers = pages.select("ticker").distinct()
    days = tickers.select("ticker", F.explode(F.sequence(F.lit(start), F.lit(as_of))).alias("day"))
    j = days.join(cur.withColumnRenamed("snap_date", "day"), ["ticker", "day"], "left")
    reason = (F.when(F.col("l").isNull(), "never_fetched")
              .when(F.col("l.status") != 200, F.concat(F.lit("http_"), F.col("l.status").cast("string")))
              .when(F.col("l.empty"), "empty_body")
              .when(~F.col("l.closed"), "truncated"))
    return j.select("ticker", "day", reason.alias("reason")).where(F.col("reason").isNotNull())


# A character reference, or the text up to the next one.
REFERENCE_TOKENS = r"&#[0-9]{1,9};|&#[xX][0-9a-fA-F]{1,8};|&[A-Za-z][A-Za-z0-9]*;|[^&]+|&"
NAMED_REFERENCES = {f"&{name}": text for name, text in html5.items() if name.endswith(";")}


def _reference_text(token: Column) -> Column:
    """The characters that a reference stands for, else the token itself."""
    digits = F.regexp_extract(token, r"^&#([0-9]+);\z", 1)
    hexes = F.regexp_extract(token, r"^&#[xX]([0-9a-fA-F]+);\z", 1)
    code = F.when(digits != "", digits.try_cast("bigint")).when(hexes != "", F.conv(hexes, 16, 10).try_cast("bigint"))
    real = ((code > 0) & (code < 0xD800)) | ((code > 0xDFFF) & (code <= 0x10FFFF))
    char = F.decode(F.unhex(F.lpad(F.hex(F.when(real, code).otherwise(0xFFFD)), 8, "0")), "UTF-32")
    named = F.map_from_arrays(F.lit(list(NAMED_REFERENCES)), F.lit(list(NAMED_REFERENCES.values())))
    return F.when(code.isNotNull(), char).when(token.rlike("^&.+;"), F.coalesce(F.try_element_at(named, token), token)) \
        .otherwise(token)


def decode_entities(text: Column) -> Column:
    """Decode every named and numeric character reference of cell text, each exactly once."""
    tokens = F.regexp_extract_all(text, F.lit(REFERENCE_TOKENS), 0)
    return F.when(text.contains("&"), F.array_join(F.transform(tokens, _reference_text), "")).otherwise(text)


def current_pages(pages: DataFrame) -> DataFrame:
    """Bodies of the usable latest fetch of each (ticker, snap_date)."""
    keep = latest_page_per_day(pages).where("usable").select("page_id")
    return pages.join(keep, "page_id", "left_semi")


_NESTED_ROW = "struct<depth:int,cells:array<string>,in_cell:boolean,ended:boolean>"
_NESTED_STATE = f"struct<rows:array<{_NESTED_ROW}>,depth:int>"


def _follow_tag(state: Column, part: Column) -> Column:
    """The rows found so far, after one more table tag and the text behind it.

    A row takes cells at the depth of its own table. Whatever lies deeper belongs
    to the cell that is open around it.
    """
    tag = F.lower(F.regexp_extract(part, r"(?i)^</?(table|tr|t[dh])\b", 1))
    ends, is_cell, depth = part.startswith("</"), tag.isin("td", "th"), state["depth"]
    text = F.regexp_replace(part, r"^<[^>]*>", "")

    def follow(row: Column) -> Column:
        here = (row["depth"] == depth) & ~row["ended"]
        over = here & ((tag == "tr") | ((tag == "table") & ends))
        longer = F.concat(F.slice(row["cells"], 1, F.size(row["cells"]) - 1),
                          F.array(F.concat(F.element_at(row["cells"], -1), part)))
        inside = row["in_cell"] & ((row["depth"] < depth) | (here & (((tag == "table") & ~ends) | (tag == ""))))
        cells = (F.when(here & is_cell & ~ends, F.concat(row["cells"], F.array(text)))
                 .when(inside, longer).otherwise(row["cells"]))
        in_cell = F.when(over | (here & is_cell & ends), False).when(here & is_cell, True).otherwise(row["in_cell"])
        return F.struct(row["depth"].alias("depth"), cells.alias("cells"), in_cell.alias("in_cell"),
                        (row["ended"] | over).alias("ended")).cast(_NESTED_ROW)

    opened = F.struct(depth.alias("depth"), F.array().cast("array<string>").alias("cells"), F.lit(False).alias("in_cell"),
                      F.lit(False).alias("ended")).cast(_NESTED_ROW)
    rows = F.transform(state["rows"], follow)
    step = F.when(tag != "table", 0).when(ends, -1).otherwise(1)
    return F.struct(F.when((tag == "tr") & ~ends, F.concat(rows, F.array(opened))).otherwise(rows).alias("rows"),
                    (depth + step).alias("depth")).cast(_NESTED_STATE)


def table_rows(html: Column) -> Column:
    """The markup of each table row's cells, in document order, end tags or not.

    Two patterns read ordinary pages. A page with a table inside another is read
    tag by tag, since patterns can't count how deep they are.
    """
    flat = F.transform(F.regexp_extract_all(html, F.lit(ROW_PATTERN), 1),
                       lambda row: F.regexp_extract_all(row, F.lit(CELL_PATTERN), 1))
    tables = F.transform(F.regexp_extract_all(html, F.lit(r"(?i)</?table\b"), 0), lambda t: t.startswith("</"))
    nested = F.exists(F.transform(tables, lambda ends, i: ~ends & (i > 0) & ~F.coalesce(F.get(tables, i - 1), F.lit(True))),
                      lambda x: x)
    start = F.struct(F.array().cast(f"array<{_NESTED_ROW}>").alias("rows"), F.lit(0).alias("depth")).cast(_NESTED_STATE)
    deep = F.aggregate(F.split(html, TABLE_PARTS), start, _follow_tag, lambda s: F.transform(s["rows"], lambda r: r["cells"]))
    return F.when(nested, deep).otherwise(flat)


def html_rows(pages: DataFrame) -> DataFrame:
    """One row per ``<tr>`` of each page, in document order, with its cell texts.

    Cell text has tags removed and entities decoded; white space between
    cells is not a cell. The text of a table inside a cell belongs to the cell,
    and its rows are listed too. ``cell3_link`` tells whether the fourth cell holds a
    link (null when there is no fourth cell).
    """
    raw = pages.select("page_id", "ticker", F.col("snap_date").alias("date"),
                       F.posexplode(table_rows(F.col("html"))).alias("pos", "raw"))
    cells = F.transform("raw", lambda c: decode_entities(F.regexp_replace(c, TAG_PATTERN, "")))
    link = F.when(F.size("raw") > 3, F.get("raw", 3).rlike(LINK_PATTERN))
    return raw.select("page_id", "ticker", "date", (F.col("pos") + 1).cast("int").alias("row_pos"),
                      F.size("raw").cast("int").alias("n_cells"), cells.alias("cells"),
                      link.alias("cell3_link"))


def extract_alerts(rows: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Rows of exactly four cells whose name (cell 2) is whitelisted exactly; count from cell 0."""
    four = rows.where(F.col("n_cells") == 4).select(
        "page_id", "row_pos", "ticker", "date", F.get("cells", 2).alias("field"),
        parse_number(F.get("cells", 0)).alias("alert_value"))
    return four.join(F.broadcast(whitelist), "field", "left_semi").select(
        "page_id", "row_pos", "ticker", "date", "field", "alert_value")


def extract_filters(rows: DataFrame) -> DataFrame:
    """Rows of more than four cells: name (cell 0), first value (cell 2), second (cell 3 unless a link)."""
    return rows.where(F.col("n_cells") > 4).select(
        "page_id", "row_pos", "ticker", "date", F.get("cells", 0).alias("field"),
        parse_number(F.get("cells", 2)).alias("min_value"),
        F.when(~F.col("cell3_link"), parse_number(F.get("cells", 3))).alias("max_value"))


def _page_months(pages: DataFrame, as_of: dt.date) -> DataFrame:
    """Per ticker and month: the usable current pages up to ``as_of``, and whether they cover every planned day.

    A month has at most 31 current pages, so their ids fit in one row.
    """
    planned = F.datediff(F.least(F.last_day("month_start"), F.lit(as_of)), "month_start") + 1
    return (latest_page_per_day(pages.where(F.col("snap_date") <= F.lit(as_of))).where("usable")
            .groupBy("ticker", _month_start(F.col("snap_date")).alias("month_start"))
            .agg(F.count(F.lit(1)).alias("days"), F.collect_list("page_id").alias("page_ids"))
            .withColumn("complete", F.col("ticker").isNotNull() & (F.col("days") == planned)))


def _collected_rows(pages: DataFrame, page_months: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Rows of the pages of complete ticker-months, with ``collected``: a filter row or a whitelisted alert.

    Bodies are read after the pages are chosen, and each is parsed once.
    """
    chosen = page_months.where("complete").select("ticker", F.explode("page_ids").alias("page_id"))
    names = whitelist.select(F.col("field").alias("listed")).distinct()
    alert = F.when(F.col("n_cells") == 4, F.get("cells", 2))
    return (html_rows(pages.join(chosen, ["ticker", "page_id"], "left_semi"))
            .join(F.broadcast(names), alert == F.col("listed"), "left")
            .withColumn("collected", (F.col("n_cells") > 4) | F.col("listed").isNotNull()))


def collect_observations(pages: DataFrame, whitelist: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Typed alert and filter observations of complete ticker-months only."""
    is_filter = F.col("n_cells") > 4
    return _collected_rows(pages, _page_months(pages, as_of), whitelist).where("collected").select(
        "page_id", "row_pos", "ticker", "date", F.date_format("date", "yyyyMM").alias("month"),
        F.when(is_filter, F.get("cells", 0)).otherwise(F.get("cells", 2)).alias("field"),
        F.when(is_filter, "filter").otherwise("alert").alias("kind"),
        F.when(~is_filter, parse_number(F.get("cells", 0))).alias("alert_value"),
        F.when(is_filter, parse_number(F.get("cells", 2))).alias("min_value"),
        F.when(is_filter & ~F.col("cell3_link"), parse_number(F.get("cells", 3))).alias("max_value"))


def collection_report(pages: DataFrame, whitelist: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Bookkeeping of one collection run, one row per metric.

    ``pages_kept`` and ``pages_dropped`` count current usable pages inside and
    outside complete ticker-months; ``rows_written`` counts collected rows;
    ``unparsable_values`` counts value cells of kept pages whose text is not a
    number (empty cells are missing values, not errors).
    """
    months = _page_months(pages, as_of)
    values = F.when(F.col("n_cells") == 4, F.array(F.get("cells", 0))) \
        .when(F.col("cell3_link"), F.array(F.get("cells", 2))) \
        .when(F.col("n_cells") > 4, F.array(F.get("cells", 2), F.get("cells", 3))).otherwise(F.array().cast("array<string>"))
    bad = F.size(F.filter(values, lambda v: (F.trim(v) != "") & parse_number(v).isNull()))

    def metrics(df: DataFrame, **counts: Column) -> DataFrame:
        totals = df.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in counts.items()))
        return totals.select(F.inline(F.array(*(F.struct(F.lit(name).alias("metric"), F.col(name).alias("value"))
                                                for name in counts))))

    return metrics(months, pages_kept=F.when(F.col("complete"), F.col("days")),
                   pages_dropped=F.when(~F.col("complete"), F.col("days"))).unionByName(
        metrics(_collected_rows(pages, months, whitelist), rows_written=F.col("collected").cast("int"),
                unparsable_values=bad))


def alert_whitelist_misses(rows: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Four-cell row names the whitelist rejects, with counts and a near match when one exists."""
    four = rows.where(F.col("n_cells") == 4).select("page_id", "ticker", F.get("cells", 2).alias("name"))
    misses = four.join(F.broadcast(whitelist.withColumnRenamed("field", "name")), "name", "left_anti")
    counts = (misses.groupBy("name")
              .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("page_id").alias("pages"),
                   F.countDistinct("ticker").alias("tickers")))

    def fold(c: Column) -> Column:
        return F.lower(F.regexp_replace(c, "^[\\s\u00a0]+|[\\s\u00a0]+$", ""))

    near = whitelist.groupBy(fold(F.col("field")).alias("_k")).agg(F.min("field").alias("listed_as"))
    return (counts.withColumn("_k", fold(F.col("name")))
            .join(F.broadcast(near), "_k", "left").drop("_k"))


def page_fetch_audit(pages: DataFrame) -> DataFrame:
    """Fetch outcomes per fetch day and status: volume, tickers, lateness and body size."""
    late = F.col("requested_at") > F.col("snap_date").cast("timestamp_ntz") + F.expr("INTERVAL 48 HOURS")
    return (pages.groupBy(F.to_date("requested_at").alias("fetch_day"), "status")
            .agg(F.count(F.lit(1)).alias("fetches"), F.countDistinct("ticker").alias("tickers"),
                 F.count_if(late).alias("late"), F.count_if(F.col("html").isNull()).alias("null_bodies"),
                 F.coalesce(F.sum(F.length("html")), F.lit(0)).cast("bigint").alias("body_chars")))


def snapshot_plan(tickers: DataFrame, as_of: dt.date = DEFAULT_AS_OF, zone: str = DEFAULT_ZONE,
                  template: str = URL_TEMPLATE) -> DataFrame:
    """One request per ticker and calendar day from the 1st of ``as_of``'s month to ``as_of``.

    ``epoch`` is the Unix time of 03:00 local time in ``zone`` on that day.
    """
    days = F.explode(F.sequence(F.trunc(F.lit(as_of), "month"), F.lit(as_of))).alias("day")
    plan = tickers.select("ticker", days)
    local3 = F.make_timestamp(F.year("day"), F.month("day"), F.dayofmonth("day"),
                              F.lit(3), F.lit(0), F.lit(0), F.lit(zone))
    plan = plan.withColumn("epoch", F.unix_seconds(local3))
    head, rest = template.split("{ticker}")
    mid, tail = rest.split("{epoch}")
    url = F.concat(F.lit(head), F.col("ticker"), F.lit(mid), F.col("epoch").cast("string"), F.lit(tail))
    return plan.select("ticker", "day", "epoch", url.alias("url"))


# Reference SQL (DuckDB) for fetch bookkeeping with as_of 2024-07-12, used to test this module.
_LATEST_PAGE_CTE = """
page AS (
  SELECT *, coalesce(status = 200 AND html IS NOT NULL AND html <> '' AND contains(html, '</html>'), false) AS usable
  FROM snapshot_pages),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, snap_date ORDER BY requested_at DESC, page_id DESC) AS rk,
         count(*) OVER (PARTITION BY ticker, snap_date) AS fetches,
         count_if(status <> 200) OVER (PARTITION BY ticker, snap_date) AS failed
  FROM page),
latest AS (SELECT * FROM ranked WHERE rk = 1)"""

LATEST_PAGE_PER_DAY_SQL = f"""WITH {_LATEST_PAGE_CTE}
SELECT ticker, snap_date, page_id, status, requested_at, fetches, failed, usable FROM latest"""

COMPLETE_MONTHS_SQL = f"""WITH {_LATEST_PAGE_CTE},
tickers AS (SELECT DISTINCT ticker FROM snapshot_pages),
months AS (SELECT DISTINCT date_trunc('month', snap_date)::DATE AS month_start FROM snapshot_pages),
grid AS (
  SELECT t.ticker, m.month_start, d.day::DATE AS day
  FROM tickers t CROSS JOIN months m,
       LATERAL generate_series(m.month_start, least(last_day(m.month_start), DATE '2024-07-12'), INTERVAL 1 DAY) d(day)
  WHERE m.month_start <= DATE '2024-07-12'),
planned AS (
  SELECT g.ticker, g.month_start, g.day, coalesce(l.usable, false) AS ok
  FROM grid g LEFT JOIN latest l ON l.ticker = g.ticker AND l.snap_date = g.day)
SELECT ticker, strftime(month_start, '%Y%m') AS month, CAST(count(*) AS INTEGER) AS days_planned,
       CAST(count_if(ok) AS INTEGER) AS days_usable, count(*) = count_if(ok) AS complete,
       min(CASE WHEN NOT ok THEN day END) AS first_missing
FROM planned GROUP BY ticker, month_start"""

PAGE_FETCH_AUDIT_SQL = """
SELECT CAST(requested_at AS DATE) AS fetch_day, status, count(*) AS fetches, count(DISTINCT ticker) AS tickers,
       count_if(requested_at > CAST(snap_date AS TIMESTAMP) + INTERVAL 48 HOURS) AS late,
       count_if(html IS NULL) AS null_bodies, CAST(coalesce(sum(length(html)), 0) AS BIGINT) AS body_chars
FROM snapshot_pages GROUP BY 1, 2"""

MISSING_SNAPSHOTS_SQL = f"""WITH {_LATEST_PAGE_CTE},
tickers AS (SELECT DISTINCT ticker FROM snapshot_pages),
days AS (SELECT t.ticker, d.day::DATE AS day FROM tickers t,
         generate_series(DATE '2024-06-01', DATE '2024-07-12', INTERVAL 1 DAY) d(day)),
j AS (SELECT d.ticker, d.day, l.status, l.html, l.page_id FROM days d
      LEFT JOIN latest l ON l.ticker = d.ticker AND l.snap_date = d.day)
SELECT ticker, day,
       CASE WHEN page_id IS NULL THEN 'never_fetched'
            WHEN status <> 200 THEN 'http_' || CAST(status AS VARCHAR)
            WHEN html IS NULL OR html = '' THEN 'empty_body'
            WHEN NOT contains(html, '</html>') THEN 'truncated' END AS reason
FROM j WHERE reason IS NOT NULL"""

SNAPSHOT_PLAN_SQL = r"""
WITH lines AS (
  SELECT regexp_replace(regexp_replace(ticker, '^[ \t\r]+', ''), '[ \t\r]+$', '') AS ticker FROM watchlists),
u AS (SELECT DISTINCT ticker FROM lines WHERE ticker IS NOT NULL AND ticker <> '' AND ticker <> 'Ticker'),
d AS (SELECT u.ticker, g.day::DATE AS day FROM u,
      generate_series(DATE '2024-07-01', DATE '2024-07-12', INTERVAL 1 DAY) g(day)),
e AS (SELECT ticker, day,
             CAST(epoch(timezone('America/New_York', CAST(day AS TIMESTAMP) + INTERVAL 3 HOUR)) AS BIGINT) AS epoch
      FROM d)
SELECT ticker, day, epoch,
       'https://snap.example.invalid/stocks/similar?symbol=' || ticker || '&start_date=' || CAST(epoch AS VARCHAR)
       || '&start_hours=10&start_minutes=30&time=60' AS url
FROM e"""


def _html_rows_cte(as_of_filter: str = "") -> str:
    """Rows and cells of usable current pages, in DuckDB (RE2 patterns, global replaces)."""
    cell_text = ("replace(replace(replace(replace(replace(replace(replace("
                 "regexp_replace(c, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), "
                 "'&#39;', ''''), '&apos;', ''''), '&nbsp;', chr(160)), '&amp;', '&')")
    return f"""{_LATEST_PAGE_CTE},
cur AS (SELECT p.page_id, p.ticker, p.snap_date, p.html FROM snapshot_pages p
        JOIN latest l USING (page_id) WHERE l.usable {as_of_filter}),
trs AS (SELECT page_id, ticker, snap_date AS date,
               unnest(regexp_extract_all(html, '(?is)<tr\\b[^>]*>(.*?)</tr\\s*>', 1)) AS tr,
               unnest(generate_series(1, len(regexp_extract_all(html, '(?is)<tr\\b[^>]*>(.*?)</tr\\s*>', 1))))
                 AS row_pos
        FROM cur),
raw AS (SELECT *, regexp_extract_all(tr, '(?is)<t[dh]\\b[^>]*>(.*?)</t[dh]\\s*>', 1) AS rc FROM trs),
html_rows AS (
  SELECT page_id, ticker, date, CAST(row_pos AS INTEGER) AS row_pos, CAST(len(rc) AS INTEGER) AS n_cells,
         list_transform(rc, lambda c: {cell_text}) AS cells,
         CASE WHEN len(rc) > 3 THEN regexp_matches(rc[4], '(?is)<[a-z][^>]*\\shref\\s*=') END AS cell3_link
  FROM raw)"""


def _number_sql(c: str) -> str:
    return NUMBER_SQL.format(c=c)


HTML_ROWS_SQL = f"WITH {_html_rows_cte()} SELECT * FROM html_rows"

EXTRACT_ALERTS_SQL = f"""WITH {_html_rows_cte()}
SELECT page_id, row_pos, ticker, date, cells[3] AS field, {_number_sql('cells[1]')} AS alert_value
FROM html_rows WHERE n_cells = 4 AND cells[3] IN (SELECT alert FROM alert_names)"""

EXTRACT_FILTERS_SQL = f"""WITH {_html_rows_cte()}
SELECT page_id, row_pos, ticker, date, cells[1] AS field, {_number_sql('cells[3]')} AS min_value,
       CASE WHEN NOT cell3_link THEN {_number_sql('cells[4]')} END AS max_value
FROM html_rows WHERE n_cells > 4"""

COLLECT_OBSERVATIONS_SQL = f"""WITH {_html_rows_cte("AND p.snap_date <= DATE '2024-07-12'")},
tickers AS (SELECT DISTINCT ticker FROM snapshot_pages),
months AS (SELECT DISTINCT date_trunc('month', snap_date)::DATE AS month_start FROM snapshot_pages),
grid AS (
  SELECT t.ticker, m.month_start, d.day::DATE AS day
  FROM tickers t CROSS JOIN months m,
       LATERAL generate_series(m.month_start, least(last_day(m.month_start), DATE '2024-07-12'), INTERVAL 1 DAY) d(day)
  WHERE m.month_start <= DATE '2024-07-12'),
complete AS (
  SELECT g.ticker, strftime(g.month_start, '%Y%m') AS month FROM grid g
  LEFT JOIN latest l ON l.ticker = g.ticker AND l.snap_date = g.day
  GROUP BY g.ticker, g.month_start HAVING bool_and(coalesce(l.usable, false))),
obs AS (
  SELECT page_id, row_pos, ticker, date, strftime(date, '%Y%m') AS month, cells[3] AS field, 'alert' AS kind,
         {_number_sql('cells[1]')} AS alert_value, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value
  FROM html_rows WHERE n_cells = 4 AND cells[3] IN (SELECT alert FROM alert_names)
  UNION ALL
  SELECT page_id, row_pos, ticker, date, strftime(date, '%Y%m'), cells[1], 'filter', NULL,
         {_number_sql('cells[3]')}, CASE WHEN NOT cell3_link THEN {_number_sql('cells[4]')} END
  FROM html_rows WHERE n_cells > 4)
SELECT o.* FROM obs o JOIN complete c USING (ticker, month)"""

ALERT_WHITELIST_MISSES_SQL = f"""WITH {_html_rows_cte()},
wl AS (SELECT DISTINCT alert FROM alert_names),
miss AS (SELECT cells[3] AS name, page_id, ticker FROM html_rows
         WHERE n_cells = 4 AND cells[3] NOT IN (SELECT alert FROM wl)),
near AS (SELECT lower(regexp_replace(alert, '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g')) AS k, min(alert) AS listed_as
         FROM wl GROUP BY k)
SELECT name, count(*) AS rows, count(DISTINCT page_id) AS pages, count(DISTINCT ticker) AS tickers,
       any_value(near.listed_as) AS listed_as
FROM miss LEFT JOIN near ON near.k = lower(regexp_replace(miss.name, '^[\\s\\xa0]+|[\\s\\xa0]+$', '', 'g'))
GROUP BY name"""

def _typed_cte() -> str:
    return TYPED_OBSERVATIONS_CTE


UPSERT_TICKER_MONTHS_SQL = f"""WITH new_rows AS ({COLLECT_OBSERVATIONS_SQL}),
{_typed_cte()},
replaced AS (SELECT DISTINCT ticker, month FROM new_rows)
SELECT t.ticker, t.month, t.date, t.field, t.alert_value, t.min_value, t.max_value, 'history' AS origin,
       CAST(NULL AS BIGINT) AS page_id, CAST(t.row_seq AS INTEGER) AS row_seq
FROM typed t WHERE NOT EXISTS (SELECT 1 FROM replaced r WHERE r.ticker = t.ticker AND r.month = t.month)
UNION ALL
SELECT ticker, month, date, field, alert_value, min_value, max_value, 'pages', page_id, CAST(row_pos AS INTEGER)
FROM new_rows"""
