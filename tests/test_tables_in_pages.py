"""Table rows of untidy markup, made up for the test."""

import os
import re

import pytest
from pyspark.sql import functions as F

from panelfit.operators import extract
from panelfit.sources.tables import Tables

PAGES = {
    # No end tags of cells or rows.
    "<table><tr><td>1<td>a<td>b<tr><th>2</th><td>c</table> after": [["1", "a", "b"], ["2", "c"]],
    "<TABLE><TR class=x><TD>1</TD> <TD></TD></TR></TABLE>": [["1", ""]],
    "<table><thead><tr><th>h</thead><tr><td>x</td></tr></table>": [["h"], ["x"]],
    # A table inside a cell.
    "<table><tr><td>1</td><td>in <table><tr><td>x<td>y</tr></table> out</td><td>3</td></tr><tr><td>4</table>": [
        ["1", "in xy out", "3"], ["x", "y"], ["4"]],
    "<table><tr><td><table><tr><td><table><tr><td>deep</table></table><td>b</table>": [["deep", "b"], ["deep"], ["deep"]],
    "<p>no table</p>": [],
    "": [],
}


def test_untidy_and_nested_tables(spark):
    pages = spark.createDataFrame([(i, "A", html) for i, html in enumerate(PAGES)], "page_id long, ticker string, html string")
    found = extract.html_rows(pages.withColumn("snap_date", F.lit("2024-06-03").cast("date"))).collect()
    for i, (html, want) in enumerate(PAGES.items()):
        rows = sorted((r.row_pos, r.cells) for r in found if r.page_id == i)
        assert rows == list(enumerate(want, 1)), html


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tidy_pages_are_read_the_same_tag_by_tag(spark, data_dir, folder):
    """A table around the page makes it a nested one; its own rows stay the same."""
    pages = extract.current_pages(Tables(spark, os.path.join(data_dir, folder)).snapshot_pages).limit(60)
    around = pages.withColumn("html", F.concat(F.lit("<table>"), "html"))

    def rows(df):
        return {(r.page_id, r.row_pos): (r.cells, r.cell3_link) for r in extract.html_rows(df).collect()}

    plain = rows(pages)
    assert plain and rows(around) == plain
    for r in pages.collect():
        trs = re.findall(r"(?is)<tr\b[^>]*>(.*?)</tr\s*>", r.html)
        cells = [re.findall(r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>", tr) for tr in trs]
        assert [len(plain[r.page_id, i][0]) for i in range(1, len(cells) + 1)] == [len(c) for c in cells]
