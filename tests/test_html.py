import gc

from quoteflow.functions.html import next_href, quote_rows
from quoteflow.schema import CELL_CLASS_PREFIX, CELL_SELECTORS, NEXT_LINK_CLASS, ROW_CLASS

# Made-up markup for the test, shaped like a stored ranking page.
PAGE = """<html><head><script>var s = "<table><tr class='cmc-table-row'><td>x</td></tr></table>";</script>
<style>.cmc-table-row td{}</style></head><body>
<!-- <tr class="cmc-table-row"><td>commented</td></tr> -->
<table><tbody>
<tr class="cmc-table-row other"><td class="cmc-table__cell cmc-table__cell--sort-by__rank"><div> 1<!--x-->0</div><div>9</div></td>
<td class="cmc-table__cell--sort-by__name"><a class="cmc-link">Bits &amp; Bobs</a></td>
<td class="cmc-table__cell--sort-by__market-cap"><span class="chpohi">no</span><span class="sc-11478e5d-0 chpohi">$1.97T</span></td>
<tr class="cmc-table-row"><td class="cmc-table__cell--sort-by__price"><span>$5</span><td><td>
<tr class="plain"><td>not a quote row</td></tr>
</tbody></table>
<ul><li class="pagination__item">x<li class="pagination__item--next"><a>no href</a><a href="?page=2&amp;x=1#top">Next</a></ul>
</body></html>"""


def test_rows_cells_and_fields():
    rows = quote_rows(PAGE, ROW_CLASS, CELL_SELECTORS, CELL_CLASS_PREFIX)
    assert [(p, c) for p, c, _ in rows] == [(1, 3), (2, 3)]
    f1 = rows[0][2]
    assert f1["Rank"] == " 1"
    assert f1["Name"] == "Bits & Bobs"
    assert f1["Market Cap"] == "$1.97T"
    assert f1["Symbol"] is None
    assert rows[1][2]["Price"] == "$5"


def test_next_link_first_with_href():
    assert next_href(PAGE, NEXT_LINK_CLASS) == "?page=2&x=1#top"
    assert next_href("<ul><li class='pagination__item--next'></li></ul>", NEXT_LINK_CLASS) is None
    assert next_href(None, NEXT_LINK_CLASS) is None


def test_no_rows():
    assert quote_rows("<p>nothing</p>", ROW_CLASS, CELL_SELECTORS, CELL_CLASS_PREFIX) == []
    assert quote_rows(None, ROW_CLASS, CELL_SELECTORS, CELL_CLASS_PREFIX) == []


def test_a_stray_end_tag_stays_within_its_cell():
    row = '<tr class="row"><td class="c-a">1</div></td><td class="c-b">2</td><td class="c-c">3</td></tr>'
    page = f"<div><table><tbody>{row}</tbody></table></div>"
    assert [(pos, cells) for pos, cells, _ in quote_rows(page, "row", {}, "c-")] == [(1, 3)]


def test_a_page_leaves_no_cycles_in_memory():
    quote_rows(PAGE, ROW_CLASS, CELL_SELECTORS, CELL_CLASS_PREFIX)
    gc.collect()
    gc.disable()
    try:
        quote_rows(PAGE, ROW_CLASS, CELL_SELECTORS, CELL_CLASS_PREFIX)
        assert gc.collect() == 0
    finally:
        gc.enable()
