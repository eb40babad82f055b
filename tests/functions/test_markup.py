"""Tests for HTML parsing. All markup, whether valid or malformed, is synthetic."""

from html import unescape

from skillboard.functions import markup
from tests.support.spark import evaluate


def test_cell_text_strips_tags_and_surrounding_whitespace(spark):
    expected = {
        " <b>ana</b>\n": "ana",
        "<img alt='a>b'> a  b&nbsp;\N{EM SPACE}": "a  b",
        "1 < 2": "1 < 2",
        "&lt;b&gt;x": "<b>x",
        "<i></i>": "",
    }
    assert evaluate(spark, markup.cell_text, expected) == expected


def test_cell_text_decodes_entities_once_per_html_spec(spark):
    entities = [
        "&amp;lt;",
        "&iacute;",
        "&commat;",
        "&apos;",
        "&amp",
        "&nosuch;",
        "&",
        "&#;",
    ]
    numeric = ["&#039;", "&#xED;", "&#X1f3af;", "&#237", "&#150;"]
    invalid = ["&#0;", "&#xD800;", f"&#{9**20};"]
    expected = {
        f"[{entity}]": unescape(f"[{entity}]")
        for entity in entities + numeric + invalid
    }
    assert evaluate(spark, markup.cell_text, expected) == expected


def test_extract_table_requires_end_tag_and_exact_classes(spark):
    expected = {
        '<table class="a b">x</table><table class="a b">y</table>': "x",
        "<TABLE id='>' CLASS = 'a  b'\n>x</TABLE >": "x",
        '<table class="a b"></table>': "",
        '<table class="a">x</table>': None,
        '<table class="a b c">x</table>': None,
        '<table data-class="a b">x</table>': None,
        '<table></table><table class="a b">cut off': None,
        '<!-- <table class="a b">x</table> -->': None,
        """<script>'<table class="a b">x</table>'</script>""": None,
    }

    def extract_visible_table(html):
        return markup.extract_table(markup.strip_hidden_markup(html), "a b")

    assert evaluate(spark, extract_visible_table, expected) == expected


def test_row_and_cell_end_tags_are_optional(spark):
    table = "<tr><th>#<TR class='x'><td>1<TD align=left>2</td> </tr><tr><td></td><track></tr>"
    assert evaluate(spark, markup.table_cells, [table]) == {
        table: [[], ["1", "2"], [""]]
    }


def test_parses_all_rows_of_large_table(spark):
    html = f"<table class=a>{'<tr><td><b>x</b></td></tr>' * 50_000}</table>"
    rows = evaluate(
        spark, lambda page: markup.table_cells(markup.extract_table(page, "a")), [html]
    )
    assert len(rows[html]) == 50_000


def test_extract_attribute_handles_any_order_and_quoting(spark):
    expected = {
        '<a code="1" href="x">': "1",
        "<A title='code=9' CODE='2'>": "2",
        "<a code=3>": "3",
        '<a code="">': "",
        '<a barcode="4" codes="5">': None,
    }
    assert (
        evaluate(spark, lambda tag: markup.extract_attribute(tag, "code"), expected)
        == expected
    )


def test_decodes_protected_text_with_first_byte_as_key(spark):
    expected = {
        "422327623a": "ae x",
        "FF00aa": "ÿU",
        "42232": "a@",
        "4242": "\0",
        "42": "",
        "4": "",
        "": None,
        "zz12": None,
        "4223\n": None,
        None: None,
    }
    assert evaluate(spark, markup.reveal_protected, expected) == expected
