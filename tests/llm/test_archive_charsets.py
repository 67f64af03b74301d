"""Archived pages are read in the charset that they, or their headers, state."""

import codecs

import pytest

from pulsecube.llm.warc_derivatives import visible_text

TEXT = "Съешь ещё этих булок"


def _page(statement: str = "") -> str:
    return f"<html><head>{statement}<title>x</title></head><body><p>{TEXT}</p></body></html>"


@pytest.mark.parametrize("payload, content_type", [
    (_page().encode(), "text/html"),
    (_page().encode("cp1251"), "text/html; charset=windows-1251"),
    (_page().encode("koi8-r"), "text/html; Charset='KOI8-R'"),
    (_page('<meta charset="windows-1251">').encode("cp1251"), "text/html"),
    (_page("<META http-equiv=Content-Type content='text/html; charset=koi8-r'>").encode("koi8-r"), ""),
    # the header goes before the page, and a byte-order mark before both
    (_page("<meta charset=koi8-r>").encode("cp1251"), "text/html; charset=windows-1251"),
    (codecs.BOM_UTF8 + _page("<meta charset=koi8-r>").encode(), "text/html; charset=windows-1251"),
    (codecs.BOM_UTF16_LE + _page().encode("utf-16-le"), "text/html"),
    # statements that do not count: in a comment, of an unknown charset, of one that the page cannot be in
    (_page("<!-- <meta charset=koi8-r> --><meta charset=cp1251>").encode("cp1251"), "text/html"),
    (_page("<meta charset=cp1251>").encode("cp1251"), "text/html; charset=no-such"),
    (_page("<meta charset=utf-16>").encode(), "text/html; charset=idna"),
    (TEXT.encode("cp1251"), "text/plain; charset=cp1251"),
])
def test_text_is_read_in_its_own_charset(payload, content_type):
    assert visible_text(payload, content_type) == TEXT


def test_odd_payloads():
    assert visible_text(b"", "text/html") == ""
    assert visible_text(b"\x89PNG", "image/png") == ""
    assert visible_text(b"<!-- never closed <meta charset=koi8-r>", "text/html") is not None
